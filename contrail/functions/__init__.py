"""Column expressions: times and hours, packed weather fields, keys and codes.

Every function here builds a JVM-side ``Column`` from built-in Spark functions,
so the expressions stay inside whole-stage code generation.
"""

from contrail.functions.packed import (
    MEASURES,
    MeasureSpec,
    decode_columns,
    mask_reading,
    packed_token,
    read_int,
    status_columns,
)
from contrail.functions.text import composite_key, trim_code
from contrail.functions.time import (
    block_hour,
    epoch_seconds,
    hhmm_hour,
    hhmm_timestamp,
    minute_timestamp,
    minutes_to_hours,
    prediction_cutoff,
    time_parts,
    utc_to_local,
)

__all__ = [
    "MEASURES",
    "MeasureSpec",
    "block_hour",
    "composite_key",
    "decode_columns",
    "epoch_seconds",
    "hhmm_hour",
    "hhmm_timestamp",
    "mask_reading",
    "minute_timestamp",
    "minutes_to_hours",
    "packed_token",
    "prediction_cutoff",
    "read_int",
    "status_columns",
    "time_parts",
    "trim_code",
    "utc_to_local",
]

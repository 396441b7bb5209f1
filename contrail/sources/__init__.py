"""Reading the raw inputs and writing stage and result tables."""

from contrail.sources.sinks import (
    sink_parquet,
    sink_parquet_files,
    stage_table,
)
from contrail.sources.tables import (
    read_airports,
    read_flights,
    read_table,
    read_time_zones,
    read_weather,
    scan_csv,
    scan_parquet,
)

__all__ = [
    "read_airports",
    "read_flights",
    "read_table",
    "read_time_zones",
    "read_weather",
    "scan_csv",
    "scan_parquet",
    "sink_parquet",
    "sink_parquet_files",
    "stage_table",
]

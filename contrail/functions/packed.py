"""Packed weather fields: comma-separated value and quality tokens in one string.

One measure is one ``MeasureSpec``.  ``decode_columns`` decodes a whole table in a
few staged projections of splits, token lookups, masks and safe casts, with no Python in
the row path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional sign, digits (leading zeros allowed).
INTEGER_TEXT = r"^[+-]?[0-9]+$"


@dataclass(frozen=True)
class MeasureSpec:
    """Where a measure sits in its packed field and when it is not a reading.

    Positions count from 1; negative ones count from the end.  ``quality_pos`` is
    None when the field carries no quality token for the value.
    """

    name: str
    source: str
    value_pos: int
    quality_pos: int | None
    sentinels: tuple[str, ...]
    rejected: tuple[str, ...]
    kind: str  # "int" or "string"


# The thirteen measures: name, packed source column, value position, quality position,
# sentinel texts, rejected quality codes, and output type.
MEASURES: tuple[MeasureSpec, ...] = (
    MeasureSpec("WND_SPEED", "WND", -2, -1, ("9999",), ("3", "7"), "int"),
    MeasureSpec("CIG_CAVOC", "CIG", -1, None, ("9",), (), "string"),
    MeasureSpec("VIS_DISTANCE", "VIS", 1, 2, ("999999",), ("3", "7"), "int"),
    MeasureSpec("TMP_TEMP", "TMP", 1, -1, ("+9999",), ("3", "7"), "int"),
    MeasureSpec("DEW_TEMP", "DEW", 1, -1, ("+9999",), ("3", "7"), "int"),
    MeasureSpec("SLP_PRESSURE", "SLP", 1, -1, ("99999",), ("3", "7"), "int"),
    MeasureSpec("PRECIPITATION", "AA1", -3, -1, ("9999",), ("3", "7"), "int"),
    MeasureSpec("SNOW", "AJ1", 1, 3, ("9999",), ("3", "7"), "int"),
    MeasureSpec("WEATHER_OBSERVATION", "AT1", -3, -1, (), ("3", "7"), "string"),
    MeasureSpec("CLOUD_COVERAGE", "GA1", 1, 2, ("99", "9", "10"), ("3", "7"), "int"),
    MeasureSpec("CLOUD_BASE_HEIGHT", "GA1", 3, 4, ("+99999",), ("3", "7"), "int"),
    MeasureSpec("GROUND_SURFACE", "IA1", 1, -1, ("99",), ("3",), "string"),
    MeasureSpec("ALTIMETER_SET", "MA1", 1, 2, ("99999",), ("3", "7"), "int"),
)

MEASURE_NAMES = tuple(m.name for m in MEASURES)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def packed_token(packed: Column | str, pos: int) -> Column:
    """The ``pos``-th comma-separated token; NULL when the record is too short."""
    return F.try_element_at(F.split(_c(packed), ","), F.lit(pos))


def read_int(text: Column | str) -> Column:
    """Integer value of signed decimal text (``+0123`` is 123); NULL if unreadable."""
    c = _c(text)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def mask_reading(value: Column, quality: Column | None, sentinels: tuple[str, ...],
                 rejected: tuple[str, ...]) -> Column:
    """``value``, or NULL when it is empty, a sentinel, or its quality code is rejected.

    Sentinels compare as text, so ``09`` is not the sentinel ``9``.  A missing
    quality token rejects nothing.
    """
    bad = (value == F.lit(""))
    if sentinels:
        bad = bad | value.isin(*sentinels)
    if quality is not None and rejected:
        bad = bad | F.coalesce(quality.isin(*rejected), F.lit(False))
    return F.when(~bad, value)


def _staged(df, specs, keep, final):
    """Decode in steps: split each packed column once, then pick tokens, then finish.

    Each step is its own projection.  Catalyst keeps a projection apart when
    merging it would repeat a costly expression (a split, a token lookup), so
    every packed string is split once per row and the generated code stays
    small enough to be compiled.
    """
    sources = sorted({m.source for m in specs})
    arrays = df.select(*keep, *[F.split(F.col(s), ",").alias(f"_a_{s}") for s in sources],
                       *[(F.col(s).isNotNull() & (F.col(s) != F.lit(""))).alias(f"_ok_{s}")
                         for s in sources])
    token_cols = []
    for m in specs:
        token_cols.append(F.try_element_at(F.col(f"_a_{m.source}"), F.lit(m.value_pos))
                          .alias(f"_v_{m.name}"))
        if m.quality_pos is not None:
            token_cols.append(F.try_element_at(F.col(f"_a_{m.source}"), F.lit(m.quality_pos))
                              .alias(f"_q_{m.name}"))
    tokens = arrays.select(*keep, *[f"_ok_{s}" for s in sources], *token_cols)
    return tokens.select(*keep, *[final(m) for m in specs])


def decode_columns(df, keep, specs=MEASURES):
    """``keep`` columns and every measure of ``specs``, each typed as its spec says.

    A measure is NULL where its packed text is empty, its value a sentinel or its
    quality rejected.  The masked text gets its own projection before the integer check and cast,
    which both read it.
    """
    keep = list(keep)

    def masked(m):
        value = F.col(f"_v_{m.name}")
        quality = F.col(f"_q_{m.name}") if m.quality_pos is not None else None
        return F.when(F.col(f"_ok_{m.source}"),
                      mask_reading(value, quality, m.sentinels, m.rejected)).alias(f"_t_{m.name}")

    texts = _staged(df, specs, keep, masked)
    return texts.select(*keep, *[(read_int(f"_t_{m.name}") if m.kind == "int"
                                  else F.col(f"_t_{m.name}")).alias(m.name) for m in specs])


def status_columns(df, keep, specs=MEASURES):
    """``keep`` columns and why each measure is or is not a reading, named by measure.

    Checked in this order: ``MISSING`` (packed text NULL or empty), ``SENTINEL``,
    ``REJECTED`` (quality), ``UNREADABLE`` (value token absent, empty or, for
    integers, not an integer), else ``VALID``.  Exactly the values marked ``VALID``
    decode to a non-NULL one.
    """
    def final(m):
        value = F.col(f"_v_{m.name}")
        status = F.when(~F.col(f"_ok_{m.source}"), F.lit("MISSING"))
        if m.sentinels:
            status = status.when(F.coalesce(value.isin(*m.sentinels), F.lit(False)),
                                 F.lit("SENTINEL"))
        if m.quality_pos is not None and m.rejected:
            status = status.when(F.coalesce(F.col(f"_q_{m.name}").isin(*m.rejected),
                                            F.lit(False)), F.lit("REJECTED"))
        unreadable = value.isNull() | (value == F.lit(""))
        if m.kind == "int":
            unreadable = unreadable | ~value.rlike(INTEGER_TEXT) | value.try_cast("int").isNull()
        return status.when(unreadable, F.lit("UNREADABLE")).otherwise(F.lit("VALID")).alias(m.name)

    return _staged(df, specs, list(keep), final)

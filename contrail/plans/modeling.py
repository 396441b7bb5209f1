"""From the joined table to model inputs: imputation, labelling, typing and splitting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.operators.relational import select_by_type
from contrail.plans.reports import IMPUTE_MEAN, IMPUTE_MEDIAN, imputation_values

LABEL = "DEP_DEL15"
POSITIVE = "1.0"

CATEGORICAL = [
    "YEAR", "QUARTER", "MONTH", "DAY_OF_MONTH", "DAY_OF_WEEK", "ORIGIN", "DEST",
    "CRS_DEP_TIME_HOUR", "CRS_ARR_TIME_HOUR", "OP_UNIQUE_CARRIER", "OP_CARRIER_FL_NUM",
    "PR_ARR_DEL15",
]
NUMERIC = [
    "DISTANCE", "WND_SPEED", "VIS_DISTANCE", "TMP_TEMP", "DEW_TEMP", "SLP_PRESSURE",
    "PRECIPITATION", "SNOW", "CLOUD_COVERAGE", "CLOUD_BASE_HEIGHT", "ALTIMETER_SET",
]
MODEL_COLUMNS = ["FLIGHT_ID", LABEL, *CATEGORICAL, *NUMERIC]

# The twelve inputs of the forest and boosted-tree models.
SELECTED_CATEGORICAL = ["MONTH", "DAY_OF_WEEK", "ORIGIN", "DEST", "CRS_DEP_TIME_HOUR",
                        "CRS_ARR_TIME_HOUR", "OP_UNIQUE_CARRIER", "PR_ARR_DEL15"]
SELECTED_NUMERIC = ["DISTANCE", "TMP_TEMP", "DEW_TEMP", "PRECIPITATION"]

TEST_YEAR = "2019"


def fill_values(joined: DataFrame) -> dict[str, int | None]:
    """The imputation values as a small dict (ten scalars from one aggregate pass)."""
    rows = imputation_values(joined).select("MEASURE", "FILL_VALUE").collect()
    return {r["MEASURE"]: r["FILL_VALUE"] for r in rows}


def model_table(joined: DataFrame, fit_on: DataFrame | None = None) -> DataFrame:
    """Labelled, imputed rows with categorical text and integer numeric inputs.

    Fill values (truncated mean for four measures, lower median for six) come
    from ``fit_on``, by default the whole joined table; pass the training rows to
    keep the held-out rows out of the fit.  A measure with no values stays NULL.
    """
    fills = fill_values(joined if fit_on is None else fit_on)
    imputed = joined.withColumns({
        c: F.coalesce(F.col(c), F.lit(v).cast("int"))
        for c in IMPUTE_MEAN + IMPUTE_MEDIAN if (v := fills.get(c)) is not None})
    return imputed.where(F.col(LABEL).isNotNull()).select(
        "FLIGHT_ID", LABEL,
        *[F.col(c).cast("string").alias(c) for c in CATEGORICAL],
        F.col("DISTANCE").try_cast("int").alias("DISTANCE"),
        *[F.col(c).cast("int").alias(c) for c in NUMERIC[1:]])


def summarize_model_inputs(rows: DataFrame) -> DataFrame:
    """Each model column's role by its type, its number of distinct values and its gaps.

    Values are counted per (column, value) first, so a common value is one small row
    per task; the exact distinct count follows from those.
    """
    columns = [c for c in rows.columns if c != "FLIGHT_ID"]
    text = set(select_by_type(rows, "categorical"))
    roles = {c: "label" if c == LABEL else "categorical" if c in text else "numeric" for c in columns}
    long = rows.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("COLUMN_NAME"), F.lit(roles[c]).alias("ROLE"), F.col(c).cast("string").alias("_v"))
        for c in columns])))
    values = long.groupBy("COLUMN_NAME", "ROLE", "_v").agg(F.count(F.lit(1)).alias("_n"))
    missing = F.sum(F.when(F.col("_v").isNull(), F.col("_n")).otherwise(0))
    return values.groupBy("COLUMN_NAME", "ROLE").agg(
        F.count("_v").alias("DISTINCT_VALUES"), missing.alias("MISSING"))


def split_column(year: Column, seed: int = 42, validation: float = 0.2) -> Column:
    """``'test'`` for the held-out year, else ``'validation'`` with probability ``validation``.

    The draw is ``rand(seed)``: independent of the data, so copies of a repeated
    row may land on different sides.
    """
    return (F.when(year == F.lit(TEST_YEAR), F.lit("test"))
            .when(F.rand(seed) < F.lit(validation), F.lit("validation"))
            .otherwise(F.lit("train")))


def split_model_table(model: DataFrame, seed: int = 42, validation: float = 0.2) -> DataFrame:
    """Each model row with its SPLIT: test (held-out year), train or validation (80/20)."""
    return model.withColumn("SPLIT", split_column(F.col("YEAR"), seed, validation))


# DuckDB SQL of the model table over the raw views (fill values over all joined rows).
def _model_table_sql() -> str:
    from contrail.plans.joined import flights_with_weather_ctes

    fills = ", ".join(
        [f"CAST(trunc(avg({c})) AS INTEGER) AS f_{c}" for c in IMPUTE_MEAN]
        + [f"CAST(quantile_disc({c}, 0.5) AS INTEGER) AS f_{c}" for c in IMPUTE_MEDIAN])
    measures = ", ".join(
        f"CAST(coalesce({c}, f_{c}) AS INTEGER) AS {c}" if c in IMPUTE_MEAN + IMPUTE_MEDIAN
        else f"CAST({c} AS INTEGER) AS {c}" for c in NUMERIC[1:])
    cats = ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in CATEGORICAL)
    return f"""{flights_with_weather_ctes()},
fills AS (SELECT {fills} FROM flights_with_weather),
model_table AS (
  SELECT FLIGHT_ID, {LABEL}, {cats}, CAST(trunc(DISTANCE) AS INTEGER) AS DISTANCE, {measures}
  FROM flights_with_weather, fills WHERE {LABEL} IS NOT NULL)"""


MODEL_TABLE_CTES = _model_table_sql()

MODEL_TABLE_SQL = f"WITH {MODEL_TABLE_CTES}\nSELECT * FROM model_table"


# DuckDB SQL of the category codes: frequency rank, ties by value in text order.
def _index_categories_sql() -> str:
    long = "\n  UNION ALL\n  ".join(
        f"SELECT '{c}' AS COLUMN_NAME, CAST({c} AS VARCHAR) AS VALUE FROM model_table"
        for c in CATEGORICAL)
    return f"""WITH {MODEL_TABLE_CTES},
long AS (
  {long}),
freq AS (SELECT COLUMN_NAME, VALUE, count(*) AS FREQ FROM long GROUP BY COLUMN_NAME, VALUE)
SELECT COLUMN_NAME, VALUE, FREQ,
       CAST(row_number() OVER (PARTITION BY COLUMN_NAME ORDER BY FREQ DESC, VALUE) - 1 AS DOUBLE)
         AS CODE
FROM freq WHERE VALUE IS NOT NULL
UNION ALL
SELECT COLUMN_NAME, NULL AS VALUE,
       CAST(coalesce(sum(FREQ) FILTER (WHERE VALUE IS NULL), 0) AS BIGINT) AS FREQ,
       CAST(count(VALUE) AS DOUBLE) AS CODE
FROM freq GROUP BY COLUMN_NAME"""


INDEX_CATEGORIES_SQL = _index_categories_sql()


def _standardize_sql() -> str:
    stats = ", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in NUMERIC)
    zs = ", ".join(
        f"CASE WHEN m_{c} IS NULL THEN NULL WHEN s_{c} IS NULL OR s_{c} = 0 "
        f"THEN CASE WHEN {c} IS NOT NULL THEN 0.0 END "
        f"ELSE (CAST({c} AS DOUBLE) - m_{c}) / s_{c} END AS Z_{c}" for c in NUMERIC)
    return f"""WITH {MODEL_TABLE_CTES},
stats AS (SELECT {stats} FROM model_table)
SELECT FLIGHT_ID, {zs} FROM model_table, stats"""


STANDARDIZE_MEASURES_SQL = _standardize_sql()


def _inputs_sql() -> str:
    roles = {LABEL: "label"} | dict.fromkeys(CATEGORICAL, "categorical") | dict.fromkeys(NUMERIC, "numeric")
    return f"WITH {MODEL_TABLE_CTES}\n" + "\nUNION ALL ".join(
        f"SELECT '{c}' AS COLUMN_NAME, '{role}' AS ROLE, count(DISTINCT {c}) AS DISTINCT_VALUES, "
        f"count(*) - count({c}) AS MISSING FROM model_table" for c, role in roles.items())


SUMMARIZE_MODEL_INPUTS_SQL = _inputs_sql()

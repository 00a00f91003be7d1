"""Bank campaign analysis: profiling, cleaning, distributions, conversion
rates and a logistic-regression response model, over ``bank_marketing``.

Every job reads the whole table (there is no row cap).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from quarry.operators import classify as C
from quarry.operators import profile as Pr
from quarry.operators import sampling as S
from quarry.operators.segments import responsive_segments
from quarry.sources.readings_store import assign_ids
from quarry.sources.tables import load_table, reliable_checkpoint, small_frame

# Sparse contact columns dropped before analysis.
SPARSE_COLUMNS = ("contact", "poutcome")
# Categorical columns filled with their mode.
IMPUTED_COLUMNS = ("job", "education")
# Columns given ordinal codes before modelling.
ENCODED_COLUMNS = ("job", "marital", "education", "credit_default", "housing", "loan", "month", "day_of_week")
# Numeric client attributes.
NUMERIC_COLUMNS = ("age", "balance", "day_of_week", "duration", "campaign", "pdays", "previous")
# Attributes whose combinations make client segments.
SEGMENT_COLUMNS = ("job", "education", "marital", "housing", "loan")
TEST_SHARE = 0.3
SEED = 42


def _bank(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "bank_marketing")


@dataclass
class CleanResult:
    cleaned: DataFrame
    shape: DataFrame
    nulls_before: DataFrame
    nulls_after: DataFrame


def clean_campaign(bank: DataFrame) -> CleanResult:
    """Drop the sparse contact columns and fill missing job and education
    with each column's mode; also profile the table before and after."""
    cleaned = Pr.impute_mode(Pr.drop_columns(bank, SPARSE_COLUMNS), IMPUTED_COLUMNS)
    return CleanResult(cleaned, Pr.table_shape(bank), Pr.null_counts(bank), Pr.null_counts(cleaned))


def model_frame(cleaned: DataFrame) -> tuple[DataFrame, list[str]]:
    """Complete rows, ordinal codes, 0/1 label and population z-scores of
    every feature (all columns but row_id and y)."""
    complete = Pr.drop_null_rows(cleaned)
    encoded = Pr.yes_no_to_int(C.label_encode(complete, list(ENCODED_COLUMNS)), "y")
    features = [c for c in encoded.columns if c not in ("row_id", "y")]
    scaled = Pr.standardize(encoded, features, keep_other=True)
    return scaled.withColumnRenamed("y", "label"), features


@dataclass
class ResponseModel:
    report: DataFrame
    model: LogisticRegressionModel
    features: list[str]
    nulls_before: DataFrame
    nulls_after: DataFrame
    split: DataFrame


def response_model(bank: DataFrame, test: float = TEST_SHARE, seed: int = SEED) -> ResponseModel:
    """Clean, encode, scale, split by class, fit, and report on the test rows."""
    cleaned = clean_campaign(bank)
    frame, features = model_frame(cleaned.cleaned)
    # The split and the fit read the frame many times; a reliable checkpoint
    # builds it once (cleaning, encoding and scaling) and cuts the lineage.
    frame = reliable_checkpoint(frame)
    split = S.stratified_split(frame, label="label", key="row_id", test=test, seed=seed).persist(StorageLevel.MEMORY_AND_DISK)
    train = split.where(F.col("split") == "train")
    held_out = split.where(F.col("split") == "test")
    model = C.fit_logistic(train, features, label="label")
    scored = C.predict(model, held_out, features, keep=("row_id", "label"))
    return ResponseModel(C.classification_report(scored), model, features, cleaned.nulls_before, cleaned.nulls_after, split)


@dataclass
class CallGains:
    gains: DataFrame
    model: LogisticRegressionModel


def call_gains(bank: DataFrame, test: float = TEST_SHARE, seed: int = SEED) -> CallGains:
    """How many clients subscribed in each tenth of the held-out clients, most
    promising first, by a response model without the length of the last call,
    which nobody knows before calling.

    Ranks come from a range-partitioned sort, so no task orders all clients.
    """
    fitted = response_model(bank.drop("duration"), test, seed)
    held_out = fitted.split.where("split = 'test'")
    scored = C.predict(fitted.model, held_out, fitted.features, keep=("row_id", "label"))
    ranked, n = assign_ids(scored, -1, [F.desc("probability"), "row_id"])
    tenths = ranked.groupBy(F.expr(f"id * 10 div {n or 1}").alias("tenth")).agg(F.count("*"), F.sum("label")).collect()
    subscribers, so_far, rows = sum(row[2] for row in tenths), 0, []
    for tenth, clients, found in sorted(tenths):
        so_far += found
        lift = found / clients / (subscribers / n) if subscribers else None
        rows.append((tenth + 1, clients, found, found / clients, lift, so_far / subscribers if subscribers else None))
    schema = "tenth int, clients bigint, subscribers bigint, rate double, lift double, cumulative_share double"
    return CallGains(small_frame(bank.sparkSession, rows, schema), fitted.model)


def campaign_call_gains(spark: SparkSession, folder: str) -> DataFrame:
    return call_gains(_bank(spark, folder)).gains


def campaign_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segments of clients that reliably subscribe more often than all do."""
    cleaned = Pr.impute_mode(_bank(spark, folder), IMPUTED_COLUMNS)
    return responsive_segments(cleaned, list(SEGMENT_COLUMNS))


def campaign_response_model(spark: SparkSession, folder: str) -> DataFrame:
    return response_model(_bank(spark, folder)).report


def campaign_clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_campaign(_bank(spark, folder)).cleaned


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    return Pr.table_shape(_bank(spark, folder))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return Pr.null_counts(_bank(spark, folder))


def column_mode(spark: SparkSession, folder: str) -> DataFrame:
    return Pr.column_mode(_bank(spark, folder), IMPUTED_COLUMNS)


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return Pr.describe_numeric(_bank(spark, folder), list(NUMERIC_COLUMNS))


def age_stats(spark: SparkSession, folder: str) -> DataFrame:
    return Pr.column_stats(_bank(spark, folder), "age")


def job_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequencies of the client's job."""
    return Pr.value_counts(_bank(spark, folder), "job")


def conversion_rate_by_job(spark: SparkSession, folder: str) -> DataFrame:
    """Subscription shares within each job group."""
    return Pr.rate_by_group(_bank(spark, folder), "job", "y")


def age_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return Pr.box_stats(_bank(spark, folder), "age")


def age_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return Pr.histogram(_bank(spark, folder), "age", 15)


def age_kde_curve(spark: SparkSession, folder: str) -> DataFrame:
    return Pr.kde(_bank(spark, folder), "age", 200, 15)


def drop_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    return Pr.drop_null_rows(_bank(spark, folder))


def drop_sparse_columns(spark: SparkSession, folder: str) -> DataFrame:
    return Pr.drop_columns(_bank(spark, folder), SPARSE_COLUMNS)


def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    return Pr.impute_mode(_bank(spark, folder), IMPUTED_COLUMNS)


def yes_no_to_int(spark: SparkSession, folder: str) -> DataFrame:
    return Pr.yes_no_to_int(_bank(spark, folder), "y")


def label_encode(spark: SparkSession, folder: str) -> DataFrame:
    return C.label_encode(_bank(spark, folder), list(ENCODED_COLUMNS), keep_other=False)


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    return Pr.standardize(_bank(spark, folder), list(NUMERIC_COLUMNS))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    return S.stratified_split(_bank(spark, folder).select("row_id", "y"), "y", "row_id", TEST_SHARE, SEED)


def _all_rows_model(bank: DataFrame):
    labelled = bank.select("row_id", (F.col("y") == "yes").cast("int").alias("label"), *NUMERIC_COLUMNS)
    scaled = Pr.standardize(labelled, list(NUMERIC_COLUMNS), keep_other=True).persist(StorageLevel.MEMORY_AND_DISK)
    return scaled, C.fit_logistic(scaled, list(NUMERIC_COLUMNS))


def fit_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the response model on z-scored numeric attributes,
    fitted on all rows."""
    _, model = _all_rows_model(_bank(spark, folder))
    return C.coefficients(spark, model, list(NUMERIC_COLUMNS))


def predict_response(spark: SparkSession, folder: str) -> DataFrame:
    """Every client scored by the all-rows model."""
    scaled, model = _all_rows_model(_bank(spark, folder))
    return C.predict(model, scaled, list(NUMERIC_COLUMNS))


def head_preview(spark: SparkSession, folder: str) -> DataFrame:
    return S.head(_bank(spark, folder), 10, ("row_id",))


# ---------------------------------------------------------------------------
# DuckDB reference queries over a view named ``bank_marketing``.

_BANK_COLUMNS = (
    "row_id", "age", "job", "marital", "education", "credit_default", "balance", "housing", "loan",
    "contact", "day_of_week", "month", "duration", "campaign", "pdays", "previous", "poutcome", "y",
)
_KEPT = ", ".join(c for c in _BANK_COLUMNS if c not in SPARSE_COLUMNS)
_WITH_MODES = ", ".join(
    f"coalesce({c}, (SELECT {c} FROM bank_marketing WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)) AS {c}"
    if c in IMPUTED_COLUMNS
    else c
    for c in _BANK_COLUMNS
)

TABLE_SHAPE_SQL = f"SELECT count(*) AS n_rows, CAST({len(_BANK_COLUMNS)} AS INTEGER) AS n_columns FROM bank_marketing"

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM bank_marketing"
    for c in _BANK_COLUMNS
)

COLUMN_MODE_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS mode, count(*) AS frequency
    FROM bank_marketing WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)"""
    for c in IMPUTED_COLUMNS
)

DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
    CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50,
    quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM bank_marketing"""
    for c in NUMERIC_COLUMNS
)

AGE_STATS_SQL = """
SELECT avg(age) AS mean, min(age) AS min, max(age) AS max, CAST(median(age) AS DOUBLE) AS median,
       stddev_samp(age) AS std FROM bank_marketing
"""

JOB_VALUE_COUNTS_SQL = """
SELECT job AS value, count(*) AS count, 100.0 * count(*) / (SELECT count(job) FROM bank_marketing) AS pct
FROM bank_marketing WHERE job IS NOT NULL GROUP BY job ORDER BY count DESC, value
"""

CONVERSION_RATE_BY_JOB_SQL = """
SELECT job AS group_value, count(y) AS rows,
       coalesce(count(*) FILTER (WHERE y = 'no') / nullif(count(y), 0), 0.0) AS share_no,
       coalesce(count(*) FILTER (WHERE y = 'yes') / nullif(count(y), 0), 0.0) AS share_yes
FROM bank_marketing WHERE job IS NOT NULL GROUP BY job ORDER BY group_value
"""

DROP_INCOMPLETE_ROWS_SQL = "SELECT * FROM bank_marketing WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in _BANK_COLUMNS
)

DROP_SPARSE_COLUMNS_SQL = f"SELECT {_KEPT} FROM bank_marketing"

IMPUTE_MODE_SQL = f"SELECT {_WITH_MODES} FROM bank_marketing"

CAMPAIGN_CLEAN_SQL = f"SELECT {_KEPT} FROM ({IMPUTE_MODE_SQL})"

YES_NO_TO_INT_SQL = "SELECT " + ", ".join(
    "CAST(CASE y WHEN 'no' THEN 0 WHEN 'yes' THEN 1 END AS INTEGER) AS y" if c == "y" else c for c in _BANK_COLUMNS
) + " FROM bank_marketing"

LABEL_ENCODE_SQL = "SELECT row_id, " + ", ".join(
    f"CAST(CASE WHEN {c} IS NOT NULL THEN dense_rank() OVER (PARTITION BY {c} IS NULL ORDER BY {c}) - 1 END AS INTEGER) AS {c}"
    for c in ENCODED_COLUMNS
) + " FROM bank_marketing"

STANDARDIZE_FEATURES_SQL = "SELECT row_id, " + ", ".join(
    f"CASE WHEN stddev_pop({c}) OVER () = 0 THEN CASE WHEN {c} IS NOT NULL THEN 0.0 END "
    f"ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}"
    for c in NUMERIC_COLUMNS
) + " FROM bank_marketing"

HEAD_PREVIEW_SQL = "SELECT * FROM bank_marketing ORDER BY row_id LIMIT 10"

_OVERALL = "(SELECT count(*) FILTER (WHERE y = 'yes') / count(*) FROM bank_marketing)"
_OPEN = ", ".join(SEGMENT_COLUMNS)
CAMPAIGN_SEGMENTS_SQL = f"""
WITH s AS (
  SELECT {_OPEN}, count(*) AS clients, count(*) FILTER (WHERE y = 'yes') AS subscribers, subscribers / clients AS rate,
         rate / {_OVERALL} AS lift,
         (rate + 3.8416 / (2 * clients) - 1.96 * sqrt(rate * (1 - rate) / clients + 3.8416 / (4.0 * clients * clients))) / (1 + 3.8416 / clients) AS rate_low
  FROM ({IMPUTE_MODE_SQL}) GROUP BY CUBE ({_OPEN}) HAVING GROUPING({_OPEN}) < 31)
SELECT * FROM s WHERE rate_low > {_OVERALL}
"""

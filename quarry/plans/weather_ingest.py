"""Ingest of landed weather API responses into the readings table, plus the
parse and reject reports over the landed table.

One ingest run (:func:`ingest_responses`) classifies every landed row,
keeps one row per ``request_id`` (rows sharing it are copies of one
response), ignores responses that the table or its quarantine already holds,
appends the valid readings with new increasing ids ordered by ``(fetched_at,
request_id)``, and writes the rest to the quarantine with the first reason that
disqualifies them.  A run that stops halfway can be repeated: what it stored is
found by its request ids and not stored again.  One bad response never stops
the run: it becomes a quarantine row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.weather_json import READING_FIELDS, classify_responses, parse_readings
from quarry.sources import readings_store as store
from quarry.sources.tables import load_table, reliable_checkpoint


@dataclass
class IngestResult:
    appended: DataFrame
    appended_rows: int
    rejected_rows: int


def new_responses(spark: SparkSession, table: str, raw: DataFrame) -> DataFrame:
    """Classified landed rows, one per request_id, without those the table
    already has.  Checkpointed without the bodies of valid responses, so both
    writes of a run see the same rows.

    A replay carries its original fetch time, so only the days present in
    ``raw`` are looked up.
    """
    days = [row[0] for row in raw.select(F.to_date("fetched_at")).distinct().collect() if row[0] is not None]
    classified = classify_responses(raw).withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body")))
    known = store.known_requests(spark, table, days)
    return reliable_checkpoint(classified.dropDuplicates(["request_id"]).join(known, "request_id", "left_anti"))


def ingest_responses(spark: SparkSession, table: str, raw: DataFrame) -> IngestResult:
    """Run one ingest of ``raw`` (request_id, status, body, fetched_at) into
    the readings table ``table``."""
    store.use_utc(spark)
    fresh = new_responses(spark, table, raw)
    valid = fresh.where(F.col("reason").isNull()).select("request_id", *READING_FIELDS)
    appended, n = store.append_numbered(spark, table, valid, ["fetched_at", "request_id"])
    return IngestResult(appended, n, store.append_rejects(spark, table, fresh.where(F.col("reason").isNotNull())))


def rejected_responses(raw: DataFrame) -> DataFrame:
    """One row per invalid request_id with the first disqualifying reason."""
    classified = classify_responses(raw).where(F.col("reason").isNotNull())
    return classified.dropDuplicates(["request_id"]).select("request_id", "status", "reason", "body", "fetched_at")


def reject_summary(raw: DataFrame) -> DataFrame:
    """Responses set aside per UTC fetch day and reason, with their share of all
    responses of the day; rows sharing a request_id are one response."""
    classified = classify_responses(raw).select("request_id", F.to_date("fetched_at").alias("day"), "reason")
    counts = classified.dropDuplicates(["request_id"]).groupBy("day", "reason").agg(F.count("*").alias("rejected"))
    counts = counts.withColumn("landed", F.sum("rejected").over(Window.partitionBy("day")))
    return counts.where("reason is not null").withColumn("share", F.col("rejected") / F.col("landed"))


def valid_readings(raw: DataFrame) -> DataFrame:
    """One reading per valid request_id (request_id and the sixteen fields)."""
    ok = classify_responses(raw).where(F.col("reason").isNull())
    return ok.dropDuplicates(["request_id"]).select("request_id", *READING_FIELDS)


def weather_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return rejected_responses(load_table(spark, folder, "weather_raw"))


def weather_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Set-aside responses per day and reason."""
    return reject_summary(load_table(spark, folder, "weather_raw"))


def parse_weather_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every successful landed response flattened, replays kept."""
    return parse_readings(load_table(spark, folder, "weather_raw"))


def weather_table_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and stored size of the ``weather`` table's files."""
    return store.table_stats(load_table(spark, folder, "weather"))


# ---------------------------------------------------------------------------
# DuckDB reference queries over a view named ``weather_raw``, written with
# DuckDB's own JSON functions as an independent statement of the rules.

_DEC = (("temperature", "$.main.temp"), ("feels_like", "$.main.feels_like"), ("temp_min", "$.main.temp_min"),
        ("temp_max", "$.main.temp_max"), ("wind_speed", "$.wind.speed"))
_INT = (("humidity", "$.main.humidity"), ("pressure", "$.main.pressure"), ("wind_deg", "$.wind.deg"),
        ("visibility", "$.visibility"), ("cloudiness", "$.clouds.all"))
_STR = (("country", "$.sys.country"), ("description", "$.weather[0].description"))
_SUN = (("sunrise", "$.sys.sunrise"), ("sunset", "$.sys.sunset"))
_NUM_TYPES = "('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')"


def _t(path: str) -> str:
    return f"json_type(j, '{path}')"


def _dec(path: str) -> str:
    return f"round(TRY_CAST(j ->> '{path}' AS DECIMAL(38,18)), 2)"


def _dec_ok(path: str) -> str:
    return f"({_t(path)} IN {_NUM_TYPES} AND abs({_dec(path)}) < 1000)"


def _int_ok(path: str) -> str:
    whole = f"TRY_CAST(j ->> '{path}' AS DECIMAL(38,18))"
    return f"({_t(path)} IN {_NUM_TYPES} AND {whole} = floor({whole}) AND abs({whole}) <= 2147483647)"


def _sun_ok(path: str) -> str:
    return f"({_t(path)} IN {_NUM_TYPES} AND abs(TRY_CAST(j ->> '{path}' AS DOUBLE)) <= 253402300799)"


def _present(path: str) -> str:
    return f"({_t(path)} IS NOT NULL AND {_t(path)} <> 'NULL')"


_BAD_VALUE = " OR ".join(
    [f"({_present(p)} AND NOT {_dec_ok(p)})" for _, p in _DEC]
    + [f"({_present(p)} AND NOT {_int_ok(p)})" for _, p in _INT]
    + [f"({_present(p)} AND {_t(p)} <> 'VARCHAR')" for _, p in _STR]
    + [f"({_present(p)} AND NOT {_sun_ok(p)})" for _, p in _SUN]
    + [f"({_present('$.weather[0]')} AND {_t('$.weather[0]')} <> 'OBJECT')"]
)
_NULL_OBJECT = " OR ".join(f"({_t('$.' + o)} IS NOT NULL AND {_t('$.' + o)} <> 'OBJECT')" for o in ("main", "wind", "clouds", "sys"))

_CLASSIFIED = f"""
WITH r AS (SELECT request_id, any_value(status) AS status, any_value(body) AS body, any_value(fetched_at) AS fetched_at
           FROM weather_raw GROUP BY request_id),
j AS (SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN CAST(body AS JSON) END AS j FROM r)
SELECT *, CASE
  WHEN status <> 200 THEN 'http_status'
  WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'bad_json'
  WHEN {_NULL_OBJECT} THEN 'null_object'
  WHEN {_t('$.weather')} IS NOT NULL AND ({_t('$.weather')} <> 'ARRAY' OR json_array_length(j, '$.weather') = 0) THEN 'empty_weather'
  WHEN {_t('$.sys.sunrise')} = 'NULL' OR {_t('$.sys.sunset')} = 'NULL' THEN 'null_sun'
  WHEN {_t('$.name')} IS DISTINCT FROM 'VARCHAR' OR trim(j ->> '$.name') = '' THEN 'no_city'
  WHEN {_BAD_VALUE} THEN 'bad_value'
  END AS reason
FROM j
"""

REJECTED_RESPONSES_SQL = f"""
SELECT request_id, status, reason, body, fetched_at FROM ({_CLASSIFIED}) WHERE reason IS NOT NULL
"""


REJECT_SUMMARY_SQL = f"""
WITH counts AS (SELECT CAST(fetched_at AS DATE) AS day, reason, count(*) AS n FROM ({_CLASSIFIED}) GROUP BY ALL),
days AS (SELECT day, CAST(sum(n) AS BIGINT) AS landed FROM counts GROUP BY day)
SELECT day, reason, n AS rejected, landed, n / landed AS share FROM counts JOIN days USING (day) WHERE reason IS NOT NULL
"""


def _sun_text(path: str) -> str:
    return (
        f"CASE WHEN {_t('$.sys')} IS NULL OR {_t(path)} IS NULL THEN '00:00 UTC' "
        f"ELSE strftime(make_timestamp(CAST(floor(CAST(j ->> '{path}' AS DOUBLE)) AS BIGINT) * 1000000), '%H:%M') || ' UTC' END"
    )


_FIELDS = ", ".join(
    ["trim(j ->> '$.name') AS city", "j ->> '$.sys.country' AS country"]
    + [f"CAST({_dec(p)} AS DECIMAL(5,2)) AS {n}" for n, p in _DEC[:4]]
    + [f"CAST(TRY_CAST(j ->> '{p}' AS DECIMAL(38,18)) AS INTEGER) AS {n}" for n, p in _INT[:2]]
    + [f"CAST({_dec(_DEC[4][1])} AS DECIMAL(5,2)) AS wind_speed"]
    + [f"CAST(TRY_CAST(j ->> '{_INT[2][1]}' AS DECIMAL(38,18)) AS INTEGER) AS wind_deg"]
    + ["j ->> '$.weather[0].description' AS description"]
    + [f"CAST(TRY_CAST(j ->> '{p}' AS DECIMAL(38,18)) AS INTEGER) AS {n}" for n, p in _INT[3:]]
    + [f"{_sun_text(p)} AS {n}" for n, p in _SUN]
    + ["fetched_at"]
)

VALID_READINGS_SQL = f"""
SELECT request_id, {_FIELDS} FROM ({_CLASSIFIED}) WHERE reason IS NULL
"""

INGESTED_READINGS_SQL = f"""
SELECT row_number() OVER (ORDER BY fetched_at, request_id) AS id, * EXCLUDE (request_id)
FROM ({VALID_READINGS_SQL})
"""

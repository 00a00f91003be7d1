"""Current conditions per city and threshold alerts, kept up to date from
landed responses.

The current-conditions table holds, per city, the valid reading with the
greatest ``(fetched_at, request_id)``.  Each micro-batch competes with the
stored rows, so a late arrival or a replay never replaces a newer reading.
Alerts are a view over that table: one disappears as soon as a newer reading
clears it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.readings import HEAT_LIMIT_C, HUMIDITY_LIMIT_PCT, WIND_LIMIT_MS
from quarry.plans.weather_ingest import valid_readings
from quarry.sources.catalog import ensure_table, replace_rows
from quarry.sources.readings_store import READINGS_SCHEMA
from quarry.streaming.landed import read_landed, start

CURRENT_SCHEMA = T.StructType(
    [T.StructField("city", T.StringType()), T.StructField("request_id", T.LongType())]
    + [f for f in READINGS_SCHEMA.fields if f.name not in ("id", "city")]
)
# (metric, limit): a reading breaches a metric when strictly above its limit.
LIMITS = (("temperature", HEAT_LIMIT_C), ("humidity", HUMIDITY_LIMIT_PCT), ("wind_speed", WIND_LIMIT_MS))


def latest_per_city(readings: DataFrame) -> DataFrame:
    """Each city's reading with the greatest (fetched_at, request_id)."""
    row = F.struct(*(name for name in CURRENT_SCHEMA.names if name != "city"))
    best = readings.groupBy("city").agg(F.max_by(row, F.struct("fetched_at", "request_id")).alias("row"))
    return best.select("city", "row.*")


def run_latest_upsert(spark: SparkSession, landing: str, table: str, folder: str, checkpoint: str, available_now: bool = True):
    """Start the stream into the current-conditions table ``table``, created in
    ``folder`` when absent."""
    ensure_table(spark, table, CURRENT_SCHEMA, folder)

    def merge(batch, batch_id):
        session = batch.sparkSession
        replace_rows(session, table, latest_per_city(session.table(table).unionByName(valid_readings(batch))))

    return start(read_landed(spark, landing).writeStream.foreachBatch(merge), checkpoint, available_now)


def publish_alerts(spark: SparkSession, table: str, view: str) -> DataFrame:
    """Publish the view ``view``: one row per city and measure whose current
    value in ``table`` is above its limit."""
    alerts = " UNION ALL ".join(
        f"SELECT city, '{metric}' AS metric, CAST({metric} AS DECIMAL(7,2)) AS value, fetched_at FROM {table} WHERE {metric} > {limit}"
        for metric, limit in LIMITS
    )
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {alerts}")
    return spark.table(view)

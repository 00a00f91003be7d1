"""Hourly averages per city, kept up to date from landed responses.

Each micro-batch is ingested into the readings table, which ignores replays,
and then the hours of the days it touched are computed again from the stored
readings.  A response may land late by any amount, and a batch that is
delivered again gives the same hours.  No state grows between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.numeric import exact_mean
from quarry.plans.weather_ingest import ingest_responses
from quarry.sources.catalog import ensure_table, replace_days
from quarry.streaming.landed import read_landed, start

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("hour", T.TimestampType()),
        T.StructField("readings", T.LongType()),
        T.StructField("avg_temp", T.DoubleType()),
        T.StructField("avg_humidity", T.DoubleType()),
        T.StructField("max_wind_speed", T.DecimalType(5, 2)),
    ]
)


def hourly_rollup(readings: DataFrame) -> DataFrame:
    """Per city and UTC hour: number of readings, mean temperature (2 decimals)
    and humidity (1 decimal), strongest wind."""
    return readings.groupBy("city", F.date_trunc("hour", "fetched_at").alias("hour")).agg(
        F.count("*").alias("readings"),
        exact_mean("temperature", 2, scale=2).alias("avg_temp"),
        exact_mean("humidity", 1).alias("avg_humidity"),
        F.max("wind_speed").alias("max_wind_speed"),
    )


def run_hourly_rollup(
    spark: SparkSession, landing: str, table: str, target: str, folder: str, checkpoint: str, available_now: bool = True
):
    """Start the stream into the readings table ``table`` and the table
    ``target`` of hourly averages, created in ``folder`` when absent."""
    ensure_table(spark, target, T.StructType([*HOURLY_SCHEMA, T.StructField("day", T.DateType())]), folder, "day")

    def refresh(batch, batch_id):
        session = batch.sparkSession
        ingest_responses(session, table, batch)
        days = [row[0] for row in batch.select(F.to_date("fetched_at")).distinct().collect()]
        readings = session.table(table).where(F.col("fetch_date").isin(days))
        replace_days(session, target, hourly_rollup(readings).withColumn("day", F.to_date("hour")), days)

    return start(read_landed(spark, landing).writeStream.foreachBatch(refresh), checkpoint, available_now)


def read_hourly_rollup(spark: SparkSession, target: str) -> DataFrame:
    """The averages as they stand: one row per (city, hour)."""
    return spark.table(target).select(*HOURLY_SCHEMA.names)

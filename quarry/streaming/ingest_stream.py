"""Incremental ingest of landed responses into the readings table.

Each micro-batch runs the batch ingest (:func:`quarry.plans.weather_ingest.
ingest_responses`) through ``foreachBatch``.  The file source records which
files were read in the checkpoint; the readings table knows the request ids it
holds, so a re-delivered micro-batch or a replayed response adds nothing,
however late it lands.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from quarry.plans.weather_ingest import ingest_responses
from quarry.streaming.landed import read_landed, start


def run_ingest_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
):
    """Start the ingest stream into an existing readings table; returns the
    StreamingQuery."""

    def ingest_batch(batch, batch_id):
        ingest_responses(batch.sparkSession, table, batch)

    stream = read_landed(spark, landing, max_files_per_trigger)
    return start(stream.writeStream.foreachBatch(ingest_batch), checkpoint, available_now, processing_time)

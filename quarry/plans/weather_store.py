"""The weather store's whole cycle: migrate, ingest, expire, serve."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quarry.plans.weather_ingest import ingest_responses
from quarry.sources import readings_store as store


@dataclass
class StoreRefresh:
    """The view of each city's latest reading, and what the run did."""

    latest: DataFrame
    migrated_rows: int
    skipped_rows: int
    appended_rows: int
    rejected_rows: int


def refresh_weather_store(
    spark: SparkSession,
    table: str,
    folder: str,
    view: str,
    raw: DataFrame,
    as_of: dt.datetime,
    legacy: DataFrame | None = None,
    days: int = 30,
) -> StoreRefresh:
    """Create the readings table ``table`` in ``folder`` if absent, copy
    ``legacy`` readings in, ingest the landed responses ``raw``, delete readings
    older than ``days`` before ``as_of`` and publish ``view``."""
    store.ensure_readings_table(spark, table, folder)
    _, migrated, skipped = store.migrate_readings(spark, legacy, table)
    ingested = ingest_responses(spark, table, raw)
    store.apply_retention(spark, table, days, as_of)
    latest = store.publish_latest_view(spark, table, view)
    return StoreRefresh(latest, migrated, skipped, ingested.appended_rows, ingested.rejected_rows)

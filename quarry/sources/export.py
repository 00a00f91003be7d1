"""CSV exports that replace earlier ones.

An export is a table of the catalog.  Each run writes a new folder and then
points the table there, so a reader never sees a half-written export, and who
reads the table sees only the newest.  Earlier files stay until whoever runs
the storage removes them.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.catalog import set_location
from quarry.sources.csv import READ_OPTIONS, restore_empty, write_csv


def export_csv(df: DataFrame, name: str, folder: str) -> int:
    """Write ``df`` (in its sort order) under ``folder`` as the current CSV
    export ``name``; returns the rows written.  Rows keep their order across
    part files because a global sort range-partitions them."""
    run = f"{folder}/{uuid4().hex}"
    n = write_csv(df, run)
    catalog = df.sparkSession.catalog
    if catalog.tableExists(name):
        set_location(df.sparkSession, name, run)
    else:
        catalog.createTable(name, run, "csv", df.schema, **READ_OPTIONS)
    return n


def read_export(spark: SparkSession, name: str) -> DataFrame:
    """The current export, with the columns it was first written from."""
    return restore_empty(spark.table(name))

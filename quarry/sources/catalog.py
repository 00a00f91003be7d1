"""Parquet tables of the session's catalog whose rows can be replaced.

A table may be stored by day.  Rows are replaced by writing them to a new
folder with Spark's own writer and then pointing the table, or the days
concerned, there.  Queries that already run keep reading the old files, which
stay until whoever runs the storage removes them.

The catalog keeps these locations.  For tables that outlive a session it must
be a lasting one, such as a Hive metastore.
"""

from __future__ import annotations

import datetime as dt
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_table(spark: SparkSession, name: str, columns: StructType, folder: str, day: str | None = None) -> bool:
    """Create the table ``name`` in ``folder``, stored by the date column
    ``day`` if given; leave an existing table untouched.  True if it is new."""
    if spark.catalog.tableExists(name):
        return False
    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in columns)
    by = f"PARTITIONED BY (`{day}`)" if day else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({fields}) USING parquet {by} LOCATION {_quoted(folder)}")
    return True


def table_property(spark: SparkSession, name: str, key: str) -> str | None:
    """A property of the table, or None."""
    found = {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    return found.get(key)


def set_property(spark: SparkSession, name: str, key: str, value: str) -> None:
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({_quoted(key)} = {_quoted(value)})")


def set_location(spark: SparkSession, name: str, folder: str) -> None:
    """Let the table read its rows from ``folder``."""
    spark.sql(f"ALTER TABLE {name} SET LOCATION {_quoted(folder)}")


def _new_folder(spark: SparkSession, name: str) -> str:
    described = {row["col_name"]: row["data_type"] for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    return f"{described['Location'].partition('/replaced/')[0]}/replaced/{uuid4().hex}"


def replace_rows(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Make ``rows``, which may be read from the table, all that it holds."""
    folder = _new_folder(spark, name)
    rows.select(*spark.table(name).columns).write.parquet(folder)
    set_location(spark, name, folder)


def replace_days(spark: SparkSession, name: str, rows: DataFrame, days: list[dt.date]) -> None:
    """Make ``rows``, all of which lie on ``days``, all that the table holds for
    these days.  A day without rows becomes empty."""
    if not days:
        return
    *others, day = spark.table(name).columns
    folder = _new_folder(spark, name)
    # Ranges of (day, first column) bound the number of files, and a day that
    # holds most rows is written by several tasks.
    rows.select(*others, day).repartitionByRange(day, others[0]).write.partitionBy(day).parquet(folder)
    known = {row["partition"] for row in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    for date in days:
        part, place = f"PARTITION (`{day}` = DATE'{date}')", _quoted(f"{folder}/{day}={date}")
        if f"{day}={date}" in known:
            spark.sql(f"ALTER TABLE {name} {part} SET LOCATION {place}")
        else:
            spark.sql(f"ALTER TABLE {name} ADD {part} LOCATION {place}")

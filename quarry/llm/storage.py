"""Cutting lineage and joining by size."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Most rows of ids that are sent whole to every executor (8 MB of ids).
BROADCAST_IDS = 1_000_000


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder, which all executors
    share, and read from there: a lost executor costs no recomputation."""
    return df.checkpoint()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name


def rows_with_ids(df: DataFrame, ids: DataFrame, column: str, how: str = "left_semi") -> DataFrame:
    """The rows of ``df`` whose ``column`` is (``left_semi``) or isn't
    (``left_anti``) in ``ids``, a stored table of distinct ids.  Few ids go to
    every executor, so the texts beside them stay where they are; more ids
    than ``BROADCAST_IDS`` are joined by a shuffle."""
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return df.join(ids, column, how)


def new_folder(spark: SparkSession, name: str) -> str:
    """An unused path in the session's checkpoint folder, for files of one run."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    return f"{base.rstrip('/')}/{name}-{uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder, and read from there.
    Large tables take much less room than when ``stored``."""
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)

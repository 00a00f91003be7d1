"""Reading the Parquet tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<folder>/<name>.parquet``.

    Sets the session time zone to UTC: every date, hour and text timestamp the
    library derives is UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """An empty DataFrame with ``schema`` (a StructType or a DDL string),
    planned on the JVM side so that reading it starts no Python workers."""
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def small_frame(spark: SparkSession, rows, schema: StructType | str) -> DataFrame:
    """A DataFrame of a few driver-side rows (report lines, coefficients),
    built from literals so that it is planned on the JVM side and starts no
    Python workers.  Meant for results of a handful of rows, not for data."""
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    rows = list(rows)
    if not rows:
        return empty_frame(spark, schema)
    structs = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)])
        for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the cluster's checkpoint folder.

    The folder comes from the session (``spark.checkpoint.dir``); it must be
    shared storage visible to every executor.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before materialising intermediate results")
        sc.setCheckpointDir(folder)
    return df.checkpoint(eager=True)

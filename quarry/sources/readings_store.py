"""The weather readings table: creation, appends with increasing ids, legacy
migration, retention, duplicates, the latest-reading view and storage size.

The table is a Parquet table of the catalog, stored by the UTC date of
``fetched_at`` (``fetch_date``), so ingest, retention and repairs touch only
the days they need.  Beside the seventeen columns of a reading it keeps the
``request_id`` a reading came from, which tells replayed responses.  Responses
that an ingest set aside are in ``<table>_rejects``.

The table property ``last_id`` is the highest id ever given out.  It is raised
before rows are written and survives deletions, so no id is given twice.  One
job at a time may append.

Ids are dense and increase with the requested order.  The batch is sorted
with a range-partitioned global sort, checkpointed to the cluster's reliable
checkpoint folder (``spark.checkpoint.dir``) so that a lost executor cannot
re-shuffle rows into different partitions, and each row's id is the last id
plus the rows in earlier partitions plus its position in its own partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.instants import instant
from quarry.functions.numeric import pretty_size
from quarry.sources.catalog import ensure_table, replace_days, set_property, table_property
from quarry.sources.tables import reliable_checkpoint

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("city", T.StringType(), False),
        T.StructField("country", T.StringType(), True),
        T.StructField("temperature", T.DecimalType(5, 2), True),
        T.StructField("feels_like", T.DecimalType(5, 2), True),
        T.StructField("temp_min", T.DecimalType(5, 2), True),
        T.StructField("temp_max", T.DecimalType(5, 2), True),
        T.StructField("humidity", T.IntegerType(), True),
        T.StructField("pressure", T.IntegerType(), True),
        T.StructField("wind_speed", T.DecimalType(5, 2), True),
        T.StructField("wind_deg", T.IntegerType(), True),
        T.StructField("description", T.StringType(), True),
        T.StructField("visibility", T.IntegerType(), True),
        T.StructField("cloudiness", T.IntegerType(), True),
        T.StructField("sunrise", T.StringType(), True),
        T.StructField("sunset", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampType(), False),
    ]
)
READINGS_COLUMNS = [f.name for f in READINGS_SCHEMA.fields]

#: Columns that no reading may lack.
REQUIRED = ("city", "fetched_at")
_STORED_SCHEMA = T.StructType([*READINGS_SCHEMA, T.StructField("request_id", T.LongType()), T.StructField("fetch_date", T.DateType())])

REJECTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
    ]
)
_STORED_REJECTS_SCHEMA = T.StructType([*REJECTS_SCHEMA, T.StructField("fetch_date", T.DateType())])


def use_utc(spark: SparkSession) -> None:
    """All dates, hours and text timestamps in this library are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def ensure_readings_table(spark: SparkSession, table: str, folder: str) -> DataFrame:
    """Create the readings table ``table`` and its quarantine in ``folder`` when
    absent; never touch an existing one.  Returns the table's current rows."""
    use_utc(spark)
    if ensure_table(spark, table, _STORED_SCHEMA, f"{folder}/readings", "fetch_date"):
        set_property(spark, table, "last_id", "0")
    ensure_table(spark, f"{table}_rejects", _STORED_REJECTS_SCHEMA, f"{folder}/rejects", "fetch_date")
    return read_readings(spark, table)


def read_readings(spark: SparkSession, table: str) -> DataFrame:
    """The stored readings: the seventeen columns of :data:`READINGS_SCHEMA`."""
    return spark.table(table).select(*READINGS_COLUMNS)


def read_rejects(spark: SparkSession, table: str) -> DataFrame:
    """Responses set aside by ingest runs, with the reason."""
    return spark.table(f"{table}_rejects").select(*REJECTS_SCHEMA.names)


def known_requests(spark: SparkSession, table: str, days: list[dt.date]) -> DataFrame:
    """Ids of the responses fetched on ``days`` that the table or its quarantine
    holds."""
    parts = [spark.table(name).where(F.col("fetch_date").isin(days)) for name in (table, f"{table}_rejects")]
    return parts[0].select("request_id").union(parts[1].select("request_id")).where("request_id is not null")


def assign_ids(batch: DataFrame, start: int, order_by: list) -> tuple[DataFrame, int]:
    """Number rows ``start + 1, start + 2, ...`` in ``order_by`` order.

    Returns the numbered rows (column ``id`` first) and the number of rows.
    Works in two passes over a checkpointed, range-sorted copy of the batch.
    The second pass joins each partition's starting offset, a running sum
    over one count per partition (a table as small as the partition count),
    so the offsets never leave the cluster; only the total reaches the
    driver, observed while the offsets are built.
    """
    ordered = batch.orderBy(*order_by)
    staged = reliable_checkpoint(
        ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_pos", F.monotonically_increasing_id())
    )
    counts = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    observed = Observation("numbered")
    offset_df = reliable_checkpoint(
        counts.select("_pid", (F.lit(start) + F.coalesce(F.sum("_n").over(before), F.lit(0))).alias("_offset"), "_n")
        .observe(observed, F.sum("_n").alias("total"))
    )
    total = int(observed.get.get("total") or 0)
    offset_df = offset_df.drop("_n")
    numbered = staged.join(F.broadcast(offset_df), "_pid").withColumn(
        "id",
        F.col("_offset") + (F.col("_pos") - F.shiftleft(F.col("_pid").cast("long"), 33)) + F.lit(1),
    )
    return numbered.drop("_pid", "_pos", "_offset"), total


def _required(name: str) -> Column:
    """The column, or a failed job where it is null: a write that lacks a
    required value stores nothing."""
    return F.coalesce(name, F.raise_error(F.lit(f"a reading without {name} can't be stored")))


def _insert(readings: DataFrame, table: str) -> None:
    """Store readings that have ids, by day."""
    if "request_id" not in readings.columns:
        readings = readings.withColumn("request_id", F.lit(None))
    for name in REQUIRED:
        readings = readings.withColumn(name, _required(name))
    readings = readings.withColumn("fetch_date", F.to_date("fetched_at"))
    readings.select([F.col(f.name).cast(f.dataType) for f in _STORED_SCHEMA]).write.insertInto(table)


def append_numbered(spark: SparkSession, table: str, batch: DataFrame, order_by: list) -> tuple[DataFrame, int]:
    """Append ``batch`` (reading fields, perhaps ``request_id``) with new ids.
    Returns the appended rows and their number."""
    last = int(table_property(spark, table, "last_id"))
    numbered, n = assign_ids(batch, last, order_by)
    if n:
        set_property(spark, table, "last_id", str(last + n))
        _insert(numbered, table)
    return read_readings(spark, table).where(F.col("id").between(last + 1, last + n)), n


def append_rejects(spark: SparkSession, table: str, rejects: DataFrame) -> int:
    """Add responses with their reason to the quarantine; returns how many."""
    counter = Observation("rejects")
    rows = rejects.withColumn("fetch_date", F.to_date("fetched_at")).observe(counter, F.count("*").alias("rows"))
    rows.select(*_STORED_REJECTS_SCHEMA.names).write.insertInto(f"{table}_rejects")
    return int(counter.get.get("rows") or 0)


def append_readings(spark: SparkSession, table: str, batch: DataFrame, order_by: list | None = None) -> DataFrame:
    """Append parsed readings with new ids after the last one given out.

    ``batch`` has the sixteen non-id reading columns.  Rows are never
    de-duplicated; appending the same batch twice stores it twice.  Ids
    increase in ``order_by`` order (by default the order rows are read in).
    A NULL ``fetched_at`` becomes the time of the append; a NULL city fails the
    append, and nothing is stored.  Returns the appended rows.
    """
    use_utc(spark)
    if order_by is None:
        batch = batch.withColumn("_input_order", F.monotonically_increasing_id())
        order_by = ["_input_order"]
    batch = batch.withColumn("fetched_at", F.coalesce(F.col("fetched_at"), instant(dt.datetime.now(dt.timezone.utc))))
    return append_numbered(spark, table, batch, order_by)[0]


def adopt_readings(spark: SparkSession, table: str, folder: str, rows: DataFrame) -> DataFrame:
    """Create a readings table from rows that already carry ids (for example an
    existing store being moved).  Fails if the table already exists."""
    if spark.catalog.tableExists(table):
        raise FileExistsError(f"readings table {table} already exists")
    ensure_readings_table(spark, table, folder)
    observed = Observation("adopt")
    _insert(rows.observe(observed, F.max("id").alias("last")), table)
    set_property(spark, table, "last_id", str(observed.get.get("last") or 0))
    return read_readings(spark, table)


# Legacy store: DOUBLE measures and 'yyyy-MM-dd HH:mm:ss[.ffffff]' text times.
_LEGACY_DECIMALS = ("temperature", "feels_like", "temp_min", "temp_max", "wind_speed")


def legacy_time(name: str) -> Column:
    """A legacy text time as UTC, with optional fractional seconds and an
    optional ``T`` separator; NULL if it doesn't parse."""
    text = F.regexp_replace(F.col(name), r"^(\d{4}-\d{2}-\d{2})T", "$1 ")
    return F.try_to_timestamp(F.concat(text, F.lit(" +00:00")), F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS] XXX"))


def convert_legacy(legacy: DataFrame) -> DataFrame:
    """Legacy rows converted to reading types, with ``_ok`` telling whether
    the row converts (there is a city, decimals fit DECIMAL(5,2), the time
    parses).

    Doubles round half away from zero to 2 places from their shortest
    decimal form.
    """
    ts = legacy_time("fetched_at")
    cols, ok = [], ts.isNotNull() & F.col("city").isNotNull()
    for f in READINGS_SCHEMA.fields[1:]:
        value = F.col(f.name)
        if f.name in _LEGACY_DECIMALS:
            # NaN and numbers too large for the cast give NULL, which doesn't fit.
            rounded = F.round(value.try_cast("decimal(38,18)"), 2)
            fits = F.coalesce(F.abs(rounded) < 1000, F.lit(False))
            ok = ok & (value.isNull() | fits)
            value = F.when(fits, rounded.cast("decimal(5,2)"))
        elif f.name == "fetched_at":
            value = ts
        cols.append(value.cast(f.dataType).alias(f.name))
    return legacy.select(F.col("id").alias("_legacy_id"), *cols, ok.alias("_ok"))


def migrate_readings(spark: SparkSession, legacy: DataFrame | None, table: str) -> tuple[DataFrame, int, int]:
    """Copy legacy readings into the readings table with new ids.

    Ids follow the legacy id order.  Rows that don't convert are skipped and
    counted.  A missing (None) or empty source appends nothing.  Running again
    appends the rows again.  Returns (appended rows, migrated count, skipped
    count).
    """
    use_utc(spark)
    if legacy is None:
        return read_readings(spark, table).limit(0), 0, 0
    converted = reliable_checkpoint(convert_legacy(legacy))
    skipped = converted.where("not _ok").count()
    appended, migrated = append_numbered(spark, table, converted.where("_ok").drop("_ok"), ["_legacy_id"])
    return appended, migrated, skipped


def apply_retention(spark: SparkSession, table: str, days: int, as_of: dt.datetime) -> DataFrame:
    """Remove readings strictly older than ``as_of - days * 24h``.

    Only the day of the cutoff is read in full and rewritten; earlier days
    become empty.  Returns the table afterwards.
    """
    use_utc(spark)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    cutoff = as_of.astimezone(dt.timezone.utc) - dt.timedelta(days=days)
    stored, last_day = spark.table(table), F.lit(cutoff.date())
    older = stored.where((F.col("fetch_date") < last_day) | ((F.col("fetch_date") == last_day) & (F.col("fetched_at") < instant(cutoff))))
    expired = [row[0] for row in older.select("fetch_date").distinct().collect()]
    kept = stored.where((F.col("fetch_date") == last_day) & (F.col("fetched_at") >= instant(cutoff)))
    replace_days(spark, table, kept, sorted({*expired, cutoff.date()}) if expired else [])
    return read_readings(spark, table)


def remove_duplicates(spark: SparkSession, table: str) -> int:
    """Keep the reading with the greatest id of every city and instant; returns
    the number of rows removed.  Only days with extra copies are rewritten."""
    use_utc(spark)
    stored = spark.table(table)
    copies = stored.groupBy("fetch_date", "city", "fetched_at").agg((F.count("*") - 1).alias("extra")).where("extra > 0")
    days = {row["fetch_date"]: row["extra"] for row in copies.groupBy("fetch_date").agg(F.sum("extra").alias("extra")).collect()}
    newest = F.row_number().over(Window.partitionBy("fetch_date", "city", "fetched_at").orderBy(F.desc("id")))
    kept = stored.where(F.col("fetch_date").isin([*days])).withColumn("_n", newest).where("_n = 1").drop("_n")
    replace_days(spark, table, kept, [*days])
    return sum(days.values())


def publish_latest_view(spark: SparkSession, table: str, view: str) -> DataFrame:
    """Publish each city's most recent stored reading as the view ``view``.  It
    reads the table, so later appends and deletions show at once."""
    columns = ", ".join(READINGS_COLUMNS)
    spark.sql(
        f"""
        CREATE OR REPLACE VIEW {view} AS
        SELECT {columns} FROM (
          SELECT *, row_number() OVER (PARTITION BY city ORDER BY fetched_at DESC, id DESC) AS place FROM {table}
        ) WHERE place = 1
        """
    )
    return spark.table(view)


def table_stats(readings: DataFrame) -> DataFrame:
    """Row count and readable size of the files behind ``readings``.

    ``readings`` must be read straight from files; sizes come from the
    ``_metadata`` column, one value per file, so every file is counted once.
    """
    per_file = readings.select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("file_size")
    ).groupBy("file_path").agg(F.count(F.lit(1)).alias("rows"), F.max("file_size").alias("bytes"))
    return per_file.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        pretty_size(F.coalesce(F.sum("bytes"), F.lit(0))).alias("table_size"),
    )

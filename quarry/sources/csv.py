"""CSV reading and writing that round-trips text exactly.

Fields holding the separator, a double quote, a line break or leading or
trailing spaces survive a write and a read: quotes are doubled (RFC 4180
style), white space is never trimmed, an empty string is written as ``""``
and NULL as an empty field.  Timestamps are written with microseconds and a
UTC offset.

``multiLine`` reading (needed for quoted line breaks) reads each file as one
split.  Files too large for that are first searched for such line breaks, and
read in parallel splits if they have none; with line breaks, large inputs
should arrive as many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.types import StructType

from quarry.sources.tables import small_frame

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
DATE_FORMAT = "yyyy-MM-dd"
# What a quoted empty field ("") is read as before it becomes the empty
# string; a field holding exactly one NUL character also reads as "".
_EMPTY_MARK = "\u0000"

_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
READ_OPTIONS = {**_COMMON, "multiLine": "true", "mode": "FAILFAST", "emptyValue": _EMPTY_MARK}
#: Largest file that is read as one split without a look at its lines.
WHOLE_FILE_BYTES = 128 << 20
#: Most rows of a written file, so that it can be read as one split.
FILE_ROWS = 500_000


def restore_empty(df: DataFrame) -> DataFrame:
    """``df``, read with :data:`READ_OPTIONS`, with its empty strings.

    Spark reads a quoted empty field as NULL when the empty and the null text
    coincide; it is read as a marker instead and turned back into ""."""
    return df.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def _needs_whole_files(spark: SparkSession, path: str) -> bool:
    """Whether files must be read as one split each: they are small, or some
    record isn't a line of its own.

    A line with an odd number of quotes opens or closes a field that goes on in
    another line.  Lines of nothing but white space count too, as reading by
    lines passes over them."""
    largest = spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0]
    if (largest or 0) <= WHOLE_FILE_BYTES:
        return True
    quotes = F.length("value") - F.length(F.translate("value", '"', ""))
    blank = F.col("value").rlike(r"^[\x00-\x20]+$")
    return not spark.read.text(path).where((quotes % 2 == 1) | blank).isEmpty()


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool = True,
    sampling_ratio: float = 1.0,
) -> DataFrame:
    """Read CSV with a header and quoted fields.

    Without a ``schema`` the column types are inferred from the data (an
    extra pass; ``sampling_ratio`` < 1 reads a sample for it): whole numbers
    become INT or BIGINT, decimals DOUBLE, ``yyyy-MM-dd`` DATE, the rest
    STRING.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    multi_line = multi_line and _needs_whole_files(spark, path)
    reader = spark.read.options(**READ_OPTIONS).option("multiLine", str(multi_line).lower())
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true").option("preferDate", "true").option("samplingRatio", sampling_ratio)
    return restore_empty(reader.csv(path))


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> int:
    """Write ``df`` as CSV with a header and no index column; returns the
    number of rows written, counted by the write job itself.

    ``single_file`` writes one part file (one task writes everything, so
    keep it for small outputs); otherwise a file has ``FILE_ROWS`` rows at most.
    """
    counter = Observation("rows_written")
    out = df.observe(counter, F.count(F.lit(1)).alias("rows"))
    if single_file:
        out = out.coalesce(1)
    options = {**_COMMON, "maxRecordsPerFile": 0 if single_file else FILE_ROWS}
    out.write.options(**options).option("quoteAll", "false").option("escapeQuotes", "true").mode(mode).csv(path)
    return int(counter.get.get("rows", 0))


def rows_written(spark: SparkSession, n: int, name: str = "rows_written") -> DataFrame:
    """A one-row report of a row count."""
    return small_frame(spark, [(n,)], f"{name} bigint")

"""Small JVM-side frames, id numbering, tables whose rows are replaced, and
exports, each checked against a brute-force or round-trip expectation."""

from __future__ import annotations

import datetime as dt
import decimal
from uuid import uuid4
from pyspark.sql import types as T
from quarry.sources.catalog import ensure_table, replace_days, replace_rows
from quarry.sources.export import export_csv, read_export
from quarry.sources.readings_store import assign_ids, table_stats
from quarry.sources.tables import empty_frame, small_frame

ODD_SCHEMA = "name string, amount decimal(7,2), at timestamp, n bigint, ok boolean"
ODD_ROWS = [
    ("plain", decimal.Decimal("12.50"), dt.datetime(2024, 1, 1, 0, 0), 1, True),
    (None, None, None, None, None),
    ("quote \" and, comma", decimal.Decimal("-0.01"), dt.datetime(2024, 2, 29, 23, 59, 59, 999999), -(2**62), False),
    ("ünïcødé ✓", decimal.Decimal("99999.99"), dt.datetime(1970, 1, 1), 0, None),
    ("", decimal.Decimal("0.00"), dt.datetime(2038, 1, 19, 3, 14, 8), 7, True),
]


def test_small_frame_round_trip(spark):
    df = small_frame(spark, ODD_ROWS, ODD_SCHEMA)
    assert df.schema.simpleString() == spark.createDataFrame([], ODD_SCHEMA).schema.simpleString()
    assert [tuple(r) for r in df.collect()] == ODD_ROWS


def test_small_frame_empty_and_struct_schema(spark):
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])
    assert small_frame(spark, [], schema).collect() == []
    assert empty_frame(spark, schema).schema.simpleString() == schema.simpleString()
    assert empty_frame(spark, "x int, y date").count() == 0


def test_assign_ids_matches_brute_force(spark):
    # Repeated order keys and NULLs, spread over many partitions.
    rows = [(i % 7 if i % 11 else None, f"k{i % 13}", i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b string, c int").repartition(9)
    numbered, total = assign_ids(df, 1000, ["a", "b", "c"])
    assert total == 500
    got = sorted((r["id"], r["a"], r["b"], r["c"]) for r in numbered.collect())
    # Spark sorts NULLs first in ascending order.
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0, r[1], r[2]))
    assert [g[0] for g in got] == list(range(1001, 1501))
    assert [g[1:] for g in got] == want


def test_assign_ids_empty(spark):
    numbered, total = assign_ids(empty_frame(spark, "a int"), 5, ["a"])
    assert total == 0 and numbered.count() == 0


DAYS = T.StructType([T.StructField("city", T.StringType()), T.StructField("v", T.LongType()), T.StructField("day", T.DateType())])


def test_replaced_days_leave_the_others(spark, scratch):
    name, day = "t" + uuid4().hex, dt.date
    assert ensure_table(spark, name, DAYS, f"{scratch}/it's", "day")
    assert not ensure_table(spark, name, DAYS, scratch, "day")
    rows = [("a", 1, day(2024, 1, 1)), ("b", 2, day(2024, 1, 1)), ("a", 3, day(2024, 1, 2)), ("a", 4, day(2024, 1, 3))]
    spark.createDataFrame(rows, DAYS).write.insertInto(name)
    kept = spark.table(name).where("v = 2")
    new = kept.union(spark.createDataFrame([("c", 9, day(2024, 1, 9))], DAYS))
    replace_days(spark, name, new, [day(2024, 1, 1), day(2024, 1, 2), day(2024, 1, 9)])
    assert sorted(r.v for r in spark.table(name).collect()) == [2, 4, 9]
    # An emptied day stays empty when new rows land on it.
    spark.createDataFrame([("d", 5, day(2024, 1, 2))], DAYS).write.insertInto(name)
    assert sorted(r.v for r in spark.table(name).collect()) == [2, 4, 5, 9]


def test_replaced_rows_may_come_from_the_table(spark, scratch):
    name = "t" + uuid4().hex
    ensure_table(spark, name, DAYS, scratch)
    for v in range(3):
        new = spark.createDataFrame([("a", v, None)], DAYS)
        replace_rows(spark, name, spark.table(name).where("v <> 1").union(new))
    assert sorted(r.v for r in spark.table(name).collect()) == [0, 2]


def test_an_export_replaces_the_earlier_one(spark, scratch):
    name = "t" + uuid4().hex
    odd = small_frame(spark, ODD_ROWS, ODD_SCHEMA)
    assert export_csv(odd.limit(2), name, scratch) == 2
    assert export_csv(odd, name, scratch) == len(ODD_ROWS)
    assert sorted(map(str, read_export(spark, name).collect())) == sorted(map(str, odd.collect()))

"""Exact-size samples and CSV round trips, checked by brute force over the
odd-rows copy of admissions (which holds repeated rows)."""

from __future__ import annotations

from collections import Counter

from quarry.operators import sampling
from quarry.operators.sampling import sample_n
from quarry.sources import csv
from quarry.sources.csv import read_csv, write_csv
from quarry.sources.tables import load_table

from .conftest import data_dir, rows_of


def _admissions(spark):
    return load_table(spark, data_dir("odd"), "admissions")


def test_sample_n_exact_size_without_replacement(spark):
    df = _admissions(spark)
    total = df.count()
    n = min(50, total - 1)
    got = sample_n(df, n, seed=42)
    rows = got.collect()
    assert len(rows) == n
    assert sorted(r["sample_index"] for r in rows) == list(range(n))
    # Without replacement: no row is drawn more often than it occurs.
    available = Counter(rows_of(df))
    drawn = Counter(rows_of(got.drop("sample_index")))
    assert all(available[r] >= k for r, k in drawn.items())
    assert rows_of(sample_n(df, n, seed=42)) == rows_of(got)


def test_sample_n_is_the_same_for_any_layout(spark, monkeypatch):
    monkeypatch.setattr(sampling, "COPIES", 7)
    # Values trade places with nulls, and one row makes up half of the table.
    rows = [("x", None), (None, "x"), *[("same", "row")] * 300, *[(str(i), None) for i in range(300)]]
    df = spark.createDataFrame(rows, "a string, b string")
    got = rows_of(sample_n(df, 100, seed=1).orderBy("sample_index"))
    assert len(got) == 100 and 30 < sum(row[1] == "same" for row in got) < 70
    assert rows_of(sample_n(df.repartition(5, "b").orderBy("b"), 100, seed=1).orderBy("sample_index")) == got
    assert rows_of(sample_n(df, 100, seed=2).orderBy("sample_index")) != got
    assert Counter(row[1:] for row in rows_of(sample_n(df, 999))) == Counter(rows)


def test_sample_n_larger_than_table_returns_every_row(spark):
    df = _admissions(spark)
    got = sample_n(df, df.count() + 10, seed=7).drop("sample_index")
    assert Counter(rows_of(got)) == Counter(rows_of(df))


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    # Made-up rows for the test: separators, quotes, line breaks, padding,
    # empty strings and NULLs.
    rows = [
        (1, "plain", 1.5),
        (2, 'say "hi", then leave', -0.25),
        (3, "two\nlines", None),
        (4, "  padded  ", 0.0),
        (5, "", 3.0),
        (6, None, 2.0),
    ]
    schema = "k int, text string, x double"
    df = spark.createDataFrame(rows, schema)
    n = write_csv(df, f"{scratch}/out")
    assert n == len(rows)
    back = read_csv(spark, f"{scratch}/out", schema=schema)
    assert sorted(rows_of(back), key=lambda r: r[0]) == rows


def test_a_large_csv_file_is_read_in_splits(spark, scratch, monkeypatch):
    monkeypatch.setattr(csv, "WHOLE_FILE_BYTES", 10_000)
    schema = "k int, text string"
    rows = [(i, [f'say "{i}", then leave', "", None, "  padded "][i % 4]) for i in range(5_000)]
    split_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        for name, more, splits in (("lines", [], True), ("breaks", [(5_000, "two\nlines")], False)):
            made = spark.createDataFrame(rows + more, schema)
            write_csv(made, f"{scratch}/{name}", single_file=True)
            back = read_csv(spark, f"{scratch}/{name}")
            assert back.dtypes == [("k", "int"), ("text", "string")]
            assert sorted(rows_of(back), key=lambda r: r[0]) == rows + more
            assert (back.rdd.getNumPartitions() > 1) == splits
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)


def test_written_files_are_small_enough_to_be_one_split(spark, scratch, monkeypatch):
    monkeypatch.setattr(csv, "FILE_ROWS", 300)
    rows = [(i, f"two\nlines {i}") for i in range(1_000)]
    made = spark.createDataFrame(rows, "k int, text string").coalesce(1)
    for name, single_file, files in (("parts", False, 4), ("one", True, 1)):
        assert write_csv(made, f"{scratch}/{name}", single_file=single_file) == 1_000
        back = read_csv(spark, f"{scratch}/{name}")
        assert len(back.inputFiles()) == files and sorted(rows_of(back)) == rows

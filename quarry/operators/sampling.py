"""Previews, exact-size random samples and stratified train/test splits."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.tables import reliable_checkpoint

# Bits of the 64-bit row hash used per selection level (two levels).
_LEVEL_BITS = 16
#: Copies of a repeated row that are given random keys together.
COPIES = 10_000
#: Most drawn rows whose hashes are sent to every task.
BROADCAST_ROWS = 1_000_000


def head(df: DataFrame, n: int = 10, order_by=("row_id",)) -> DataFrame:
    """The first ``n`` rows by ``order_by``: a repeatable preview (a top-k,
    so only ``n`` rows per task travel)."""
    return df.orderBy(*order_by).limit(n)


def _content(df: DataFrame, seed: int):
    """Two 64-bit hashes of a row's values.  Spark's hash passes over nulls, so
    where they are is hashed too."""
    nulls = F.concat(*(F.col(c).isNull().cast("int").cast("string") for c in df.columns))
    return [F.xxhash64(F.lit(seed + i), nulls, *df.columns).alias(f"_h{i}") for i in range(2)]


def sample_n(df: DataFrame, n: int = 200, seed: int = 42, index_col: str = "sample_index") -> DataFrame:
    """Exactly ``min(n, rows)`` rows drawn uniformly without replacement.

    A row's random key depends on the seed, its content and, where a row is
    repeated, the number of the copy.  The ``n`` smallest keys win, so the same
    rows give the same sample however they are stored.  Rows are counted by
    their hashes and only the drawn ones are looked up.  ``index_col`` numbers
    the sample 0..n-1.
    """
    rows = df.select("*", *_content(df, seed))
    counts = rows.groupBy("_h0", "_h1").agg(F.count("*").alias("_n"))
    # Copies are numbered a block at a time, so that one row repeated very
    # often is spread over tasks too.
    last = F.col("_n") - 1
    blocks = counts.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(last / COPIES))).alias("_b"))
    blocks = blocks.repartition("_h0", "_b")
    copies = F.sequence(F.col("_b") * COPIES, F.least(last, F.col("_b") * COPIES + COPIES - 1))
    keyed = blocks.select("_h0", "_h1", F.explode(copies).alias("_copy"))
    keyed = keyed.withColumn("_key", F.xxhash64("_h0", "_h1", "_copy"))
    drawn = keyed.orderBy("_key", "_h0", "_h1", "_copy").limit(n)
    place = F.row_number().over(Window.orderBy("_key", "_h0", "_h1", "_copy")) - 1
    drawn = reliable_checkpoint(drawn.select("_h0", "_h1", place.cast("bigint").alias(index_col)))
    found = drawn.select("_h0", "_h1").distinct()
    found = rows.join(F.broadcast(found) if n <= BROADCAST_ROWS else found, ["_h0", "_h1"])
    return found.dropDuplicates(["_h0", "_h1"]).join(drawn, ["_h0", "_h1"]).select(index_col, *df.columns)


def _quotas(counts: dict, test_share: float) -> dict:
    """Test rows per class: ceil(share * n) in total, split by largest
    remainder, ties going to the larger class."""
    n = sum(counts.values())
    total = math.ceil(test_share * n - 1e-12)
    quota = {c: k * total // n for c, k in counts.items()} if n else {}
    left = total - sum(quota.values())
    order = sorted(quota, key=lambda c: (-(counts[c] * total % n), -counts[c], str(c)))
    for c in order[:left]:
        quota[c] += 1
    return quota


def _class_key(label: str):
    return F.coalesce(F.col(label).cast("string"), F.lit("\u0000null"))


def stratified_split(
    df: DataFrame, label: str = "y", key: str = "row_id", test: float = 0.3, seed: int = 42
) -> DataFrame:
    """Add ``split`` = 'test' / 'train' with exactly ceil(test * n) test rows
    and each class's share of them fixed by largest remainder.

    Within a class the test rows are those with the smallest seeded hash of
    ``key``.  They are found by counting rows per (class, top 16 hash bits),
    then per (class, next 16 bits) inside each class's boundary bucket, and
    ranking only the few rows left in the final boundary bucket.  Every step
    is a partial aggregation, so a dominant class is never ranked in one task.
    NULL labels form their own class.

    ``key`` must identify rows (like ``row_id``): the final bucket then holds
    the rows of one 32-bit hash value, so the few rows ranked there, and
    broadcast back, are bounded whatever the table size.
    """
    spark = df.sparkSession
    cls = _class_key(label)
    h = F.xxhash64(F.lit(seed), F.col(key))
    b1 = F.shiftrightunsigned(h, 64 - _LEVEL_BITS)
    b2 = F.shiftrightunsigned(F.shiftleft(h, _LEVEL_BITS), 64 - _LEVEL_BITS)
    keyed = df.withColumn("_c", cls).withColumn("_h", h).withColumn("_b1", b1).withColumn("_b2", b2)

    counts = {r["_c"]: int(r["n"]) for r in keyed.groupBy("_c").agg(F.count(F.lit(1)).alias("n")).collect()}
    quota = _quotas(counts, test)

    def boundary(rows, bucket_col, need):
        per = rows.groupBy("_c", bucket_col).agg(F.count(F.lit(1)).alias("n")).collect()
        by_class: dict = {}
        for r in per:
            by_class.setdefault(r["_c"], []).append((int(r[bucket_col]), int(r["n"])))
        cut, rest = {}, {}
        for c, q in need.items():
            run = 0
            for bucket, k in sorted(by_class.get(c, [])):
                if run + k >= q:
                    cut[c], rest[c] = bucket, q - run
                    break
                run += k
            else:
                cut[c], rest[c] = 1 << _LEVEL_BITS, 0
        return cut, rest

    need = {c: q for c, q in quota.items() if q > 0}
    cut1, rest1 = boundary(keyed.where(F.col("_c").isin(list(need))), "_b1", need)
    in_b1 = None
    for c in need:
        cond = (F.col("_c") == F.lit(c)) & (F.col("_b1") == F.lit(cut1[c]))
        in_b1 = cond if in_b1 is None else in_b1 | cond
    need2 = {c: rest1[c] for c in need if rest1[c] > 0}
    cut2, rest2 = boundary(keyed.where(in_b1), "_b2", need2) if need2 else ({}, {})

    final = None
    for c in need2:
        cond = (F.col("_c") == F.lit(c)) & (F.col("_b1") == F.lit(cut1[c])) & (F.col("_b2") == F.lit(cut2[c]))
        final = cond if final is None else final | cond
    picks = None
    if final is not None:
        last = keyed.where(final).select("_c", "_h", key)
        rank = F.row_number().over(Window.partitionBy("_c").orderBy("_h", key))
        limit = F.create_map(*[x for c in need2 for x in (F.lit(c), F.lit(rest2[c]))])
        picks = last.withColumn("_r", rank).where(F.col("_r") <= limit[F.col("_c")]).select(key, F.lit(True).alias("_pick"))

    test_rule = F.lit(False)
    for c in need:
        here = F.col("_c") == F.lit(c)
        below = F.col("_b1") < F.lit(cut1[c])
        if c in need2:
            below = below | ((F.col("_b1") == F.lit(cut1[c])) & (F.col("_b2") < F.lit(cut2[c])))
        test_rule = test_rule | (here & below)
    out = keyed
    if picks is not None:
        out = out.join(F.broadcast(picks), key, "left")
        test_rule = test_rule | F.coalesce(F.col("_pick"), F.lit(False))
    return out.withColumn("split", F.when(test_rule, F.lit("test")).otherwise(F.lit("train"))).select(
        *df.columns, "split"
    )

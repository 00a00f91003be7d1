"""Running totals and quantiles over tables too large to sort in one task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.tables import reliable_checkpoint


def with_earlier_total(rows: DataFrame, group: str, order: list[str], amount: str) -> DataFrame:
    """``rows`` with ``earlier``: the total of ``amount`` over the rows that come
    before, by ``order``, in the same ``group``.

    Rows are range-partitioned, so a group may span many partitions.  Totals
    run within each partition, and the total of a group's earlier partitions,
    one number per partition and group, is added.  ``group`` has no nulls, and
    ``order`` tells all rows of a group apart.
    """
    ranged = rows.repartitionByRange(group, *order).withColumn("_part", F.spark_partition_id())
    ranged = reliable_checkpoint(ranged)
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy(group, "_part").agg(F.sum(amount).alias("_sum"))
    parts = parts.select(group, "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    running = ranged.withColumn("_inside", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
    joined = running.join(parts, [group, "_part"])
    return joined.select(*rows.columns, (F.col("_before") + F.col("_inside")).alias("earlier"))


def exact_quantiles(df: DataFrame, columns: list[str], shares: list[float]) -> dict[str, list[float] | None]:
    """Quantiles of numeric columns, interpolated between neighbours; None for a
    column without values.

    Rows are first counted per value.  Running totals of the counts tell which
    values hold the ranks next to each quantile, and only those come to the
    driver.
    """
    values = F.inline(F.array(*(F.struct(F.lit(i).alias("column"), F.col(c).cast("double").alias("value")) for i, c in enumerate(columns))))
    counts = df.select(values).where("value is not null").groupBy("column", "value").agg(F.count("*").alias("n"))
    ranked = reliable_checkpoint(with_earlier_total(counts, "column", ["value"], "n"))
    rows = {row["column"]: row["n"] for row in ranked.groupBy("column").agg(F.sum("n").alias("n")).collect()}
    places = {i: [share * (n - 1) for share in shares] for i, n in rows.items()}
    ranks = sorted({(i, rank) for i, found in places.items() for place in found for rank in (math.floor(place), math.ceil(place))})
    if not ranks:
        return dict.fromkeys(columns)
    holds = [(F.col("column") == i) & (F.col("earlier") <= rank) & (F.col("earlier") + F.col("n") > rank) for i, rank in ranks]
    held = F.filter(F.array(*(F.when(hit, rank) for hit, (_, rank) in zip(holds, ranks))), lambda rank: rank.isNotNull())
    value = {(row["column"], row["rank"]): row["value"] for row in ranked.select("column", "value", F.explode(held).alias("rank")).collect()}

    def at(i: int, place: float) -> float:
        low, high = value[i, math.floor(place)], value[i, math.ceil(place)]
        return low if low == high else low + (high - low) * (place - math.floor(place))

    return {c: [at(i, place) for place in places[i]] if i in places else None for i, c in enumerate(columns)}

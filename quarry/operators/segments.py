"""Client segments that respond better than clients overall."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Standard deviations on each side of a 95% interval.
Z = 1.96


def responsive_segments(clients: DataFrame, attributes: list[str], outcome: str = "y", success: str = "yes") -> DataFrame:
    """Every combination of attribute values whose rate of ``success`` is
    reliably above that of all clients: the lower end of its 95% Wilson interval
    exceeds the overall rate.  An attribute that a segment leaves open is NULL.
    """
    n, hits = F.count("*").alias("clients"), F.count_if(F.col(outcome) == success).alias("subscribers")
    groups = clients.cube(*attributes).agg(F.grouping_id().alias("open"), n, hits)
    total = clients.agg(n, hits).first()
    if not total["subscribers"]:
        groups, overall = groups.limit(0), 1.0
    else:
        overall = total["subscribers"] / total["clients"]
    fixed = [(F.col("open").bitwiseAND(1 << len(attributes) - 1 - i) != 0) | F.col(a).isNotNull() for i, a in enumerate(attributes)]
    p, c = F.col("rate"), F.col("clients")
    spread = Z * F.sqrt(p * (1 - p) / c + Z * Z / (4 * c * c))
    segments = groups.where(F.col("open") < 2 ** len(attributes) - 1)
    for rule in fixed:
        segments = segments.where(rule)
    segments = segments.withColumn("rate", F.col("subscribers") / c).withColumn("lift", p / overall)
    segments = segments.withColumn("rate_low", (p + Z * Z / (2 * c) - spread) / (1 + Z * Z / c))
    return segments.where(F.col("rate_low") > overall).drop("open")

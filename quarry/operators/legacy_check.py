"""Legacy readings beside the newer store's nearest ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.readings_store import legacy_time

#: Seconds within which a reading is a counterpart.
REACH = 3600


def nearest_readings(legacy: DataFrame, readings: DataFrame) -> DataFrame:
    """Each legacy reading with the same city's reading nearest in time, at most
    an hour away, and the difference of their temperatures.  Ties go to the
    earlier reading, then to the greater id.

    Readings go into their own hour and the ones beside it, so each hour of a
    city is searched apart.  In order of time the neighbours of a legacy reading
    are the last reading before it and the first one after it; no pairs are
    formed.
    """
    old = legacy.select(F.col("id").alias("legacy_id"), "city", legacy_time("fetched_at").alias("at"), F.col("temperature").alias("t"))
    old = old.where("at is not null and t is not null and not isnan(t)").withColumn("slot", F.expr(f"unix_seconds(at) div {REACH}"))
    new = readings.where("temperature is not null").select(
        "city", F.col("fetched_at").alias("at"), F.struct("id", "fetched_at", F.col("temperature").cast("double").alias("t")).alias("reading")
    )
    slot = F.expr(f"unix_seconds(at) div {REACH}")
    new = new.withColumn("slot", F.explode(F.array(slot - 1, slot, slot + 1)))
    both = old.unionByName(new, allowMissingColumns=True)
    here = Window.partitionBy("city", "slot")
    is_old = F.col("reading").isNull()
    up = here.orderBy("at", is_old, "reading.id")
    down = here.orderBy(F.desc("at"), ~is_old, "reading.id")
    found = both.select(
        "legacy_id", "city", "at", "t",
        F.last("reading", ignorenulls=True).over(up.rowsBetween(Window.unboundedPreceding, 0)).alias("before"),
        F.last("reading", ignorenulls=True).over(down.rowsBetween(Window.unboundedPreceding, 0)).alias("after"),
    ).where("legacy_id is not null")
    gap_before = F.unix_micros("at") - F.unix_micros("before.fetched_at")
    gap_after = F.unix_micros("after.fetched_at") - F.unix_micros("at")
    nearest = F.when(F.col("after").isNull() | (gap_before <= gap_after), F.col("before")).otherwise(F.col("after"))
    gap = F.abs(F.unix_micros("at") - F.unix_micros("near.fetched_at"))
    return found.withColumn("near", nearest).where(gap <= REACH * 1_000_000).select(
        "legacy_id", "city", F.col("at").alias("legacy_at"), "near.id", "near.fetched_at", (F.col("t") - F.col("near.t")).alias("difference")
    )


LEGACY_CHECK_SQL = r"""
WITH old AS (
  SELECT id AS legacy_id, city, temperature AS t,
         timezone('UTC', coalesce(try_strptime(replace(fetched_at, 'T', ' '), '%Y-%m-%d %H:%M:%S.%f'),
                                  try_strptime(replace(fetched_at, 'T', ' '), '%Y-%m-%d %H:%M:%S'))) AS legacy_at
  FROM weather_legacy WHERE temperature IS NOT NULL AND NOT isnan(temperature))
SELECT DISTINCT ON (legacy_id) legacy_id, city, legacy_at, w.id, w.fetched_at, t - CAST(w.temperature AS DOUBLE) AS difference
FROM old JOIN weather w USING (city)
WHERE w.temperature IS NOT NULL AND abs(epoch_us(legacy_at) - epoch_us(w.fetched_at)) <= 3600000000
ORDER BY legacy_id, abs(epoch_us(legacy_at) - epoch_us(w.fetched_at)), w.fetched_at, w.id DESC
"""

"""Reports over stored weather readings.

A city is an exact string (case and white space matter); the same name in two
countries is one city.  Two meanings of a city's "latest" reading exist side
by side:

* latest by time   - the row with the greatest ``fetched_at``, the greater
  ``id`` breaking ties (a back-dated row with a higher id does not win);
* last inserted    - the row with the greatest ``id``.

Latest-row picks use ``row_number() = 1`` over a window partitioned by city.
Spark plans this as a WindowGroupLimit that already keeps one row per city
inside each map task, before the shuffle, so a city holding a large share of
all readings does not funnel its rows into one task.  Per-city statistics are
ordinary grouped aggregates with map-side partial aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.instants import instant
from quarry.functions.numeric import exact_mean
from quarry.functions.sqltext import duck_exact_mean

READING_COLUMNS = (
    "id",
    "city",
    "country",
    "temperature",
    "feels_like",
    "temp_min",
    "temp_max",
    "humidity",
    "pressure",
    "wind_speed",
    "wind_deg",
    "description",
    "visibility",
    "cloudiness",
    "sunrise",
    "sunset",
    "fetched_at",
)

# Alert limits: a reading breaches a limit when strictly above it.
HEAT_LIMIT_C = 25
HUMIDITY_LIMIT_PCT = 80
WIND_LIMIT_MS = 10


def _one_per_city(w: DataFrame, *order: Column, key: str = "city") -> DataFrame:
    win = Window.partitionBy(key).orderBy(*order)
    return w.withColumn("_rn", F.row_number().over(win)).where(F.col("_rn") == 1).drop("_rn")


def latest_by_time(w: DataFrame, key: str = "city") -> DataFrame:
    """Each city's most recent reading by fetch time, all columns."""
    return _one_per_city(w, F.desc("fetched_at"), F.desc("id"), key=key)


def latest_by_insert(w: DataFrame, key: str = "city") -> DataFrame:
    """Each city's last-inserted reading (highest id), all columns."""
    return _one_per_city(w, F.desc("id"), key=key)


def first_by_time(w: DataFrame, key: str = "city") -> DataFrame:
    """Each city's oldest reading by fetch time, the smaller id first."""
    return _one_per_city(w, F.asc("fetched_at"), F.asc("id"), key=key)


LATEST_WEATHER_VIEW_SQL = """
SELECT {columns} FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY fetched_at DESC, id DESC) AS _rn
  FROM {source}) WHERE _rn = 1
"""


def publish_latest_weather(spark: SparkSession, table_path: str, view: str = "latest_weather") -> DataFrame:
    """Publish the current-state view ``latest_weather`` over a Parquet
    readings folder.  The view is SQL text, so every query re-lists the
    folder and sees the table's current rows."""
    body = LATEST_WEATHER_VIEW_SQL.format(columns=", ".join(READING_COLUMNS), source=f"parquet.`{table_path}`")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS {body}")
    return spark.table(view)


def latest_report(w: DataFrame) -> DataFrame:
    """Each city's latest reading, hottest first (NULL temperatures first)."""
    return latest_by_time(w).select(
        "city", "country", "temperature", "humidity", "description", "wind_speed", "fetched_at"
    ).orderBy(F.desc_nulls_first("temperature"), F.asc("city"))


def latest_report_by_insert(w: DataFrame) -> DataFrame:
    """Each city's last-inserted reading, hottest first (NULL last)."""
    return latest_by_insert(w).select(
        "city", "country", "temperature", "humidity", "description", "fetched_at"
    ).orderBy(F.desc_nulls_last("temperature"), F.asc("city"))


def hottest_city(w: DataFrame) -> DataFrame:
    """The city whose last-inserted reading is the hottest."""
    return (
        latest_by_insert(w)
        .orderBy(F.desc_nulls_last("temperature"), F.asc("city"))
        .limit(1)
        .select("city", "country", "temperature", "description")
    )


def threshold_alert(latest: DataFrame, metric: str, above, columns: list[str]) -> DataFrame:
    """Rows of ``latest`` whose ``metric`` is strictly above ``above``,
    highest first, then by city."""
    return latest.where(F.col(metric) > F.lit(above)).select(*columns).orderBy(F.desc(metric), F.asc("city"))


def heat_alert(w: DataFrame, limit=HEAT_LIMIT_C) -> DataFrame:
    """Cities whose last-inserted temperature is above ``limit``."""
    return threshold_alert(latest_by_insert(w), "temperature", limit, ["city", "temperature", "description"])


def humidity_alert(w: DataFrame, limit=HUMIDITY_LIMIT_PCT) -> DataFrame:
    """Cities whose latest humidity is above ``limit`` percent."""
    return threshold_alert(
        latest_by_time(w), "humidity", limit, ["city", "humidity", "temperature", "description", "fetched_at"]
    )


def wind_alert(w: DataFrame, limit=WIND_LIMIT_MS) -> DataFrame:
    """Cities whose latest wind speed is above ``limit`` m/s."""
    return threshold_alert(
        latest_by_time(w), "wind_speed", limit, ["city", "wind_speed", "wind_deg", "description", "fetched_at"]
    )


def strongest_winds(w: DataFrame) -> DataFrame:
    """Every city's last-inserted reading by wind speed, strongest first."""
    return latest_by_insert(w).select("city", "wind_speed", "wind_deg", "description").orderBy(
        F.desc_nulls_last("wind_speed"), F.asc("city")
    )


def temperature_extremes(w: DataFrame) -> DataFrame:
    """Hottest and coldest city by latest reading, as two labelled rows.

    A NULL temperature ranks above every value in both rows, so it is the
    hottest whenever present and the coldest only when all are NULL.
    """
    latest = latest_by_time(w).select("city", "temperature", "description")
    hottest = latest.orderBy(F.desc_nulls_first("temperature"), F.asc("city")).limit(1)
    coldest = latest.orderBy(F.asc_nulls_last("temperature"), F.asc("city")).limit(1)
    both = hottest.withColumn("rank", F.lit("Hottest")).withColumn("_o", F.lit(0)).unionByName(
        coldest.withColumn("rank", F.lit("Coldest")).withColumn("_o", F.lit(1))
    )
    return both.orderBy("_o").select("rank", "city", "temperature", "description")


def temperature_change(w: DataFrame) -> DataFrame:
    """Per city: temperature of its first and latest reading (by fetch time,
    then id) and the change between them."""
    order = F.struct("fetched_at", "id")
    out = w.groupBy("city").agg(
        F.min_by("temperature", order).alias("first_temp"),
        F.max_by("temperature", order).alias("latest_temp"),
    )
    change = (F.col("latest_temp") - F.col("first_temp")).cast("decimal(6,2)")
    return out.withColumn("change_c", change).orderBy(F.desc_nulls_first("change_c"), F.asc("city"))


def city_temperature_stats(w: DataFrame) -> DataFrame:
    """Per (city, country): mean (1 dp), extremes and number of readings."""
    return (
        w.groupBy("city", "country")
        .agg(
            exact_mean("temperature", 1, 2).alias("avg_temp"),
            F.min("temperature").alias("min_temp"),
            F.max("temperature").alias("max_temp"),
            F.count(F.lit(1)).alias("total_readings"),
        )
        .orderBy(F.desc_nulls_first("avg_temp"), F.asc("city"), F.asc_nulls_last("country"))
    )


def hours_between(start: Column, end: Column) -> Column:
    """Elapsed hours from ``start`` to ``end``, to the microsecond."""
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / F.lit(3.6e9)


def fetch_coverage(w: DataFrame) -> DataFrame:
    """Per city: number of readings and the time range they cover."""
    out = w.groupBy("city").agg(
        F.count(F.lit(1)).alias("total_fetches"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    return out.withColumn("hours_covered", hours_between(F.col("first_fetch"), F.col("last_fetch"))).orderBy("city")


def reading_gaps(w: DataFrame) -> DataFrame:
    """Longest runs of UTC hours without a reading, within each city's span.

    A gap lies between two neighbouring hours with readings that are more than
    an hour apart, so no calendar of hours is built.
    """
    hours = w.select("city", F.date_trunc("hour", "fetched_at").alias("hour")).distinct()
    before = F.lag("hour").over(Window.partitionBy("city").orderBy("hour"))
    start = F.col("before") + F.expr("INTERVAL 1 HOUR")
    missing = F.floor((F.unix_seconds("hour") - F.unix_seconds(start)) / 3600)
    gaps = hours.withColumn("before", before).select(
        "city", start.alias("gap_start"), F.col("hour").alias("gap_end"), missing.alias("missing_hours")
    )
    return gaps.where("missing_hours > 0")


def recent_readings(w: DataFrame, as_of: dt.datetime, span: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Readings fetched at or after ``as_of - span`` (no upper bound)."""
    cutoff = _utc_naive(as_of) - span
    return w.where(F.col("fetched_at") >= instant(cutoff))


def _utc_naive(t: dt.datetime) -> dt.datetime:
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def hourly_trend(w: DataFrame, city: str, as_of: dt.datetime, hours: int = 24) -> DataFrame:
    """One city's hourly mean temperature (2 dp) and humidity (1 dp) since
    ``as_of - hours``; hours without readings are omitted."""
    recent = recent_readings(w.where(F.col("city") == F.lit(city)), as_of, dt.timedelta(hours=hours))
    return (
        recent.groupBy(F.date_trunc("hour", "fetched_at").alias("hour"))
        .agg(exact_mean("temperature", 2, 2).alias("avg_temp"), exact_mean("humidity", 1, 0).alias("avg_humidity"))
        .orderBy("hour")
    )


def city_series(w: DataFrame, city: str) -> DataFrame:
    """One city's full history, oldest first."""
    return (
        w.where(F.col("city") == F.lit(city))
        .orderBy("fetched_at", "id")
        .select("fetched_at", "temperature", "humidity", "description")
    )


def newest_first(w: DataFrame) -> DataFrame:
    """Every reading, most recently fetched first."""
    return w.orderBy(F.desc("fetched_at"), F.desc("id"))


def daily_city_summary(w: DataFrame) -> DataFrame:
    """Per city and UTC day: readings and temperature, humidity and wind summary."""
    return w.groupBy("city", F.to_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        exact_mean("temperature", 2, 2).alias("avg_temp"),
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
        exact_mean("humidity", 1, 0).alias("avg_humidity"),
        F.max("wind_speed").alias("max_wind_speed"),
    )


def approx_city_temperature_quantiles(w: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per city: exact count and approximate median and 90th percentile of
    temperature (rank error at most n / ``accuracy``)."""
    q = F.percentile_approx("temperature", [0.5, 0.9], accuracy)
    out = w.where(F.col("temperature").isNotNull()).groupBy("city").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select(
        "city",
        "n",
        F.col("q")[0].cast("decimal(5,2)").alias("p50_temp"),
        F.col("q")[1].cast("decimal(5,2)").alias("p90_temp"),
    )


def approx_daily_active_cities(w: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact readings and an estimate of distinct cities."""
    return (
        w.groupBy(F.to_date("fetched_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("readings"), F.approx_count_distinct("city", rsd).cast("bigint").alias("active_cities"))
        .orderBy("day")
    )


# ---------------------------------------------------------------------------
# DuckDB reference queries over a view named ``weather``.  Reports with an
# ``as_of`` use the newest fetch time in the table.

_ALL = ", ".join(READING_COLUMNS)

LATEST_BY_TIME_SQL = f"""
SELECT {_ALL} FROM (SELECT *, row_number() OVER (PARTITION BY city ORDER BY fetched_at DESC, id DESC) AS rn
FROM weather) WHERE rn = 1
"""

LATEST_BY_INSERT_SQL = f"""
SELECT {_ALL} FROM weather WHERE id IN (SELECT max(id) FROM weather GROUP BY city)
"""

FIRST_BY_TIME_SQL = f"""
SELECT {_ALL} FROM (SELECT *, row_number() OVER (PARTITION BY city ORDER BY fetched_at, id) AS rn
FROM weather) WHERE rn = 1
"""

LATEST_REPORT_SQL = f"""
SELECT city, country, temperature, humidity, description, wind_speed, fetched_at
FROM ({LATEST_BY_TIME_SQL}) ORDER BY temperature DESC NULLS FIRST, city
"""

LATEST_REPORT_BY_INSERT_SQL = f"""
SELECT city, country, temperature, humidity, description, fetched_at
FROM ({LATEST_BY_INSERT_SQL}) ORDER BY temperature DESC NULLS LAST, city
"""

HOTTEST_CITY_SQL = f"""
SELECT city, country, temperature, description
FROM ({LATEST_BY_INSERT_SQL}) ORDER BY temperature DESC NULLS LAST, city LIMIT 1
"""

HEAT_ALERT_SQL = f"""
SELECT city, temperature, description FROM ({LATEST_BY_INSERT_SQL})
WHERE temperature > 25 ORDER BY temperature DESC, city
"""

HUMIDITY_ALERT_SQL = f"""
SELECT city, humidity, temperature, description, fetched_at FROM ({LATEST_BY_TIME_SQL})
WHERE humidity > 80 ORDER BY humidity DESC, city
"""

WIND_ALERT_SQL = f"""
SELECT city, wind_speed, wind_deg, description, fetched_at FROM ({LATEST_BY_TIME_SQL})
WHERE wind_speed > 10 ORDER BY wind_speed DESC, city
"""

STRONGEST_WINDS_SQL = f"""
SELECT city, wind_speed, wind_deg, description FROM ({LATEST_BY_INSERT_SQL})
ORDER BY wind_speed DESC NULLS LAST, city
"""

TEMPERATURE_EXTREMES_SQL = f"""
SELECT rank, city, temperature, description FROM (
  (SELECT 'Hottest' AS rank, city, temperature, description, 0 AS o FROM ({LATEST_BY_TIME_SQL})
   ORDER BY temperature DESC NULLS FIRST, city LIMIT 1)
  UNION ALL
  (SELECT 'Coldest' AS rank, city, temperature, description, 1 AS o FROM ({LATEST_BY_TIME_SQL})
   ORDER BY temperature ASC NULLS LAST, city LIMIT 1)) ORDER BY o
"""

TEMPERATURE_CHANGE_SQL = """
SELECT city, arg_min_null(temperature, (fetched_at, id)) AS first_temp,
       arg_max_null(temperature, (fetched_at, id)) AS latest_temp,
       CAST(arg_max_null(temperature, (fetched_at, id)) - arg_min_null(temperature, (fetched_at, id)) AS DECIMAL(6,2)) AS change_c
FROM weather GROUP BY city ORDER BY change_c DESC NULLS FIRST, city
"""

CITY_TEMPERATURE_STATS_SQL = f"""
SELECT city, country, {duck_exact_mean('temperature', 1, 2)} AS avg_temp,
       min(temperature) AS min_temp, max(temperature) AS max_temp, count(*) AS total_readings
FROM weather GROUP BY city, country ORDER BY avg_temp DESC NULLS FIRST, city, country NULLS LAST
"""

FETCH_COVERAGE_SQL = """
SELECT city, count(*) AS total_fetches, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch,
       CAST(epoch_us(max(fetched_at)) - epoch_us(min(fetched_at)) AS DOUBLE) / 3.6e9 AS hours_covered
FROM weather GROUP BY city ORDER BY city
"""

HOURLY_TREND_SQL = f"""
SELECT date_trunc('hour', fetched_at) AS hour,
       {duck_exact_mean('temperature', 2, 2)} AS avg_temp,
       {duck_exact_mean('humidity', 1, 0)} AS avg_humidity
FROM weather
WHERE city = 'Nairobi' AND fetched_at >= (SELECT max(fetched_at) FROM weather) - INTERVAL 24 HOUR
GROUP BY 1 ORDER BY 1
"""

CITY_SERIES_SQL = """
SELECT fetched_at, temperature, humidity, description FROM weather
WHERE city = 'Nairobi' ORDER BY fetched_at, id
"""

RECENT_READINGS_SQL = f"""
SELECT {_ALL} FROM weather
WHERE fetched_at >= (SELECT max(fetched_at) FROM weather) - INTERVAL 24 HOUR
"""

READINGS_NEWEST_FIRST_SQL = f"""
SELECT {_ALL} FROM weather ORDER BY fetched_at DESC, id DESC
"""

DAILY_CITY_SUMMARY_SQL = f"""
SELECT city, CAST(fetched_at AS DATE) AS day, count(*) AS readings,
       {duck_exact_mean('temperature', 2, 2)} AS avg_temp,
       min(temperature) AS min_temp, max(temperature) AS max_temp,
       {duck_exact_mean('humidity', 1, 0)} AS avg_humidity,
       max(wind_speed) AS max_wind_speed
FROM weather GROUP BY 1, 2
"""

READING_GAPS_SQL = """
WITH seen AS (SELECT DISTINCT city, date_trunc('hour', fetched_at) AS hour FROM weather),
span AS (SELECT city, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM seen GROUP BY city),
empty AS (
  SELECT city, hour, hour - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY city ORDER BY hour) AS run
  FROM span ANTI JOIN seen USING (city, hour))
SELECT city, min(hour) AS gap_start, max(hour) + INTERVAL 1 HOUR AS gap_end, count(*) AS missing_hours FROM empty GROUP BY city, run
"""

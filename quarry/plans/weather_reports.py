"""Weather reports over a folder holding the ``weather`` readings table.

Reports that look back from "now" take the newest ``fetched_at`` in the
table as their reference instant, so they report on the data as it stands
rather than on the wall clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import forecast
from quarry.operators import readings as R
from quarry.operators.legacy_check import nearest_readings
from quarry.sources.tables import load_table

# The city the trend reports follow by default.
TREND_CITY = "Nairobi"


def _w(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "weather")


def newest_fetch(w: DataFrame) -> dt.datetime:
    """The newest ``fetched_at`` in ``w`` (one aggregate row to the driver)."""
    newest = w.agg(F.max("fetched_at")).first()[0]
    return newest if newest is not None else dt.datetime(1970, 1, 1)


def latest_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """Latest reading per city by fetch time, published as ``latest_weather``."""
    return R.publish_latest_weather(spark, f"{folder.rstrip('/')}/weather.parquet")


def latest_by_insert(spark: SparkSession, folder: str) -> DataFrame:
    return R.latest_by_insert(_w(spark, folder))


def first_by_time(spark: SparkSession, folder: str) -> DataFrame:
    return R.first_by_time(_w(spark, folder))


def latest_report(spark: SparkSession, folder: str) -> DataFrame:
    return R.latest_report(_w(spark, folder))


def latest_report_by_insert(spark: SparkSession, folder: str) -> DataFrame:
    return R.latest_report_by_insert(_w(spark, folder))


def hottest_city(spark: SparkSession, folder: str) -> DataFrame:
    return R.hottest_city(_w(spark, folder))


def heat_alert(spark: SparkSession, folder: str) -> DataFrame:
    return R.heat_alert(_w(spark, folder))


def humidity_alert(spark: SparkSession, folder: str) -> DataFrame:
    return R.humidity_alert(_w(spark, folder))


def wind_alert(spark: SparkSession, folder: str) -> DataFrame:
    return R.wind_alert(_w(spark, folder))


def strongest_winds(spark: SparkSession, folder: str) -> DataFrame:
    return R.strongest_winds(_w(spark, folder))


def temperature_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return R.temperature_extremes(_w(spark, folder))


def temperature_change(spark: SparkSession, folder: str) -> DataFrame:
    return R.temperature_change(_w(spark, folder))


def city_temperature_stats(spark: SparkSession, folder: str) -> DataFrame:
    return R.city_temperature_stats(_w(spark, folder))


def fetch_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return R.fetch_coverage(_w(spark, folder))


def hourly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly trend of the trend city over the day before the newest reading."""
    w = _w(spark, folder)
    return R.hourly_trend(w, TREND_CITY, newest_fetch(w), 24)


def city_series(spark: SparkSession, folder: str) -> DataFrame:
    return R.city_series(_w(spark, folder), TREND_CITY)


def recent_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of the 24 hours before the newest reading."""
    w = _w(spark, folder)
    return R.recent_readings(w, newest_fetch(w), dt.timedelta(hours=24))


def readings_newest_first(spark: SparkSession, folder: str) -> DataFrame:
    return R.newest_first(_w(spark, folder))


def daily_city_summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_city_summary(_w(spark, folder))


def approx_city_temperature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_city_temperature_quantiles(_w(spark, folder))


def approx_daily_active_cities(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_daily_active_cities(_w(spark, folder))


def city_reading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Hours without a reading inside each city's covered span."""
    return R.reading_gaps(_w(spark, folder))


def weather_legacy_check(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy readings beside the nearest ones of the readings table."""
    return nearest_readings(load_table(spark, folder, "weather_legacy"), _w(spark, folder))


def temperature_forecast(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """Forecast and measured temperature for each hour of ``day`` (UTC), by
    default the day of the newest reading."""
    w = _w(spark, folder)
    day = day or w.agg(F.max(F.to_date("fetched_at"))).first()[0] or dt.date(1970, 1, 1)
    return forecast.temperature_forecast(w, day)

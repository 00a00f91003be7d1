"""Weather reports against DuckDB reference queries over the same table."""

import datetime as dt

import pytest

from quarry.operators import readings as R
from quarry.plans import weather_reports as W

from .conftest import assert_same_rows, data_dir, duck_rows, rows_of

CASES = [
    (W.latest_by_time, R.LATEST_BY_TIME_SQL, False),
    (W.latest_by_insert, R.LATEST_BY_INSERT_SQL, False),
    (W.first_by_time, R.FIRST_BY_TIME_SQL, False),
    (W.latest_report, R.LATEST_REPORT_SQL, True),
    (W.latest_report_by_insert, R.LATEST_REPORT_BY_INSERT_SQL, True),
    (W.hottest_city, R.HOTTEST_CITY_SQL, True),
    (W.heat_alert, R.HEAT_ALERT_SQL, True),
    (W.humidity_alert, R.HUMIDITY_ALERT_SQL, True),
    (W.wind_alert, R.WIND_ALERT_SQL, True),
    (W.strongest_winds, R.STRONGEST_WINDS_SQL, True),
    (W.temperature_extremes, R.TEMPERATURE_EXTREMES_SQL, True),
    (W.temperature_change, R.TEMPERATURE_CHANGE_SQL, True),
    (W.city_temperature_stats, R.CITY_TEMPERATURE_STATS_SQL, True),
    (W.fetch_coverage, R.FETCH_COVERAGE_SQL, True),
    (W.hourly_trend, R.HOURLY_TREND_SQL, True),
    (W.city_series, R.CITY_SERIES_SQL, True),
    (W.recent_readings, R.RECENT_READINGS_SQL, False),
    (W.readings_newest_first, R.READINGS_NEWEST_FIRST_SQL, True),
    (W.daily_city_summary, R.DAILY_CITY_SUMMARY_SQL, False),
    (W.city_reading_gaps, R.READING_GAPS_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, scale, run, sql, ordered):
    got = rows_of(run(spark, data_dir(scale)))
    want = duck_rows(sql, scale)
    assert_same_rows(got, want, ordered=ordered, rel=1e-12)


def test_gaps_and_hours_with_readings_fill_the_span(spark):
    minutes = {"a": [0, 59, 60, 300, 301, 540], "a ": [30], "b": [0, 119, 1440]}
    start = dt.datetime(2024, 1, 1, 22)
    rows = [(city, start + dt.timedelta(minutes=m)) for city, found in minutes.items() for m in found]
    got = R.reading_gaps(spark.createDataFrame(rows, "city string, fetched_at timestamp")).collect()
    hour = dt.timedelta(hours=1)
    assert sorted((r.city, (r.gap_start - start) / hour, (r.gap_end - start) / hour, r.missing_hours) for r in got) == [
        ("a", 2, 5, 3), ("a", 6, 9, 3), ("b", 2, 24, 22),
    ]

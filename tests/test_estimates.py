"""Salary estimates and temperature forecasts against simpler guesses."""

import datetime as dt
from statistics import fmean, median

import pytest
from pyspark.sql import functions as F

from quarry.operators.forecast import temperature_forecast
from quarry.operators.salaries import salary_estimates
from quarry.plans import job_market, weather_reports
from quarry.sources.tables import load_table

from .conftest import data_dir

JOBS = "job_id long, job_title_short string, job_country string, job_schedule_type string, job_work_from_home boolean, salary_year_avg double"


def test_salary_estimates_beat_the_median_and_repeat(spark):
    rows = job_market.salary_estimates(spark, data_dir()).collect()
    stated = [row for row in rows if row["salary_year_avg"] is not None]
    middle = median(row["salary_year_avg"] for row in stated)
    error = fmean(abs(row["estimated_salary"] - row["salary_year_avg"]) for row in stated)
    assert error <= 0.85 * fmean(abs(row["salary_year_avg"] - middle) for row in stated)
    assert len(rows) == load_table(spark, data_dir(), "job_postings_fact").count()
    assert sorted(rows) == sorted(job_market.salary_estimates(spark, data_dir()).collect())


def _estimates(spark, salaries):
    jobs = spark.createDataFrame([(i, "A" if i % 2 else "B", None, None, None, s) for i, s in enumerate(salaries)], JOBS)
    bridge = spark.createDataFrame([(0, 1), (0, 1), (1, 9), (99, 1)], "job_id long, skill_id long")
    skills = spark.createDataFrame([(1, "sql")], "skill_id long, skills string")
    return {row["job_id"]: row["estimated_salary"] for row in salary_estimates(jobs, bridge, skills).collect()}


def test_an_estimate_ignores_its_own_salary(spark):
    salaries = [50_000.0 + 1_000 * i for i in range(40)]
    before = _estimates(spark, salaries)
    after = _estimates(spark, [*salaries[:7], 900_000.0, *salaries[8:]])
    assert before[7] == after[7] and before != after


@pytest.mark.parametrize("salaries", [[None, 60_000.0, None, 80_000.0], [0.0, -5.0, float("nan"), float("inf")]])
def test_two_stated_salaries_are_enough(spark, salaries):
    low, high = sorted(s for s in salaries if s is not None and abs(s) < float("inf"))
    assert all(low - 20 <= value <= high * 1.001 + 20 for value in _estimates(spark, salaries).values())


def test_one_stated_salary_is_not_enough_for_itself(spark):
    assert _estimates(spark, [None, 60_000.0])[1] is None
    assert set(_estimates(spark, [None, None]).values()) == {None}


def test_forecasts_beat_the_city_mean(spark):
    w = load_table(spark, data_dir(), "weather")
    day = w.agg(F.max(F.to_date("fetched_at"))).first()[0]
    before = w.where(F.to_date("fetched_at") < F.lit(day)).groupBy("city").agg(F.mean("temperature").cast("double").alias("mean"))
    rows = weather_reports.temperature_forecast(spark, data_dir()).join(before, "city").collect()
    assert len(rows) == 24 * before.where("mean is not null").count()
    seen = [row for row in rows if row["actual_temp"] is not None]
    error = fmean(abs(row["forecast_temp"] - row["actual_temp"]) for row in seen)
    assert len(seen) >= 100 and error <= 0.75 * fmean(abs(row["mean"] - row["actual_temp"]) for row in seen)


def test_forecast_uses_only_earlier_days(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = [("Oslo", "NO", "2024-01-01 03:10:00", 1), ("Oslo", None, "2024-01-01 15:00:00", 5), ("Rome", "IT", "2024-01-02 00:00:00", 9)]
    later = [("Oslo", "NO", "2024-01-02 03:59:59", 40), ("Oslo", "NO", "2024-01-02 03:00:00", 41), ("Oslo", "NO", "2024-01-03 03:00:00", 50)]

    def run(rows):
        w = spark.createDataFrame(rows, "city string, country string, at string, t int")
        w = w.select("city", "country", F.to_timestamp("at").alias("fetched_at"), F.col("t").cast("decimal(5,2)").alias("temperature"))
        return temperature_forecast(w, dt.date(2024, 1, 2)).orderBy("hour").collect()

    one, two = run(rows), run(rows + later)
    assert [row["forecast_temp"] for row in one] == [row["forecast_temp"] for row in two]
    assert {row["city"] for row in one} == {"Oslo"} and len(one) == 24
    assert one[3]["forecast_temp"] < one[0]["forecast_temp"] < one[15]["forecast_temp"]
    assert [row["actual_temp"] for row in two if row["actual_temp"] is not None] == [40.5]

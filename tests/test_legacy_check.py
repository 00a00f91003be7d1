"""Nearest readings against a join of all pairs, with ties and exact hours."""

import datetime as dt

import pytest

from quarry.operators.legacy_check import LEGACY_CHECK_SQL, nearest_readings
from quarry.plans.weather_reports import weather_legacy_check

from .conftest import assert_same_rows, data_dir, duck_rows, rows_of


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_check_matches_reference_sql(spark, scale):
    got = rows_of(weather_legacy_check(spark, data_dir(scale)))
    assert_same_rows(got, duck_rows(LEGACY_CHECK_SQL, scale), ordered=False, rel=1e-9)


def test_nearest_of_a_few_readings(spark):
    noon = dt.datetime(2024, 1, 1, 12)
    minutes = {1: -60, 2: -10, 3: -10, 4: 10, 5: 70, 6: 70, 7: 500}
    new = [(i, "a", noon + dt.timedelta(minutes=m), float(i)) for i, m in minutes.items()] + [(8, "a ", noon, 1.0), (9, "a", noon, None)]
    old = [(1, 0), (2, 1), (3, 50), (4, -120), (5, 200), (6, 130), (7, 500)]
    text = [(i, "a", str(noon + dt.timedelta(minutes=m)), 10.0) for i, m in old] + [(8, "a", "noon", 1.0), (9, "a", str(noon), float("nan"))]
    got = nearest_readings(
        spark.createDataFrame(text, "id long, city string, fetched_at string, temperature double"),
        spark.createDataFrame(new, "id long, city string, fetched_at timestamp, temperature double"),
    )
    # Ties go to the earlier reading, then to the greater id; an hour counts.
    assert {r.legacy_id: (r.id, r.difference) for r in got.collect()} == {1: (3, 7.0), 2: (4, 6.0), 3: (6, 4.0), 4: (1, 9.0), 6: (6, 4.0), 7: (7, 3.0)}

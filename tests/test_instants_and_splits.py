"""Cutoffs on hosts outside UTC, and split ties."""

import datetime as dt
import time

import pytest

from quarry.operators.readings import recent_readings
from quarry.operators.sampling import _quotas


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/Los_Angeles"])
@pytest.mark.parametrize("aware", [True, False])
def test_cutoff_ignores_the_hosts_zone(spark, monkeypatch, zone, aware):
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        rows = spark.sql("select timestamp_seconds(1704067200 + 3600 * id) fetched_at from range(48)")  # from 2024-01-01 UTC
        as_of = dt.datetime(2024, 1, 2, 12, tzinfo=dt.timezone.utc if aware else None)
        assert recent_readings(rows, as_of, dt.timedelta(hours=24)).count() == 36
    finally:
        monkeypatch.undo()
        time.tzset()


def test_spare_test_row_goes_to_the_largest_class_on_ties():
    assert _quotas({"a": 1, "b": 4, "c": 1}, 0.3) == {"a": 0, "b": 2, "c": 0}

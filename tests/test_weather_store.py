"""The readings table over small rows: required columns, legacy conversion,
duplicates, retention and the latest-reading view."""

import datetime as dt
from decimal import Decimal
from uuid import uuid4

import pytest

from quarry.plans.weather_store import refresh_weather_store
from quarry.sources import readings_store as store

FIELDS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in store.READINGS_SCHEMA.fields[1:])
AS_OF = dt.datetime(2024, 3, 1)


def _at(day, hour=0):
    return dt.datetime(2024, 2, day, hour)


def _reading(city, at, temperature=None):
    values = dict.fromkeys(store.READINGS_COLUMNS[1:])
    values.update(city=city, fetched_at=at, temperature=temperature, sunrise="06:00 UTC", sunset="18:00 UTC")
    return tuple(values.values())


def _batch(spark, *readings):
    return spark.createDataFrame([_reading(*r) for r in readings], FIELDS)


@pytest.fixture
def table(spark, scratch):
    name = "t" + uuid4().hex
    assert store.ensure_readings_table(spark, name, scratch).count() == 0
    return name


def _stored(df):
    return sorted((r.id, r.city, r.fetched_at) for r in df.collect())


def test_a_reading_without_a_city_is_refused(spark, table):
    with pytest.raises(Exception, match="without city"):
        store.append_readings(spark, table, _batch(spark, ("Lima", _at(1)), (None, _at(2))))
    assert store.read_readings(spark, table).count() == 0
    store.append_readings(spark, table, _batch(spark, ("Lima", None)))
    assert store.read_readings(spark, table).first().fetched_at is not None


def test_ids_are_not_given_twice_after_deletion(spark, table):
    store.append_readings(spark, table, _batch(spark, ("Lima", _at(1)), ("Lima", _at(2))), ["fetched_at"])
    assert store.apply_retention(spark, table, 1, AS_OF).count() == 0
    assert [r.id for r in store.append_readings(spark, table, _batch(spark, ("Lima", _at(1)))).collect()] == [3]


def test_retention_keeps_the_cutoff(spark, table):
    # Cutoff: 20 February, noon.
    rows = [("a", _at(3)), ("b", _at(20, 11)), ("c", _at(20, 12)), ("d", _at(21)), ("e", dt.datetime(2024, 3, 5))]
    store.append_readings(spark, table, _batch(spark, *rows), ["city"])
    for _ in range(2):
        left = store.apply_retention(spark, table, 10, dt.datetime(2024, 3, 1, 12))
        assert [r[1] for r in _stored(left)] == ["c", "d", "e"]


def test_duplicates_leave_the_greatest_id(spark, table):
    rows = [("a", _at(1)), ("a", _at(1)), ("a ", _at(1)), ("a", _at(2)), ("b", _at(3)), ("b", _at(3)), ("b", _at(3))]
    store.append_readings(spark, table, _batch(spark, *rows))
    assert store.remove_duplicates(spark, table) == 3
    want = [(2, "a", _at(1)), (3, "a ", _at(1)), (4, "a", _at(2)), (7, "b", _at(3))]
    assert _stored(store.read_readings(spark, table)) == want
    assert store.remove_duplicates(spark, table) == 0
    assert _stored(store.read_readings(spark, table)) == want


def test_legacy_rows_that_do_not_convert_are_counted(spark, table):
    types = {"temperature": "double", "feels_like": "double", "temp_min": "double", "temp_max": "double", "wind_speed": "double", "fetched_at": "string"}
    fields = "id long, " + ", ".join(f"{f.name} {types.get(f.name, f.dataType.simpleString())}" for f in store.READINGS_SCHEMA.fields[1:])
    good = "2024-02-01 10:00:00"
    rows = [
        ("a", good, 20.005), ("b", "2024-02-01T10:00:00.25", None), ("c", good, 1e25), ("d", good, float("nan")),
        ("e", good, -1000.0), ("f", "yesterday", 1.0), (None, good, 1.0), ("g", good, float("inf")),
    ]
    legacy = spark.createDataFrame([(i, *_reading(*row)) for i, row in enumerate(rows)], fields)
    appended, migrated, skipped = store.migrate_readings(spark, legacy, table)
    assert (migrated, skipped) == (2, 6)
    assert [(r.id, r.city, r.temperature) for r in appended.orderBy("id").collect()] == [(1, "a", Decimal("20.01")), (2, "b", None)]


def test_the_view_follows_the_table(spark, scratch):
    # Made-up API bodies, one of them not JSON.
    raw = spark.createDataFrame(
        [(1, 200, '{"name": "Lima"}', _at(5)), (2, 200, '{"name": "Quito"}', _at(9)), (3, 200, "<html>", _at(9))],
        "request_id long, status int, body string, fetched_at timestamp",
    )
    table = "t" + uuid4().hex
    done = refresh_weather_store(spark, table, scratch, f"latest_{table}", raw, AS_OF, days=30)
    assert (done.migrated_rows, done.skipped_rows, done.appended_rows, done.rejected_rows) == (0, 0, 2, 1)
    view = f"latest_{table}"
    assert _stored(spark.table(view)) == [(1, "Lima", _at(5)), (2, "Quito", _at(9))]
    store.append_readings(spark, table, _batch(spark, ("Lima", _at(20)), ("Quito", _at(1))), ["city"])
    assert _stored(spark.table(view)) == [(2, "Quito", _at(9)), (3, "Lima", _at(20))]
    store.apply_retention(spark, table, 15, AS_OF)
    assert _stored(spark.table(view)) == [(3, "Lima", _at(20))]
    again = refresh_weather_store(spark, table, scratch, view, raw.where("request_id = 2"), AS_OF, days=60)
    assert again.appended_rows == 1  # the deleted response counts as new

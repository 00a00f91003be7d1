"""Landed-response parsing, validation and ingest against an independent
DuckDB statement of the rules, plus hand-made edge rows."""

import datetime as dt
from uuid import uuid4

import pytest

from quarry.functions.weather_json import classify_responses, parse_readings
from quarry.plans import weather_ingest as I
from quarry.sources import readings_store as S
from quarry.sources.tables import load_table

from .conftest import assert_same_rows, data_dir, duck_rows, rows_of


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rejects_match_reference(spark, scale):
    got = rows_of(I.weather_rejects(spark, data_dir(scale)))
    want = duck_rows(I.REJECTED_RESPONSES_SQL, scale)
    assert_same_rows(got, want, ordered=False)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reject_summary_matches_reference(spark, scale):
    got = rows_of(I.weather_reject_summary(spark, data_dir(scale)))
    assert_same_rows(got, duck_rows(I.REJECT_SUMMARY_SQL, scale), ordered=False)
    assert sum(row[2] for row in got) == I.weather_rejects(spark, data_dir(scale)).count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_valid_readings_match_reference(spark, scale):
    got = rows_of(I.valid_readings(load_table(spark, data_dir(scale), "weather_raw")))
    want = duck_rows(I.VALID_READINGS_SQL, scale)
    assert_same_rows(got, want, ordered=False)


def test_ingest_run_is_idempotent(spark, scratch):
    raw = load_table(spark, data_dir("odd"), "weather_raw")
    table = "t" + uuid4().hex
    S.ensure_readings_table(spark, table, scratch)
    first = I.ingest_responses(spark, table, raw)
    again = I.ingest_responses(spark, table, raw)
    assert again.appended_rows == 0 and again.rejected_rows == 0
    stored = rows_of(S.read_readings(spark, table))
    want = duck_rows(I.INGESTED_READINGS_SQL, "odd")
    assert_same_rows(stored, want, ordered=False)
    n_distinct = raw.select("request_id").distinct().count()
    assert first.rejected_rows == S.read_rejects(spark, table).count()
    assert first.appended_rows + first.rejected_rows == n_distinct


def _raw(spark, rows):
    ts = dt.datetime(2024, 1, 1, 12, 0, 0)
    data = [(i, 200 if status is None else status, body, ts) for i, (status, body) in enumerate(rows)]
    return spark.createDataFrame(data, "request_id long, status int, body string, fetched_at timestamp")


def test_reasons_on_edge_rows(spark):
    # made-up API bodies covering each rule
    good = '"name": " Lima ", "main": {"temp": 20.004, "humidity": 70}, "sys": {"country": "PE", "sunrise": 1704078000, "sunset": 1704121200}, "weather": [{"description": "mist"}]'
    cases = [
        (404, '{"cod": 404}', "http_status"),
        (None, None, "bad_json"),
        (None, '{"name": "x", "main": {"temp": 1', "bad_json"),
        (None, "[1, 2]", "bad_json"),
        (None, '{"name": "x", "main": null}', "null_object"),
        (None, '{"name": "x", "weather": []}', "empty_weather"),
        (None, '{"name": "x", "sys": {"sunrise": null}}', "null_sun"),
        (None, '{"main": {"temp": 3}}', "no_city"),
        (None, '{"name": "   "}', "no_city"),
        (None, '{"name": 7}', "no_city"),
        (None, '{"name": "x", "main": {"temp": 1000}}', "bad_value"),
        (None, '{"name": "x", "main": {"temp": "20.5"}}', "bad_value"),
        (None, '{"name": "x", "main": {"humidity": 70.5}}', "bad_value"),
        (None, '{"name": "x", "sys": {"country": 3}}', "bad_value"),
        (None, '{"name": "x"} trailing', "bad_json"),
        (None, '{"name": "x"}, "b": 1', "bad_json"),
        (None, '{"name": "x"}}', "bad_json"),
        (None, '{"name": "x"}] {', "bad_json"),
        (None, '{"name": "x"}, {}', "bad_json"),
        (None, ' {"name": "x"}\n ', None),
        (None, '{"name": "x", "main": {"humidity": 7e1}}', None),
        (None, '{"name": "x", "main": {"humidity": 70.0}}', None),
        (None, '{"name": "x", "main": {"humidity": 7e10}}', "bad_value"),
        (None, "{" + good + "}", None),
        (None, '{"name": "x", "extra": {"a": [1]}}', None),
    ]
    got = rows_of(classify_responses(_raw(spark, [(s, b) for s, b, _ in cases])).orderBy("request_id").select("reason"))
    assert [r[0] for r in got] == [want for _, _, want in cases]


def test_parse_defaults(spark):
    # made-up API bodies: absent sun times, absent sys, null sys
    rows = [
        (None, '{"name": " Lima ", "main": {"temp": 20.005}, "sys": {"country": "PE"}}'),
        (None, '{"name": "Quito"}'),
        (None, '{"name": "Cusco", "sys": null, "weather": [{"description": "rain"}]}'),
        (None, '{"name": "Puno", "sys": {"sunrise": 1704078000, "sunset": "x"}}'),
    ]
    got = rows_of(parse_readings(_raw(spark, rows)).orderBy("request_id").select("city", "temperature", "sunrise", "sunset", "description"))
    assert got[0] == ("Lima", 20.01, "00:00 UTC", "00:00 UTC", None)
    assert got[1] == ("Quito", None, "00:00 UTC", "00:00 UTC", None)
    assert got[2] == ("Cusco", None, None, None, "rain")
    assert got[3] == ("Puno", None, "03:00 UTC", None, None)
    whole = parse_readings(_raw(spark, [(None, '{"main": {"humidity": 7e1, "pressure": 7.5}}')])).first()
    assert (whole.humidity, whole.pressure) == (70, None)

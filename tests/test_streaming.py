"""Streaming jobs over a landing folder that receives responses in two
landings, with a replay of the first and a restart between runs; each final
state is compared with the same logic run once as a batch over every
response (a brute-force check of incremental correctness)."""

from __future__ import annotations

from uuid import uuid4

from quarry.plans.weather_ingest import ingest_responses, valid_readings
from quarry.sources import readings_store as store
from quarry.sources.tables import load_table
from quarry.streaming import current, rollup
from quarry.streaming.ingest_stream import run_ingest_stream

from .conftest import assert_same_rows, data_dir, rows_of

LANDED = ["request_id", "city_query", "status", "body", "fetched_at"]


def _raw(spark):
    # The odd-rows copy: NULLs, repeated rows and repeated request ids.
    return load_table(spark, data_dir("odd"), "weather_raw").select(*LANDED)


def _land_and_run(spark, landing: str, start_run):
    """Land two halves of the responses, replaying the first half with the
    second, and run the stream to completion after each landing (a stop and
    restart from the same checkpoint)."""
    first, second = _raw(spark).randomSplit([0.5, 0.5], seed=3)
    first.repartition(3).write.parquet(f"{landing}/batch=0")
    start_run().awaitTermination()
    second.repartition(3).write.parquet(f"{landing}/batch=1")
    first.repartition(2).write.parquet(f"{landing}/replay=0")
    start_run().awaitTermination()


def _readings_table(spark, folder):
    table = "t" + uuid4().hex
    store.ensure_readings_table(spark, table, folder)
    return table


def test_hourly_rollup_matches_one_batch(spark, scratch):
    landing, table = f"{scratch}/landing", _readings_table(spark, f"{scratch}/table")
    hourly = (f"{table}_hourly", f"{scratch}/hourly", f"{scratch}/ckpt")
    _land_and_run(spark, landing, lambda: rollup.run_hourly_rollup(spark, landing, table, *hourly))
    got = rows_of(rollup.read_hourly_rollup(spark, hourly[0]))
    assert got
    assert_same_rows(got, rows_of(rollup.hourly_rollup(valid_readings(_raw(spark)))), ordered=False)


def test_current_conditions_and_alerts_match_one_batch(spark, scratch):
    landing, table = f"{scratch}/landing", "t" + uuid4().hex
    _land_and_run(spark, landing, lambda: current.run_latest_upsert(spark, landing, table, f"{scratch}/current", f"{scratch}/ckpt"))
    want = rows_of(current.latest_per_city(valid_readings(_raw(spark))).select(*current.CURRENT_SCHEMA.names))
    assert_same_rows(rows_of(spark.table(table)), want, ordered=False)
    limits = {"temperature": 25, "humidity": 80, "wind_speed": 10}
    place = {name: i for i, name in enumerate(current.CURRENT_SCHEMA.names)}
    breaches = [
        (row[0], name, float(row[place[name]]), row[place["fetched_at"]])
        for row in want for name, limit in limits.items() if (row[place[name]] or 0) > limit
    ]
    assert_same_rows(rows_of(current.publish_alerts(spark, table, f"{table}_alerts")), breaches, ordered=False)


def test_ingest_stream_matches_one_batch(spark, scratch):
    landing, table = f"{scratch}/landing", _readings_table(spark, f"{scratch}/table")
    _land_and_run(spark, landing, lambda: run_ingest_stream(spark, landing, table, f"{scratch}/ckpt"))
    once = _readings_table(spark, f"{scratch}/once")
    ingest_responses(spark, once, _raw(spark))
    streamed = store.read_readings(spark, table)
    # Ids follow landing order, so they differ from a one-shot run; each id
    # is still unique and the rows are the same.
    assert streamed.select("id").distinct().count() == streamed.count()
    cols = [c for c in streamed.columns if c != "id"]
    assert_same_rows(rows_of(streamed.select(*cols)), rows_of(store.read_readings(spark, once).select(*cols)), ordered=False)
    assert store.read_rejects(spark, table).count() == store.read_rejects(spark, once).count()

"""Shared fixtures: one local Spark session and a DuckDB connection with the
test tables registered as views."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "job_postings_fact",
    "skills_job_dim",
    "skills_dim",
    "company_dim",
    "weather_raw",
    "weather",
    "weather_legacy",
    "bank_marketing",
    "admissions",
)


def data_dir(scale: str = "sf0.01") -> str:
    """Folder of the test tables at one scale (``odd`` for the dirty copy)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("quarry-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-ckpt-", dir="/tmp"))
    yield session


@pytest.fixture
def scratch():
    """A fresh folder for one test's output."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(scale: str = "sf0.01") -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    folder = data_dir(scale)
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(sql: str, scale: str = "sf0.01") -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in duck(scale).execute(sql).fetchall()]


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple], ordered: bool = True, rel: float = 0.0):
    """Equal row lists; floats compared with relative tolerance ``rel``."""
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        def key(r):
            return tuple((x is None, str(x)) for x in r)

        got, want = sorted(got, key=key), sorted(want, key=key)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        assert all(_close(a, b, rel) for a, b in zip(g, w)), f"{g} != {w}"

"""Shared fixtures: one local Spark session, the test data folder, and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="eventlens-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("eventlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", scratch)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dirs() -> list[str]:
    """The small scale and the folder of odd rows (nulls, repeats, repeated keys), when present."""
    root = os.environ["TEST_DATA_DIR"]
    dirs = [f"{root}/sf0.001"]
    if os.path.isdir(f"{root}/odd"):
        dirs.append(f"{root}/odd")
    return dirs


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in ("event_log", "csv_drops", "range_requests"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _key(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        return (1, round(value, 6))
    if isinstance(value, (int, bool)):
        return (1, float(value))
    if isinstance(value, (dt.date, dt.datetime)):
        return (2, value.isoformat())
    return (3, str(value))


def _same(a, b, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=abs_tol)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], abs_tol: float = 1e-9) -> None:
    """Multiset equality of rows, with a tolerance on floating values."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    left = sorted((tuple(r) for r in actual), key=lambda r: [_key(v) for v in r])
    right = sorted((tuple(r) for r in expected), key=lambda r: [_key(v) for v in r])
    for got, want in zip(left, right):
        assert len(got) == len(want), (got, want)
        assert all(_same(g, w, abs_tol) for g, w in zip(got, want)), f"{got} != {want}"

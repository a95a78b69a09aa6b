"""Shared fixtures: one local Spark session and the test data folder from TEST_DATA_DIR."""

from __future__ import annotations

import datetime
import decimal
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest

from scorecraft.session import build_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="scorecraft-tests-")
    session = build_session("local[4]", "scorecraft-tests", 4, extra={
        "spark.scorecraft.workDir": work,
        "spark.checkpoint.dir": work + "/checkpoints",
    })
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def norm(v):
    """A hashable, rounding-tolerant form of a value from Spark or DuckDB."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, datetime.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=datetime.timezone.utc)
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return norm(float(v))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def as_bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()

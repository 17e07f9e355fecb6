"""Shared fixtures: one local Spark session and the test data folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])  # for Python workers

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from coursetrack.config import build_session

    scratch = tempfile.mkdtemp(prefix="coursetrack-tests-")
    session = build_session(
        "coursetrack-tests", "local[*]",
        {"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": f"{scratch}/shared"},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny() -> str:
    return os.path.join(DATA_ROOT, "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(DATA_ROOT, "odd")


@pytest.fixture(scope="session")
def small() -> str:
    return os.path.join(DATA_ROOT, "sf0.01")


@pytest.fixture(scope="session")
def medium() -> str:
    return os.path.join(DATA_ROOT, "sf0.1")


def rows_bag(rows) -> dict:
    """Rows as a multiset of normalised tuples (floats rounded, decimals as floats)."""
    import collections
    import decimal

    def norm(v):
        if isinstance(v, float):
            return round(v, 9)
        if isinstance(v, decimal.Decimal):
            return float(v)
        if isinstance(v, list):
            return tuple(norm(x) for x in v)
        return v

    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def duckdb_rows(data_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con.execute(sql).fetchall()

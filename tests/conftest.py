"""Shared fixtures: one local Spark session, the sample tables and a DuckDB connection over them.

The folder holding the sf0.001, sf0.01 and sf0.1 samples comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest

from runscope.schemas import TABLES
from runscope.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4,
                            conf={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="runscope-test-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def duck(sample_dir):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sample_dir}/{name}.parquet')")
    yield con
    con.close()


def norm(value):
    """A comparable form of one value from Spark or DuckDB."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (float, decimal.Decimal)):
        f = float(value)
        if math.isnan(f):
            return "nan"
        return round(f, 6) if abs(f) < 1e12 else f
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    return value


def norm_rows(rows) -> list:
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def spark_rows(df):
    return norm_rows([tuple(r) for r in df.collect()])


def close(a, b, rel=1e-9):
    if a == b:
        return True
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return False

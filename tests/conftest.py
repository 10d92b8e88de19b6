"""Shared fixtures: one local Spark session and DuckDB views of the test tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from parcelscope.session import build_session

TABLES = ["shop_orders", "order_items", "order_reviews", "order_payments", "buyers", "sellers",
          "products", "geolocation", "category_translation", "embeddings"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="parcelscope-test-")
    session = build_session("parcelscope-tests", master="local[*]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": checkpoints,
        "spark.driver.memory": "6g",
    })
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


def duck_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def as_multiset(rows) -> list:
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_df, duck_rows, columns=None):
    got = spark_df.collect()
    if columns:
        got = [[r[c] for c in columns] for r in got]
    a, b = as_multiset(got), as_multiset(duck_rows)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    mismatches = [(x, y) for x, y in zip(a, b) if x != y]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"


def close(a, b) -> bool:
    """Equal, with floats compared to 1e-9 relative or 1e-6 absolute."""
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def assert_close_rows(spark_df, duck_rows):
    """Multiset equality with a float tolerance: rows are matched after sorting
    with floats rounded to three places, then compared field by field."""
    def key(r):
        return repr(tuple(float(f"{v:.8g}") if isinstance(v, float) and not math.isnan(v) else v for v in r))
    got = sorted((tuple(r) for r in spark_df.collect()), key=key)
    want = sorted((tuple(r) for r in duck_rows), key=key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(x, y) for x, y in zip(got, want) if not close(x, y)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:2]}"

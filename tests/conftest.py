"""Shared fixtures: one local Spark session and DuckDB views over the same tables.

The folder holding the scale folders (sf0.001, sf0.01, sf0.1) and the small
``odd`` copy comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

os.environ.setdefault("TZ", "UTC")
os.environ.setdefault("PYSPARK_PYTHON", "python")

from catalens.session import build_session

TABLE_NAMES = ("products", "reviews", "similar_edges", "meta_lines", "dump_series")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app="catalens-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="catalens-test-ckpt-"))
    yield session
    session.stop()


def duck_views(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con

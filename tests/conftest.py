"""Shared fixtures: one local Spark session, the test tables and DuckDB views of them."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from wharf.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "wharf-tests", 8)
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        folder = tempfile.mkdtemp(prefix="wharf-tests-")
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()


def duck_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for fname in sorted(os.listdir(data_dir)):
        if fname.endswith(".parquet"):
            name = fname[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{fname}')")
    return con

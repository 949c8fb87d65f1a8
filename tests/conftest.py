"""Shared fixtures: one local Spark session, the landed sample tables, and DuckDB views over them."""

from __future__ import annotations

import os
import tempfile
from contextlib import contextmanager

import duckdb
import pytest

from parley.session import build_session

LANDED_TABLES = ["user_pages", "channel_pages", "usergroup_pages", "history_pages", "thread_pages", "star_pages", "run_log"]


def data_dir(scale: str) -> str:
    """Folder of one scale of the landed sample tables, below ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="parley-test-")
    session = build_session(
        "local[4]",
        8,
        **{
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return data_dir("sf0.01")


@contextmanager
def landed_views(folder: str):
    """A DuckDB connection with a view of each landed table."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in LANDED_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(folder, table)}.parquet')")
    try:
        yield con
    finally:
        con.close()


@pytest.fixture(scope="session")
def duck(sample_dir):
    with landed_views(sample_dir) as con:
        yield con

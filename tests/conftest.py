"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import datetime
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from shoplens.session import build_session

FEEDS = ("behavior_log", "access_log", "login_log", "order_log", "receipt_log")


def data_dir(name: str) -> str:
    """Folder of one data set (``sf0.001``, ``sf0.01``, ``odd`` ...) below TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "shoplens-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shoplens-ckpt-"))
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per feed of ``folder``."""
    con = duckdb.connect()
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


def _cell(value) -> str:
    if value is None:
        return "None"
    try:
        if pd.isna(value):
            return "None"
    except (TypeError, ValueError):
        pass
    if isinstance(value, float) and value.is_integer():
        return str(int(value))
    if isinstance(value, (pd.Timestamp, datetime.datetime)):
        return str(value.date())
    return str(value)


def canonical(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    """Rows as sorted tuples of text, so Spark and DuckDB results compare exactly."""
    rows = [tuple(_cell(v) for v in row) for row in df[columns].itertuples(index=False)]
    return sorted(rows)


def rows_of(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]

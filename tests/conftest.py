"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import glob
import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pandas as pd
import pytest

from tickwell.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app="tickwell-tests")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickwell-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


def duck_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``tables_dir``."""
    con = duckdb.connect()
    for path in glob.glob(f"{tables_dir}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _cell(value):
    """A comparable cell: numbers stay numbers (NULL and NaN kept apart), the rest becomes text."""
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, bool):
        return str(value)
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, (int, float)):
        return float(value)
    return str(value).removesuffix(" 00:00:00")


def _sort_key(row: tuple) -> tuple:
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, "nan" if math.isnan(v) else f"{v:.4e}"))
        else:
            key.append((2, v))
    return tuple(key)


def _rows(raw) -> list[tuple]:
    return sorted((tuple(_cell(v) for v in row) for row in raw), key=_sort_key)


def spark_rows(df) -> list[tuple]:
    """A Spark DataFrame collected without the NULL-to-NaN conversion of pandas."""
    return _rows(df.collect())


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    return _rows(con.execute(sql).fetchall())


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple]) -> None:
    """Equal multisets of rows, doubles compared to a relative 1e-9."""
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_same(x, y) for x, y in zip(g, w)), f"{g} != {w}"

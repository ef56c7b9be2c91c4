"""Shared fixtures: one local Spark session and the test-table folder."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="cpuledger-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("cpuledger-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="cpuledger-run-")


def normal(v):
    """A comparable form of one value from Spark or DuckDB."""
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return ("n", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", str(decimal.Decimal(v).normalize()) if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 6))
    if isinstance(v, dt.datetime):
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return ("s", v)


def rows_of(df_rows):
    return sorted((tuple(normal(v) for v in r) for r in df_rows), key=repr)


def duckdb_rows(data_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for name in ("job_records", "accounts", "people", "departments", "colleges", "affiliations"):
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def table_dir(name: str) -> str:
    """One of the test-table folders (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(data_root(), name)


def reference_names() -> list[str]:
    """Queries that have a reference SQL file and a ready-to-run job."""
    from cpuledger import runs

    folder = os.path.join(ROOT, "cpuledger", "plans", "sql")
    names = sorted(f[:-4] for f in os.listdir(folder) if f.endswith(".sql"))
    return [n for n in names if hasattr(runs, n)]

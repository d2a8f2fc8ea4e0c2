"""Shared fixtures: one Spark session, the test tables, and DuckDB over them."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from campusflow.session import OUTPUT_DIR_KEY, build_session
from campusflow.sources.schemas import SCHEMAS

DATA_DIR = os.environ["TEST_DATA_DIR"]
SF = os.path.join(DATA_DIR, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="campusflow-test-")
    session = build_session("local[4]", 4, "campusflow-tests", {
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        OUTPUT_DIR_KEY: os.path.join(scratch, "out"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    return SF


@pytest.fixture(scope="session")
def duck():
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(SF, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    yield con
    con.close()


def normalise(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9) + 0.0
    if isinstance(value, decimal.Decimal):
        return format(value.normalize(), "f") if value == value else "nan"
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "tolist"):
        return normalise(value.tolist())
    return value


def rows_of(records) -> list[tuple]:
    out = [tuple(normalise(v) for v in r) for r in records]
    return sorted(out, key=repr)


def assert_same_rows(spark_df, duck_con, sql: str):
    """The Spark result and the SQL result hold the same rows, in any order."""
    got = rows_of(tuple(r) for r in spark_df.collect())
    cursor = duck_con.execute(sql)
    names = [d[0] for d in cursor.description]
    want = rows_of(cursor.fetchall())
    assert names == spark_df.columns, (names, spark_df.columns)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)

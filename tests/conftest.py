"""Shared fixtures: one local Spark session and the table folders to test on.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
import regex
from pyspark.sql import SparkSession


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("logtally-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", scratch + "/shared")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd_tables() -> str:
    """A small copy of the tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_dir(), "odd")


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return os.path.join(data_dir(), "sf0.001")


def duckdb_rows(tables: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL over the Parquet tables of a folder, registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(tables):
        if name.endswith(".parquet"):
            con.execute(
                f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables, name)}')"
            )
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.timestamp()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    """Rows as comparable tuples, sorted, with floats rounded and times as instants."""
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def python_cutter(words):
    """The same left-to-right longest-match rule in plain Python."""
    longest = max(map(len, words), default=1)

    def cut(text):
        out, i = [], 0
        while i < len(text):
            hits = [n for n in range(longest, 0, -1) if len(text[i : i + n]) == n and text[i : i + n] in words]
            run = regex.compile(r"\p{Latin}+|[0-9]+").match(text, i)
            end = i + hits[0] if hits else run.end() if run else i + 1
            if hits or run or not text[i].isspace():
                out.append(text[i:end])
            i = end
        return out

    return cut

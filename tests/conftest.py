"""Shared fixtures: one local Spark session, the test-data folders, SQL comparison."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from samplefunnel.session import build_session

TABLES = ("request_lines", "status_rules", "division_directory", "cc_routes",
          "report_files", "report_cells", "report_merges")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="samplefunnel-tests-")
    session = build_session("local[4]", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                                   "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def sql_rows(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _canon(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    return v


def canon_rows(rows):
    return sorted((tuple(_canon(v) for v in r) for r in rows), key=repr)


def assert_same_as_sql(df, root: str, sql: str):
    """The DataFrame holds exactly the rows (as a multiset) that ``sql`` returns."""
    cols, expected = sql_rows(root, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = canon_rows([tuple(r) for r in df.collect()])
    want = canon_rows(expected)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        have = set(got)
        missing = [r for r in want if r not in have]
        raise AssertionError(f"{len(missing)} expected rows missing, e.g. {missing[:3]}")

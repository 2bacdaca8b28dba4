"""Shared fixtures: one local Spark session, DuckDB views over the test tables,
and a multiset comparison of Spark results with expected SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import pytest

from tidemark.sources.schemas import SHOP_TABLES

ALL_TABLES = SHOP_TABLES + ["load_control"]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from pyspark.sql import SparkSession

    from tidemark import session

    checkpoint = tmp_path_factory.mktemp("checkpoints")
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("tidemark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(checkpoint))
    )
    spark = session.tuned(builder).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    yield spark
    spark.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return str(data_root() / "odd")


def duck_for(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ALL_TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_for(sf_dir)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck_for(odd_dir)


def _canon(v):
    """(kind, sort value, exact value) of one result value."""
    if v is None:
        return ("0", "", None)
    if isinstance(v, bool):
        return ("b", str(v), v)
    if isinstance(v, (int, decimal.Decimal)):
        return ("n", round(float(v), 4), decimal.Decimal(v))
    if isinstance(v, float):
        return ("n", round(v, 4), v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat(), v)
    if isinstance(v, dt.date):
        return ("d", v.isoformat(), v)
    if isinstance(v, (list, tuple)):
        inner = tuple(_canon(x) for x in v)
        return ("l", repr(tuple(i[:2] for i in inner)), inner)
    return ("s", v, v)


def _same(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "n" and (isinstance(a[2], float) or isinstance(b[2], float)):
        return math.isclose(float(a[2]), float(b[2]), rel_tol=1e-9, abs_tol=1e-6)
    if a[0] == "l":
        return len(a[2]) == len(b[2]) and all(_same(x, y) for x, y in zip(a[2], b[2]))
    return a[2] == b[2]


def _sort_key(row):
    return tuple((c[0], c[1]) for c in row)


def rows_of(df, names):
    return [tuple(_canon(r[c]) for c in names) for r in df.collect()]


def assert_same_multiset(got, exp):
    assert len(got) == len(exp), f"row count {len(got)} != expected {len(exp)}"
    got = sorted(got, key=_sort_key)
    exp = sorted(exp, key=_sort_key)
    for g, e in zip(got, exp):
        if not all(_same(a, b) for a, b in zip(g, e)):
            raise AssertionError(f"row mismatch:\n got {g}\n exp {e}")


def assert_same_rows(spark_df, duck_con, sql: str, columns=None):
    """The Spark result equals the SQL result as a multiset of rows."""
    names = columns or spark_df.columns
    got = rows_of(spark_df, names)
    res = duck_con.execute(sql)
    exp_names = [d[0] for d in res.description]
    idx = [exp_names.index(c) for c in names]
    exp = [tuple(_canon(row[i]) for i in idx) for row in res.fetchall()]
    assert_same_multiset(got, exp)

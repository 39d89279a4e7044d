"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table folders comes
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ("life_records", "covid_deaths", "covid_vaccinations")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="panelwise-tests-")
    session = (SparkSession.builder.master("local[4]")
               .appName("panelwise-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={scratch}")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def data_dir(scale: str) -> str:
    """The folder of one scale's tables; the optional odd-rows copy is skipped when absent."""
    folder = os.path.join(data_root(), scale)
    if scale == "odd" and not os.path.isdir(folder):
        pytest.skip("no odd-rows copy of the tables next to the scale folders")
    return folder


def duck(folder: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("n", v)
    if isinstance(v, int) and not isinstance(v, bool):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    return ("v", v)


def _key(row):
    return tuple((x[0], "" if x[1] is None else str(x[1])) if len(x) > 1 else x
                 for x in (_norm(v) if v is not None else ("null", None) for v in row))


def _close(a, b, rel=1e-9):
    na = _norm(a) if a is not None else ("null",)
    nb = _norm(b) if b is not None else ("null",)
    if na[0] == "n" and nb[0] == "n":
        return math.isclose(na[1], nb[1], rel_tol=rel, abs_tol=1e-9)
    return na == nb


def assert_same_rows(spark_rows, duck_rows, columns):
    """Rows equal as multisets, numbers compared with a tiny relative tolerance."""
    got = sorted((tuple(r) for r in spark_rows), key=_key)
    want = sorted((tuple(r) for r in duck_rows), key=_key)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), (
            f"row differs:\n spark {dict(zip(columns, g))}\n sql   {dict(zip(columns, w))}")

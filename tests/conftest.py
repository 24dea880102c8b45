"""Shared fixtures: one local Spark session, the table folders, DuckDB views over them."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLE_DIRS = {"sf0.01": f"{DATA_ROOT}/sf0.01", "odd": f"{DATA_ROOT}/odd"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("nestnorm-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        root = str(tmp_path_factory.mktemp("checkpoints"))
        session.conf.set("spark.checkpoint.dir", root)
        session.sparkContext.setCheckpointDir(root)
    yield session
    session.stop()


@pytest.fixture(scope="session", params=sorted(TABLE_DIRS))
def tables(request):
    """Each table folder in turn: a regular one and one full of odd rows."""
    return TABLE_DIRS[request.param]


_duck_cache: dict[str, duckdb.DuckDBPyConnection] = {}


def duck_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    if tables_dir not in _duck_cache:
        con = duckdb.connect()
        con.sql("SET TimeZone = 'UTC'")
        for f in sorted(os.listdir(tables_dir)):
            if f.endswith(".parquet"):
                con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
        _duck_cache[tables_dir] = con
    return _duck_cache[tables_dir]

"""Row-multiset comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import DataFrame, Row

from tests.conftest import duck_for


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (float, Decimal)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    return [norm(r) for r in df.collect()]


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    rel = duck_for(tables_dir).sql(sql)
    return list(rel.columns), [norm(r) for r in rel.fetchall()]


def assert_same(df: DataFrame, tables_dir: str, sql: str) -> None:
    cols, expected = duck_rows(tables_dir, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = spark_rows(df)
    a, b = Counter(got), Counter(expected)
    if a != b:
        extra = list((a - b).items())[:5]
        missing = list((b - a).items())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; extra {extra}; missing {missing}")

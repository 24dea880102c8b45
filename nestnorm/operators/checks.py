"""Data checks on stored tables: key uniqueness, duplicate and null keys, completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class CheckFailed(RuntimeError):
    """Raised when a check report holds a failing row."""


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per non-null key value, as ``(key, n)``."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def max_duplicates(df: DataFrame, key: str) -> DataFrame:
    """One row, one column ``max_duplicates``: size of the largest non-null key group of
    two or more rows, 0 when every non-null key is unique (null keys never count)."""
    counts = key_counts(df, key)
    return counts.agg(F.coalesce(F.max(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("max_duplicates"))


def unique_key_check(df: DataFrame, key: str, table: str) -> DataFrame:
    """One-row report ``(table_name, key_column, observed, expected, passed)``."""
    return max_duplicates(df, key).select(
        F.lit(table).alias("table_name"),
        F.lit(key).alias("key_column"),
        F.col("max_duplicates").alias("observed"),
        F.lit(0).cast("bigint").alias("expected"),
        (F.col("max_duplicates") == 0).alias("passed"),
    )


def duplicate_keys(df: DataFrame, key: str, table: str, label_col: str = "load_label") -> DataFrame:
    """Every non-null key value held by two or more rows, with its count and label range."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"), F.min(label_col).alias("first_label"), F.max(label_col).alias("last_label"))
        .where(F.col("n") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.col(key).cast("string").alias("key_value"),
            "n", "first_label", "last_label",
        )
    )


def null_key_rows(df: DataFrame, key: str, table: str, label_col: str = "load_label") -> DataFrame:
    """Rows whose key is null, counted per load label."""
    return (
        df.where(F.col(key).isNull())
        .groupBy(label_col)
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(table).alias("table_name"), F.col(label_col).alias("load_label"), "n")
    )


def require(report: DataFrame | list, passed_col: str = "passed") -> None:
    """Raise ``CheckFailed`` when any report row has ``passed`` false."""
    rows = report.collect() if isinstance(report, DataFrame) else report
    failed = [r for r in rows if not r[passed_col]]
    if failed:
        raise CheckFailed(f"check failed: {[r.asDict() for r in failed]}")

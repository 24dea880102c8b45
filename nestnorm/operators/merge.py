"""Deduplication, keep-last cleanup and upsert.

All three are one aggregation keyed on the table key. Spark runs them as a partial
aggregate before the shuffle and a final one after it, so a key that holds a large share
of the rows is reduced to one row per map task before it is exchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedup(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column] | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per distinct key (null equal to null), taken whole from one input row.

    The survivor is the row with the greatest ``order_by`` tuple, ties broken by the row's
    own values, so the result does not depend on partitioning. ``columns`` limits the
    output (default: every column).
    """
    out = list(columns or df.columns)
    payload = [c for c in out if c not in keys]
    record = F.struct(*[F.col(c) for c in payload])
    rank = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_by or [])], record.alias("_record"))
    best = df.groupBy(*keys).agg(F.max(rank).getField("_record").alias("_best"))
    return best.select(*keys, *[F.col("_best").getField(c).alias(c) for c in payload]).select(*out)


def keep_last(df: DataFrame, keys: Sequence[str], order_col: str = "row_pos") -> DataFrame:
    """For each non-null key keep only the row with the highest ``order_col``.

    Rows whose key is null never match one another, so they all stay. ``order_col`` must
    be unique among rows (it is the physical append position). The null-key rows get a
    group of their own through ``order_col``, so the whole operator is one aggregation
    and null-key rows are spread over all tasks rather than piled into one.
    """
    cols = df.columns
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    solo = F.when(any_null, F.col(order_col)).alias("_solo")
    payload = [c for c in cols if c not in keys]
    last = df.groupBy(*keys, solo).agg(F.max_by(F.struct(*payload), F.col(order_col)).alias("_last"))
    return last.select(*[F.col(k) for k in keys], *[F.col("_last").getField(c).alias(c) for c in payload]).select(*cols)


def upsert(current: DataFrame, batch: DataFrame, keys: Sequence[str], order_col: str = "row_pos") -> DataFrame:
    """Append ``batch`` after ``current`` and keep the last row per non-null key.

    ``batch`` rows must carry ``order_col`` values above every value in ``current``, as an
    append does. Null-key rows of both sides all stay.
    """
    return keep_last(current.unionByName(batch), keys, order_col)

"""Fact and dimension jobs append their rows to a stored table without rewriting it."""

from __future__ import annotations

from pyspark.sql import functions as F

from nestnorm.patents import FACT_COLUMNS
from nestnorm.plans import normalized
from nestnorm.session import new_run_dir


def test_fact_rows_are_appended_after_existing_rows(spark, tables):
    target = f"{new_run_dir(spark, 'test_append')}/patent"
    first = normalized.patent_fact(spark, tables, stored_table=target)
    n = first.count()
    normalized.patent_fact(spark, tables, stored_table=target)
    stored = spark.read.parquet(target)
    assert stored.count() == 2 * n
    assert stored.select("row_pos").distinct().count() == 2 * n
    assert stored.columns == ["row_pos", "load_label", *FACT_COLUMNS]
    assert stored.where(F.col("load_label").isNull()).count() == 0


def test_dimension_rows_are_appended(spark, tables):
    target = f"{new_run_dir(spark, 'test_append_dim')}/inventor"
    rows = normalized.inventor_dim(spark, tables, stored_table=target)
    stored = spark.read.parquet(target)
    assert stored.count() == rows.count()
    assert stored.columns[:2] == ["row_pos", "load_label"]

"""Shared inputs of the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestnorm.sources.tables import read_table

DOC_ORDER = ["run_date", "request_id", "page", "position"]


def docs(spark: SparkSession, tables: str) -> DataFrame:
    """Received documents, one row per document per page delivery."""
    return read_table(spark, tables, "patent_docs")


def newest_first_order() -> list[Column]:
    """Ordering under which the greatest value is the newest delivery of a record:
    latest run, then highest request, page and position, then the first array element."""
    return [F.col(c) for c in DOC_ORDER] + [-F.col("child_pos")]

"""Selecting documents: windows, quarters, organization text, watchlists, fields, pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestnorm.operators.normalize import first_child_keys
from nestnorm.operators.selection import (
    child_contains,
    count_matching,
    in_quarter,
    in_window,
    page_slice as slice_rows,
    select_documents as where_all,
    select_fields as project_fields,
    term_matches,
)
from nestnorm.patents import PATENT
from nestnorm.plans.common import docs
from nestnorm.plans.oracle_sql import TERMS_CTE, iso_date_sql
from nestnorm.sources.tables import read_table

ROW_ID = ["request_id", "page", "position", "patent_number"]


def filter_window(spark: SparkSession, tables: str, start: str = "2019-01-01", end: str = "2019-04-01") -> DataFrame:
    """Document rows whose issue date lies in ``[start, end)``; other date formats fail."""
    d = docs(spark, tables)
    return d.where(in_window("patent_date", start, end)).select(*ROW_ID, "patent_date")


def filter_quarter(spark: SparkSession, tables: str, day: str = "2019-08-20") -> DataFrame:
    """Document rows issued in the calendar quarter containing ``day``, with its bounds."""
    pred, start, end = in_quarter("patent_date", day)
    return (
        docs(spark, tables)
        .where(pred)
        .select(*ROW_ID, "patent_date", F.lit(start).alias("window_start"), F.lit(end).alias("window_end"))
    )


def filter_child_contains(spark: SparkSession, tables: str, term: str = "tri_") -> DataFrame:
    """Whole documents with an assignee organization containing ``term`` (literal, any case)."""
    return (
        docs(spark, tables)
        .where(child_contains("assignees", "assignee_organization", term))
        .select(
            *ROW_ID,
            F.array_size("assignees").alias("n_assignees"),
            count_matching("assignees", "assignee_organization", term).alias("n_matching"),
        )
    )


def _watchlisted(spark: SparkSession, tables: str, documents: DataFrame) -> DataFrame:
    """The documents of watchlist organizations, with ``matched_terms``."""
    return term_matches(documents, "assignees", "assignee_organization", read_table(spark, tables, "watchlist"))


def filter_watchlist(spark: SparkSession, tables: str) -> DataFrame:
    """Documents with an assignee organization containing a watchlist term, and which terms."""
    return _watchlisted(spark, tables, docs(spark, tables).select(*ROW_ID, "assignees")).select(*ROW_ID, "matched_terms")


def select_documents(spark: SparkSession, tables: str, day: str = "2019-08-20") -> DataFrame:
    """The documents a quarterly search request selects: issued in the quarter of ``day``
    and assigned to a watchlist organization."""
    in_q, _, _ = in_quarter("patent_date", day)
    chosen = _watchlisted(spark, tables, docs(spark, tables).where(in_q))
    return chosen.select("request_id", "page", "position", "patent_number", "patent_date")


def watchlist_quarter_patents(spark: SparkSession, tables: str, start: str = "2019-01-01", end: str = "2019-04-01") -> DataFrame:
    """Each watchlist patent of a quarter once, with its first assignee, inventor and class.

    A patent received several times is taken from its newest delivery (latest run, then
    highest request, page and position). One aggregation keyed on the patent number.
    """
    dated = where_all(docs(spark, tables), in_window("patent_date", start, end), F.col("patent_number").isNotNull())
    cand = _watchlisted(spark, tables, dated)
    linked = first_child_keys(cand, PATENT)
    out = ["patent_date", "run_date", "assignee_0_id", "inventor_0_id", "cpc_0_group_id"]
    newest = F.struct("run_date", "request_id", "page", "position", F.struct(*out))
    best = linked.groupBy("patent_number").agg(F.max_by(F.struct(*out), newest).alias("b"))
    return best.select("patent_number", *[F.col("b").getField(c).alias(c) for c in out])


def select_fields(spark: SparkSession, tables: str, fields: tuple[str, ...] = (
    "patent_number", "patent_title", "assignee_id", "assignee_organization", "cpc_group_id",
)) -> DataFrame:
    """Project a flat field list across the document and its child arrays."""
    return project_fields(
        docs(spark, tables), list(fields), {"assignee_": "assignees", "inventor_": "inventors", "cpc_": "cpcs"},
        keep=["request_id", "page", "position"],
    )


def page_slice(spark: SparkSession, tables: str, page: int = 3, per_page: int = 50) -> DataFrame:
    """One page of document rows in (request, page, position, number) order."""
    order = [F.col("request_id"), F.col("page"), F.col("position"), F.col("patent_number").asc_nulls_first()]
    rows = docs(spark, tables).select("request_id", "page", "position", "patent_number")
    return slice_rows(rows, order, page, per_page).select("slice_rank", "request_id", "page", "position", "patent_number")


# Reference SQL (DuckDB) for the jobs above, with their default parameters.

def _in_window_sql(start: str, end: str) -> str:
    d = iso_date_sql("patent_date")
    return f"{d} >= DATE '{start}' AND {d} < DATE '{end}'"


FILTER_WINDOW_SQL = f"""
SELECT request_id, page, position, patent_number, patent_date FROM patent_docs
WHERE {_in_window_sql('2019-01-01', '2019-04-01')}
"""

FILTER_QUARTER_SQL = f"""
SELECT request_id, page, position, patent_number, patent_date,
       '2019-07-01' AS window_start, '2019-10-01' AS window_end
FROM patent_docs WHERE {_in_window_sql('2019-07-01', '2019-10-01')}
"""

FILTER_CHILD_CONTAINS_SQL = """
SELECT request_id, page, position, patent_number,
       CAST(len(assignees) AS INTEGER) AS n_assignees,
       CAST(len(list_filter(assignees, lambda a: coalesce(contains(lower(a.assignee_organization), 'tri_'), false))) AS INTEGER) AS n_matching
FROM patent_docs
WHERE len(list_filter(assignees, lambda a: coalesce(contains(lower(a.assignee_organization), 'tri_'), false))) > 0
"""

FILTER_WATCHLIST_SQL = f"""
WITH {TERMS_CTE},
docs AS (SELECT row_number() OVER () AS rid, * FROM patent_docs),
hits AS (
  SELECT d.rid, t.term_id FROM docs d, terms t
  WHERE len(list_filter(d.assignees, lambda a: coalesce(contains(lower(a.assignee_organization), t.t), false))) > 0)
SELECT any_value(d.request_id) AS request_id, any_value(d.page) AS page, any_value(d.position) AS position,
       any_value(d.patent_number) AS patent_number, list_sort(list_distinct(list(h.term_id))) AS matched_terms
FROM docs d JOIN hits h ON d.rid = h.rid GROUP BY d.rid
"""

SELECT_DOCUMENTS_SQL = f"""
WITH {TERMS_CTE}
SELECT request_id, page, position, patent_number, patent_date FROM patent_docs d
WHERE {_in_window_sql('2019-07-01', '2019-10-01')}
  AND EXISTS (SELECT 1 FROM terms t WHERE len(list_filter(d.assignees, lambda a: coalesce(contains(lower(a.assignee_organization), t.t), false))) > 0)
"""

WATCHLIST_QUARTER_PATENTS_SQL = f"""
WITH {TERMS_CTE},
cand AS (
  SELECT * FROM patent_docs d
  WHERE {_in_window_sql('2019-01-01', '2019-04-01')} AND patent_number IS NOT NULL
    AND EXISTS (SELECT 1 FROM terms t WHERE len(list_filter(d.assignees, lambda a: coalesce(contains(lower(a.assignee_organization), t.t), false))) > 0))
SELECT patent_number, patent_date, run_date, assignees[1].assignee_id AS assignee_0_id,
       inventors[1].inventor_id AS inventor_0_id, cpcs[1].cpc_group_id AS cpc_0_group_id
FROM cand
QUALIFY row_number() OVER (PARTITION BY patent_number ORDER BY run_date DESC, request_id DESC, page DESC, position DESC) = 1
"""

SELECT_FIELDS_SQL = """
SELECT request_id, page, position, patent_number, patent_title,
       list_transform(assignees, lambda a: {'assignee_id': a.assignee_id, 'assignee_organization': a.assignee_organization}) AS assignees,
       list_transform(cpcs, lambda c: {'cpc_group_id': c.cpc_group_id}) AS cpcs
FROM patent_docs
"""

PAGE_SLICE_SQL = """
SELECT CAST(rn - 100 AS INTEGER) AS slice_rank, request_id, page, position, patent_number FROM (
  SELECT request_id, page, position, patent_number,
         row_number() OVER (ORDER BY request_id, page, position, patent_number NULLS FIRST) AS rn
  FROM patent_docs) WHERE rn BETWEEN 101 AND 150
"""


def batch_scan(spark: SparkSession, raw_root: str, run_date: str = "2019-07-31", window_end: str = "2019-07-01") -> DataFrame:
    """Documents of one run and window from raw data partitioned by ``run_date`` and
    ``window_end`` folders; the filter prunes partitions, so only that folder is read."""
    raw = spark.read.parquet(raw_root)
    one = raw.where((F.col("run_date") == run_date) & (F.col("window_end") == window_end))
    return one.select("request_id", "page", "position", "patent_number", "patent_date")


def write_raw_partitioned(documents: DataFrame, raw_root: str) -> None:
    """Keep received documents as raw Parquet under ``run_date=/window_end=`` folders,
    replacing only the folders of the batches being written."""
    (
        documents.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date", "window_end")
        .parquet(raw_root)
    )


BATCH_SCAN_SQL = """
SELECT request_id, page, position, patent_number, patent_date FROM patent_docs
WHERE run_date = '2019-07-31' AND window_end = '2019-07-01'
"""

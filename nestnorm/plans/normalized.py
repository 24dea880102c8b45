"""Normalized tables from documents: the fact table, dimensions and bridge tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestnorm.operators.normalize import child_records, dimension_table, fact_table, unnest_children
from nestnorm.patents import (
    ASSIGNEE,
    ASSIGNEE_FIELDS,
    CPC,
    CPC_FIELDS,
    INVENTOR,
    INVENTOR_FIELDS,
    FACT_COLUMNS,
    PATENT,
    PATENT_FIELDS,
    RUN_COLUMNS,
)
from nestnorm.plans.oracle_sql import children_sql
from nestnorm.session import new_run_dir
from nestnorm.sources import fs
from nestnorm.plans.common import DOC_ORDER, docs, newest_first_order
from nestnorm.spec import ChildSpec


def patent_facts(documents: DataFrame, keep: tuple[str, ...] = tuple(RUN_COLUMNS)) -> DataFrame:
    """Fact rows of documents: scalars plus first-child links, arrays dropped. No shuffle."""
    return fact_table(documents, PATENT, keep=keep)


def dimension_rows(documents: DataFrame, child: ChildSpec) -> DataFrame:
    """One record per batch key of a child array, taken whole from its newest delivery."""
    return dimension_table(documents, child, order_by=newest_first_order(), keep_order_columns=DOC_ORDER)


def append_rows(rows: DataFrame, table: str, label: Column, columns: list[str] | None = None) -> None:
    """Append ``columns`` of ``rows`` to a stored table folder, after its existing rows.

    ``row_pos`` continues from the table's highest position (monotonically increasing ids
    keep new rows unique without gathering them into one task) and ``load_label`` is
    ``label`` evaluated per row. The folder is only added to, never rewritten.
    """
    spark = rows.sparkSession
    base = 0
    if fs.exists(spark, table):
        top = spark.read.parquet(table).agg(F.max("row_pos")).first()[0]
        base = (top if top is not None else -1) + 1
    out = rows.select(
        (F.lit(base) + F.monotonically_increasing_id()).alias("row_pos"), label.alias("load_label"), *(columns or rows.columns)
    )
    out.write.mode("append").parquet(table)


def _latest_window(documents: DataFrame) -> Column:
    return F.lit(documents.agg(F.max("window_end")).first()[0])


def patent_fact(spark: SparkSession, tables: str, stored_table: str | None = None) -> DataFrame:
    """Patent fact rows for every received document row (repeats stay).

    The rows are also appended to the stored fact table ``stored_table`` (a new table in
    the run folder by default), labelled with each document's window.
    """
    facts = patent_facts(docs(spark, tables))
    target = stored_table or f"{new_run_dir(spark, 'patent_fact')}/patent"
    append_rows(facts, target, F.col("window_end"), FACT_COLUMNS)
    return facts


def _dimension_job(spark: SparkSession, tables: str, child: ChildSpec, stored_table: str | None) -> DataFrame:
    documents = docs(spark, tables)
    rows = dimension_rows(documents, child)
    target = stored_table or f"{new_run_dir(spark, child.table + '_dim')}/{child.table}"
    append_rows(rows, target, _latest_window(documents))
    return rows


def inventor_dim(spark: SparkSession, tables: str, stored_table: str | None = None) -> DataFrame:
    """The inventor dimension: one record per inventor id, prefix removed; also appended
    to the stored inventor table."""
    return _dimension_job(spark, tables, INVENTOR, stored_table)


def assignee_dim(spark: SparkSession, tables: str, stored_table: str | None = None) -> DataFrame:
    """The assignee dimension: one record per assignee id, prefix removed; also appended
    to the stored assignee table."""
    return _dimension_job(spark, tables, ASSIGNEE, stored_table)


def cpc_dim(spark: SparkSession, tables: str, stored_table: str | None = None) -> DataFrame:
    """The classification dimension: one record per (group, section) pair; also appended
    to the stored classification table."""
    return _dimension_job(spark, tables, CPC, stored_table)


def _numbered(spark: SparkSession, tables: str) -> DataFrame:
    return docs(spark, tables).where(F.col("patent_number").isNotNull())


def patent_inventor_links(spark: SparkSession, tables: str) -> DataFrame:
    """Patent-to-inventor bridge: one row per (patent, inventor id, array position)."""
    recs = unnest_children(_numbered(spark, tables), INVENTOR, keep=["patent_number", "window_end"])
    return (
        recs.groupBy("patent_number", F.col("inventor_id"), "child_pos")
        .agg(F.min("inventor_sequence").alias("sequence"), F.count_distinct("window_end").alias("windows"))
        .select("patent_number", "inventor_id", F.col("child_pos").cast("int"), "sequence", "windows")
    )


def patent_assignee_links(spark: SparkSession, tables: str) -> DataFrame:
    """Patent-to-assignee bridge: one row per (patent, assignee id, array position)."""
    recs = unnest_children(_numbered(spark, tables), ASSIGNEE, keep=["patent_number", "run_date"])
    return (
        recs.groupBy("patent_number", "assignee_id", "child_pos")
        .agg(F.max("run_date").alias("latest_run_date"), F.count(F.lit(1)).alias("rows"))
        .select("patent_number", "assignee_id", F.col("child_pos").cast("int"), "latest_run_date", "rows")
    )


def patent_cpc_links(spark: SparkSession, tables: str) -> DataFrame:
    """Patent-to-classification bridge: one row per (patent, group, section)."""
    recs = child_records(_numbered(spark, tables), CPC, keep=["patent_number"])
    return (
        recs.groupBy("patent_number", "group_id", "section_id")
        .agg(F.array_sort(F.collect_set("category")).alias("categories"), F.min("child_pos").cast("int").alias("first_pos"))
    )


# Reference SQL (DuckDB) for the jobs above.

PATENT_FACT_SQL = f"""
SELECT {', '.join(RUN_COLUMNS + PATENT_FIELDS)},
       assignees[1].assignee_id AS assignee_0_id, inventors[1].inventor_id AS inventor_0_id,
       cpcs[1].cpc_group_id AS cpc_0_group_id
FROM patent_docs
"""


def _dimension_sql(array: str, prefix: str, fields: list[str], keys: list[str]) -> str:
    cols = ", ".join(f"r.{prefix}{f} AS {f}" for f in fields)
    part = ", ".join(f"r.{prefix}{k}" for k in keys)
    return f"""
SELECT {cols} FROM {children_sql(array, 'run_date, request_id, page, position')}
QUALIFY row_number() OVER (PARTITION BY {part} ORDER BY run_date DESC, request_id DESC, page DESC, position DESC, child_pos) = 1
"""


INVENTOR_DIM_SQL = _dimension_sql("inventors", "inventor_", INVENTOR_FIELDS, ["id"])
ASSIGNEE_DIM_SQL = _dimension_sql("assignees", "assignee_", ASSIGNEE_FIELDS, ["id"])
CPC_DIM_SQL = _dimension_sql("cpcs", "cpc_", CPC_FIELDS, ["group_id", "section_id"])

PATENT_INVENTOR_LINKS_SQL = f"""
SELECT patent_number, r.inventor_id AS inventor_id, CAST(child_pos AS INTEGER) AS child_pos,
       min(r.inventor_sequence) AS sequence, count(DISTINCT window_end) AS windows
FROM {children_sql('inventors', 'patent_number, window_end')} WHERE patent_number IS NOT NULL
GROUP BY patent_number, r.inventor_id, child_pos
"""

PATENT_ASSIGNEE_LINKS_SQL = f"""
SELECT patent_number, r.assignee_id AS assignee_id, CAST(child_pos AS INTEGER) AS child_pos,
       max(run_date) AS latest_run_date, count(*) AS rows
FROM {children_sql('assignees', 'patent_number, run_date')} WHERE patent_number IS NOT NULL
GROUP BY patent_number, r.assignee_id, child_pos
"""

PATENT_CPC_LINKS_SQL = f"""
SELECT patent_number, r.cpc_group_id AS group_id, r.cpc_section_id AS section_id,
       coalesce(list_sort(list_distinct(list(r.cpc_category) FILTER (WHERE r.cpc_category IS NOT NULL))), []::VARCHAR[]) AS categories,
       CAST(min(child_pos) AS INTEGER) AS first_pos
FROM {children_sql('cpcs', 'patent_number')} WHERE patent_number IS NOT NULL
GROUP BY patent_number, r.cpc_group_id, r.cpc_section_id
"""

"""Streaming jobs over a folder of tables: the document table is read as a file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nestnorm.plans.loading import STORE_SOURCES, TABLES
from nestnorm.plans.oracle_sql import iso_date_sql
from nestnorm.session import new_run_dir
from nestnorm.sources import fs
from nestnorm.sources.tables import read_table, table_path
from nestnorm.streaming.incremental import load_incremental
from nestnorm.streaming.page_landing import held_requests, land_pages_stream, landed_rows
from nestnorm.streaming.technology_counts import count_technologies


def stream_source(spark: SparkSession, tables: str, name: str) -> tuple[str, str | None]:
    """Folder and file pattern to stream a table from: a folder of part files is streamed
    itself, a single file through its parent folder."""
    path = table_path(tables, name)
    return (path, None) if fs.is_folder(spark, path) else (tables, path.rpartition("/")[2])


def incremental_load(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Fold every batch of received documents, read as a stream, into the stored tables.

    Calling it again with the same ``root`` resumes from the recorded progress.
    """
    run = root or new_run_dir(spark, "incremental_load")
    seed = {name: table_path(tables, STORE_SOURCES[name]) for name in TABLES}
    schema = read_table(spark, tables, "patent_docs").schema
    source, pattern = stream_source(spark, tables, "patent_docs")
    store = load_incremental(spark, source, schema, f"{run}/store", f"{run}/checkpoint", seed, path_glob=pattern)
    rows = [(r.table_name, r.rows_after, r.null_key_rows, r.max_duplicates, r.passed) for r in store.stats()]
    return spark.createDataFrame(rows, "table_name string, rows_after bigint, null_key_rows bigint, max_duplicates bigint, passed boolean")


def stream_page_landing(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Land complete requests from a stream of received documents; returns what was landed."""
    run = root or new_run_dir(spark, "stream_page_landing")
    schema = read_table(spark, tables, "patent_docs").schema
    source, pattern = stream_source(spark, tables, "patent_docs")
    landing = land_pages_stream(
        spark, source, schema, read_table(spark, tables, "page_headers"), f"{run}/out", f"{run}/checkpoint", path_glob=pattern
    )
    return landed_rows(landing)


def stream_held_requests(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Requests the page-landing stream is still holding back: received documents below
    the promised total (or no successful header), with both counts, so missing pages can
    be fetched again."""
    run = root or new_run_dir(spark, "stream_held_requests")
    schema = read_table(spark, tables, "patent_docs").schema
    source, pattern = stream_source(spark, tables, "patent_docs")
    landing = land_pages_stream(
        spark, source, schema, read_table(spark, tables, "page_headers"), f"{run}/out", f"{run}/checkpoint", path_glob=pattern
    )
    return held_requests(landing).select("request_id", "received", "total")


def live_technology_counts(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Patents and owners per technology and quarter, kept current while documents arrive.

    A patent counts by its newest row alone: a revision moves it. Calling it again with the
    same ``root`` resumes from what was published.
    """
    run = root or new_run_dir(spark, "live_technology_counts")
    source, pattern = stream_source(spark, tables, "patent_docs")
    schema = read_table(spark, tables, "patent_docs").schema
    return count_technologies(spark, source, schema, f"{run}/out", f"{run}/checkpoint", path_glob=pattern).dashboard()


LIVE_TECHNOLOGY_COUNTS_SQL = f"""
WITH d AS (SELECT *, list_sort(list_distinct([c.cpc_group_id FOR c IN coalesce(cpcs, []) IF c.cpc_group_id IS NOT NULL])) AS g,
    list_sort(list_distinct([a.assignee_id FOR a IN coalesce(assignees, []) IF a.assignee_id IS NOT NULL])) AS o,
    CAST(date_trunc('quarter', {iso_date_sql('patent_date')}) AS DATE) AS quarter FROM patent_docs WHERE patent_number IS NOT NULL),
c AS (SELECT * FROM d WHERE true QUALIFY row_number() OVER (PARTITION BY patent_number ORDER BY run_date DESC, window_end DESC, request_id DESC, page DESC,
    position DESC, g DESC, quarter DESC NULLS LAST, o DESC) = 1),
u AS (SELECT patent_number, quarter, o, unnest(g) AS group_id FROM c WHERE quarter IS NOT NULL)
SELECT group_id, quarter, count(*) AS patents, len(list_distinct(flatten(list(o)))) AS assignees FROM u GROUP BY group_id, quarter
"""


STREAM_HELD_REQUESTS_SQL = """
WITH t AS (SELECT request_id, max(total_patent_count) AS total FROM page_headers WHERE status = 200 GROUP BY request_id),
r AS (SELECT request_id, count(DISTINCT (page, position)) AS received FROM patent_docs GROUP BY request_id)
SELECT r.request_id, r.received, t.total FROM r LEFT JOIN t USING (request_id)
WHERE t.total IS NULL OR r.received <> t.total
"""


# Reference SQL (DuckDB): the documents of requests whose distinct (page, position) pairs
# reach the largest total of their successful headers.
STREAM_PAGE_LANDING_SQL = """
WITH t AS (SELECT request_id, max(total_patent_count) AS total FROM page_headers WHERE status = 200 GROUP BY request_id),
d AS (SELECT request_id, page, position, run_date, window_end, patent_number FROM patent_docs
      QUALIFY row_number() OVER (PARTITION BY request_id, page, position ORDER BY run_date DESC, window_end DESC) = 1),
c AS (SELECT request_id FROM d JOIN t USING (request_id) GROUP BY request_id, t.total HAVING count(*) = t.total)
SELECT request_id, page, position, run_date, window_end, patent_number FROM d WHERE request_id IN (SELECT request_id FROM c)
"""

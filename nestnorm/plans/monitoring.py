"""Monitoring and audit jobs over received pages and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestnorm.functions.dates import iso_date, window_start
from nestnorm.functions.numbers import UNSIGNED_PATTERN, WHOLE_NUMBER_PATTERN
from nestnorm.patents import ASSIGNEE, ASSIGNEE_FIELDS, INVENTOR, INVENTOR_FIELDS, NUMERIC_FIELDS, PATENT_FIELDS
from nestnorm.plans.common import docs
from nestnorm.plans.oracle_sql import children_sql, iso_date_sql
from nestnorm.session import new_run_dir
from nestnorm.operators.normalize import child_records
from nestnorm.sources.tables import read_table

DOC_KEY = ["request_id", "page", "position"]


def page_completeness(spark: SparkSession, tables: str) -> DataFrame:
    """Per request: documents the successful pages report against the promised total.

    A page fetched twice counts once (its largest count); failed attempts only count in
    ``failed_attempts``.
    """
    h = read_table(spark, tables, "page_headers")
    ok = F.col("status") == 200
    per_page = h.groupBy("request_id", "page").agg(
        F.max(F.when(ok, F.col("count"))).alias("page_count"),
        F.max(F.when(ok, F.col("total_patent_count"))).alias("page_total"),
        F.max(ok.cast("int")).alias("has_ok"),
        F.sum((~ok).cast("int")).alias("failed"),
        F.max("run_date").alias("run_date"),
        F.max("window_end").alias("window_end"),
    )
    per_request = per_page.groupBy("request_id").agg(
        F.max("run_date").alias("run_date"),
        F.max("window_end").alias("window_end"),
        F.sum("has_ok").cast("bigint").alias("pages"),
        F.sum("failed").cast("bigint").alias("failed_attempts"),
        F.coalesce(F.sum("page_count"), F.lit(0)).cast("bigint").alias("received"),
        F.max("page_total").alias("total"),
    )
    return per_request.withColumn("complete", F.coalesce(F.col("received") == F.col("total"), F.lit(False)))


def page_fetch_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Per run and window: requests, attempts, failures, repeated pages, documents."""
    h = read_table(spark, tables, "page_headers")
    ok = F.col("status") == 200
    per_page = h.groupBy("run_date", "window_end", "request_id", "page").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum((~ok).cast("int")).alias("failed"),
        F.sum(ok.cast("int")).alias("ok"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    headers = per_page.groupBy("run_date", "window_end").agg(
        F.count_distinct("request_id").alias("requests"),
        F.sum("attempts").cast("bigint").alias("attempts"),
        F.sum("failed").cast("bigint").alias("failed"),
        F.sum((F.col("ok") >= 2).cast("int")).cast("bigint").alias("repeated_pages"),
        F.min("first_fetch").alias("first_fetch"),
        F.max("last_fetch").alias("last_fetch"),
    )
    d = docs(spark, tables)
    per_doc = d.groupBy("run_date", "window_end", *DOC_KEY).agg(F.count(F.lit(1)).alias("n"))
    doc_counts = per_doc.groupBy("run_date", "window_end").agg(
        F.sum("n").cast("bigint").alias("document_rows"), F.count(F.lit(1)).alias("documents")
    )
    joined = headers.join(doc_counts, ["run_date", "window_end"], "left")
    return joined.select(
        "run_date", "window_end", "requests", "attempts", "failed", "repeated_pages",
        F.coalesce("document_rows", F.lit(0)).alias("document_rows"),
        F.coalesce("documents", F.lit(0)).alias("documents"),
        "first_fetch", "last_fetch",
    )


def latest_run_per_window(spark: SparkSession, tables: str) -> DataFrame:
    """Per window: how many runs fetched it, the latest run, and that run's documents."""
    d = docs(spark, tables)
    per_run = d.groupBy("window_end", "run_date").agg(
        F.count_distinct(*DOC_KEY).alias("documents"), F.count_distinct("patent_number").alias("numbers")
    )
    return per_run.groupBy("window_end").agg(
        F.count(F.lit(1)).alias("runs"),
        F.max("run_date").alias("latest_run_date"),
        F.max_by("documents", "run_date").alias("documents"),
        F.max_by("numbers", "run_date").alias("numbers"),
    )


def window_volume(spark: SparkSession, tables: str) -> DataFrame:
    """Per window: rows, distinct documents and patents, late, undated and typed rows."""
    d = docs(spark, tables)
    date = iso_date("patent_date")
    return d.groupBy("window_end").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(*DOC_KEY).alias("documents"),
        F.count_distinct("patent_number").alias("patents"),
        F.count(F.when(date < window_start("window_end"), 1)).alias("late"),
        F.count(F.when(date.isNull(), 1)).alias("undated"),
        F.count(F.when(F.col("patent_type") == "utility", 1)).alias("utility"),
        F.count(F.when(F.col("patent_type") == "design", 1)).alias("design"),
    )


def patent_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Patents received in two or more distinct versions (scalars plus child arrays).

    Versions are compared by a SHA-256 of all their fields, so no abstracts are shuffled:
    rows are first reduced to distinct (patent, digest) pairs, then counted per patent.
    """
    d = docs(spark, tables).where(F.col("patent_number").isNotNull())
    version = F.struct(*[c for c in PATENT_FIELDS if c != "patent_number"], "assignees", "inventors", "cpcs")
    digest = F.sha2(F.to_json(version, {"ignoreNullFields": "false"}), 256)
    per_version = d.groupBy("patent_number", digest.alias("digest")).agg(
        F.min(F.get(F.col("assignees.assignee_id"), 0)).alias("first_assignee"),
        F.min("run_date").alias("first_run"),
        F.max("run_date").alias("last_run"),
        F.collect_set("window_end").alias("windows"),
    )
    per_patent = per_version.groupBy("patent_number").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("first_run").alias("first_run"),
        F.max("last_run").alias("last_run"),
        F.array_size(F.array_distinct(F.flatten(F.collect_list("windows")))).cast("bigint").alias("windows"),
        F.count_distinct(F.struct("first_assignee")).alias("assignee_versions"),
    )
    return per_patent.where(F.col("versions") >= 2).select(
        "patent_number", "versions", "first_run", "last_run", "windows", (F.col("assignee_versions") > 1).alias("assignee_changed")
    )


def dimension_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Assignee and inventor ids whose records disagree in a field other than the sequence."""
    d = docs(spark, tables)
    parts = []
    for child, fields, names in (
        (ASSIGNEE, ASSIGNEE_FIELDS, ["organization"]),
        (INVENTOR, INVENTOR_FIELDS, ["first_name", "last_name"]),
    ):
        recs = child_records(d, child).where(F.col("id").isNotNull())
        variant = F.struct(*[c for c in fields if c not in ("sequence", "id")])
        per_variant = recs.groupBy("id", variant.alias("v")).agg(F.lit(1).alias("one"))
        per_id = per_variant.groupBy("id").agg(
            F.count(F.lit(1)).alias("variants"),
            F.count_distinct("v.location_id").alias("location_ids"),
            F.count_distinct(F.struct(*[F.col("v").getField(n) for n in names])).alias("names"),
        )
        parts.append(per_id.where(F.col("variants") >= 2).select(F.lit(child.table).alias("kind"), "id", "variants", "location_ids", "names"))
    return parts[0].unionByName(parts[1])


def numeric_field_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Per number field: whole numbers, nulls, unreadable values, and the valid range."""
    d = docs(spark, tables).select(*NUMERIC_FIELDS)
    long = d.unpivot([], NUMERIC_FIELDS, "field", "value")
    valid = F.coalesce(F.col("value").rlike(WHOLE_NUMBER_PATTERN), F.lit(False))
    number = F.when(valid, F.col("value").try_cast("bigint"))
    return long.groupBy("field").agg(
        F.count(F.when(valid, 1)).alias("valid"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("nulls"),
        F.count(F.when(F.col("value").isNotNull() & ~valid, 1)).alias("invalid"),
        F.min(number).alias("min_value"),
        F.max(number).alias("max_value"),
    )


def document_reasons(documents: DataFrame) -> DataFrame:
    """Add ``reasons``: the load rules a document row breaks, in a fixed order."""
    date = iso_date("patent_date")
    rules = [
        ("no_number", F.col("patent_number").isNull() | ~F.col("patent_number").rlike(r"\S")),
        ("bad_date", date.isNull()),
        ("outside_window", date.isNotNull() & ((date < window_start("window_end")) | (date >= iso_date("window_end")))),
        ("no_assignee", F.coalesce(F.array_size("assignees"), F.lit(0)) == 0),
        ("no_inventor", F.coalesce(F.array_size("inventors"), F.lit(0)) == 0),
    ]
    codes = F.array(*[F.when(cond, F.lit(code)) for code, cond in rules])
    return documents.withColumn("reasons", F.filter(codes, lambda c: c.isNotNull()))


def validate_documents(spark: SparkSession, tables: str, quarantine_path: str | None = None) -> DataFrame:
    """Rows that break a load rule, with their reasons; they are written to a quarantine
    table and the passing rows are what a load should read."""
    checked = document_reasons(docs(spark, tables))
    failing = checked.where(F.array_size("reasons") > 0).select("request_id", "page", "position", "patent_number", "patent_date", "reasons")
    target = quarantine_path or f"{new_run_dir(spark, 'validate_documents')}/quarantine"
    failing.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def passing_documents(documents: DataFrame) -> DataFrame:
    """The rows that break no load rule."""
    return document_reasons(documents).where(F.array_size("reasons") == 0).drop("reasons")


def passing_documents_job(spark: SparkSession, tables: str) -> DataFrame:
    """The received rows a quarantining load passes on: every row that breaks no load
    rule (number present, valid date inside its window, at least one assignee and one
    inventor), repeated rows kept."""
    return passing_documents(docs(spark, tables)).select("request_id", "page", "position", "patent_number", "patent_date")


def approx_distinct_inventors_per_window(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct inventor ids per window (HyperLogLog++, relative std ``rsd``)."""
    ids = docs(spark, tables).select("window_end", F.explode_outer(F.col("inventors.inventor_id")).alias("inventor_id"))
    return ids.groupBy("window_end").agg(F.approx_count_distinct("inventor_id", rsd).alias("inventors"))


def approx_claims_quantiles(spark: SparkSession, tables: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of claim counts per patent type.

    ``percentile_approx`` keeps a mergeable sketch per group; its rank error is at most
    ``1/accuracy`` of the group size.
    """
    d = docs(spark, tables)
    claims = d.select("patent_type", F.when(F.col("patent_num_claims").rlike(UNSIGNED_PATTERN), F.col("patent_num_claims").try_cast("bigint")).alias("v"))
    q = claims.where(F.col("v").isNotNull()).groupBy("patent_type").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("v", [0.5, 0.9], accuracy).alias("q")
    )
    return q.select("patent_type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def co_assignee_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Patents shared by each unordered pair of assignee ids, from the full arrays.

    Pairs are formed inside one document's own assignee list (a handful of ids), never
    across documents; repeated deliveries are removed as (pair, patent) before counting.
    """
    d = docs(spark, tables).where(F.col("patent_number").isNotNull())
    ids = F.array_sort(F.array_distinct(F.filter(F.col("assignees.assignee_id"), lambda v: v.isNotNull())))
    with_ids = d.select("patent_number", ids.alias("ids")).where(F.array_size("ids") >= 2)
    pairs = F.flatten(
        F.transform(
            "ids",
            lambda a, i: F.transform(F.slice("ids", i + 2, F.array_size("ids")), lambda b: F.struct(a.alias("assignee_a"), b.alias("assignee_b"))),
        )
    )
    exploded = with_ids.select("patent_number", F.inline(pairs))
    return exploded.distinct().groupBy("assignee_a", "assignee_b").agg(F.count(F.lit(1)).alias("patents"))


# Reference SQL (DuckDB) for the jobs above.

PAGE_COMPLETENESS_SQL = """
WITH per_page AS (
  SELECT request_id, page, max(CASE WHEN status = 200 THEN count END) AS page_count,
         max(CASE WHEN status = 200 THEN total_patent_count END) AS page_total,
         max(CASE WHEN status = 200 THEN 1 ELSE 0 END) AS has_ok, sum(CASE WHEN status <> 200 THEN 1 ELSE 0 END) AS failed,
         max(run_date) AS run_date, max(window_end) AS window_end
  FROM page_headers GROUP BY request_id, page)
SELECT request_id, max(run_date) AS run_date, max(window_end) AS window_end, CAST(sum(has_ok) AS BIGINT) AS pages,
       CAST(sum(failed) AS BIGINT) AS failed_attempts, CAST(coalesce(sum(page_count), 0) AS BIGINT) AS received,
       max(page_total) AS total, coalesce(coalesce(sum(page_count), 0) = max(page_total), false) AS complete
FROM per_page GROUP BY request_id
"""

PAGE_FETCH_AUDIT_SQL = """
WITH h AS (
  SELECT run_date, window_end, count(DISTINCT request_id) AS requests, count(*) AS attempts,
         count(*) FILTER (WHERE status <> 200) AS failed, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
  FROM page_headers GROUP BY run_date, window_end),
r AS (
  SELECT run_date, window_end, count(*) AS repeated_pages FROM (
    SELECT run_date, window_end, request_id, page FROM page_headers WHERE status = 200
    GROUP BY ALL HAVING count(*) >= 2) GROUP BY ALL),
d AS (
  SELECT run_date, window_end, count(*) AS document_rows,
         count(DISTINCT (request_id, page, position)) AS documents FROM patent_docs GROUP BY ALL)
SELECT h.run_date, h.window_end, h.requests, h.attempts, h.failed, coalesce(r.repeated_pages, 0) AS repeated_pages,
       coalesce(d.document_rows, 0) AS document_rows, coalesce(d.documents, 0) AS documents, h.first_fetch, h.last_fetch
FROM h LEFT JOIN r USING (run_date, window_end) LEFT JOIN d USING (run_date, window_end)
"""

LATEST_RUN_PER_WINDOW_SQL = """
WITH runs AS (SELECT window_end, count(DISTINCT run_date) AS runs, max(run_date) AS latest_run_date FROM patent_docs GROUP BY window_end)
SELECT r.window_end, r.runs, r.latest_run_date,
       count(DISTINCT (d.request_id, d.page, d.position)) AS documents, count(DISTINCT d.patent_number) AS numbers
FROM runs r JOIN patent_docs d ON d.window_end = r.window_end AND d.run_date = r.latest_run_date
GROUP BY r.window_end, r.runs, r.latest_run_date
"""

WINDOW_VOLUME_SQL = f"""
SELECT window_end, count(*) AS rows, count(DISTINCT (request_id, page, position)) AS documents,
       count(DISTINCT patent_number) AS patents,
       count(*) FILTER (WHERE {iso_date_sql('patent_date')} < CAST(CAST(window_end AS DATE) - INTERVAL 3 MONTH AS DATE)) AS late,
       count(*) FILTER (WHERE {iso_date_sql('patent_date')} IS NULL) AS undated,
       count(*) FILTER (WHERE patent_type = 'utility') AS utility,
       count(*) FILTER (WHERE patent_type = 'design') AS design
FROM patent_docs GROUP BY window_end
"""

PATENT_REVISIONS_SQL = f"""
WITH v AS (
  SELECT patent_number, {', '.join(c for c in PATENT_FIELDS if c != 'patent_number')}, assignees, inventors, cpcs,
         min(run_date) AS first_run, max(run_date) AS last_run
  FROM patent_docs WHERE patent_number IS NOT NULL GROUP BY ALL),
per AS (
  SELECT patent_number, count(*) AS versions, min(first_run) AS first_run, max(last_run) AS last_run,
         count(DISTINCT row(assignees[1].assignee_id)) AS a0
  FROM v GROUP BY patent_number HAVING count(*) >= 2),
w AS (SELECT patent_number, count(DISTINCT window_end) AS windows FROM patent_docs GROUP BY patent_number)
SELECT per.patent_number, versions, first_run, last_run, w.windows, a0 > 1 AS assignee_changed
FROM per JOIN w USING (patent_number)
"""


def _conflicts_sql(kind: str, fields: list[str], names: str) -> str:
    rest = ", ".join(f"r.{kind}_{f} AS {f}" for f in fields if f not in ("sequence", "id"))
    return f"""
SELECT '{kind}' AS kind, id, count(*) AS variants, count(DISTINCT location_id) AS location_ids,
       count(DISTINCT {names}) AS names
FROM (SELECT DISTINCT r.{kind}_id AS id, {rest} FROM {children_sql(kind + 's', 'patent_number')} WHERE r.{kind}_id IS NOT NULL)
GROUP BY id HAVING count(*) >= 2
"""


DIMENSION_CONFLICTS_SQL = (
    _conflicts_sql("assignee", ASSIGNEE_FIELDS, "row(organization)")
    + " UNION ALL "
    + _conflicts_sql("inventor", INVENTOR_FIELDS, "row(first_name, last_name)")
)

NUMERIC_FIELD_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{f}' AS field,
       count(*) FILTER (WHERE regexp_full_match({f}, '-?[0-9]+')) AS valid,
       count(*) FILTER (WHERE {f} IS NULL) AS nulls,
       count(*) FILTER (WHERE {f} IS NOT NULL AND NOT regexp_full_match({f}, '-?[0-9]+')) AS invalid,
       min(CASE WHEN regexp_full_match({f}, '-?[0-9]+') THEN TRY_CAST({f} AS BIGINT) END) AS min_value,
       max(CASE WHEN regexp_full_match({f}, '-?[0-9]+') THEN TRY_CAST({f} AS BIGINT) END) AS max_value
FROM patent_docs"""
    for f in NUMERIC_FIELDS
)

VALIDATE_DOCUMENTS_SQL = f"""
WITH r AS (
  SELECT request_id, page, position, patent_number, patent_date, list_filter([
    CASE WHEN patent_number IS NULL OR trim(patent_number) = '' THEN 'no_number' END,
    CASE WHEN {iso_date_sql('patent_date')} IS NULL THEN 'bad_date' END,
    CASE WHEN {iso_date_sql('patent_date')} < CAST(CAST(window_end AS DATE) - INTERVAL 3 MONTH AS DATE)
           OR {iso_date_sql('patent_date')} >= CAST(window_end AS DATE) THEN 'outside_window' END,
    CASE WHEN coalesce(len(assignees), 0) = 0 THEN 'no_assignee' END,
    CASE WHEN coalesce(len(inventors), 0) = 0 THEN 'no_inventor' END], lambda x: x IS NOT NULL) AS reasons
  FROM patent_docs)
SELECT * FROM r WHERE len(reasons) > 0
"""

PASSING_DOCUMENTS_SQL = f"""
SELECT request_id, page, position, patent_number, patent_date FROM patent_docs
WHERE patent_number IS NOT NULL AND trim(patent_number) <> ''
  AND {iso_date_sql('patent_date')} >= CAST(CAST(window_end AS DATE) - INTERVAL 3 MONTH AS DATE)
  AND {iso_date_sql('patent_date')} < CAST(window_end AS DATE)
  AND coalesce(len(assignees), 0) > 0 AND coalesce(len(inventors), 0) > 0
"""

CO_ASSIGNEE_PAIRS_SQL = """
WITH r AS (SELECT row_number() OVER () AS rid, patent_number, assignees FROM patent_docs WHERE patent_number IS NOT NULL),
ids AS (SELECT DISTINCT rid, patent_number, u.a.assignee_id AS id FROM r, unnest(r.assignees) AS u(a)
        WHERE u.a.assignee_id IS NOT NULL)
SELECT x.id AS assignee_a, y.id AS assignee_b, count(DISTINCT x.patent_number) AS patents
FROM ids x JOIN ids y ON x.rid = y.rid AND x.id < y.id
GROUP BY x.id, y.id
"""

"""Jobs over the stored tables: keep-last cleanup, key checks and dashboard reports.

Dashboards read only the newest stored row per key. They aggregate the large patent
table down to (link value, group) counts *before* joining a dimension, so a first
assignee that holds a large share of all patents is collapsed map-side and never skews
the join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestnorm.functions.dates import iso_date, quarter_start
from nestnorm.functions.numbers import whole_number
from nestnorm.operators import checks
from nestnorm.operators.merge import keep_last
from nestnorm.operators.selection import match_terms
from nestnorm.plans.oracle_sql import TERMS_CTE, iso_date_sql, latest_sql
from nestnorm.session import new_run_dir
from nestnorm.sources.tables import read_table, table_path
from nestnorm.sources.versioned import VersionedTables

# Stored tables and the key that must be unique in each.
STORE_KEYS = {"patent_store": "patent_number", "assignee_store": "id", "inventor_store": "id", "cpc_store": "group_id"}

# Link columns of the stored fact table and the stored dimension they point to.
LINKS = [("assignee_0_id", "assignee_store", "id"), ("inventor_0_id", "inventor_store", "id"), ("cpc_0_group_id", "cpc_store", "group_id")]


def latest_rows(df: DataFrame, key: str, columns: list[str], order_col: str = "row_pos") -> DataFrame:
    """Per non-null key, the listed columns of the row with the highest ``order_col``."""
    best = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max_by(F.struct(*columns), F.col(order_col)).alias("_b"))
    return best.select(key, *[F.col("_b").getField(c).alias(c) for c in columns])


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# --- keep-last cleanup ----------------------------------------------------------------

def _keep_last_store(spark: SparkSession, tables: str, store: str) -> DataFrame:
    """Remove older duplicates of a stored table and publish the result as a new version.

    The published table is replaced only after the new version is completely written.
    """
    key = STORE_KEYS[store]
    versions = VersionedTables(spark, new_run_dir(spark, f"keep_last_{store}"))
    versions.publish(store, table_path(tables, store))
    current = versions.read(store)
    path = versions.write(store, keep_last(current, [key], "row_pos"))
    versions.publish(store, path)
    return versions.read(store).select(*current.columns)


def keep_last_patent_store(spark: SparkSession, tables: str) -> DataFrame:
    """The stored patent table with only the last appended row per patent number."""
    return _keep_last_store(spark, tables, "patent_store")


def keep_last_assignee_store(spark: SparkSession, tables: str) -> DataFrame:
    """The stored assignee table with only the last appended row per id."""
    return _keep_last_store(spark, tables, "assignee_store")


def keep_last_inventor_store(spark: SparkSession, tables: str) -> DataFrame:
    """The stored inventor table with only the last appended row per id."""
    return _keep_last_store(spark, tables, "inventor_store")


def keep_last_cpc_store(spark: SparkSession, tables: str) -> DataFrame:
    """The stored classification table with only the last appended row per group."""
    return _keep_last_store(spark, tables, "cpc_store")


# --- key checks -----------------------------------------------------------------------

def unique_key_check(spark: SparkSession, tables: str, must_pass: bool = False) -> DataFrame:
    """Per stored table, the size of a duplicate non-null key group, or 0.

    With ``must_pass`` a table that does not pass raises ``CheckFailed``, which stops the
    load that asked for the check.
    """
    report = _union([checks.unique_key_check(read_table(spark, tables, t), k, t) for t, k in STORE_KEYS.items()])
    if must_pass:
        checks.require(report)
    return report


def duplicate_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Every non-null key held by two or more rows of a stored table."""
    return _union([checks.duplicate_keys(read_table(spark, tables, t), k, t) for t, k in STORE_KEYS.items()])


def null_key_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Stored rows with a null key, per table and load."""
    return _union([checks.null_key_rows(read_table(spark, tables, t), k, t) for t, k in STORE_KEYS.items()])


def link_integrity_check(spark: SparkSession, tables: str) -> DataFrame:
    """Link values of the stored patent table that match no row of their dimension.

    Link values are counted first (one row per distinct value), then anti-joined with the
    distinct dimension keys, so a very common link value costs one row in the join.
    """
    patents = read_table(spark, tables, "patent_store")
    parts = []
    for link, dim, dim_key in LINKS:
        used = patents.where(F.col(link).isNotNull()).groupBy(F.col(link).alias("value")).agg(F.count(F.lit(1)).alias("patents"))
        keys = read_table(spark, tables, dim).select(F.col(dim_key).alias("value")).where(F.col("value").isNotNull()).distinct()
        parts.append(used.join(keys, "value", "left_anti").select(F.lit(link).alias("link_column"), "value", "patents"))
    return _union(parts)


# --- dashboards -----------------------------------------------------------------------

def _latest_patents(spark: SparkSession, tables: str, columns: list[str]) -> DataFrame:
    return latest_rows(read_table(spark, tables, "patent_store"), "patent_number", columns)


def patents_per_assignee_quarter(spark: SparkSession, tables: str) -> DataFrame:
    """Stored patents per first assignee and issue quarter, with the organization name."""
    p = _latest_patents(spark, tables, ["assignee_0_id", "patent_date"])
    d = iso_date("patent_date")
    counts = (
        p.where(F.col("assignee_0_id").isNotNull() & d.isNotNull())
        .groupBy(F.col("assignee_0_id").alias("assignee_id"), quarter_start(d).alias("quarter_start"))
        .agg(F.count(F.lit(1)).alias("patents"))
    )
    orgs = latest_rows(read_table(spark, tables, "assignee_store"), "id", ["organization"]).withColumnRenamed("id", "assignee_id")
    return counts.join(orgs, "assignee_id", "left").select("assignee_id", "organization", "quarter_start", "patents")


def top_assignees_per_year(spark: SparkSession, tables: str, top: int = 10) -> DataFrame:
    """The ``top`` first assignees by stored patents in each four-digit issue year."""
    p = _latest_patents(spark, tables, ["assignee_0_id", "patent_year"])
    counts = (
        p.where(F.col("assignee_0_id").isNotNull() & F.col("patent_year").rlike(r"^[0-9]{4}\z"))
        .groupBy("patent_year", F.col("assignee_0_id").alias("assignee_id"))
        .agg(F.count(F.lit(1)).alias("patents"))
    )
    w = Window.partitionBy("patent_year").orderBy(F.col("patents").desc(), F.col("assignee_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("patent_year", "rank", "assignee_id", "patents")


def watchlist_term_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Stored patents per watchlist term and issue year, matched on the first assignee's
    organization. Patents are counted per (assignee, year) before the name lookup."""
    watchlist = read_table(spark, tables, "watchlist")
    p = _latest_patents(spark, tables, ["assignee_0_id", "patent_year"])
    counts = p.where(F.col("assignee_0_id").isNotNull()).groupBy("assignee_0_id", "patent_year").agg(F.count(F.lit(1)).alias("n"))
    orgs = latest_rows(read_table(spark, tables, "assignee_store"), "id", ["organization"])
    named = counts.join(orgs, counts["assignee_0_id"] == orgs["id"])
    hits = named.join(match_terms(orgs, "organization", watchlist), "organization")
    per_term = hits.groupBy("term_id", "patent_year").agg(F.sum("n").alias("patents"))
    return per_term.join(watchlist.select("term_id", "term"), "term_id").select("term_id", "term", "patent_year", "patents")


def patents_per_cpc_section_year(spark: SparkSession, tables: str) -> DataFrame:
    """Stored patents per section of their first classification and issue year."""
    p = _latest_patents(spark, tables, ["cpc_0_group_id", "patent_year"])
    counts = p.groupBy("cpc_0_group_id", "patent_year").agg(F.count(F.lit(1)).alias("n"))
    sections = latest_rows(read_table(spark, tables, "cpc_store"), "group_id", ["section_id"])
    joined = counts.join(sections, counts["cpc_0_group_id"] == sections["group_id"], "left")
    return joined.groupBy("section_id", "patent_year").agg(F.sum("n").alias("patents"))


def inventor_country_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Stored inventors (newest row per id) per country and state."""
    inv = latest_rows(read_table(spark, tables, "inventor_store"), "id", ["country", "state"])
    return inv.groupBy("country", "state").agg(F.count(F.lit(1)).alias("inventors"))


def citation_leaders(spark: SparkSession, tables: str, top: int = 20) -> DataFrame:
    """The ``top`` most cited stored patents of each issue year."""
    p = _latest_patents(spark, tables, ["patent_year", "patent_title", "patent_num_cited_by_us_patents"])
    cited = p.withColumn("cited_by", whole_number("patent_num_cited_by_us_patents", signed=False)).where(F.col("cited_by").isNotNull())
    w = Window.partitionBy("patent_year").orderBy(F.col("cited_by").desc(), F.col("patent_number").asc())
    ranked = cited.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("patent_year", "rank", "patent_number", "patent_title", "cited_by")


def processing_time_by_type_year(spark: SparkSession, tables: str) -> DataFrame:
    """Average, minimum and maximum processing time per patent type and issue year."""
    p = _latest_patents(spark, tables, ["patent_type", "patent_year", "patent_processing_time"])
    days = p.withColumn("days", whole_number("patent_processing_time", signed=False)).where(F.col("days").isNotNull())
    return days.groupBy("patent_type", "patent_year").agg(
        F.count(F.lit(1)).alias("patents"),
        F.avg("days").alias("avg_days"),
        F.min("days").alias("min_days"),
        F.max("days").alias("max_days"),
    )


# Reference SQL (DuckDB) for the jobs above.

def _keep_last_sql(table: str, key: str) -> str:
    return f"SELECT * FROM {table} WHERE {key} IS NULL UNION ALL SELECT * FROM {latest_sql(table, key)}"


KEEP_LAST_PATENT_STORE_SQL = _keep_last_sql("patent_store", "patent_number")
KEEP_LAST_ASSIGNEE_STORE_SQL = _keep_last_sql("assignee_store", "id")
KEEP_LAST_INVENTOR_STORE_SQL = _keep_last_sql("inventor_store", "id")
KEEP_LAST_CPC_STORE_SQL = _keep_last_sql("cpc_store", "group_id")

UNIQUE_KEY_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{k}' AS key_column,
       coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1)), 0) AS observed,
       CAST(0 AS BIGINT) AS expected,
       coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1)), 0) = 0 AS passed"""
    for t, k in STORE_KEYS.items()
)

DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, count(*) AS n,
       min(load_label) AS first_label, max(load_label) AS last_label
FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"""
    for t, k in STORE_KEYS.items()
)

NULL_KEY_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, load_label, count(*) AS n FROM {t} WHERE {k} IS NULL GROUP BY load_label"
    for t, k in STORE_KEYS.items()
)

LINK_INTEGRITY_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{link}' AS link_column, {link} AS value, count(*) AS patents FROM patent_store p
WHERE {link} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{key} = p.{link}) GROUP BY {link}"""
    for link, dim, key in LINKS
)

PATENTS_PER_ASSIGNEE_QUARTER_SQL = f"""
WITH p AS {latest_sql('patent_store', 'patent_number')}, a AS {latest_sql('assignee_store', 'id')}
SELECT p.assignee_0_id AS assignee_id, any_value(a.organization) AS organization,
       CAST(date_trunc('quarter', {iso_date_sql('p.patent_date')}) AS DATE) AS quarter_start, count(*) AS patents
FROM p LEFT JOIN a ON a.id = p.assignee_0_id
WHERE p.assignee_0_id IS NOT NULL AND {iso_date_sql('p.patent_date')} IS NOT NULL
GROUP BY p.assignee_0_id, quarter_start
"""

TOP_ASSIGNEES_PER_YEAR_SQL = f"""
WITH p AS {latest_sql('patent_store', 'patent_number')},
c AS (SELECT patent_year, assignee_0_id AS assignee_id, count(*) AS patents FROM p
      WHERE assignee_0_id IS NOT NULL AND regexp_full_match(patent_year, '[0-9]{{4}}') GROUP BY ALL)
SELECT patent_year, CAST(rank AS INTEGER) AS rank, assignee_id, patents FROM (
  SELECT *, row_number() OVER (PARTITION BY patent_year ORDER BY patents DESC, assignee_id) AS rank FROM c)
WHERE rank <= 10
"""

WATCHLIST_TERM_COUNTS_SQL = f"""
WITH {TERMS_CTE}, p AS {latest_sql('patent_store', 'patent_number')}, a AS {latest_sql('assignee_store', 'id')}
SELECT t.term_id, t.term, p.patent_year, count(*) AS patents
FROM p JOIN a ON a.id = p.assignee_0_id JOIN terms t ON contains(lower(a.organization), t.t)
GROUP BY t.term_id, t.term, p.patent_year
"""

PATENTS_PER_CPC_SECTION_YEAR_SQL = f"""
WITH p AS {latest_sql('patent_store', 'patent_number')}, c AS {latest_sql('cpc_store', 'group_id')}
SELECT c.section_id, p.patent_year, count(*) AS patents
FROM p LEFT JOIN c ON c.group_id = p.cpc_0_group_id GROUP BY c.section_id, p.patent_year
"""

INVENTOR_COUNTRY_COUNTS_SQL = f"""
SELECT country, state, count(*) AS inventors FROM {latest_sql('inventor_store', 'id')} GROUP BY country, state
"""

CITATION_LEADERS_SQL = f"""
WITH p AS (SELECT *, CASE WHEN regexp_full_match(patent_num_cited_by_us_patents, '[0-9]+')
                      THEN TRY_CAST(patent_num_cited_by_us_patents AS BIGINT) END AS cited_by
           FROM {latest_sql('patent_store', 'patent_number')})
SELECT patent_year, CAST(rank AS INTEGER) AS rank, patent_number, patent_title, cited_by FROM (
  SELECT *, row_number() OVER (PARTITION BY patent_year ORDER BY cited_by DESC, patent_number) AS rank
  FROM p WHERE cited_by IS NOT NULL) WHERE rank <= 20
"""

PROCESSING_TIME_BY_TYPE_YEAR_SQL = f"""
WITH p AS (SELECT *, CASE WHEN regexp_full_match(patent_processing_time, '[0-9]+')
                      THEN TRY_CAST(patent_processing_time AS BIGINT) END AS days
           FROM {latest_sql('patent_store', 'patent_number')})
SELECT patent_type, patent_year, count(*) AS patents, avg(days) AS avg_days, min(days) AS min_days, max(days) AS max_days
FROM p WHERE days IS NOT NULL GROUP BY patent_type, patent_year
"""

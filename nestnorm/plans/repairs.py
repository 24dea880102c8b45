"""Comparing and repairing stored tables: against the landed archive, and by known names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestnorm.functions.text import normalize_term
from nestnorm.operators.merge import keep_last
from nestnorm.operators.normalize import child_records
from nestnorm.patents import ASSIGNEE, FACT_COLUMNS, INVENTOR
from nestnorm.plans.common import docs
from nestnorm.plans.full_runs import ARCHIVED_SQL, archived_documents
from nestnorm.plans.loading import STORE_SOURCES
from nestnorm.plans.oracle_sql import TRIM, children_sql, latest_sql
from nestnorm.plans.origin_store import OriginStore, rows_with_origin
from nestnorm.session import new_run_dir
from nestnorm.sources.tables import read_table

STATE = [c for c in FACT_COLUMNS if c != "patent_number"]


def _differing(a: str, b: str) -> Column:
    names = F.array(*[F.when(~F.col(a)[c].eqNullSafe(F.col(b)[c]), F.lit(c)) for c in sorted(STATE)])
    return F.filter(names, lambda c: c.isNotNull())


def audit_stored_patents(spark: SparkSession, tables: str) -> DataFrame:
    """Per patent, whether the stored row equals what was landed last, or how it differs.

    ``missing`` patents were landed but not stored, ``unlanded`` ones the other way round.
    ``stale`` rows equal an earlier landed document: a later load missed them.
    """
    landed = rows_with_origin(archived_documents(spark, tables))["patent"].select("patent_number", "origin", F.struct(*STATE).alias("state"))
    landed = landed.where(F.col("patent_number").isNotNull()).groupBy("patent_number").agg(
        F.max(F.struct("origin", "state")).alias("last"), F.collect_set("state").alias("states")
    )
    stored = keep_last(read_table(spark, tables, "patent_store").where(F.col("patent_number").isNotNull()), ["patent_number"])
    both = landed.select("patent_number", F.col("last.origin.run_date").alias("run_date"), F.col("last.state").alias("landed"), "states").join(
        stored.select("patent_number", F.struct(*STATE).alias("stored")), "patent_number", "full"
    )
    status = (
        F.when(F.col("stored").isNull(), "missing").when(F.col("landed").isNull(), "unlanded").when(F.col("stored").eqNullSafe(F.col("landed")), "same")
        .when(F.exists("states", lambda s: s.eqNullSafe(F.col("stored"))), "stale").otherwise("different")
    )
    fields = F.when(F.col("status").isin("stale", "different"), _differing("landed", "stored")).otherwise(F.array().cast("array<string>"))
    return both.withColumn("status", status).select("patent_number", "status", fields.alias("fields"), "run_date")


def withdraw_run(spark: SparkSession, tables: str, window_end: str = "2017-04-01", root: str | None = None) -> DataFrame:
    """Take a window's latest run back out of the tables and say what became of its patents.

    The four tables are built from the documents of all other runs, checked and published
    together. Patents that another run also holds are ``restored`` to its values, or were
    ``untouched`` if that run came later; the others are ``removed``.
    """
    documents = archived_documents(spark, tables)
    faulty = documents.where(F.col("window_end") == window_end).agg(F.max("run_date")).first()[0]
    out = (F.col("window_end") == window_end) & F.col("run_date").eqNullSafe(F.lit(faulty))
    store = OriginStore(spark, f"{root or new_run_dir(spark, 'withdraw_run')}/store")
    store.merge(rows_with_origin(documents.where(~out)))
    store.publish(withdrawn=[faulty, window_end])
    gone = rows_with_origin(documents.where(out))["patent"].where(F.col("patent_number").isNotNull())
    gone = gone.groupBy("patent_number").agg(F.max("origin").alias("withdrawn"))
    left = gone.join(store.read("patent"), "patent_number", "left")
    action = F.when(F.col("origin").isNull(), "removed").when(F.col("origin") > F.col("withdrawn"), "untouched").otherwise("restored")
    return left.select("patent_number", action.alias("action"), "origin.run_date", "origin.window_end", *STATE)


def repair_null_ids(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Give stored rows without an id the one id that is known under their names.

    Ids are known from the store itself and from all received documents. Names are compared
    without case and outer white space. Rows whose names have no id or several stay as they
    are. Both repaired tables are written, with the last appended row for each id.
    """
    out, reports = root or new_run_dir(spark, "repair_null_ids"), []
    for child, names in ((ASSIGNEE, ["organization", "first_name", "last_name"]), (INVENTOR, ["first_name", "last_name"])):
        keys = {f"_{n}": F.lower(normalize_term(F.coalesce(n, F.lit("")))) for n in names}
        stored = read_table(spark, tables, STORE_SOURCES[child.table]).withColumns(keys)
        known = child_records(docs(spark, tables), child).withColumns(keys).select("id", *keys).unionByName(stored.select("id", *keys))
        known = known.where(F.col("id").isNotNull() & (F.concat(*keys) != "")).distinct()
        found = known.groupBy(*keys).agg(F.count(F.lit(1)).alias("candidates"), F.min("id").alias("only"))
        lost = stored.where(F.col("id").isNull()).join(found, list(keys), "left").withColumn("candidates", F.coalesce("candidates", F.lit(0)))
        lost = lost.withColumn("id", F.when(F.col("candidates") == 1, F.col("only")))
        repaired = stored.where(F.col("id").isNotNull()).drop(*keys).unionByName(lost.drop(*keys, "candidates", "only"))
        keep_last(repaired, ["id"]).write.parquet(f"{out}/{child.table}")
        reports.append(lost.select(F.lit(child.table).alias("table_name"), "row_pos", F.col("candidates").cast("bigint"), "id"))
    return reports[0].unionByName(reports[1])


# Reference SQL (DuckDB).

_RECORD = "{" + ", ".join(f"'{c}': {c}" for c in STATE) + "}"

AUDIT_STORED_PATENTS_SQL = f"""
WITH l AS (SELECT patent_number, run_date, {_RECORD} AS state, age FROM ({ARCHIVED_SQL}) WHERE patent_number IS NOT NULL),
s AS (SELECT patent_number, {_RECORD} AS stored FROM {latest_sql('patent_store', 'patent_number')}),
j AS (SELECT patent_number, run_date, state, stored, CASE WHEN s.patent_number IS NULL THEN 'missing' WHEN l.patent_number IS NULL THEN 'unlanded'
        WHEN state IS NOT DISTINCT FROM stored THEN 'same'
        WHEN EXISTS (SELECT 1 FROM l o WHERE o.patent_number = s.patent_number AND o.state IS NOT DISTINCT FROM s.stored) THEN 'stale' ELSE 'different' END AS status
      FROM (SELECT * FROM l WHERE age = 1) l FULL JOIN s USING (patent_number))
SELECT patent_number, status, CASE WHEN status IN ('stale', 'different')
  THEN list_filter([{', '.join(f"CASE WHEN state.{c} IS DISTINCT FROM stored.{c} THEN '{c}' END" for c in sorted(STATE))}], lambda x: x IS NOT NULL) ELSE [] END AS fields, run_date
FROM j
"""

WITHDRAW_RUN_SQL = f"""
WITH d AS ({ARCHIVED_SQL}), f AS (SELECT max(run_date) AS r FROM d WHERE window_end = '2017-04-01'),
g AS (SELECT patent_number, min(age) AS age FROM d WHERE window_end = '2017-04-01' AND run_date = (SELECT r FROM f) AND patent_number IS NOT NULL GROUP BY 1),
o AS (SELECT * FROM d WHERE NOT (window_end = '2017-04-01' AND run_date = (SELECT r FROM f)) QUALIFY row_number() OVER (PARTITION BY patent_number ORDER BY age) = 1)
SELECT patent_number, CASE WHEN o.age IS NULL THEN 'removed' WHEN o.age < g.age THEN 'untouched' ELSE 'restored' END AS action,
       run_date, window_end, {', '.join(STATE)}
FROM g LEFT JOIN o USING (patent_number)
"""


def _repaired_sql(name: str, names: list[str]) -> str:
    def keys(prefix: str) -> str:
        return ", ".join(f"lower({TRIM.replace('term', f"coalesce({prefix}{n}, '')")}) AS k{i}" for i, n in enumerate(names))

    same, some = " AND ".join(f"k.k{i} = l.k{i}" for i in range(len(names))), " || ".join(f"l.k{i}" for i in range(len(names)))
    return f"""SELECT '{name}' AS table_name, row_pos, count(DISTINCT k.id) AS candidates, CASE WHEN count(DISTINCT k.id) = 1 THEN min(k.id) END AS id
FROM (SELECT row_pos, {keys('')} FROM {name}_store WHERE id IS NULL) l
LEFT JOIN (SELECT id, {keys('')} FROM {name}_store UNION SELECT r.{name}_id, {keys(f'r.{name}_')} FROM {children_sql(name + 's', 'page')}) k
  ON {same} AND {some} <> '' AND k.id IS NOT NULL GROUP BY row_pos"""


REPAIR_NULL_IDS_SQL = f"{_repaired_sql('assignee', ['organization', 'first_name', 'last_name'])} UNION ALL {_repaired_sql('inventor', ['first_name', 'last_name'])}"

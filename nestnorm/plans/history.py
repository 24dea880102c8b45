"""What loads did over time: every patent's past values, and the effect of every batch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestnorm.operators.merge import dedup
from nestnorm.operators.normalize import fact_table
from nestnorm.patents import FACT_COLUMNS, PATENT, PATENT_FIELDS, TABLE_KEYS
from nestnorm.plans.common import docs
from nestnorm.plans.loading import STORE_SOURCES
from nestnorm.plans.oracle_sql import children_sql
from nestnorm.plans.origin_store import OriginStore, batch_keys, rows_with_origin, stored_with_origin
from nestnorm.session import new_run_dir
from nestnorm.sources.tables import read_table

STATE = [c for c in FACT_COLUMNS if c != "patent_number"]


def patent_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every version of every patent, with the runs between which its values held.

    Loads keep the newest values only. Here a run's newest row for a patent is compared with
    that of the run before; a version begins where they differ. The table as of a run are the
    rows with ``valid_from`` up to it and ``valid_to`` after it or null.
    """
    place = ["run_date", "window_end", "request_id", "page", "position"]
    rows = fact_table(docs(spark, tables), PATENT, keep=place).select(*place, *FACT_COLUMNS).where(F.col("patent_number").isNotNull())
    newest = dedup(rows, ["patent_number", "run_date"], order_by=[F.col(c) for c in place[1:]], columns=["patent_number", "run_date", *STATE])
    # A patent has at most one row for each run here.
    runs = Window.partitionBy("patent_number").orderBy("run_date")
    state = newest.withColumn("before", F.lag(F.struct(*STATE)).over(runs))
    differs: list[Column] = [F.when(~F.col(c).eqNullSafe(F.col("before")[c]), F.lit(c)) for c in sorted(STATE)]
    names = F.filter(F.array(*differs), lambda c: c.isNotNull())
    first = F.col("before").isNull()
    state = state.withColumn("changed", F.when(first, F.array().cast("array<string>")).otherwise(names))
    versions = state.where(first | (F.size("changed") > 0))
    return versions.select(
        "patent_number", F.row_number().over(runs).alias("version"), F.col("run_date").alias("valid_from"),
        F.lead("run_date").over(runs).alias("valid_to"), "changed", *STATE,
    )


def batch_effects(name: str, stored: DataFrame, rows: DataFrame, batches: DataFrame) -> DataFrame:
    """What each batch adds to, replaces in and leaves of one table, without applying any.

    A key that a batch brings replaces a row if an earlier batch or the store had it. The
    first batch also removes older duplicates that the store holds, whatever their keys.
    Only counts per batch are summed up one after the other.
    """
    key, runs = TABLE_KEYS[name], ["run_date", "window_end"]
    appended = rows.select(F.col("origin.run_date").alias("run_date"), F.col("origin.window_end").alias("window_end"), *batch_keys(name))
    if name != "patent":
        appended = appended.distinct()
    per_key = appended.groupBy(*runs, key).agg(F.count(F.lit(1)).alias("n"))
    old = stored.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    held = old.select(F.lit(None).cast("string").alias("run_date"), F.lit(None).cast("string").alias("window_end"), key, F.lit(0).alias("n"))
    # A key has one row for the store and one for each batch.
    earlier = F.row_number().over(Window.partitionBy(key).orderBy(*runs)) > 1
    seen = per_key.where(F.col(key).isNotNull()).unionByName(held).withColumn("seen", earlier).where("run_date IS NOT NULL")
    seen = seen.unionByName(per_key.where(F.col(key).isNull()).withColumn("seen", F.lit(None).cast("boolean")))
    counts = seen.groupBy(*runs).agg(
        F.sum("n").alias("appended"), F.count_if("seen").alias("again"),
        F.coalesce(F.sum(F.when(F.col("seen").isNull(), F.col("n")).otherwise(1)), F.lit(0)).alias("stay"),
    )
    given, spare = stored.groupBy(key).agg(F.count(F.lit(1)).alias("n")).agg(F.sum("n"), F.sum(F.when(F.col(key).isNotNull(), F.col("n") - 1))).first()
    # From here on there is one row for each batch.
    ordered = Window.orderBy(*runs)
    sums = F.broadcast(batches).join(counts, runs, "left").na.fill(0)
    sums = sums.withColumn("replaced", F.col("again") + F.when(F.row_number().over(ordered) == 1, F.lit(spare or 0)).otherwise(0))
    after = F.lit(given or 0) + F.sum(F.col("stay") - F.col("replaced")).over(ordered)
    sums = sums.withColumn("rows_after", after).withColumn("kept", F.col("rows_after") - F.col("stay"))
    return sums.select(*runs, F.lit(name).alias("table_name"), *[F.col(c).cast("bigint") for c in ("appended", "replaced", "kept", "rows_after")])


def load_history(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Apply every received batch to the stored tables and record what each did to each table.

    All batches are merged at once, since merges don't depend on order. The history is
    stored next to the tables, in a folder for each batch.
    """
    received, out = docs(spark, tables), root or new_run_dir(spark, "load_history")
    stored = {name: read_table(spark, tables, source) for name, source in STORE_SOURCES.items()}
    rows, batches = rows_with_origin(received), received.select("run_date", "window_end").distinct()
    effects = [batch_effects(name, stored[name], rows[name], batches) for name in TABLE_KEYS]
    reduce(DataFrame.unionByName, effects).coalesce(1).write.partitionBy("run_date", "window_end").parquet(f"{out}/history")
    store = OriginStore(spark, f"{out}/store")
    store.merge({name: stored_with_origin(df).unionByName(rows[name]) for name, df in stored.items()})
    store.publish()
    schema = "table_name string, appended bigint, replaced bigint, kept bigint, rows_after bigint, run_date string, window_end string"
    history = spark.read.schema(schema).parquet(f"{out}/history")
    return history.select("run_date", "window_end", "table_name", "appended", "replaced", "kept", "rows_after")


# Reference SQL (DuckDB).

_STATE_SQL = ", ".join(PATENT_FIELDS) + ", assignees[1].assignee_id AS assignee_0_id, inventors[1].inventor_id AS inventor_0_id, cpcs[1].cpc_group_id AS cpc_0_group_id"

PATENT_HISTORY_SQL = f"""
WITH d AS (SELECT run_date, window_end, request_id, page, position, {_STATE_SQL} FROM patent_docs WHERE patent_number IS NOT NULL),
n AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY patent_number, run_date ORDER BY window_end DESC, request_id DESC, page DESC, position DESC,
      {', '.join(f'{c} DESC NULLS LAST' for c in STATE)}) = 1),
c AS (SELECT *, lag(run_date) OVER w IS NULL AS first_one,
      list_filter([{', '.join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in sorted(STATE))}], lambda x: x IS NOT NULL) AS names
      FROM n WINDOW w AS (PARTITION BY patent_number ORDER BY run_date)),
v AS (SELECT * FROM c WHERE first_one OR len(names) > 0)
SELECT patent_number, CAST(row_number() OVER w AS INTEGER) AS version, run_date AS valid_from, lead(run_date) OVER w AS valid_to,
       CASE WHEN first_one THEN [] ELSE names END AS changed, {', '.join(STATE)}
FROM v WINDOW w AS (PARTITION BY patent_number ORDER BY run_date)
"""


def _effects_sql(name: str, key: str, rows: str) -> str:
    """One table's history: rows still held after batch b are the last of their key up to b."""
    return f"""
SELECT b.run_date, b.window_end, '{name}' AS table_name,
  (SELECT count(*) FROM ({rows}) r WHERE (r.run_date, r.window_end) = (b.run_date, b.window_end)) AS appended,
  (SELECT count(*) FROM {name}_store WHERE {key} IS NULL) + (SELECT count(*) FROM ({rows}) r WHERE k IS NULL AND (r.run_date, r.window_end) <= (b.run_date, b.window_end))
  + (SELECT count(DISTINCT k) FROM (SELECT {key} AS k FROM {name}_store UNION ALL SELECT k FROM ({rows}) r WHERE (r.run_date, r.window_end) <= (b.run_date, b.window_end))) AS rows_after,
  (SELECT count(*) FROM ({rows}) r WHERE k IS NULL AND (r.run_date, r.window_end) = (b.run_date, b.window_end))
  + (SELECT count(DISTINCT k) FROM ({rows}) r WHERE (r.run_date, r.window_end) = (b.run_date, b.window_end)) AS stay,
  (SELECT count(*) FROM {name}_store) AS given
FROM (SELECT DISTINCT run_date, window_end FROM patent_docs) b"""


_APPENDED = {
    "patent": ("patent_number", "SELECT run_date, window_end, patent_number AS k FROM patent_docs"),
    "assignee": ("id", f"SELECT DISTINCT run_date, window_end, r.assignee_id AS k FROM {children_sql('assignees', 'run_date, window_end')}"),
    "inventor": ("id", f"SELECT DISTINCT run_date, window_end, r.inventor_id AS k FROM {children_sql('inventors', 'run_date, window_end')}"),
    "cpc": ("group_id", f"SELECT DISTINCT run_date, window_end, r.cpc_group_id AS k, r.cpc_section_id AS s FROM {children_sql('cpcs', 'run_date, window_end')}"),
}

LOAD_HISTORY_SQL = f"""
WITH e AS ({' UNION ALL '.join(_effects_sql(name, *parts) for name, parts in _APPENDED.items())})
SELECT run_date, window_end, table_name, appended,
       coalesce(lag(rows_after) OVER w, given) - (rows_after - stay) AS replaced, rows_after - stay AS kept, rows_after
FROM e WINDOW w AS (PARTITION BY table_name ORDER BY run_date, window_end)
"""

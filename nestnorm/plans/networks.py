"""Who works with whom, on what, and where people go next, from the full child arrays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestnorm.functions.dates import iso_date
from nestnorm.operators.components import components
from nestnorm.operators.selection import match_terms
from nestnorm.plans.common import docs
from nestnorm.plans.oracle_sql import TERMS_CTE, iso_date_sql
from nestnorm.session import new_run_dir
from nestnorm.sources.tables import read_table


def _ids(array: str, field: str) -> Column:
    """Distinct non-null ids of a document's child records; none for a null array."""
    found = F.array_distinct(F.filter(F.col(f"{array}.{field}"), lambda x: x.isNotNull()))
    return F.coalesce(found, F.array().cast("array<string>"))


def co_inventor_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Every inventor's cluster: all who are connected by joint patents, over any number of steps.

    For the clusters a document links its inventors to one of them; pairs are only formed
    within a document, to count direct co-inventors. Inventors without any stand alone.
    """
    teams = docs(spark, tables).select(_ids("inventors", "inventor_id").alias("team")).where(F.size("team") > 0).distinct()
    links = teams.select(F.explode("team").alias("a"), F.array_min("team").alias("b"))
    found = components(links, new_run_dir(spark, "co_inventor_clusters"))
    members = teams.select("team", F.explode("team").alias("inventor_id"))
    pairs = members.select("inventor_id", F.explode("team").alias("other")).distinct()
    direct = pairs.groupBy("inventor_id").agg((F.count(F.lit(1)) - 1).alias("co_inventors"))
    placed = direct.join(found.withColumnRenamed("node", "inventor_id"), "inventor_id", "left")
    placed = placed.withColumn("cluster_id", F.coalesce("component", "inventor_id"))
    sizes = placed.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return placed.join(sizes, "cluster_id").select("inventor_id", "cluster_id", "cluster_size", "co_inventors")


def inventor_careers(spark: SparkSession, tables: str) -> DataFrame:
    """For which assignees each inventor worked, from when to when, and who came next.

    The next assignee is found by one pass over the inventor's own dates, latest first: the
    earliest start after the day on which a stay ended.
    """
    d = docs(spark, tables).where(F.col("patent_number").isNotNull()).withColumn("day", iso_date("patent_date")).where("day IS NOT NULL")
    d = d.select("patent_number", "day", _ids("inventors", "inventor_id").alias("i"), _ids("assignees", "assignee_id").alias("assignees"))
    pairs = d.select("patent_number", "day", F.explode("i").alias("inventor_id"), "assignees").withColumn("assignee_id", F.explode("assignees"))
    stay = ["inventor_id", "assignee_id"]
    per_patent = pairs.groupBy(*stay, "patent_number").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    stays = per_patent.groupBy(*stay).agg(F.count(F.lit(1)).alias("patents"), F.min("first").alias("first_date"), F.max("last").alias("last_date"))
    start = F.struct(F.col("first_date").alias("day"), F.lit(None).cast("struct<assignee_id:string,patents:bigint,first_date:date,last_date:date>").alias("stay"), F.struct("first_date", "assignee_id").alias("start"))
    end = F.struct(F.col("last_date").alias("day"), F.struct("assignee_id", "patents", "first_date", "last_date").alias("stay"), F.lit(None).cast("struct<first_date:date,assignee_id:string>").alias("start"))
    events = stays.select("inventor_id", F.inline(F.array(start, end))).withColumn("number", F.unix_date("day"))
    later = Window.partitionBy("inventor_id").orderBy(F.desc("number")).rangeBetween(Window.unboundedPreceding, -1)
    events = events.withColumn("next", F.min("start").over(later)).where("stay IS NOT NULL")
    return events.select("inventor_id", "stay.*", F.col("next.assignee_id").alias("next_assignee_id")).select(
        "inventor_id", "assignee_id", "patents", "first_date", "last_date", "next_assignee_id"
    )


def _owned_technologies(spark: SparkSession, tables: str) -> DataFrame:
    """Every patent with all its assignees and groups, former ones included."""
    d = docs(spark, tables).where(F.col("patent_number").isNotNull())
    d = d.select("patent_number", _ids("assignees", "assignee_id").alias("assignees"), _ids("cpcs", "cpc_group_id").alias("groups"))
    return d.groupBy("patent_number").agg(*[F.array_sort(F.array_distinct(F.flatten(F.collect_set(c)))).alias(c) for c in ("assignees", "groups")])


def assignee_technology_profile(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each assignee's patents falls to a technology, and how that compares with
    the technology's part of all patents.

    Each patent is counted once per assignee and group and, under a null id, once for all
    assignees and for all groups, so one aggregation gives the counts and their totals.
    """
    patents = _owned_technologies(spark, tables).where((F.size("assignees") > 0) & (F.size("groups") > 0))
    all_of = {c: F.array_append(c, F.lit(None).cast("string")) for c in ("assignees", "groups")}
    pairs = patents.withColumn("assignee_id", F.explode(all_of["assignees"])).withColumn("group_id", F.explode(all_of["groups"]))
    out = f"{new_run_dir(spark, 'assignee_technology_profile')}/counts"
    pairs.groupBy("assignee_id", "group_id").agg(F.count(F.lit(1)).alias("patents")).write.parquet(out)
    counts = spark.read.parquet(out)
    total = counts.where("assignee_id IS NULL AND group_id IS NULL").first()
    owned = counts.where("group_id IS NULL").select("assignee_id", F.col("patents").alias("owned"))
    grouped = counts.where("assignee_id IS NULL").select("group_id", F.col("patents").alias("in_group"))
    shares = counts.join(owned, "assignee_id").join(grouped, "group_id").withColumn("share", F.col("patents") / F.col("owned"))
    advantage = F.col("share") / (F.col("in_group") / F.lit(total["patents"] if total else 1))
    return shares.select("assignee_id", "group_id", "patents", "share", advantage.alias("advantage"))


def suggest_watchlist_organizations(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Per watchlist term, the ``k`` unwatched assignees whose technologies are most like those
    of the organizations that the term finds.

    Profiles count patents per technology group and are compared by their cosine. Only
    profiles that share a group meet, and a term's patents count once each.
    """
    records = docs(spark, tables).select(F.explode("assignees").alias("r")).where("r.assignee_id IS NOT NULL")
    names = records.select("r.assignee_id", F.col("r.assignee_organization").alias("organization")).distinct()
    watched = match_terms(names, "organization", read_table(spark, tables, "watchlist")).join(names, "organization").select("term_id", "assignee_id").distinct()
    owners = _owned_technologies(spark, tables).select("patent_number", F.explode("assignees").alias("assignee_id"), "groups")

    def profile(patents: DataFrame, owner: str) -> DataFrame:
        return patents.select(owner, F.explode("groups").alias("group_id")).groupBy(owner, "group_id").agg(F.count(F.lit(1)).alias(f"{owner}_n"))

    def length(counts: DataFrame, owner: str) -> DataFrame:
        return counts.groupBy(owner).agg(F.sum(F.col(f"{owner}_n") * F.col(f"{owner}_n")).alias(f"{owner}_sq"))

    of_terms = profile(owners.join(watched, "assignee_id").select("term_id", "patent_number", "groups").distinct(), "term_id")
    of_others = profile(owners.join(watched.select("assignee_id").distinct(), "assignee_id", "left_anti"), "assignee_id")
    shared = of_terms.join(of_others, "group_id").groupBy("term_id", "assignee_id").agg(F.sum(F.col("term_id_n") * F.col("assignee_id_n")).alias("dot"))
    shared = shared.join(length(of_terms, "term_id"), "term_id").join(length(of_others, "assignee_id"), "assignee_id")
    cosine = F.round(F.col("dot") / F.sqrt((F.col("term_id_sq") * F.col("assignee_id_sq")).cast("double")), 6)
    best = Window.partitionBy("term_id").orderBy(F.desc("similarity"), "assignee_id")
    top = shared.withColumn("similarity", cosine).where("similarity > 0").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    about = owners.groupBy("assignee_id").agg(F.count(F.lit(1)).alias("patents")).join(names.groupBy("assignee_id").agg(F.min("organization").alias("organization")), "assignee_id")
    return top.join(about, "assignee_id").select("term_id", "rank", "assignee_id", "organization", "similarity", "patents")


# Reference SQL (DuckDB).

CO_INVENTOR_CLUSTERS_SQL = """
WITH RECURSIVE m AS (SELECT DISTINCT n, i.inventor_id AS id
    FROM (SELECT row_number() OVER () AS n, unnest(inventors) AS i FROM patent_docs) WHERE i.inventor_id IS NOT NULL),
p AS (SELECT DISTINCT a.id AS a, b.id AS b FROM m a JOIN m b USING (n)),
r AS (SELECT a, b FROM p UNION SELECT r.a, p.b FROM r JOIN p ON p.a = r.b)
SELECT a AS inventor_id, min(b) AS cluster_id, count(*) AS cluster_size,
       (SELECT count(*) - 1 FROM p WHERE p.a = r.a) AS co_inventors
FROM r GROUP BY a
"""

INVENTOR_CAREERS_SQL = f"""
WITH d AS (SELECT patent_number, {iso_date_sql('patent_date')} AS day, inventors, assignees FROM patent_docs WHERE patent_number IS NOT NULL),
i AS (SELECT patent_number, day, assignees, unnest(inventors) AS i FROM d WHERE day IS NOT NULL),
p AS (SELECT patent_number, day, i.inventor_id, unnest(assignees) AS a FROM i WHERE i.inventor_id IS NOT NULL),
s AS (SELECT inventor_id, a.assignee_id AS assignee_id, count(DISTINCT patent_number) AS patents, min(day) AS first_date, max(day) AS last_date
      FROM p WHERE a.assignee_id IS NOT NULL GROUP BY ALL)
SELECT *, (SELECT arg_min(n.assignee_id, (n.first_date, n.assignee_id)) FROM s n
           WHERE n.inventor_id = s.inventor_id AND n.first_date > s.last_date) AS next_assignee_id
FROM s
"""

ASSIGNEE_TECHNOLOGY_PROFILE_SQL = """
WITH a AS (SELECT DISTINCT patent_number, r.assignee_id AS assignee_id FROM (SELECT patent_number, unnest(assignees) AS r FROM patent_docs)
           WHERE patent_number IS NOT NULL AND r.assignee_id IS NOT NULL),
g AS (SELECT DISTINCT patent_number, r.cpc_group_id AS group_id FROM (SELECT patent_number, unnest(cpcs) AS r FROM patent_docs)
      WHERE patent_number IS NOT NULL AND r.cpc_group_id IS NOT NULL),
j AS (SELECT * FROM a JOIN g USING (patent_number)),
o AS (SELECT assignee_id, count(DISTINCT patent_number) AS n FROM j GROUP BY 1),
t AS (SELECT group_id, count(DISTINCT patent_number) AS n FROM j GROUP BY 1)
SELECT assignee_id, group_id, count(*) AS patents, count(*) / any_value(o.n) AS share,
       (count(*) / any_value(o.n)) / (any_value(t.n) / (SELECT count(DISTINCT patent_number) FROM j)) AS advantage
FROM j JOIN o USING (assignee_id) JOIN t USING (group_id) GROUP BY assignee_id, group_id
"""

SUGGEST_WATCHLIST_ORGANIZATIONS_SQL = f"""
WITH {TERMS_CTE},
r AS (SELECT patent_number, unnest(assignees) AS r, cpcs FROM patent_docs),
n AS (SELECT DISTINCT r.assignee_id AS assignee_id, r.assignee_organization AS organization FROM r WHERE r.assignee_id IS NOT NULL),
w AS (SELECT DISTINCT term_id, assignee_id FROM n JOIN terms ON contains(lower(organization), t)),
a AS (SELECT DISTINCT patent_number, r.assignee_id AS assignee_id FROM r WHERE patent_number IS NOT NULL AND r.assignee_id IS NOT NULL),
g AS (SELECT DISTINCT patent_number, c.cpc_group_id AS group_id FROM (SELECT patent_number, unnest(cpcs) AS c FROM patent_docs)
      WHERE patent_number IS NOT NULL AND c.cpc_group_id IS NOT NULL),
p AS (SELECT term_id, group_id, count(DISTINCT patent_number) AS x FROM w JOIN a USING (assignee_id) JOIN g USING (patent_number) GROUP BY ALL),
q AS (SELECT assignee_id, group_id, count(*) AS y FROM a JOIN g USING (patent_number) WHERE assignee_id NOT IN (SELECT assignee_id FROM w) GROUP BY ALL),
s AS (SELECT term_id, assignee_id, round(CAST(sum(x * y) AS DOUBLE) / sqrt(CAST(any_value(px.l) * any_value(qy.l) AS DOUBLE)), 6) AS similarity FROM p JOIN q USING (group_id)
      JOIN (SELECT term_id, sum(x * x) AS l FROM p GROUP BY 1) px USING (term_id) JOIN (SELECT assignee_id, sum(y * y) AS l FROM q GROUP BY 1) qy USING (assignee_id)
      GROUP BY term_id, assignee_id)
SELECT term_id, CAST(row_number() OVER w AS INTEGER) AS rank, assignee_id, (SELECT min(organization) FROM n WHERE n.assignee_id = s.assignee_id) AS organization,
       similarity, (SELECT count(*) FROM a WHERE a.assignee_id = s.assignee_id) AS patents
FROM s WHERE similarity > 0 WINDOW w AS (PARTITION BY term_id ORDER BY similarity DESC, assignee_id) QUALIFY row_number() OVER w <= 10
"""

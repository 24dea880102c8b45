"""Connected components of a graph of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, out: str) -> DataFrame:
    """The component of every linked node: ``node`` and ``component``, its smallest node.

    ``links`` holds pairs of non-null nodes in its first two columns. In each round every
    node joins the neighbour with the lowest hash, or stays if its own is lower, and links
    are redrawn between the nodes that are left. Hashes change every round, so nodes fall by
    a constant factor on average, for long chains as for large stars. The steps are then
    followed back. Every round is written to ``out``, a new folder.
    """
    spark, (a, b) = links.sparkSession, links.columns[:2]
    links = links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where("a < b").distinct()
    links.write.parquet(f"{out}/links-0")
    steps: list[DataFrame] = []
    while not (links := spark.read.parquet(f"{out}/links-{len(steps)}")).isEmpty():
        k = len(steps)
        rank = {side: F.struct(F.xxhash64(side, F.lit(k)).alias("hash"), F.col(side).alias("node")) for side in ("a", "b")}
        both = links.select(F.inline(F.array(F.struct(F.col("a").alias("node"), rank["b"].alias("to")), F.struct(F.col("b").alias("node"), rank["a"].alias("to")))))
        own = F.struct(F.xxhash64("node", F.lit(k)).alias("hash"), F.col("node").alias("node"))
        both.groupBy("node").agg(F.min("to").alias("to")).select("node", F.least("to", own)["node"].alias("to")).write.parquet(f"{out}/steps-{k}")
        steps.append(spark.read.parquet(f"{out}/steps-{k}"))
        moved = links
        for side in ("a", "b"):
            moved = moved.join(steps[k].withColumnsRenamed({"node": side, "to": f"to_{side}"}), side)
        moved = moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).where("a < b")
        moved.distinct().write.parquet(f"{out}/links-{k + 1}")
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps[-1]
    for k in reversed(range(len(steps) - 1)):
        later = found.select(F.col("node").alias("to"), F.col("to").alias("last"))
        steps[k].join(later, "to", "left").select("node", F.coalesce("last", "to").alias("to")).write.parquet(f"{out}/ends-{k}")
        found = spark.read.parquet(f"{out}/ends-{k}")
    names = found.groupBy("to").agg(F.min("node").alias("component"))
    return found.join(names, "to").select("node", "component")

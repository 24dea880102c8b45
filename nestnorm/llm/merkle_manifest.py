"""A Merkle manifest: a hash of every row, a tree over them, and a proof for each row.

The rows of a group, in order, are the leaves of a tree in which every run of three nodes
has one parent, the hash of the run. The groups' roots are the leaves of one more tree.

Levels are worked out in blocks of 3**7 leaves. A node lies on the row of its first leaf,
so on every level its siblings are a fixed number of rows before and after it: ``lag`` and
``lead`` bring them, masked by the node's slot in the run and by the run's length. The
first child's row hashes the parent. The blocks' roots are the leaves of the next tier.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestnorm.llm.ordering import POS, TOTAL, read_numbered, write_sorted
from nestnorm.session import new_run_dir

ARITY = 3
TIER_LEVELS = 7
BLOCK = ARITY**TIER_LEVELS
_DIGEST = 64


def row_hash(columns: list[Column]) -> Column:
    """Lower-case hex SHA-256 of values: each ``-`` if null, else its bytes' count, a colon and itself."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's hash and its proof."""

    def parent(node: Column, level: Column) -> Column:
        before = level["slot"] * _DIGEST
        siblings = level["siblings"]
        return F.sha2(F.concat(F.substring(siblings, F.lit(1), before), node, F.substring(siblings, before + 1, F.length(siblings))), 256)

    return F.aggregate(proof, leaf, parent)


def proof_hash(proof: Column) -> Column:
    """SHA-256 of all siblings' digests, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: level["siblings"]), ""), 256)


def _tier(nodes: DataFrame) -> DataFrame:
    """Add ``own``, the siblings on the levels within the block, and ``top``, the block's root there."""
    block = Window.partitionBy("key", "block").orderBy(POS)
    nodes = nodes.withColumn("block", F.expr(f"{POS} div {BLOCK}")).withColumn("h0", F.col("node"))
    levels = []
    for level in range(TIER_LEVELS):
        step, node = ARITY**level, f"h{level}"
        slot = F.expr(f"{POS} div {step} % {ARITY}")
        joined = F.col(TOTAL) > step  # this level has more than one node
        first = F.col(POS) % step == 0

        near = {"n1": F.lead(node, step), "n2": F.lead(node, 2 * step), "p1": F.lag(node, step), "p2": F.lag(node, 2 * step)}
        nodes = nodes.withColumns({name: F.coalesce(found.over(block), F.lit("")) for name, found in near.items()})
        siblings = F.when(slot == 0, F.concat("n1", "n2")).when(slot == 1, F.concat("p1", "n1")).otherwise(F.concat("p2", "p1"))
        parent = F.when(joined, F.sha2(F.concat(node, "n1", "n2"), 256)).otherwise(F.col(node))
        nodes = nodes.withColumns({f"s{level}": F.when(first & joined, siblings), f"h{level + 1}": F.when(first & (slot == 0), parent)})
        nodes = nodes.drop("n1", "n2", "p1", "p2", node)
        levels.append((slot, f"s{level}"))
    # A row's ancestor on a level lies on the nearest row before it that holds a node there.
    found = {s: F.last(s, ignorenulls=True).over(block.rowsBetween(Window.unboundedPreceding, 0)) for _, s in levels}
    nodes = nodes.withColumns(found)
    own = F.array(*[F.struct(slot.cast("int").alias("slot"), F.col(s).alias("siblings")) for slot, s in levels])
    own = F.filter(own, lambda level: level["siblings"].isNotNull())
    return nodes.withColumn("own", own).withColumnRenamed(f"h{TIER_LEVELS}", "top").drop(*[s for _, s in levels])


def _climb(nodes: DataFrame, largest: int, out: str, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add to every node (key, __pos, __total, node) its ``proof`` up to the top of its tree.

    ``finish`` gets the last node of every key and adds the proof from there on, and more
    columns, which all nodes of the key take over. ``largest`` is the size of the largest key.
    """
    if largest <= 1:
        return finish(nodes)
    tier = _tier(nodes)
    heads = tier.where(F.col(POS) % BLOCK == 0)
    size = F.expr(f"({TOTAL} + {BLOCK - 1}) div {BLOCK}")
    heads.select("key", F.col("block").alias(POS), size.alias(TOTAL), F.col("top").alias("node")).write.parquet(f"{out}/heads")
    above = _climb(nodes.sparkSession.read.parquet(f"{out}/heads"), -(-largest // BLOCK), f"{out}/above", finish)
    above = above.drop("node", TOTAL).withColumnsRenamed({POS: "block", "proof": "rest"})
    return tier.drop("top").join(above, ["key", "block"]).withColumn("proof", F.concat("own", "rest")).drop("own", "rest", "block")


def _numbered(rows: DataFrame, order: list[str], path: str) -> tuple[DataFrame, int]:
    write_sorted(rows, ["key", *order], path)
    nodes = read_numbered(rows.sparkSession, path, ["key"])
    return nodes, nodes.agg(F.max(TOTAL)).first()[0] or 0


def prove(rows: DataFrame, leaf: str = "leaf", group: str = "source", order: str = "doc_id") -> DataFrame:
    """Add to every row its ``proof``, its group's root ``subroot`` and the ``root`` of all.

    ``leaf`` holds the rows' hashes. Within a group rows ascend by ``order``, nulls first,
    and by hash where it is equal. Groups ascend by their text's bytes, the null group
    first. A row alone in its group has its own hash as subroot. Columns named like those
    added are replaced. An empty table gives no rows.
    """
    out, kept = new_run_dir(rows.sparkSession, "manifest"), [c for c in rows.columns if c not in ("proof", "subroot", "root")]
    # One text for each group that is never null and sorts as the groups do.
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(key.alias("key"), F.col(order).alias("by"), F.col(leaf).alias("node"), F.struct(*kept).alias("row"))
    nodes, largest = _numbered(leaves, ["by", "node"], f"{out}/leaves")

    def top(last: DataFrame) -> DataFrame:
        return last.withColumn("proof", F.array().cast("array<struct<slot:int,siblings:string>>")).withColumn("root", F.col("node"))

    def forest(subroots: DataFrame) -> DataFrame:
        groups = subroots.select(F.lit("").alias("key"), F.col("key").alias("name"), "node", F.col("node").alias("subroot"))
        ranked, count = _numbered(groups, ["name"], f"{out}/groups")
        found = _climb(ranked, count, f"{out}/forest", top).select(F.col("name").alias("key"), "subroot", "root", "proof")
        return subroots.join(found, "key")

    found = _climb(nodes, largest, f"{out}/trees", forest)
    return found.select("row.*", "proof", "subroot", "root")

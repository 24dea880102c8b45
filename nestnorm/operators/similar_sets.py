"""Link sets that share most of their items, without comparing every pair."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELLS = 1 << 21  # pairs that are compared at a time, about
_LINKS = "a bigint, b bigint, similarity double"


def _ranges(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All integers of the ranges [a, b), one range after the other."""
    n = b - a
    return np.arange(n.sum()) + np.repeat(a - np.cumsum(n) + n, n)


class _Shared:
    """Counts the items that rows share with all rows: a product of matrices for the most
    frequent items, and lists of rows for the others."""

    def __init__(self, row: np.ndarray, item: np.ndarray, rows: int):
        """``row`` ascends; items are numbered from frequent to rare."""
        width = max(1, min(512, 8 * CELLS // rows))
        common = item < width
        self.rows, self.matrix = rows, np.zeros((rows, width), dtype=np.float32)
        self.matrix[row[common], item[common]] = 1
        row, self.item = row[~common], item[~common]
        self.starts = np.searchsorted(row, np.arange(rows + 1))
        self.holders = row[np.argsort(self.item, kind="stable")]
        self.ends = np.cumsum(np.bincount(self.item, minlength=1))

    def count(self, some: np.ndarray) -> np.ndarray:
        total = (self.matrix[some] @ self.matrix.T).astype(np.float64)
        a, b = self.starts[some], self.starts[some + 1]
        item, place = self.item[_ranges(a, b)], np.repeat(np.arange(len(some)), b - a)
        if len(item):
            a, b = np.where(item > 0, self.ends[item - 1], 0), self.ends[item]
            total += np.bincount(np.repeat(place * self.rows, b - a) + self.holders[_ranges(a, b)], minlength=total.size).reshape(total.shape)
        return total


def _joined(pairs: Iterator[tuple[int, int]], groups: int) -> tuple[np.ndarray, list[int]]:
    """The group that each group becomes, and the places of the pairs that joined two."""
    top, used = list(range(groups)), []
    for k, pair in enumerate(pairs):
        for x in pair:
            while top[x] != top[top[x]]:
                top[x] = top[top[x]]
        x, y = top[pair[0]], top[pair[1]]
        if x != y:
            top[y] = x
            used.append(k)
    found = np.array(top)
    while (found != found[found]).any():
        found = found[found]
    return found, used


def connect(table: pa.Table, percent: int) -> pa.Table:
    """Links that connect all rows (id, n, items) of a table which similar pairs connect.

    Rows are compared with all others, the most typical first, until those left are all in
    one group. So most of a large group is never compared with itself.
    """
    lists = pa.concat_arrays(table["items"].chunks)
    size = np.diff(lists.offsets.to_numpy())
    _, item, times = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    typical = np.bincount(np.repeat(np.arange(len(size)), size), times[item], minlength=len(size))
    order = np.argsort(-typical, kind="stable")
    ids, n, starts = table["id"].to_numpy()[order], table["n"].to_numpy()[order].astype(np.int64), (np.cumsum(size) - size)[order]
    item, row = item[_ranges(starts, starts + size[order])], np.repeat(np.arange(len(n)), size[order])
    held = times[item] > 1
    shared = _Shared(row[held], np.argsort(np.argsort(-times, kind="stable"))[item[held]], len(n))

    group, waiting, step, found = np.arange(len(n)), np.ones(len(n), dtype=bool), 1, []
    while len(some := np.flatnonzero(waiting & (group != np.bincount(group).argmax()))[:step]):
        common = shared.count(some)
        x, y = np.nonzero((common * (100 + percent) >= (n[some, None] + n) * percent) & (group[some, None] != group))
        first = np.unique(group[some[x]] * len(n) + group[y], return_index=True)[1]
        x, y = x[first], y[first]
        become, used = _joined(zip(group[some[x]].tolist(), group[y].tolist()), len(n))
        x, y = x[used], y[used]
        found.append((ids[some[x]], ids[y], common[x, y] / (n[some[x]] + n[y] - common[x, y])))
        group, waiting[some] = become[group], False
        step = min(2 * step, max(1, CELLS // len(n)))
    a, b, similarity = (np.concatenate(x) for x in zip(*found)) if found else ([], [], [])
    return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(similarity, pa.float64())], names=["a", "b", "similarity"])


def similar_sets(sets: DataFrame, out: str, percent: int = 80, task_items: int = 1 << 20) -> DataFrame:
    """Links ``a``, ``b``, ``similarity`` that connect all sets which similar pairs connect.

    ``sets`` holds a unique, non-null ``id`` and ``items``, an array of different longs; null
    and empty sets have no links. Similarity is the number of shared items over that of all
    items of both, and every link has ``percent`` hundredths or more. Not every such pair is
    returned, but enough of them that no group falls apart and every linked set has a link.

    Equal sets link to the first of them. If items are ordered from rare to frequent, two
    similar sets share one of their first few, so only sets under the same one are compared.
    They go to one task together, where a pair takes no data of its own. Sets with more than
    ``task_items`` items in all are cut into parts, and every two parts meet in a task. Steps
    are written to ``out``, a new folder.
    """
    spark = sets.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    filled = sets.where(F.size("items") > 0).select("id", F.array_sort("items").alias("items"))
    filled = filled.withColumn("digest", F.md5(F.array_join(F.col("items").cast("array<string>"), ",")))
    firsts = written(filled.groupBy("digest").agg(F.min("id").alias("id"), F.min_by("items", "id").alias("items")), "different")
    equal = filled.select(F.col("id").alias("a"), "digest").join(firsts.select("digest", F.col("id").alias("b")), "digest").where("a <> b").select("a", "b", F.lit(1.0).alias("similarity"))

    held = firsts.select("id", F.size("items").alias("n"), F.explode("items").alias("item"))
    shared = held.groupBy("item").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    # Items that no other set has are the rarest; they use up places among the first ones.
    known = held.join(shared, "item").groupBy("id", "n").agg(F.array_sort(F.collect_list(F.struct("sets", "item")))["item"].alias("items"))
    looked_up = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - (F.col("n") - F.size("items"))
    known = written(known.withColumn("looked_up", looked_up.cast("int")).where("looked_up > 0"), "known")

    keys = known.select("id", F.size("items").alias("size"), F.explode(F.slice("items", 1, F.col("looked_up"))).alias("item"))
    # Items that the very same sets have would only compare them again.
    members = [F.bit_xor(F.xxhash64("id", F.lit(k))).alias(f"members_{k}") for k in range(2)]
    under = keys.groupBy("item").agg(F.count(F.lit(1)).alias("sets"), F.sum("size").alias("size"), *members).where("sets > 1")
    under = under.groupBy("sets", "size", "members_0", "members_1").agg(F.min("item").alias("item"))
    under = under.select("item", F.ceil(F.col("size") / task_items).cast("int").alias("parts"))

    part = F.pmod(F.xxhash64("id", "item"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: (k != F.col("part")) | (F.col("parts") == 1))
    placed = keys.drop("size").join(under, "item").withColumn("part", part).join(known.select("id", "n", "items"), "id")
    placed = placed.select("id", "n", "items", "item", "part", F.explode(others).alias("other"))
    met = placed.groupBy("item", F.least("part", "other"), F.greatest("part", "other"))
    near = met.applyInArrow(lambda table: connect(table.select(["id", "n", "items"]), percent), _LINKS)
    return written(equal.union(near), "links")

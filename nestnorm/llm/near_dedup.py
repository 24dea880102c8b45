"""Near-duplicate documents by weighted MinHash over word shingles.

BagMinHash signatures are drawn from Poisson processes over discretised shingle counts:
two texts agree in a signature value with a probability equal to the weighted Jaccard
similarity of their shingle multisets. Texts that agree in a band of values are compared
exactly, and verified links are joined into classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import sqrt
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestnorm.llm.hashing import buffers, mix, rolling, slices, word_hashes
from nestnorm.session import new_run_dir

SHINGLE = 5
BANDS, ROWS = 30, 6  # a pair of similarity 0.8 shares a band with probability 0.9999
SKETCH = 32  # 64-bit integers that hold one bit of every value of a longer signature


def multisets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and count of every distinct shingle, by row and hash.

    A text of fewer words than a shingle has one shingle, of all its words.
    """
    hashes, bounds = word_hashes(data, offsets)
    counts = np.diff(bounds)
    starts = np.arange(len(hashes))
    row = np.repeat(np.arange(len(counts)), counts)
    ends = np.minimum(starts + SHINGLE, bounds[1:][row])
    used = (ends - starts == SHINGLE) | (starts == bounds[:-1][row])
    row, found = row[used], mix(rolling(hashes, starts[used], ends[used]))
    order = np.argsort(found)
    order = order[np.argsort(row[order], kind="stable")]
    row, found = row[order], found[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (found[1:] != found[:-1])
    at = np.flatnonzero(new)
    return row[at], found[at], np.diff(np.append(at, len(row)))


def signatures(row: np.ndarray, found: np.ndarray, count: np.ndarray, n_rows: int, size: int = BANDS * ROWS) -> np.ndarray:
    """A signature of ``size`` arrival times for every row; infinite without shingles.

    Counts are cut into the intervals (0, 1], (1, 2], (2, 4] and so on. Each interval of
    each shingle has a Poisson process of its own, with a rate equal to its width. A point
    carries a time, a place in the interval and a signature position; points beyond the
    count are passed over, and a process stops once its time can no longer matter.
    """
    levels = np.ceil(np.log2(count)).astype(np.int64) + 1
    item = np.repeat(np.arange(len(row)), levels)
    level = np.arange(len(item)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level == 0, 0, 1 << np.maximum(level - 1, 0))
    width = np.maximum(low, 1)
    doc, room = row[item], count[item] - low
    state = mix(found[item] + level.astype(np.uint64) * np.uint64(0x632BE59BD9B4E019))
    time, best, step = np.zeros(len(item)), np.full(n_rows * size, np.inf), 0
    while len(doc):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / width
        other = mix(state ^ np.uint64(0xD6E8FEB86659FD93))
        place = ((other >> np.uint64(32)) * width.astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        at = doc * size + ((other & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        held = place < room
        np.minimum.at(best, at[held], time[held])
        step += 1
        if step > 16 and step % 16:
            continue  # few processes are left; looking for ended ones would cost more than their points
        going = time < best.reshape(n_rows, size).max(axis=1)[doc]
        doc, state, time, width, room = doc[going], state[going], time[going], width[going], room[going]
    return best.reshape(n_rows, size)


def _band_keys(best: np.ndarray) -> np.ndarray:
    bits = np.ascontiguousarray(best).view(np.uint64).reshape(len(best), BANDS, ROWS)
    key = np.tile(np.arange(BANDS, dtype=np.uint64), (len(best), 1))
    for k in range(ROWS):
        key = mix(key * np.uint64(31) + bits[:, :, k])
    return key.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hashed bit of every value of a long signature, as columns s0, s1 and so on."""
    for batch in batches:
        data, offsets = buffers(pa.chunked_array([batch["text"]]))
        for a, b in slices(offsets):
            row, found, count = multisets(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            best = signatures(row, found, count, b - a, SKETCH * 64)
            bits = np.packbits((mix(best.view(np.uint64)) >> np.uint64(63)).astype(np.uint8), axis=1).view(np.int64)
            yield pa.record_batch([batch["node"].slice(a, b - a), *map(pa.array, bits.T.copy())], names=["node", *(f"s{k}" for k in range(SKETCH))])


def most_differing(least: float) -> int:
    """In how many bits may the sketches of two texts of similarity ``least`` differ?

    The bound lies five standard deviations above the expected number. At 0.8 it passes
    over one such pair in 1.1 million, while one in 9,000 shares no band.
    """
    share, size = (1 - least) / 2, SKETCH * 64
    return int(size * share + 5 * sqrt(size * share * (1 - share)))


def _may_be_similar(least: float) -> Column:
    """Do the sketches s and t differ in no more bits than those of similar texts may?"""
    differing = reduce(add, (F.bit_count(F.col(f"s{k}").bitwiseXOR(F.col(f"t{k}"))) for k in range(SKETCH)))
    return differing <= most_differing(least)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = buffers(pa.chunked_array([batch["text"]]))
        for a, b in slices(offsets):
            own = offsets[a : b + 1] - offsets[a]
            row, found, count = multisets(data[offsets[a] : offsets[b]], own)
            best = signatures(row, found, count, b - a)
            total = np.bincount(row, weights=count, minlength=b - a).astype(np.int64)
            filled = np.flatnonzero(total)
            best = best[filled]
            bands = pa.ListArray.from_arrays(np.arange(len(best) + 1, dtype=np.int32) * BANDS, _band_keys(best).ravel())
            yield pa.record_batch([batch["node"].slice(a, b - a).take(pa.array(filled)), pa.array(total[filled]), bands], names=["node", "n", "bands"])


def _similar(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            sides = [multisets(*buffers(pa.chunked_array([batch[c]]))) for c in ("text_a", "text_b")]
            row, found, count = (np.concatenate(x) for x in zip(*sides))
            order = np.argsort(found, kind="stable")
            order = order[np.argsort(row[order], kind="stable")]
            row, found, count = row[order], found[order], count[order]
            both = np.flatnonzero((row[1:] == row[:-1]) & (found[1:] == found[:-1]))
            shared = np.bincount(row[both], weights=np.minimum(count[both], count[both + 1]), minlength=n)
            total = np.bincount(row, weights=count, minlength=n)
            alike = pa.array(shared >= least * (total - shared) - 1e-9)
            yield pa.record_batch([batch["a"].filter(alike), batch["b"].filter(alike)], names=["a", "b"])

    return run


def connect(links: DataFrame, folder: str) -> DataFrame:
    """The smallest node that every linked node (a, b) can reach, as (node, class).

    Repeats two steps until nothing changes: larger neighbours, then smaller ones, are
    linked to the smallest. Each result is written to ``folder`` and read again.
    """
    spark, now, before, k = links.sparkSession, links.where("a != b"), None, 0
    while True:
        both = now.select("a", "b").union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
        small.select("x.*").where("a != b").distinct().write.parquet(f"{folder}/{k}")
        now = spark.read.parquet(f"{folder}/{k}")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("class"))
        before, k = state, k + 1


def _digest(text_col: str):
    return F.unhex(F.md5(F.coalesce(text_col, F.lit("")).cast("binary")))


def duplicate_texts(docs: DataFrame, text_col: str = "text", least: float = 0.8) -> DataFrame:
    """Digest pairs (node, class) of the texts that have a near duplicate.

    Texts are compared by the multisets of their five-word shingles; two of similarity
    ``least`` or more are linked, and linked texts share a class, named by its smallest
    digest. In every band bucket all texts are compared with the one that shares most
    buckets; after that only texts still in different classes are compared with each
    other, where their signatures allow for that similarity. Copies of a text count as one.
    """
    spark, out = docs.sparkSession, new_run_dir(docs.sparkSession, "near_duplicates")
    texts = docs.select(_digest(text_col).alias("node"), F.coalesce(text_col, F.lit("")).alias("text"))
    texts.mapInArrow(_sign, "node binary, n bigint, bands array<bigint>").write.parquet(f"{out}/signatures")
    members = spark.read.parquet(f"{out}/signatures").groupBy("node").agg(F.first("n").alias("n"), F.first("bands").alias("bands"))
    members = members.select("node", "n", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members.join(shared, "band").write.parquet(f"{out}/members")
    members = spark.read.parquet(f"{out}/members")

    weight = members.groupBy("node").agg(F.sum("size").alias("weight"))
    hubs = members.join(weight, "node").groupBy("band").agg(F.max(F.struct("weight", "node", "n")).alias("hub"))
    near = f"least(n, m) >= {least} * greatest(n, m)"
    pairs = members.join(hubs, "band").select("node", "n", F.col("hub.node").alias("other"), F.col("hub.n").alias("m"))
    pairs = pairs.where(f"node != other AND {near}").select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
    full = texts.join(members.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.first("text").alias("text"))
    full.write.parquet(f"{out}/texts")
    full = spark.read.parquet(f"{out}/texts")

    def verify(pairs: DataFrame, name: str) -> DataFrame:
        both = pairs.join(full.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
        both = both.join(full.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
        both.select("a", "b", "text_a", "text_b").mapInArrow(_similar(least), "a binary, b binary").write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    links = verify(pairs, "links")
    classes = connect(links, f"{out}/classes")
    # Buckets that still hold several classes: compare across these, never within one.
    placed = members.join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
    open_bands = placed.groupBy("band").agg(F.min("class").alias("x"), F.max("class").alias("y")).where("x != y").select("band")
    placed.join(open_bands, "band").write.parquet(f"{out}/open")
    placed = spark.read.parquet(f"{out}/open")
    sketched = full.join(placed.select("node").distinct(), "node", "left_semi").select("node", "text")
    sketched = sketched.mapInArrow(_sketch, ", ".join(["node binary", *(f"s{k} bigint" for k in range(SKETCH))]))
    bands = spark.read.parquet(f"{out}/signatures").groupBy("node").agg(F.first("bands").alias("bands"))
    placed.join(sketched.join(bands, "node"), "node").write.parquet(f"{out}/sketched")
    one = spark.read.parquet(f"{out}/sketched").select("band", "node", "n", "class", "bands", *(f"s{k}" for k in range(SKETCH)))
    two = one.toDF("other_band", "other", "m", "other_class", "other_bands", *(f"t{k}" for k in range(SKETCH)))
    # Cheap conditions first. Texts that share several buckets meet in the first of them only.
    across = F.expr(f"band = other_band AND node < other AND class != other_class AND {near}")
    rest = one.join(two, across & _may_be_similar(least) & F.expr("band = array_min(array_intersect(bands, other_bands))"))
    rest = rest.select(F.col("node").alias("a"), F.col("other").alias("b")).join(pairs, ["a", "b"], "left_anti")
    return connect(links.union(verify(rest, "more_links")), f"{out}/all_classes")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with ``class_id``, the smallest id among its near duplicates.

    Equal texts share a class, empty and null ones too; a document like no other has its
    own id. Ids may be null or repeat. Other columns are left out.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), _digest(text_col).alias("node"))
    rows = rows.join(duplicate_texts(docs, text_col), "node", "left").select("doc_id", F.coalesce("class", "node").alias("class"))
    return rows.join(rows.groupBy("class").agg(F.min("doc_id").alias("class_id")), "class").select("doc_id", "class_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one document of each class of near duplicates, with all its columns."""
    twins = duplicate_texts(docs, text_col).where("node != class").select("node")
    rows = docs.select(F.struct("*").alias("doc"), _digest(text_col).alias("node"), F.col(id_col).alias("id"))
    rows = rows.join(twins, "node", "left_anti")
    return rows.groupBy("node").agg(F.min_by("doc", F.coalesce("id", F.lit(2**63 - 1))).alias("doc")).select("doc.*")

"""Exact ranked search over an index whose documents are grouped by length.

A document's length enters its score only through a whole number, its normaliser. Documents
with equal normalisers form a stratum. There a term's contribution depends on its frequency
alone, so postings are kept by frequency and each contribution is computed once for all
documents that share it. The highest frequencies bound what a stratum can score: strata are
visited from the highest bound on, until none can reach the k-th best score.

All scores are 64-bit integers, so results do not depend on how the corpus is split.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestnorm.llm.hashing import buffers, slices, word_hashes, words
from nestnorm.session import new_run_dir

#: A term is a run of ASCII letters and digits and of all characters beyond ASCII.
_IN_TERM = np.array([x >= 128 or chr(x).isalnum() for x in range(256)])
_NO_ID = np.iinfo(np.int64).max
_ARRAYS = {"ids": np.int64, "norms": np.int64, "terms": np.uint64, "df": np.int32, "entries": np.int32, "stratum": np.int32, "tf": np.int32, "starts": np.int32, "docs": np.int32}
_INDEX = "n_docs bigint, " + ", ".join(f"{name} binary" for name in _ARRAYS)

#: Parquet settings for rows of several megabytes: a page for every value, few rows in a row
#: group and no dictionaries, so that readers and writers hold little at a time.
LARGE_VALUES = {
    "compression": "zstd", "parquet.enable.dictionary": "false", "parquet.block.size": str(16 << 20),
    "parquet.block.size.row.check.min": "1", "parquet.block.size.row.check.max": "1",
    "parquet.page.size.row.check.min": "1", "parquet.page.size.row.check.max": "1",
}


@contextmanager
def batches_of(spark: SparkSession, size: int) -> Iterator[None]:
    """Let Python workers get about ``size`` bytes at a time, which bounds their memory."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(size))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _terms(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the terms of texts, with A to Z lower-cased, and each text's first."""
    data, offsets = buffers(column)
    return word_hashes(np.where((data >= 65) & (data <= 90), data | 32, data), offsets, _IN_TERM)


def _heads(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values starts in sorted columns."""
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def _spans(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All integers of the ranges [a, b), one range after the other."""
    n = b - a
    return np.arange(n.sum()) + np.repeat(a - np.cumsum(n) + n, n)


def _slice(docs: pa.Table, n_docs: int, n_terms: int) -> pa.RecordBatch:
    """Index some documents of a corpus with ``n_docs`` documents and ``n_terms`` terms."""
    hashes, bounds = _terms(docs["text"])
    length = np.diff(bounds).astype(np.int64)
    norm = 25 + 75 * length * n_docs // max(1, n_terms)
    row = np.repeat(np.arange(len(norm), dtype=np.int32), length)
    order = np.argsort(hashes, kind="stable")
    hashes, row = hashes[order], row[order]
    at = _heads(hashes, row)
    hashes, row, tf = hashes[at], row[at], np.diff(np.append(at, len(row)))
    norms, stratum = np.unique(norm, return_inverse=True)
    terms, first, term = np.unique(hashes, return_index=True, return_inverse=True)
    most = int(tf.max(initial=0)) + 1
    order = np.argsort((term * len(norms) + stratum[row]) * most - tf, kind="stable")  # by term and stratum, high frequencies first
    term, row, tf = term[order], row[order], tf[order]
    starts = _heads(term, stratum[row], tf)
    arrays = {
        "ids": docs["doc_id"].fill_null(_NO_ID).to_numpy(), "norms": norms, "terms": terms, "df": np.diff(np.append(first, len(term))),
        "entries": np.searchsorted(term[starts], np.arange(len(terms) + 1)), "stratum": stratum[row[starts]], "tf": tf[starts],
        "starts": np.append(starts, len(term)), "docs": row,
    }
    packed = [pa.array([arrays[name].astype(kind).tobytes()], pa.binary()) for name, kind in _ARRAYS.items()]
    return pa.record_batch([pa.array([np.count_nonzero(length)], pa.int64()), *packed], names=["n_docs", *_ARRAYS])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    docs = terms = 0
    for batch in batches:
        data, offsets = buffers(pa.chunked_array([batch["text"]]))
        for a, b in slices(offsets):
            first = words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], _IN_TERM)[2]
            docs, terms = docs + np.count_nonzero(np.diff(first)), terms + int(first[-1])
    yield pa.record_batch([pa.array([docs], pa.int64()), pa.array([terms], pa.int64())], names=["docs", "terms"])


def build_index(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", slice_bytes: int = 8 << 20) -> None:
    """Write an index of whole texts to a new folder, in slices of about ``slice_bytes`` of text.

    Texts without any term, null ones among them, can match nothing and are left out.
    Rows that share an id are documents of their own; other columns are ignored. An empty
    table gives an empty index.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    n_docs, n_terms = rows.select("text").mapInArrow(_count_terms, "docs bigint, terms bigint").agg(F.sum("docs"), F.sum("terms")).first()
    # Texts of similar size share few normalisers. The hash spreads a size that very many have.
    rows = rows.withColumns({"size": F.octet_length("text"), "tie": F.xxhash64("doc_id", "text")})
    rows = rows.repartitionByRange("size", "tie").sortWithinPartitions("size").select("doc_id", "text")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            lengths = np.cumsum(np.diff(buffers(pa.chunked_array([batch["text"]]))[1]))
            start = 0
            while start < batch.num_rows:
                before = lengths[start - 1] if start else 0
                stop = min(batch.num_rows, int(np.searchsorted(lengths, before + slice_bytes - size)) + 1)
                held.append(batch.slice(start, stop - start))
                size += int(lengths[stop - 1] - before)
                start = stop
                if size >= slice_bytes:
                    yield _slice(pa.Table.from_batches(held), n_docs, n_terms)
                    held, size = [], 0
        if held:
            yield _slice(pa.Table.from_batches(held), n_docs, n_terms)

    with batches_of(docs.sparkSession, slice_bytes):
        rows.mapInArrow(index, _INDEX).where("n_docs > 0").write.options(**LARGE_VALUES).parquet(path)


class Slice:
    """One row of the index, ready for the terms that a set of queries asks for."""

    def __init__(self, row: dict, asked: np.ndarray):
        for name, kind in _ARRAYS.items():
            setattr(self, name, np.frombuffer(row[name], kind))
        self.at = np.minimum(np.searchsorted(self.terms, asked), len(self.terms) - 1)
        self.known = self.terms[self.at] == asked
        tf = self.tf.astype(np.int64)
        self.impact = 1_000_000_000 * tf // (1000 * tf + 8 * self.norms[self.stratum])

    def search(self, terms: np.ndarray, weights: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best scores and ids of these documents and of ``best`` together.

        ``terms`` are numbers of asked terms, each with its weight times its occurrences.
        """
        weights, terms = weights[self.known[terms]], self.at[terms[self.known[terms]]]
        a, b = self.entries[terms], self.entries[terms + 1]
        entry, value = _spans(a, b), np.repeat(weights, b - a)
        value = value * self.impact[entry]
        stratum = self.stratum[entry]
        bound = np.zeros(len(self.norms), dtype=np.int64)
        if len(entry):
            top = _heads(stratum, np.repeat(terms, b - a))  # the highest frequency of each term there
            np.add.at(bound, stratum[top], value[top])
        order = np.argsort(-bound, kind="stable")
        scores, ids = best
        done, step = 0, 1
        while done < len(order):
            least = max(1, scores[k - 1]) if len(scores) >= k else 1
            chosen = order[done : done + step]
            chosen = chosen[bound[chosen] >= least]
            if not len(chosen):
                break
            visited = np.zeros(len(bound), dtype=bool)
            visited[chosen] = True
            used = visited[stratum]
            a, b = self.starts[entry[used]], self.starts[entry[used] + 1]
            total = np.zeros(len(self.ids), dtype=np.int64)
            np.add.at(total, self.docs[_spans(a, b)], np.repeat(value[used], b - a))
            found = np.flatnonzero(total >= least)
            scores, ids = np.concatenate([scores, total[found]]), np.concatenate([ids, self.ids[found]])
            first = np.lexsort((ids, -scores))[:k]
            scores, ids = scores[first], ids[first]
            done, step = done + step, 2 * step
        return scores, ids


def search(spark: SparkSession, index: str, queries: DataFrame, k: int = 10, block_bytes: int = 8 << 20) -> DataFrame:
    """The ``k`` best documents for every query (query_id, text): rank, doc_id and score.

    A term counts as often as the query holds it. Only scores above 0 rank; equal ones rank
    by ascending document id, documents without an id last. Different texts that share a
    query id are ranked each on its own; a query without any known term has no results.
    Queries run in blocks of about ``block_bytes`` of text, and only one block at a time is
    collected and broadcast.
    """
    slices, out = spark.read.parquet(index), new_run_dir(spark, "stratified_search")
    n_docs = slices.agg(F.coalesce(F.sum("n_docs"), F.lit(0))).first()[0]
    queries = queries.select("query_id", "text").distinct()
    blocks = max(1, math.ceil((queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes))
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("query_id", "text"), F.lit(blocks)) == block)
        _search_block(spark, slices, part.withColumn("block", F.lit(block)), n_docs, k, f"{out}/{block}")
    found = spark.read.parquet(*[f"{out}/{block}" for block in range(blocks)])
    best = Window.partitionBy("block", "query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def _search_block(spark: SparkSession, slices: DataFrame, queries: DataFrame, n_docs: int, k: int, out: str) -> None:
    """Write the best documents of every task for one block of queries."""
    held = queries.toArrow()
    hashes, bounds = _terms(held["text"])
    terms, number = np.unique(hashes, return_inverse=True)
    asked = spark.sparkContext.broadcast(terms)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for known, df in zip(batch["terms"], batch["df"]):
                known, df = np.frombuffer(known.as_buffer(), np.uint64), np.frombuffer(df.as_buffer(), np.int32)
                at = np.minimum(np.searchsorted(known, asked.value), len(known) - 1)
                found = np.flatnonzero(known[at] == asked.value)
                yield pa.record_batch([pa.array(found, pa.int64()), pa.array(df[at[found]], pa.int64())], names=["term", "df"])

    counted = slices.select("terms", "df").mapInArrow(frequencies, "term bigint, df bigint").groupBy("term").agg(F.sum("df").alias("df")).toArrow()
    df = np.zeros(len(terms), dtype=np.int64)
    df[counted["term"].to_numpy()] = counted["df"].to_numpy()
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * x + 1))) for x in df.tolist()], dtype=np.int64)
    plan = []
    for a, b in zip(bounds, bounds[1:]):
        own, times = np.unique(number[a:b], return_counts=True)
        plan.append((own, times * weight[own]))
    asked_by = spark.sparkContext.broadcast(plan)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, dtype=np.int64)
        best = [(nothing, nothing)] * len(asked_by.value)
        for batch in batches:
            for row in range(batch.num_rows):
                part = Slice({name: batch[name][row].as_buffer() for name in _ARRAYS}, asked.value)
                best = [part.search(own, weights, so_far, k) for (own, weights), so_far in zip(asked_by.value, best)]
        query = np.repeat(np.arange(len(best)), [len(scores) for scores, _ in best])
        scores, ids = (np.concatenate([nothing, *(b[i] for b in best)]) for i in (0, 1))
        yield pa.record_batch([pa.array(query), pa.array(ids, mask=ids == _NO_ID), pa.array(scores)], names=["query", "doc_id", "score"])

    found = slices.mapInArrow(run, "query bigint, doc_id bigint, score bigint")
    names = spark.createDataFrame(held.select(["query_id", "block"]).append_column("query", pa.array(range(len(held)), pa.int64())))
    with batches_of(spark, 1 << 20):  # one slice at a time
        found.join(F.broadcast(names), "query").write.parquet(out)
    asked.destroy()
    asked_by.destroy()

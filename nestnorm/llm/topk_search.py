"""Exact BM25 top-k search over a sharded inverted index.

A shard holds the postings of some documents, dealt at random, by term and document. Frequent
terms become rows of a dense matrix, so one product scores many queries at once; postings of
the others are added. Only documents that can reach a query's k-th best score so far are then
scored in full precision and returned.

Shards are searched in tiers that grow by a constant factor, and each tier starts from the
k-th best scores of those before. The number of results that it returns is thus in proportion
to the queries, not to queries times shards. Shards use global statistics, so results merge
exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestnorm.llm.hashing import buffers, word_hashes
from nestnorm.llm.repeats import GROUP, deal
from nestnorm.llm.stratified_search import LARGE_VALUES, batches_of
from nestnorm.session import new_run_dir

K1, B = 1.2, 0.75
COMMON_TERMS = 1024  # rows of a shard's dense matrix, if its documents are few enough
CELLS = 1 << 18  # entries that working arrays hold at a time, about
_LETTERS = np.array([x >= 128 or chr(x).isalnum() for x in range(256)])
_COLUMNS = ["terms", "starts", "docs", "tfs", "lengths"]
_INDEX = "ids array<bigint>, n_terms bigint, " + ", ".join(f"{c} binary" for c in _COLUMNS) + ", tier int"
_FOUND = "query bigint, query_id bigint, doc_id bigint, score double"


def _terms(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of texts: lower-case runs of letters, digits and non-ASCII characters."""
    return word_hashes(*buffers(pc.utf8_lower(column)), _LETTERS)


def _count(row: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Term, row and number of occurrences, by term and row; rows come in order."""
    order = np.argsort(term, kind="stable")
    row, term = row[order], term[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (term[1:] != term[:-1])
    at = np.flatnonzero(new)
    return term[at], row[at], np.diff(np.append(at, len(row)))


def _build(table: pa.Table) -> pa.Table:
    hashes, bounds = _terms(table["text"])
    lengths = np.diff(bounds)
    term, row, tf = _count(np.repeat(np.arange(len(lengths), dtype=np.int32), lengths), hashes)
    terms, starts = np.unique(term, return_index=True)
    arrays = [terms, np.append(starts, len(term)).astype(np.int32), row, tf.astype(np.int32), lengths.astype(np.int32)]
    ids = pa.array([table["doc_id"].to_pylist()], pa.list_(pa.int64()))
    # 8 shards are in the first tier, and every further tier has 7 times as many as all before.
    tier = max(0, (table[GROUP][0].as_py().bit_length() - 1) // 3)
    columns = [ids, pa.array([len(hashes)]), *(pa.array([a.tobytes()], pa.binary()) for a in arrays), pa.array([tier], pa.int32())]
    return pa.table(columns, names=["ids", "n_terms", *_COLUMNS, "tier"])


def build_index(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", shard_bytes: int = 16 << 20) -> None:
    """Write an index of whole texts to a new folder, one row for each shard."""
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    deal(rows, "text", shard_bytes)[0].groupBy(GROUP).applyInArrow(_build, _INDEX).write.options(**LARGE_VALUES).parquet(path)


class Shard:
    """One index row, ready for queries made of the terms ``asked``, which are numbered in order."""

    def __init__(self, row: dict, average: float, asked: np.ndarray):
        kinds = dict(zip(_COLUMNS, (np.uint64, np.int32, np.int32, np.int32, np.int32)))
        terms, starts, docs, tf, lengths = (np.frombuffer(row[c], kinds[c]) for c in _COLUMNS)
        at = np.searchsorted(terms, asked)
        known = at < len(terms)
        known[known] = terms[at[known]] == asked[known]
        self.df = np.zeros(len(asked), dtype=np.int64)
        self.df[known] = np.diff(starts)[at[known]]
        self.starts = np.cumsum(self.df) - self.df
        posting = _ranges(starts[at[known]], starts[at[known] + 1])
        self.ids, self.size = pa.array(row["ids"], pa.int64()), len(lengths)
        self.docs, tf = docs[posting], tf[posting]
        norm = K1 * (1 - B + B * lengths / (average or 1))
        self.score = tf * (K1 + 1) / (tf + norm[self.docs])

        common = np.argsort(-self.df, kind="stable")[: min(COMMON_TERMS, 16 * CELLS // max(1, self.size))]
        self.column = np.full(len(asked), -1)
        self.column[common] = np.arange(len(common))
        self.common = np.zeros((len(common), self.size), dtype=np.float32)
        entry = _ranges(self.starts[common], self.starts[common] + self.df[common])
        self.common[np.repeat(np.arange(len(common)), self.df[common]), self.docs[entry]] = self.score[entry]

        # The same postings by document and term.
        order = np.argsort(self.docs.astype(np.uint16) if self.size <= 1 << 16 else self.docs, kind="stable")
        self.by_doc, self.doc_terms = order.astype(np.int32), np.repeat(np.arange(len(asked), dtype=np.int32), self.df)[order]
        self.doc_starts = np.append(0, np.cumsum(np.bincount(self.docs, minlength=self.size)))
        self.weights = np.zeros(len(asked))

    def _estimate(self, query: np.ndarray, term: np.ndarray, weight: np.ndarray, queries: int) -> np.ndarray:
        """The score of every document for every query, in single precision."""
        column = self.column[term]
        dense = column >= 0
        asked = np.zeros((queries, len(self.common)), dtype=np.float32)
        asked[query[dense], column[dense]] = weight[dense]
        total = asked @ self.common
        rare = np.flatnonzero(~dense & (self.df[term] > 0))
        for a, b in _pieces(self.df[term[rare]]):
            q, t, w = query[rare[a:b]], term[rare[a:b]], weight[rare[a:b]]
            entry, n = _ranges(self.starts[t], self.starts[t] + self.df[t]), self.df[t]
            added = np.bincount(np.repeat(q * self.size, n) + self.docs[entry], np.repeat(w, n) * self.score[entry], minlength=total.size)
            total += added.reshape(total.shape)
        return total

    def _exact(self, docs: np.ndarray, term: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """The scores of some documents for one query, added up in the order of terms."""
        self.weights[term] = weight
        a, b, scores = self.doc_starts[docs], self.doc_starts[docs + 1], []
        for i, j in _pieces(b - a):
            entry = _ranges(a[i:j], b[i:j])
            owner = np.repeat(np.arange(j - i), b[i:j] - a[i:j])
            scores.append(np.bincount(owner, self.weights[self.doc_terms[entry]] * self.score[self.by_doc[entry]], minlength=j - i))
        self.weights[term] = 0
        return np.concatenate(scores)

    def search(self, term: np.ndarray, weight: np.ndarray, starts: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, document and score of what may be among the ``k`` best of each query.

        Query ``q`` has the terms from ``starts[q]`` to ``starts[q + 1]`` and needs a score of
        ``least[q]`` or more.
        """
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        slack = 1 - (len(self.common) + 16) * 2.0**-21  # more than single precision can be wrong by
        step = max(1, CELLS // max(1, self.size))
        for a in range(0, len(least), step):
            b = min(a + step, len(least))
            own = slice(starts[a], starts[b])
            total = self._estimate(np.repeat(np.arange(b - a), np.diff(starts[a : b + 1])), term[own], weight[own], b - a)
            floor = least[a:b] * slack
            many = np.flatnonzero(np.count_nonzero(total >= floor[:, None], axis=1) > k)
            if len(many):
                floor[many] = np.maximum(floor[many], np.partition(total[many], -k, axis=1)[:, -k] * slack)
            query, docs = np.nonzero((total >= floor[:, None]) & (total > 0))
            cuts = np.flatnonzero(np.diff(query, prepend=-1)).tolist()
            for i, j in zip(cuts, [*cuts[1:], len(query)]):
                q = a + int(query[i])
                scores = self._exact(docs[i:j], term[starts[q] : starts[q + 1]], weight[starts[q] : starts[q + 1]])
                good = scores >= least[q]
                found.append((np.full(np.count_nonzero(good), q), docs[i:j][good], scores[good]))
        return tuple(np.concatenate(x) for x in zip(*found))


def _pieces(sizes: np.ndarray) -> list[tuple[int, int]]:
    """Cut items into runs of about ``CELLS`` in all."""
    ends = np.cumsum(sizes)
    cuts = [0, *(np.flatnonzero(np.diff(ends // CELLS)) + 1).tolist(), len(sizes)]
    return [(a, b) for a, b in zip(cuts, cuts[1:]) if a < b]


def _best(found: list[np.ndarray], k: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The ``k`` best of query, has id, id and score for each query, and their ranks from 0."""
    query, has_id, doc_id, score = found
    order = np.lexsort((doc_id, has_id, -score, query))
    query = query[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return [x[order][rank < k] for x in found], rank[rank < k]


def _ranges(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All integers of the ranges [a, b), one range after the other."""
    n = b - a
    return np.arange(n.sum()) + np.repeat(a - np.cumsum(n) + n, n)


def search(spark: SparkSession, index: str, queries: DataFrame, k: int = 10, block_bytes: int = 8 << 20) -> DataFrame:
    """The ``k`` best documents for every query (query_id, text): rank, doc_id and score.

    Every term of a query counts as often as it occurs there. Equal scores rank by
    ascending document id. Queries run in blocks of about ``block_bytes`` of text, the
    only query data that is collected and broadcast at a time. A query without any known
    term has no results. Different texts that share a query id are ranked each on its own.
    """
    shards = spark.read.schema(_INDEX).parquet(index)
    n_docs, n_terms = shards.agg(F.sum(F.size("ids")), F.sum("n_terms")).first()
    average = (n_terms or 0) / (n_docs or 1)
    tiers = [shards.where(F.col("tier") == r[0]) for r in shards.select("tier").distinct().orderBy("tier").collect()] or [shards]
    queries = queries.where("query_id IS NOT NULL").select("query_id", "text").distinct()
    out, size = new_run_dir(spark, "search"), queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, written = max(1, math.ceil(size / block_bytes)), []
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("query_id", "text"), F.lit(blocks)) == block).toArrow()
        search_shards, least, first = _prepare(spark, shards, part, n_docs or 0, average, k), np.zeros(part.num_rows), len(written)
        for tier, held in enumerate(tiers):
            with batches_of(spark, 1 << 20):  # one shard at a time
                search_shards(held, least).withColumn("block", F.lit(block)).write.parquet(f"{out}/{block}-{tier}")
            written.append(f"{out}/{block}-{tier}")
            if tier + 1 < len(tiers):
                scores = F.sort_array(F.collect_list("score"), asc=False)
                reached = spark.read.parquet(*written[first:]).groupBy("query").agg(F.get(scores, F.lit(k - 1)).alias("least")).where("least IS NOT NULL").toArrow()
                least[reached["query"].to_numpy()] = reached["least"].to_numpy()
    found = spark.read.parquet(*written)
    best = Window.partitionBy("block", "query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def _prepare(spark: SparkSession, shards: DataFrame, queries: pa.Table, n_docs: int, average: float, k: int) -> Callable[[DataFrame, np.ndarray], DataFrame]:
    """Weigh the terms of a block of queries. What is returned searches some of the shards for
    results with the least scores that are still of use."""
    hashes, bounds = _terms(queries["text"])
    term, query, tf = _count(np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), hashes)
    terms, place = np.unique(term, return_inverse=True)
    order = np.argsort(query, kind="stable")
    place, tf, starts = place[order], tf[order], np.searchsorted(query[order], np.arange(len(bounds)))
    asked, ids = spark.sparkContext.broadcast(terms), queries["query_id"].to_pylist()
    piece = 50_000

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(asked.value), dtype=np.int64)
        for batch in batches:
            for known, at in zip(batch["terms"], batch["starts"]):
                known, at = np.frombuffer(known.as_buffer(), np.uint64), np.frombuffer(at.as_buffer(), np.int32)
                where = np.minimum(np.searchsorted(known, asked.value), max(0, len(known) - 1))
                if len(known):
                    total += np.where(known[where] == asked.value, np.diff(at)[where], 0)
        cuts = range(0, len(total), piece)
        yield pa.record_batch([pa.array(cuts, pa.int64()), pa.array([total[c : c + piece].tobytes() for c in cuts], pa.binary())], names=["start", "df"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.int64) for x in table["df"].to_pylist())
        return pa.table({"start": table["start"][:1], "df": pa.array([total.tobytes()], pa.binary())})

    counted = shards.select("terms", "starts").mapInArrow(frequencies, "start bigint, df binary").groupBy("start").applyInArrow(add, "start bigint, df binary")
    df = np.zeros(len(terms))
    for r in counted.collect():
        part = np.frombuffer(r.df, np.int64)
        df[r.start : r.start + len(part)] = part
    plan = spark.sparkContext.broadcast((place, tf * np.log(1 + (n_docs - df + 0.5) / (df + 0.5))[place], starts, ids))

    def search_shards(some: DataFrame, least: np.ndarray) -> DataFrame:
        reached = spark.sparkContext.broadcast(least)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            place, weight, starts, ids = plan.value
            least = reached.value.copy()
            best = [np.zeros(0, kind) for kind in (np.int64, bool, np.int64, np.float64)]
            for batch in batches:
                for row in range(batch.num_rows):
                    shard = Shard(batch.slice(row, 1).to_pylist()[0], average, asked.value)
                    query, docs, scores = shard.search(place, weight, starts, least, k)
                    held = shard.ids.take(pa.array(docs))
                    new = [query, held.is_valid().to_numpy(False), held.fill_null(0).to_numpy(), scores]
                    best, rank = _best([np.concatenate(x) for x in zip(best, new)], k)
                    least[best[0][rank == k - 1]] = best[3][rank == k - 1]
            query, has_id, doc_id, score = best
            columns = [pa.array(query), pa.array(ids, pa.int64()).take(pa.array(query)), pa.array(doc_id, mask=~has_id), pa.array(score)]
            yield pa.record_batch(columns, names=["query", "query_id", "doc_id", "score"])

        return some.select("ids", *_COLUMNS).mapInArrow(run, _FOUND)

    return search_shards

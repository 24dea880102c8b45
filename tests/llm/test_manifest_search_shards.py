"""Manifest proofs, stratified search and curve shards against brute force, on odd rows too."""

from __future__ import annotations

import hashlib
import itertools
import math
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from nestnorm.llm import stratified_search, topk_search
from nestnorm.llm.hilbert_shards import curve_steps, read_shards, write_shards
from nestnorm.llm.merkle_manifest import BLOCK, fold, proof_hash, prove, row_hash
from nestnorm.llm.queries import sharded_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[int, str]]]]:
    """Root over runs of three, and every leaf's slots and siblings."""
    proofs, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, p in enumerate(place):
            run = range(p // 3 * 3, min(p // 3 * 3 + 3, len(nodes)))
            proofs[leaf].append((p % 3, "".join(nodes[q] for q in run if q != p)))
        nodes, place = [digest("".join(nodes[k : k + 3])) for k in range(0, len(nodes), 3)], [p // 3 for p in place]
    return nodes[0], proofs


def test_proofs_match_a_plain_tree(spark):
    sizes = {None: 5, "": 1, "Z": 10, "a": BLOCK + 4, "é": 3}
    rows = [(k, source, digest(f"{source} {k}")) for source, n in sizes.items() for k in range(n)]
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([r[2] for r in rows if r[1] == s]) for s in order}
    root, tops = tree([trees[s][0] for s in order])
    df = spark.createDataFrame([(*r, "kept", 1) for r in rows], "doc_id long, source string, leaf string, key string, __pos int").repartition(4)
    found = prove(df).withColumn("folded", fold(F.col("leaf"), F.col("proof"))).withColumn("hash", proof_hash(F.col("proof"))).collect()
    assert len(found) == len(rows)
    for r in found:
        want = trees[r.source][1][r.doc_id] + tops[order.index(r.source)]
        assert [tuple(level) for level in r.proof] == want and r.subroot == trees[r.source][0] and r.key == "kept"
        assert r.root == r.folded == root and r.hash == digest("".join(s for _, s in want))


def test_manifest_of_repeated_null_and_no_rows(spark):
    rows = [(None, "a", "x"), (1, "a", "y"), (1, "a", "y"), (1, "a", None)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    leaves = df.select("doc_id", "source", row_hash([F.col(c) for c in df.columns]).alias("leaf"))
    found = prove(leaves).collect()
    ids = {digest("-1:a1:x"): 0, **{h: k + 1 for k, h in enumerate(sorted([digest("1:11:a1:y"), digest("1:11:a-")]))}}
    assert len(found) == 4 and {r.leaf for r in found} == set(ids)
    assert {r.root for r in found} == {tree(sorted((r.leaf for r in found), key=ids.get))[0]}
    assert prove(leaves.limit(0)).collect() == []


def test_search_ranks_like_scoring_every_document(spark, corpus, texts, tmp_path):
    docs = corpus.withColumn("df", F.lit(1))
    stratified_search.build_index(docs, str(tmp_path / "index"), slice_bytes=20_000)
    queries = [(k, texts[k][1]) for k in (0, 1, 2)] + [(7, "The THE of again é" + "é" * 699), (8, None), (9, "?!"), (None, "word"), (7, "word")]
    asked = spark.createDataFrame([*queries, queries[0]], "query_id long, text string")
    found = stratified_search.search(spark, str(tmp_path / "index"), asked, k=6, block_bytes=2000)

    counts = [(d, Counter(TERM.findall((t or "").translate(LOWER)))) for d, t, _ in texts]
    counts = [(d, c) for d, c in counts if c]
    total, df = sum(sum(c.values()) for _, c in counts), Counter(t for _, c in counts for t in c)
    want = Counter()
    for q, text in queries:
        scored = []
        for d, c in counts:
            norm = 25 + 75 * sum(c.values()) * len(counts) // total
            score = 0
            for t in TERM.findall((text or "").translate(LOWER)):
                if c[t]:
                    score += math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * norm))
            scored.append((-score, d is None, d or 0))
        want.update((q, k + 1, None if none else d, -s) for k, (s, none, d) in enumerate(sorted(x for x in scored if x[0])[:6]))
    assert Counter(map(tuple, found.collect())) == want


def test_search_of_an_empty_corpus(spark, corpus, tmp_path):
    stratified_search.build_index(corpus.limit(0), str(tmp_path / "index"))
    asked = spark.createDataFrame([(1, "word")], "query_id long, text string")
    assert stratified_search.search(spark, str(tmp_path / "index"), asked).collect() == []


def test_index_files_hold_large_values_without_dictionaries(spark, corpus, tmp_path):
    """A dictionary would make readers and writers hold the values of many shards at once."""
    topk_search.build_index(corpus, str(tmp_path / "index"), shard_bytes=20_000)
    files = [pq.ParquetFile(f).metadata for f in (tmp_path / "index").glob("*.parquet")]
    columns = [m.row_group(g).column(c) for m in files for g in range(m.num_row_groups) for c in range(m.num_columns)]
    assert columns and not any(c.has_dictionary_page for c in columns)


@pytest.mark.parametrize("dims,bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_point_in_steps_of_one(dims, bits):
    steps, points = curve_steps(dims), {}
    for point in itertools.product(range(1 << bits), repeat=dims):
        state = index = 0
        for k in reversed(range(bits)):
            found = steps[state << dims | sum((x >> k & 1) << i for i, x in enumerate(point))]
            index, state = index << dims | found & ((1 << dims) - 1), found >> dims
        points[index] = point
    line = [points[k] for k in range(1 << bits * dims)]
    assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(line, line[1:]))


def test_shards_hold_every_row_in_equal_runs(spark, corpus, texts, tmp_path):
    docs = corpus.withColumn("n", F.length("text")).withColumn("__curve", F.lit("x")).withColumn("shard", F.lit("x"))
    write_shards(docs, str(tmp_path / "files"), ["lang", "n"])
    found = read_shards(spark, str(tmp_path / "files"), shards=7).collect()
    assert Counter((r.doc_id, r.text, r.lang) for r in found) == Counter(texts)
    sizes = Counter(r.shard for r in found)
    assert sorted(sizes) == list(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in found if r.shard == s) == list(range(n)) for s, n in sizes.items())
    write_shards(docs.limit(0), str(tmp_path / "none"), ["lang", "n"])
    assert read_shards(spark, str(tmp_path / "none")).collect() == []


def test_files_cover_small_ranges_of_each_column(spark, tmp_path):
    docs = spark.range(4096).selectExpr("id AS doc_id", "'t' AS text", "concat('https://', char(97 + id % 16)) AS host", "(id div 16) % 256 AS size")
    write_shards(docs, str(tmp_path / "files"), ["host", "size"])
    shards = read_shards(spark, str(tmp_path / "files"), shards=16).groupBy("shard").agg(F.count_distinct("host").alias("h"), (F.max("size") - F.min("size")).alias("s")).collect()
    assert sum(r.h for r in shards) / 16 <= 5 and sum(r.s for r in shards) / 16 <= 80


def test_sharded_documents_describe_the_texts(spark, tables):
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()}
    found = sharded_documents(spark, tables).collect()
    assert {r.doc_id: (r.size - 16, r.text_crc32) for r in found} == {d: (len(t), zlib.crc32(t)) for d, t in texts.items()}
    sizes = Counter(r.shard for r in found)
    assert len(found) == len(texts) and len(sizes) == 40 and max(sizes.values()) - min(sizes.values()) <= 1

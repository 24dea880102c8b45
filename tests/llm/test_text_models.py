"""Language identification, quality rules and search."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from nestnorm.llm import topk_search
from nestnorm.llm.language_id import fit_language_model, predict_language
from nestnorm.llm.quality_rules import rate_documents
from nestnorm.llm.topk_search import build_index, search
from tests.llm.conftest import make_text

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_language_of_held_out_documents(corpus):
    model = fit_language_model(corpus.where("doc_id % 4 != 2"))
    rows = predict_language(corpus, model).collect()
    known = [r for r in rows if r.doc_id is not None and r.doc_id < 60 and r.doc_id % 4 == 2]
    assert sum(r.lang_pred == r.lang for r in known) >= 0.9 * len(known)
    for r in rows:
        assert 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(map(str.isalpha, r.text or "")))


def test_no_labelled_documents(corpus):
    model = fit_language_model(corpus.where("false"))
    assert {r.lang_pred for r in predict_language(corpus, model).collect()} == {"und"}
    assert predict_language(corpus.where("false"), model).count() == 0


def test_quality_measures(corpus, texts):
    want = Counter()
    for doc_id, text, _ in texts:
        w = WORD.findall(text or "")
        seen = Counter(zip(w, w[1:], w[2:]))
        again = {k for i in range(len(w) - 2) if seen[tuple(w[i : i + 3])] > 1 for k in range(i, i + 3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        failed = len(w) < 50 or 100 * len(again) > 50 * len(w)
        want[doc_id, len(w), sum(map(len, w)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again), failed] += 1
    rows = rate_documents(corpus, corpus.select("doc_id").where("doc_id < 60")).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows) == want


def test_repeated_windows_with_another_of_a_similar_hash_between(spark):
    # Made-up words: the hashes of both windows agree in their low 38 bits.
    text = "w1053667 x y a w2958716 x y b w1053667 x y c"
    other = "w2958716 x y a w1053667 x y b w2958716 x y c"
    docs = spark.createDataFrame([(1, text), (2, other)], "doc_id bigint, text string")
    assert [r.n_repeat_words for r in rate_documents(docs, docs.where("false")).collect()] == [6, 6]


def test_ratio_rejects_what_trusted_text_never_holds(spark):
    rng = random.Random(2)
    vocabulary = [make_text(rng, "en", 1) for _ in range(300)]
    plain = [(k, " ".join(rng.choices(vocabulary, k=800))) for k in range(300)]  # made up for the test
    junk = [(1000 + k, t.replace(" ", "%% ")) for k, t in plain[:30]]
    docs = spark.createDataFrame(plain + junk, "doc_id bigint, text string").repartition(2)
    assert {r.doc_id for r in rate_documents(docs, docs.where("doc_id < 200")).where("kept").collect()} == set(range(300))
    assert {r.kept for r in rate_documents(docs, docs.where("false")).collect()} == {True}


def test_texts_that_share_a_query_id_are_all_searched(spark, tmp_path):
    docs = [(1, "red apple"), (2, "green pear"), (3, "red pear tart")]
    build_index(spark.createDataFrame(docs, "doc_id bigint, text string"), str(tmp_path / "index"))
    queries = spark.createDataFrame([(7, "apple"), (7, "green"), (7, "green"), (8, "tart")], "query_id bigint, text string")
    for block_bytes in (1 << 20, 4):
        rows = search(spark, str(tmp_path / "index"), queries, k=1, block_bytes=block_bytes).collect()
        assert sorted((r.query_id, r.rank, r.doc_id) for r in rows) == [(7, 1, 1), (7, 1, 2), (8, 1, 3)]


def test_search_matches_full_scoring(spark, corpus, texts, tmp_path):
    build_index(corpus, str(tmp_path / "index"))
    queries = corpus.where("doc_id % 10 = 0").selectExpr("doc_id AS query_id", "text")
    found: dict[int, list[float]] = {}
    for r in search(spark, str(tmp_path / "index"), queries, k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(round(r.score, 6))
    bags = [Counter(re.findall(r"[a-z0-9\x80-\U0010ffff]+", (t or "").lower())) for _, t, _ in texts]
    df, n, average = Counter(w for b in bags for w in b), len(bags), sum(sum(b.values()) for b in bags) / len(bags)
    for k, t, _ in texts:
        if k is not None and k % 10 == 0:
            asked = Counter(re.findall(r"[a-z0-9\x80-\U0010ffff]+", (t or "").lower()))
            scores = []
            for b in bags:
                norm = 1.2 * (0.25 + 0.75 * sum(b.values()) / average)
                scores.append(sum(q * math.log(1 + (n - df[w] + 0.5) / (df[w] + 0.5)) * b[w] * 2.2 / (b[w] + norm) for w, q in asked.items() if w in b))
            assert found.get(k, []) == [round(s, 6) for s in sorted(scores, reverse=True)[:5] if s > 0]


def test_search_returns_results_in_proportion_to_queries(spark, tmp_path, monkeypatch):
    rng = random.Random(3)
    vocabulary = [make_text(rng, "en", 1) for _ in range(200)]
    docs = [(k, " ".join(rng.choices(vocabulary, k=20))) for k in range(4000)]  # made up for the test
    df = spark.createDataFrame(docs, "doc_id bigint, text string")
    build_index(df, str(tmp_path / "one"))
    build_index(df, str(tmp_path / "many"), shard_bytes=sum(len(t) for _, t in docs) // 200)
    queries = df.where("doc_id % 100 = 0").withColumnRenamed("doc_id", "query_id")
    want = search(spark, str(tmp_path / "one"), queries).collect()
    monkeypatch.setattr(topk_search, "new_run_dir", lambda spark, job: str(tmp_path / job))
    assert sorted(search(spark, str(tmp_path / "many"), queries).collect()) == sorted(want) and len(want) == 400
    # 200 shards with 10 results each would give 2000 for a query.
    assert spark.read.parquet(str(tmp_path / "search" / "*")).count() < 40 * 300

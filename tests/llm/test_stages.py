"""Every stage of the corpus pipeline on the small corpus, and dedup of tables with odd column names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nestnorm.llm import stages
from nestnorm.llm.suffix_dedup import remove_repeated_bytes
from nestnorm.llm.window_dedup import remove_repeated_windows


@pytest.fixture(scope="module")
def docs(corpus):
    return corpus.withColumn("n_chars", F.length("text").cast("bigint"))


@pytest.fixture(scope="module")
def labelled(spark, tmp_path_factory) -> str:
    # Labels made up for the test: all plain documents are good.
    root = str(tmp_path_factory.mktemp("tables"))
    spark.range(60).selectExpr("id AS doc_id", "1 AS quality", "0 AS toxic").write.parquet(f"{root}/labels.parquet")
    return root


def ids(df) -> set:
    return {r.doc_id for r in df.select("doc_id").collect()}


def test_known_language_drops_texts_without_words(spark, docs, labelled):
    kept = stages.known_language(spark, docs, labelled)
    assert kept.columns == docs.columns
    assert ids(kept) >= set(range(60)) and not ids(kept) & {120, 121, 122, 123}


def test_good_quality_drops_short_and_repetitive_texts(spark, docs, labelled):
    kept = stages.good_quality(spark, docs, labelled)
    assert kept.columns == docs.columns
    assert len(ids(kept) & set(range(60))) > 50 and not ids(kept) & {120, 121, 122, 123, 124, 130}


def test_one_near_duplicate_stays(spark, docs, labelled):
    kept = stages.without_near_duplicates(spark, docs, labelled)
    assert kept.columns == docs.columns
    assert len(ids(kept) & {0, 110, 111, 112}) == 1 and ids(kept) >= set(range(1, 60)) | {100, 101, 102}


def test_repeated_passages_are_cut(spark, docs, labelled):
    before = {r.doc_id: r.n_chars for r in docs.collect()}
    kept = stages.without_repeated_passages(spark, docs.where("doc_id BETWEEN 1 AND 109 AND doc_id <> 5"), labelled).collect()
    assert all((r.n_chars < before[r.doc_id]) == (r.doc_id >= 100) and r.n_chars == len(r.text) for r in kept) and len(kept) == 61


def test_packed_lays_out_every_token(spark, docs, labelled):
    pieces = stages.packed(spark, docs, labelled).groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all"), F.count_if(F.col("start") == 0).alias("rows"))
    assert {r.doc_id for r in pieces.collect()} == ids(docs)
    assert pieces.where("n <> all * rows").count() == 0


@pytest.mark.parametrize("operator", [remove_repeated_windows, remove_repeated_bytes])
def test_columns_named_like_inner_ones_stay(docs, operator):
    found = operator(docs.where("doc_id >= 100").withColumn("__group", F.col("doc_id") + 1))
    assert found.where("__group = doc_id + 1").count() == found.count() > 0

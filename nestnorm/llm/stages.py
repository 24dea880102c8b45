"""Stages of the corpus pipeline: functions of (spark, docs, tables folder).

All but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestnorm.llm.language_id import UNKNOWN, fit_language_model, predict_language
from nestnorm.llm.near_dedup import drop_near_duplicates
from nestnorm.llm.packing import pack_documents
from nestnorm.llm.quality_rules import rate_documents
from nestnorm.llm.window_dedup import remove_repeated_windows
from nestnorm.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, tables: str, least: float = 0.5) -> DataFrame:
    """Keep documents whose language is recognised with a probability of ``least`` or more."""
    found = predict_language(docs, fit_language_model(docs))
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least)).select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents that pass the quality rules, against those labelled good in ``labels``."""
    return rate_documents(docs, read_table(spark, tables, "labels").where("quality = 1")).where("kept").select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages of 35 words or more that occur again; documents left empty go."""
    kept = remove_repeated_windows(docs, keep_spacing=True)
    return kept.where("n_removed < n_words").withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Lay the tokens of all documents out in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

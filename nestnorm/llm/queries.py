"""Each operator applied, with production settings, to a whole table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestnorm.llm import stratified_search
from nestnorm.llm.hilbert_shards import read_shards, write_shards
from nestnorm.llm.language_id import fit_language_model, predict_language
from nestnorm.llm.merge_dropout import decode_pieces, encode_with_dropout
from nestnorm.llm.near_dedup import near_duplicates
from nestnorm.llm.packing import pack_documents
from nestnorm.llm.quality_rules import rate_documents
from nestnorm.llm.suffix_dedup import remove_repeated_bytes
from nestnorm.llm.token_files import read_token_files, with_checksum, write_token_files
from nestnorm.llm.topk_search import build_index, search
from nestnorm.llm.warc_bundles import read_archives, write_archives
from nestnorm.llm.window_dedup import remove_repeated_windows
from nestnorm.session import new_run_dir
from nestnorm.sources.tables import read_table


def _texts(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "documents").select("doc_id", "text")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write every document's token ids to ORC files and describe what is read back."""
    path = f"{new_run_dir(spark, 'token_files')}/ids"
    write_token_files(_texts(spark, tables), path, _tokenizer("byte_bpe_50k.json"))
    return with_checksum(read_token_files(spark, path))


def repeated_windows(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the 35-word windows that the corpus repeats."""
    kept = remove_repeated_windows(_texts(spark, tables))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's pieces in training sequences of at most 4096 tokens."""
    return pack_documents(_texts(spark, tables), _tokenizer("word_bpe_49k.json"))


def predicted_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)))
    model = fit_language_model(docs.where(~F.col("held_out")))
    return predict_language(docs.select("doc_id", "held_out", "text"), model).drop("text")


def rated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Quality measures and verdict of every document; labelled good ones set the target."""
    trusted = read_table(spark, tables, "labels").where("quality = 1")
    return rate_documents(_texts(spark, tables), trusted).drop("text")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write every page to WARC archives and describe the records that are read back."""
    path = f"{new_run_dir(spark, 'archives')}/warc"
    write_archives(read_table(spark, tables, "pages"), path, date="2024-01-01T00:00:00Z")
    return read_archives(spark, path, payloads=False).drop("url")


def near_duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the smallest id among its near duplicates."""
    return near_duplicates(_texts(spark, tables))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best BM25 matches, in the whole corpus, of every hundredth document."""
    index, docs = f"{new_run_dir(spark, 'index')}/shards", _texts(spark, tables)
    build_index(docs, index)
    return search(spark, index, docs.where("doc_id % 100 = 0").withColumnRenamed("doc_id", "query_id"))


def dropout_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Piece ids of every document under merge dropout, and a checksum of what they spell."""
    model = _tokenizer("piece_bpe_32k.model")
    decoded = decode_pieces(encode_with_dropout(_texts(spark, tables), model), model)
    return decoded.select("doc_id", F.size("ids").alias("n_pieces"), "ids", F.sha2("text", 256).alias("text_sha256"))


def repeated_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that the corpus repeats."""
    kept = remove_repeated_bytes(_texts(spark, tables))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents of the whole corpus that best match each benchmark item."""
    index, items = f"{new_run_dir(spark, 'strata')}/slices", read_table(spark, tables, "benchmark")
    stratified_search.build_index(_texts(spark, tables), index)
    return stratified_search.search(spark, index, items.withColumnRenamed("item_id", "query_id")).withColumnRenamed("query_id", "item_id")


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents to 40 shards along a curve through language, source and length,
    and describe what is read back."""
    path = f"{new_run_dir(spark, 'shards')}/files"
    write_shards(read_table(spark, tables, "documents"), path, ["lang", "source", "n_chars"])
    text = F.coalesce("text", F.lit(""))
    return read_shards(spark, path, shards=40).select(
        "doc_id", (F.octet_length(text) + F.lit(16)).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )

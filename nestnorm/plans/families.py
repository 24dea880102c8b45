"""Families of patents whose abstracts nearly repeat each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestnorm.operators.components import components
from nestnorm.operators.similar_sets import similar_sets
from nestnorm.session import new_run_dir
from nestnorm.sources.tables import read_table


def word_sequences(texts: DataFrame, id_col: str, text_col: str, length: int = 3) -> DataFrame:
    """The different sequences of ``length`` words of every text, hashed, as ``id`` and ``items``.

    Words are runs of letters and digits, in lower case. Null and shorter texts have none.
    """
    words = F.regexp_extract_all(F.lower(text_col), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    found = texts.select(F.col(id_col).alias("id"), words.alias("words")).where(F.size("words") >= length)
    starts = F.slice("words", 1, F.size("words") - (length - 1))
    items = F.transform(starts, lambda w, k: F.xxhash64(w, *[F.get("words", k + i) for i in range(1, length)]))
    # A later filter on the items stops at this generator; moved further down, it would
    # search the text for words again at every place.
    return found.select(F.inline(F.array(F.struct("id", F.array_distinct(items).alias("items")))))


def near_duplicate_links(spark: SparkSession, tables: str) -> DataFrame:
    """Every published abstract that nearly repeats another one, with its family.

    Abstracts are linked if they share at least 80 % of their different three-word sequences.
    A family is all that links connect, over any number of steps; it is named by its smallest
    id. Each abstract also names the most similar one among the links that were followed.
    """
    out = new_run_dir(spark, "near_duplicate_links")
    links = similar_sets(word_sequences(read_table(spark, tables, "abstract_texts"), "text_id", "abstract"), f"{out}/links")
    family = components(links, f"{out}/families")
    sizes = family.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    ends = [F.struct(F.col(x).alias("node"), F.struct("similarity", F.negative(y).alias("other")).alias("link")) for x, y in (("a", "b"), ("b", "a"))]
    best = links.select(F.inline(F.array(*ends))).groupBy("node").agg(F.max("link").alias("link"))
    return family.join(sizes, "component").join(best, "node").select(
        F.col("node").alias("text_id"), F.col("component").alias("group_id"), "group_size", F.negative("link.other").alias("linked_id"), "link.similarity"
    )

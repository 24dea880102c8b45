"""Keep documents that read like a trusted set, by hashed n-gram likelihood ratios.

Two multinomials over hashed word and word-pair buckets are counted, one on trusted
documents and one on the whole corpus. A document's score is the log-likelihood ratio of
the two, divided by its number of n-grams; every document is judged by the same threshold.
Plain length and repetition rules come first. Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
PRIOR = 4 * BUCKETS
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
_TOKEN = r"[\p{L}\p{M}\p{N}]++|[^\s\p{L}\p{M}\p{N}]++"


def _base_columns(text: Column) -> dict[str, Column]:
    """Word and line counts of a text, from its array column ``words``."""
    plain = text
    for symbol in SYMBOLS:
        plain = F.replace(plain, F.lit(symbol), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(WORD))
    return {
        "n_words": F.size("words").cast("bigint"),
        "word_chars": F.length(F.array_join("words", "")).cast("bigint"),
        "n_symbols": (F.length(text) - F.length(plain)).cast("bigint"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint"),
    }


def _window_keys() -> Column:
    """The hash and place of every three-word window, in order."""

    def key(i: Column) -> Column:
        hashed = F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))
        return F.struct(hashed.alias("hash"), i.alias("place"))

    places = F.when(F.size("words") >= 3, F.sequence(F.lit(0), F.size("words") - 3)).otherwise(F.array().cast("array<int>"))
    return F.sort_array(F.transform(places, key))


def _repeated_places() -> Column:
    """Places of the windows of ``keys`` that occur twice or more, in text order."""

    def same(a: Column, b: Column) -> Column:
        alike = a["hash"] == b["hash"]
        for k in range(3):
            alike &= F.get("words", a["place"] + k) == F.get("words", b["place"] + k)
        return F.coalesce(alike, F.lit(False))

    twice = F.filter("keys", lambda key, j: same(key, F.get("keys", j + 1)) | same(key, F.get("keys", j - 1)))
    return F.sort_array(F.transform(twice, lambda key: key["place"]))


def _covered_words() -> Column:
    steps = F.transform("places", lambda p, j: F.least(F.lit(3), F.coalesce(F.get("places", j + 1) - p, F.lit(3))))
    return F.aggregate(steps, F.lit(0), lambda total, n: total + n).cast("bigint")


def _hashes(text: Column) -> Column:
    """Hashes of all lower-case words and punctuation runs of a text, in order."""
    return F.transform(F.regexp_extract_all(F.lower(text), F.lit(_TOKEN), F.lit(0)), lambda t: F.xxhash64(t))


def _buckets() -> Column:
    """Buckets of everything in ``hashes``, and of every element with the next (or the end)."""
    pairs = F.zip_with("hashes", F.slice("hashes", 2, F.size("hashes")), lambda a, b: F.pmod(F.shiftright(a, 5).bitwiseXOR(F.coalesce(b, F.lit(0))), F.lit(BUCKETS)))
    return F.concat(F.transform("hashes", lambda h: F.pmod(h, F.lit(BUCKETS))), pairs)


def log_ratios(docs: DataFrame, trusted: DataFrame, max_trusted: int, id_col: str, text_col: str) -> list[float]:
    """For every bucket, the log of its share in trusted documents over that in all.

    Trusted counts start with ``PRIOR`` n-grams dealt like the whole corpus, so that a
    small trusted set judges mildly. Without trusted documents all ratios are 0.
    """
    ids = trusted.select(F.col(id_col).alias("trusted")).where("trusted IS NOT NULL").distinct()
    ids = ids.orderBy(F.xxhash64("trusted"), "trusted").limit(max_trusted)
    rows = docs.select(F.col(id_col).alias("id"), _hashes(F.coalesce(text_col, F.lit(""))).alias("hashes"))
    rows = rows.join(F.broadcast(ids), F.col("id") == F.col("trusted"), "left")
    found = rows.select("trusted", F.explode(_buckets()).alias("bucket")).groupBy("bucket").agg(F.count("*").alias("n"), F.count("trusted").alias("t"))
    n, t = [0] * BUCKETS, [0] * BUCKETS
    for r in found.collect():
        n[r.bucket], t[r.bucket] = r.n, r.t
    if not sum(t):
        return [0.0] * BUCKETS
    share = PRIOR / sum(n)
    shift = math.log(sum(n)) - math.log(sum(t) + PRIOR)
    return [math.log((b + share * a) / a) + shift if a else 0.0 for a, b in zip(n, t)]


def rate_documents(
    docs: DataFrame,
    trusted: DataFrame,
    threshold: float = -0.2,
    max_trusted: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add word counts, ``base_failed``, ``llr`` and ``kept`` to every document.

    ``trusted`` holds ids, in ``id_col``, of documents of good quality; the
    ``max_trusted`` with the smallest hashed ids give the target counts, all of ``docs``
    the raw counts. A document is kept if it has 50 words, at most half of them lie in
    repeated three-word windows, and its ratio per n-gram is ``threshold`` or more.
    Columns of ``docs`` with the names of added ones are replaced. A null text has no
    words and fails, like an empty one. Without trusted documents the first rules decide.
    """
    ratios = F.split(F.lit(",".join(map(repr, log_ratios(docs, trusted, max_trusted, id_col, text_col)))), ",").cast("array<double>")
    docs = docs.drop("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "llr", "kept")
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce(text_col, F.lit("")).alias("full"))
    rows = rows.select("doc", "full", F.regexp_extract_all("full", F.lit(WORD), F.lit(0)).alias("words"), _hashes(F.col("full")).alias("hashes"))
    rows = rows.withColumn("found", _buckets()).withColumn("keys", _window_keys()).withColumn("places", _repeated_places())
    ratio = F.aggregate("found", F.lit(0.0), lambda total, b: total + F.get(ratios, b.cast("int"))) / F.greatest(F.size("found"), F.lit(1))
    measures = {**_base_columns(F.col("full")), "n_repeat_words": _covered_words(), "llr": ratio}
    # A filter on the verdict stops at this generator; moved further down, it would repeat
    # the measures inside one another.
    rows = rows.select("doc", F.inline(F.array(F.struct(*[c.alias(k) for k, c in measures.items()])))).select("doc.*", *measures)
    rows = rows.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    return rows.withColumn("kept", ~F.col("base_failed") & (F.col("llr") >= threshold))

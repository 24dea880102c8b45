"""Language identification with a sparse linear model on character n-grams.

Texts become TF-IDF vectors of hashed character n-grams. A multinomial logistic regression
is trained with follow-the-regularised-leader steps and elastic-net penalties, and its
probabilities are calibrated with one temperature on rows kept out of training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

UNKNOWN = "und"
FEATURES = 1 << 15
_SHIFT = np.uint32(32 - 15)
_STEP = 1 << 20


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of one to three lower-case characters of the whole text, and counts."""
    total = np.zeros(FEATURES, dtype=np.int64)
    for at in range(0, len(text), _STEP):
        codes = np.frombuffer(text[at : at + _STEP + 2].lower().encode("utf-32-le", "replace"), np.uint32)
        gram = codes * np.uint32(2654435761)
        total += np.bincount(gram >> _SHIFT, minlength=FEATURES)
        for n in (2, 3):
            gram = (gram[:-1] ^ codes[n - 1 :]) * np.uint32(2246822519 + 2 * n)
            total += np.bincount(gram >> _SHIFT, minlength=FEATURES)
    found = np.flatnonzero(total)
    return found, total[found]


def _vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, count = ngram_counts(text)
    value = (1 + np.log(count)) * idf[found]
    return found, value / (np.linalg.norm(value) or 1)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # features x languages
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most likely language and its probability; ``und`` without any letter."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        found, value = _vector(text, self.idf)
        p = _softmax(value @ self.weights[found] / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(rows: list[tuple[np.ndarray, np.ndarray, int]], n_classes: int, epochs: int = 4, alpha: float = 2.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.02) -> tuple[np.ndarray, float]:
    """Weights by FTRL-proximal steps, and the temperature that suits a fifth kept out."""
    z, n = np.zeros((FEATURES, n_classes)), np.zeros((FEATURES, n_classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0.0)

    order = np.random.default_rng(7).permutation(len(rows))
    kept_out, used = order[: len(rows) // 5], order[len(rows) // 5 :]
    for _ in range(epochs):
        for k in used:
            found, value, label = rows[k]
            w = weights(z[found], n[found])
            error = _softmax(value @ w)
            error[label] -= 1
            g = value[:, None] * error
            z[found] += g - (np.sqrt(n[found] + g * g) - np.sqrt(n[found])) / alpha * w
            n[found] += g * g
    w = weights(z, n)
    if not len(kept_out):
        return w, 1.0
    logits = np.array([rows[k][1] @ w[rows[k][0]] for k in kept_out])
    labels = np.array([rows[k][2] for k in kept_out])
    grid = np.geomspace(0.05, 5, 60)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return w, float(grid[int(np.argmin(loss))])


def fit_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = 600) -> LanguageModel:
    """Learn from labelled documents.

    Document frequencies come from every row with a language. The regression is fitted
    on at most ``per_language`` rows of each language, those with the smallest hashed ids.
    Rows without text or language are not used; without any usable row every later
    prediction is ``und``.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where("lang IS NOT NULL AND text IS NOT NULL")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(FEATURES + 1, dtype=np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                seen[ngram_counts(text.as_py())[0]] += 1
                n += 1
        seen[FEATURES] = n
        found = np.flatnonzero(seen)
        yield pa.record_batch([pa.array(found), pa.array(seen[found])], names=["feature", "n"])

    df = np.zeros(FEATURES + 1)
    for r in rows.select("text").mapInArrow(frequencies, "feature bigint, n bigint").groupBy("feature").agg(F.sum("n").alias("n")).collect():
        df[r.feature] = r.n
    idf = np.log((1 + df[FEATURES]) / (1 + df[:FEATURES])) + 1

    first = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = rows.select("id", "lang").withColumn("k", F.row_number().over(first)).where(F.col("k") <= per_language).select("id", "lang").distinct()
    sample = rows.join(F.broadcast(chosen), ["id", "lang"])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [_vector(t.as_py(), idf) for t in batch["text"]]
            yield pa.record_batch(
                [batch["id"].cast(pa.string()), batch["lang"], pa.array([f.astype(np.int32).tobytes() for f, _ in made], pa.binary()), pa.array([v.astype(np.float32).tobytes() for _, v in made], pa.binary())],
                names=["id", "lang", "features", "vals"],
            )

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("features", "ascending")])
        names = sorted(set(table["lang"].to_pylist()))
        data = [(np.frombuffer(f, np.int32), np.frombuffer(v, np.float32).astype(float), names.index(x)) for f, v, x in zip(table["features"].to_pylist(), table["vals"].to_pylist(), table["lang"].to_pylist())]
        w, temperature = train(data, len(names))
        return pa.table({"lang": names, "weights": pa.array([c.astype(np.float32).tobytes() for c in w.T], pa.binary()), "temperature": [temperature] * len(names)})

    sample = sample.mapInArrow(vectors, "id string, lang string, features binary, vals binary")
    learned = sorted(sample.groupBy().applyInArrow(fit, "lang string, weights binary, temperature double").collect())
    weights = np.array([np.frombuffer(r.weights, np.float32) for r in learned]).reshape(-1, FEATURES).T
    return LanguageModel([r.lang for r in learned], idf, np.ascontiguousarray(weights), learned[0].temperature if learned else 1.0)


def predict_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), replacing columns of those names.

    Only the text counts. A text that is null or has no letter gets ``und`` and 0.
    """
    docs = docs.drop("lang_pred", "score")
    schema = StructType([*docs.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch[text_col]]
            columns = [pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())]
            yield pa.record_batch([*batch.columns, *columns], names=[*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(run, schema)

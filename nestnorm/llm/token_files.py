"""Token ids in ORC files, in document order, readable by stripe and by document.

ORC stores the ids with integer run-length encoding. Row indexes and a Bloom filter on the
document id let a reader that filters on ids skip whole stripes and row groups, and Spark
reads stripes in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestnorm.llm.tokens import encode_texts

_SCHEMA = "doc_id bigint, part int, part_start bigint, n_tokens bigint, ids array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of every whole text, each followed by ``end_id``, by ascending document id.

    ``path`` must not exist yet. A null text is an empty one (just ``end_id``); null ids
    come first; rows that share an id are ordered by a hash of their text. Other columns
    are left out.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("text")).repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            at = 0
            for ids, n in encode_texts(pa.chunked_array([batch["text"]]), tokenizer, end_id):
                offsets = np.concatenate([[0], np.cumsum(n)])
                lists = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
                yield pa.record_batch(
                    [batch["doc_id"].slice(at, len(n)), pa.array([part] * len(n), pa.int32()), pa.array(start + offsets[:-1]), pa.array(n), lists],
                    names=["doc_id", "part", "part_start", "n_tokens", "ids"],
                )
                at, start = at + len(n), start + int(offsets[-1])

    out = rows.select("doc_id", "text").mapInArrow(encode, _SCHEMA)
    options = {"compression": "zstd", "orc.bloom.filter.columns": "doc_id", "orc.create.index": "true", "orc.row.index.stride": "1000"}
    out.write.options(**options).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents with their ids and ``start``, the number of ids in all documents before.

    Only the number of ids in each file, one row a file, is broadcast.
    """
    rows = spark.read.schema(_SCHEMA).orc(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(parts), "part").select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids")


def with_checksum(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit integers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            data, offsets = memoryview(ids.values.to_numpy()).cast("B"), ids.offsets.to_pylist()
            sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(offsets, offsets[1:])]
            yield pa.record_batch([batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(check, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")

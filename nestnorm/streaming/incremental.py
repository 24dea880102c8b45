"""Incremental load: fold every new batch of received documents into the stored tables.

Documents are read as a file stream. The runs of a micro-batch are written and checked one
after the other, and the stored rows that they replace are removed once at its end. Merges compare where rows come from, not when they came,
so the tables do not depend on how files are cut into micro-batches, nor on late runs.

The manifest that publishes the tables also records the micro-batch. Spark replays one that
did not commit; if its number was published before, it is skipped.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestnorm.patents import TABLE_KEYS
from nestnorm.plans.loading import TableResult, version_stats
from nestnorm.plans.origin_store import OriginStore, rows_with_origin, stored_with_origin


class IncrementalStore:
    """Stored tables plus the number of the last micro-batch folded into them."""

    def __init__(self, spark: SparkSession, root: str, seed: dict[str, str]):
        self.store = OriginStore(spark, root)
        if not self.store.held.tables:
            self.store.merge({name: stored_with_origin(spark.read.parquet(path)) for name, path in seed.items()})
            self.store.publish(batch_id=-1)

    @property
    def last_batch(self) -> int:
        return self.store.held.info["batch_id"]

    def fold(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch unless it was already published."""
        if batch_id <= self.last_batch:
            return
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # One row for each run of a quarter: a short list.
            runs = sorted(map(tuple, batch.select("run_date", "window_end").distinct().collect()))
            for run, window in runs:
                self.store.append(rows_with_origin(batch.where((F.col("run_date") == run) & (F.col("window_end") == window))))
            self.store.merge_appended()
        finally:
            batch.unpersist()
        self.store.publish(batch_id=batch_id)

    def read(self, name: str) -> DataFrame:
        return self.store.read(name)

    def stats(self) -> list[TableResult]:
        """Row, null-key and duplicate counts of the stored tables."""
        out = []
        for name, key in TABLE_KEYS.items():
            rows, nulls, duplicates, _ = version_stats(self.read(name).withColumn("row_pos", F.lit(0)), key)
            out.append(TableResult(name, rows, 0, rows, nulls, duplicates, ""))
        return out


def load_incremental(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    store_root: str,
    checkpoint: str,
    seed: dict[str, str],
    path_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> IncrementalStore:
    """Run the stream over every file available now, then stop; call again to resume.

    ``seed`` maps each table to the path of its starting version, which is used only when
    nothing was published yet. Older duplicates in it are removed.
    """
    store = IncrementalStore(spark, store_root, seed)
    reader = spark.readStream.schema(schema)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    query = (
        reader.parquet(source_dir)
        .writeStream.foreachBatch(store.fold)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store

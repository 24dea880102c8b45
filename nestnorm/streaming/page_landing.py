"""Streaming page landing: land a request's documents once all its promised documents are in.

Two tables are kept in buckets of the request id: ``received`` holds one row per document,
``landed`` the documents of complete requests, in folders by run and window. A micro-batch
works both out anew for the requests in the buckets it touches, from all that was received
so far. So neither depends on how documents are cut into micro-batches: among unlike copies
of a document the same one is chosen whenever it comes, and a request that turns out to
have more documents than promised is taken back. Both tables and the micro-batch's number
are published in one step, and a replayed micro-batch is skipped.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestnorm.operators.merge import dedup
from nestnorm.sources.bucketed import BUCKET, BucketedTables, touched

DOC_KEY = ["request_id", "page", "position"]

# Hash buckets of the request id.
REQUEST_BUCKETS = 16


def one_row_per_document(rows: DataFrame) -> DataFrame:
    """One row per (request, page, position): the one from the newest run, and of unlike
    copies the greatest, so that the choice does not depend on the order of arrival."""
    return dedup(rows, DOC_KEY, order_by=[F.col("run_date"), F.col("window_end")])


def promised_totals(headers: DataFrame) -> DataFrame:
    """Largest total promised by a successful (status 200) attempt, per request."""
    return headers.where(F.col("status") == 200).groupBy("request_id").agg(F.max("total_patent_count").alias("total"))


class PageLanding:
    def __init__(self, spark: SparkSession, root: str, totals: DataFrame):
        self.tables = BucketedTables(spark, root)
        self.totals = totals

    def fold(self, batch: DataFrame, batch_id: int) -> None:
        """Add one micro-batch unless it was already published."""
        if batch_id <= self.tables.info.get("batch_id", -1):
            return
        bucket = F.pmod(F.xxhash64("request_id"), F.lit(REQUEST_BUCKETS)).cast("int")
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            buckets = touched(batch.select(bucket.alias(BUCKET)))
            rows = batch
            if "received" in self.tables.tables:
                rows = self.tables.read("received", buckets).unionByName(batch)
            self.tables.write("received", one_row_per_document(rows).withColumn(BUCKET, bucket))
        finally:
            batch.unpersist()
        received = self.tables.read("received", buckets)
        counts = received.groupBy("request_id").agg(F.count(F.lit(1)).alias("received"))
        complete = counts.join(self.totals, "request_id").where(F.col("received") == F.col("total"))
        landed = received.join(complete.select("request_id", F.col("total").alias("total_patent_count")), "request_id")
        self.tables.write("landed", landed.withColumn(BUCKET, bucket), buckets, ("run_date", "window_end"))
        self.tables.publish(batch_id=batch_id)


def land_pages_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    headers: DataFrame,
    root: str,
    checkpoint: str,
    path_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> PageLanding:
    """Run the landing stream over every file available now, then stop; call again to resume."""
    landing = PageLanding(spark, root, promised_totals(headers))
    reader = spark.readStream.schema(schema)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    query = (
        reader.parquet(source_dir)
        .writeStream.foreachBatch(landing.fold)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return landing


def landed_rows(landing: PageLanding) -> DataFrame:
    """One row per landed document: request, page, position, run, window and number."""
    return landing.tables.read("landed").select("request_id", "page", "position", "run_date", "window_end", "patent_number")


def held_requests(landing: PageLanding) -> DataFrame:
    """Requests with received rows that are not (yet) landed, with their progress."""
    counts = landing.tables.read("received").groupBy("request_id").agg(F.count(F.lit(1)).alias("received"))
    held = counts.join(landing.tables.read("landed").select("request_id").distinct(), "request_id", "left_anti")
    return held.join(landing.totals, "request_id", "left")

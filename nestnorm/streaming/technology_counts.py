"""A live count of patents and owners per technology and quarter.

Two tables are kept. ``current`` holds what each patent's newest row says; ``counts`` holds,
per technology, quarter and owner, how many patents that makes (an owner of null stands for
all). A micro-batch compares the newest rows of its patents with those before, takes back
what they counted and adds what they count now. Both tables are published in one step with
the micro-batch's number, so a stop neither loses nor repeats a change.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestnorm.functions.arrays import non_null_distinct
from nestnorm.functions.dates import iso_date, quarter_start
from nestnorm.operators.merge import dedup
from nestnorm.sources.bucketed import BUCKET, BucketedTables, touched

PLACE = ["run_date", "window_end", "request_id", "page", "position"]
BUCKETS = 16


def _bucket(column: str):
    return F.pmod(F.xxhash64(column), F.lit(BUCKETS)).cast("int")


def _counted(current: DataFrame, sign: int) -> DataFrame:
    """What patents count: one for each technology, and one more for each of its owners there."""
    dated = current.where("quarter IS NOT NULL").select("quarter", F.explode("groups").alias("group_id"), "owners")
    owners = F.explode(F.array_append("owners", F.lit(None).cast("string")))
    return dated.select("group_id", "quarter", owners.alias("owner"), F.lit(sign).cast("bigint").alias("patents"))


class TechnologyCounts:
    def __init__(self, spark: SparkSession, root: str):
        self.tables = BucketedTables(spark, root)

    def fold(self, batch: DataFrame, batch_id: int) -> None:
        """Count one micro-batch unless it was already published."""
        if batch_id <= self.tables.info.get("batch_id", -1):
            return
        none = F.array().cast("array<string>")
        new = batch.where(F.col("patent_number").isNotNull()).select(
            "patent_number", F.struct(*PLACE).alias("origin"), F.coalesce(non_null_distinct("cpcs", "cpc_group_id"), none).alias("groups"),
            quarter_start(iso_date("patent_date")).cast("date").alias("quarter"), F.coalesce(non_null_distinct("assignees", "assignee_id"), none).alias("owners"),
        )
        new = dedup(new, ["patent_number"], order_by=[F.col("origin")]).withColumn(BUCKET, _bucket("patent_number")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            buckets, change = touched(new), new.drop(BUCKET)
            if "current" in self.tables.tables:
                old = self.tables.read("current", buckets)
                merged = dedup(old.unionByName(change), ["patent_number"], order_by=[F.col("origin")])
                self.tables.write("current", merged.withColumn(BUCKET, _bucket("patent_number")))
                now = self.tables.read("current", buckets)
                delta = _counted(now, 1).unionByName(_counted(old, -1))
            else:
                self.tables.write("current", new)
                delta = _counted(change, 1)
        finally:
            new.unpersist()
        key = ["group_id", "quarter", "owner"]
        delta = delta.groupBy(*key).agg(F.sum("patents").alias("patents")).where("patents <> 0").withColumn(BUCKET, _bucket("group_id"))
        delta = delta.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            buckets, counts = touched(delta), delta.drop(BUCKET)
            if "counts" in self.tables.tables:
                counts = self.tables.read("counts", buckets).unionByName(counts)
            counts = counts.groupBy(*key).agg(F.sum("patents").alias("patents")).where("patents > 0")
            self.tables.write("counts", counts.withColumn(BUCKET, _bucket("group_id")), buckets)
        finally:
            delta.unpersist()
        self.tables.publish(batch_id=batch_id)

    def dashboard(self) -> DataFrame:
        """Patents and distinct owners per technology and quarter."""
        every = F.max(F.when(F.col("owner").isNull(), F.col("patents"))).alias("patents")
        return self.tables.read("counts").groupBy("group_id", "quarter").agg(every, F.count("owner").alias("assignees"))


def count_technologies(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    root: str,
    checkpoint: str,
    path_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> TechnologyCounts:
    """Run the stream over every file available now, then stop; call again to resume."""
    counts = TechnologyCounts(spark, root)
    reader = spark.readStream.schema(schema)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    reader.parquet(source_dir).writeStream.foreachBatch(counts.fold).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    return counts

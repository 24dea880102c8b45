"""Number the rows of a sorted table without passing them through one task.

Rows are sorted into ranges and written with the number of their range and their place in
it. The sizes of the ranges before, one row each, then turn these into positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Column that grows along the order: the range's number, then 33 bits for the place in it.
PLACE = "__place"
POS, TOTAL = "__pos", "__total"
_PLACE_BITS = 33


def write_sorted(rows: DataFrame, order: list[str], path: str, compression: str = "zstd") -> None:
    """Write rows in ascending order (nulls first), each with its ``__place``, to a new folder.

    Rows that are equal in all columns of ``order`` share a range; add a hash of other
    columns to spread them.
    """
    placed = rows.drop(PLACE).repartitionByRange(*order).sortWithinPartitions(*order)
    placed.withColumn(PLACE, F.monotonically_increasing_id()).write.option("compression", compression).parquet(path)


def read_numbered(spark: SparkSession, path: str, groups: list[str]) -> DataFrame:
    """Written rows with ``__pos``, their place in their group from 0 on, and its size ``__total``.

    ``groups`` must be leading columns of the order, without nulls. Without groups all rows
    count as one, and the sizes of the ranges, one row for each written file, are broadcast.
    """
    rows = spark.read.parquet(path).withColumn("__part", F.shiftright(PLACE, _PLACE_BITS))
    runs = rows.groupBy(*groups, "__part").agg(F.count(F.lit(1)).alias("__n"), F.min(PLACE).alias("__first"))
    group = Window.partitionBy(*groups)
    before = F.sum("__n").over(group.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.withColumn("__before", F.coalesce(before, F.lit(0))).withColumn(TOTAL, F.sum("__n").over(group)).drop("__n")
    joined = rows.join(runs if groups else F.broadcast(runs), [*groups, "__part"])
    return joined.withColumn(POS, F.col("__before") + F.col(PLACE) - F.col("__first")).drop("__part", "__first", "__before", PLACE)

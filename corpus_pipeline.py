"""Clean a corpus in stages: each stage works on what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nestnorm.llm import stages
from nestnorm.session import new_run_dir
from nestnorm.sources.tables import read_table

STAGES = [
    ("language identification", stages.known_language),
    ("quality rules", stages.good_quality),
    ("near-duplicate removal", stages.without_near_duplicates),
    ("substring dedup", stages.without_repeated_passages),
    ("packing", stages.packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; every result is written and read again."""
    docs, out = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{k}")
        docs = spark.read.parquet(f"{out}/{k}")
    return docs

"""Tables stored as folders, malformed JSON lines, and documents that share a position."""

from __future__ import annotations

import json
from collections import Counter

from nestnorm.functions.numbers import is_whole_number
from nestnorm.plans.streams import stream_page_landing
from tests.conftest import TABLE_DIRS


def test_stream_reads_a_folder_of_part_files(spark, tmp_path):
    for name in ("patent_docs", "page_headers"):
        spark.read.parquet(f"{TABLE_DIRS['sf0.01']}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    whole = stream_page_landing(spark, TABLE_DIRS["sf0.01"])
    parts = stream_page_landing(spark, str(tmp_path))
    assert whole.count() > 0 and Counter(whole.collect()) == Counter(parts.collect())


def test_a_number_ends_with_its_last_digit(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), ("-3",)], "n string")
    assert [r[0] for r in rows.select(is_whole_number("n")).collect()] == [True, False, True]

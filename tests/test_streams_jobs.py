"""Streaming jobs over the table folders against their reference SQL."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

from nestnorm.plans import streams
from nestnorm.streaming.technology_counts import count_technologies
from tests.compare import assert_same


def test_page_landing_matches_reference_sql(spark, tables):
    landed = streams.stream_page_landing(spark, tables)
    key_cols = "request_id, page, position, run_date, window_end"
    # Rows sharing a (request, page, position) key within one run but differing in content
    # (present only among the odd rows) may resolve to either row: compare their keys.
    assert_same(landed.drop("patent_number"), tables, f"SELECT {key_cols} FROM ({streams.STREAM_PAGE_LANDING_SQL})")
    if tables.endswith("sf0.01"):
        assert_same(landed, tables, streams.STREAM_PAGE_LANDING_SQL)


def test_held_requests_match_reference_sql(spark, tables):
    assert_same(streams.stream_held_requests(spark, tables), tables, streams.STREAM_HELD_REQUESTS_SQL)


def test_live_technology_counts_match_reference_sql(spark, tables):
    assert_same(streams.live_technology_counts(spark, tables), tables, streams.LIVE_TECHNOLOGY_COUNTS_SQL)


def test_live_counts_do_not_depend_on_how_documents_arrive(spark, tables, tmp_path):
    docs = pq.read_table(f"{tables}/patent_docs.parquet")
    (tmp_path / "parts").mkdir()
    for k in range(3):  # newest documents first, then two more portions after a stop
        pq.write_table(docs.take(pa.array(range(len(docs) - 1 - k, -1, -3))), tmp_path / "parts" / f"{k}.parquet")
        if k != 1:
            schema = spark.read.parquet(f"{tables}/patent_docs.parquet").schema
            counts = count_technologies(spark, str(tmp_path / "parts"), schema, str(tmp_path / "out"), str(tmp_path / "cp"), max_files_per_trigger=1)
    assert counts.tables.info == {"batch_id": 2}
    assert_same(counts.dashboard(), tables, streams.LIVE_TECHNOLOGY_COUNTS_SQL)

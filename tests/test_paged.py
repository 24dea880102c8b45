"""The parallel paged reader against an invented in-memory search service."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from nestnorm.sources.paged import read_pages

# Made-up service contents: request 1 promises 5 documents in pages of 2, 2 and 1;
# request 2 promises 5 but its last page comes back empty.
PAGES = {
    (1, 1): ["A1", "A2"], (1, 2): ["A3", "A4"], (1, 3): ["A5"],
    (2, 1): ["B1", "B2"], (2, 2): ["B3", "B4"], (2, 3): [],
}


def fetch(request_id: int, page: int) -> str:
    docs = PAGES.get((request_id, page), [])
    return json.dumps({"patents": [{"patent_number": n} for n in docs], "count": len(docs), "total_patent_count": 5})


def test_every_page_is_read_and_completeness_is_visible(spark):
    requests = spark.createDataFrame([(1,), (2,)], "request_id bigint")
    pages = read_pages(requests, fetch, per_page=2)
    got = {(r["request_id"], r["page"]): r["documents"] for r in pages.collect()}
    assert got == {(1, 1): 2, (1, 2): 2, (1, 3): 1, (2, 1): 2, (2, 2): 2, (2, 3): 0}
    per_request = pages.groupBy("request_id").agg(F.sum("documents").alias("received"), F.max("total_patent_count").alias("total"))
    complete = {r["request_id"]: r["received"] == r["total"] for r in per_request.collect()}
    assert complete == {1: True, 2: False}
    numbers = pages.select(F.explode("envelope.patents.patent_number")).collect()
    assert sorted(r[0] for r in numbers) == ["A1", "A2", "A3", "A4", "A5", "B1", "B2", "B3", "B4"]

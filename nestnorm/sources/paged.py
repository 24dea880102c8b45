"""Paged search services read in parallel by the executors.

The caller supplies ``fetch(request_id, page) -> str``, returning one page's JSON envelope.
Page 1 of every request is fetched first (in parallel across requests) to learn the
promised total; the remaining page numbers are then generated and spread across tasks,
so pages of one request are fetched concurrently rather than one after another. ``fetch``
must be safe to call again: a failed task is simply re-run by Spark.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestnorm.patents import ENVELOPE_SCHEMA
from nestnorm.sources.landing import envelope_counts, parse_envelopes

PAGE_BODY = "request_id long, page int, body string"


def _fetcher(fetch: Callable[[int, int], str], attempts: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bodies = []
            for request_id, page in zip(batch["request_id"], batch["page"]):
                for attempt in range(attempts):
                    try:
                        bodies.append(fetch(int(request_id), int(page)))
                        break
                    except Exception:
                        if attempt == attempts - 1:
                            raise
                        time.sleep(min(2**attempt, 30))
            yield pd.DataFrame({"request_id": batch["request_id"], "page": batch["page"].astype("int32"), "body": bodies})

    return run


def read_pages(
    requests: DataFrame,
    fetch: Callable[[int, int], str],
    per_page: int,
    schema: T.StructType = ENVELOPE_SCHEMA,
    attempts: int = 3,
    fetch_partitions: int | None = None,
) -> DataFrame:
    """One envelope row per page of every request in ``requests`` (column ``request_id``).

    Returns ``request_id, page, parsed, count, total_patent_count, documents, envelope``.
    A body that is not valid JSON comes back with ``parsed`` false, so completeness checks
    see the gap instead of a silently shorter read. Page 1 is kept persisted because it
    feeds both the page plan and the result.
    """
    spark = requests.sparkSession
    ids = requests.select(F.col("request_id").cast("long")).distinct()
    first = ids.withColumn("page", F.lit(1)).mapInPandas(_fetcher(fetch, attempts), PAGE_BODY)
    first = envelope_counts(parse_envelopes(first, schema, "body")).persist()
    # The service may send smaller pages than asked for; the first one shows their real size.
    size = F.when(F.col("documents").between(1, per_page), F.col("documents")).otherwise(F.lit(per_page))
    last = F.ceil(F.col("total_patent_count") / size).cast("int")
    pages = first.where(last >= 2).select("request_id", F.explode(F.sequence(F.lit(2), last)).alias("page"))
    n = fetch_partitions or max(spark.sparkContext.defaultParallelism, 1)
    rest = pages.repartition(n, "request_id", "page").mapInPandas(_fetcher(fetch, attempts), PAGE_BODY)
    rest = envelope_counts(parse_envelopes(rest, schema, "body"))
    allpages = first.unionByName(rest)
    return allpages.select("request_id", "page", "parsed", "count", "total_patent_count", "documents", "envelope")


"""Monitoring and audit jobs against reference SQL, and approximate jobs against exact counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nestnorm.plans import monitoring
from tests.compare import assert_same, duck_rows

CASES = [
    (monitoring.page_completeness, monitoring.PAGE_COMPLETENESS_SQL),
    (monitoring.page_fetch_audit, monitoring.PAGE_FETCH_AUDIT_SQL),
    (monitoring.latest_run_per_window, monitoring.LATEST_RUN_PER_WINDOW_SQL),
    (monitoring.window_volume, monitoring.WINDOW_VOLUME_SQL),
    (monitoring.patent_revisions, monitoring.PATENT_REVISIONS_SQL),
    (monitoring.dimension_conflicts, monitoring.DIMENSION_CONFLICTS_SQL),
    (monitoring.numeric_field_audit, monitoring.NUMERIC_FIELD_AUDIT_SQL),
    (monitoring.validate_documents, monitoring.VALIDATE_DOCUMENTS_SQL),
    (monitoring.co_assignee_pairs, monitoring.CO_ASSIGNEE_PAIRS_SQL),
    (monitoring.passing_documents_job, monitoring.PASSING_DOCUMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), tables, sql)


def test_distinct_inventors_within_five_percent(spark, tables):
    got = {r["window_end"]: r["inventors"] for r in monitoring.approx_distinct_inventors_per_window(spark, tables).collect()}
    _, exact = duck_rows(
        tables,
        """SELECT window_end, count(DISTINCT u.i.inventor_id) FROM patent_docs LEFT JOIN unnest(inventors) AS u(i) ON true
           GROUP BY window_end""",
    )
    assert set(got) == {w for w, _ in exact}
    for window, n in exact:
        assert abs(got[window] - n) <= max(1, round(0.05 * n)), (window, got[window], n)


def test_claims_quantiles_rank_error(spark, tables):
    rows = monitoring.approx_claims_quantiles(spark, tables).collect()
    _, values = duck_rows(
        tables,
        """SELECT patent_type, TRY_CAST(patent_num_claims AS BIGINT) FROM patent_docs
           WHERE regexp_full_match(patent_num_claims, '[0-9]+')""",
    )
    groups: dict = {}
    for t, v in values:
        groups.setdefault(t, []).append(v)
    assert {r["patent_type"] for r in rows} == set(groups)
    for r in rows:
        vals = sorted(groups[r["patent_type"]])
        n = len(vals)
        assert r["n"] == n
        for q, target in ((r["p50"], 0.5 * n), (r["p90"], 0.9 * n)):
            lo = sum(v < q for v in vals)
            hi = sum(v <= q for v in vals)
            # the returned value occupies ranks lo+1..hi; one of them must be near the target
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_passing_documents_have_no_reasons(spark, tables):
    docs = spark.read.parquet(f"{tables}/patent_docs.parquet")
    passing = monitoring.passing_documents(docs)
    failing = monitoring.validate_documents(spark, tables)
    assert passing.count() + failing.count() == docs.count()
    assert passing.where(F.col("patent_number").isNull()).count() == 0

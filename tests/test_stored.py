"""Stored-table jobs (cleanup, checks, dashboards) against their reference SQL."""

from __future__ import annotations

import pytest

from nestnorm.plans import stored
from tests.compare import assert_same

CASES = [
    (stored.keep_last_patent_store, stored.KEEP_LAST_PATENT_STORE_SQL),
    (stored.keep_last_assignee_store, stored.KEEP_LAST_ASSIGNEE_STORE_SQL),
    (stored.keep_last_inventor_store, stored.KEEP_LAST_INVENTOR_STORE_SQL),
    (stored.keep_last_cpc_store, stored.KEEP_LAST_CPC_STORE_SQL),
    (stored.unique_key_check, stored.UNIQUE_KEY_CHECK_SQL),
    (stored.duplicate_keys, stored.DUPLICATE_KEYS_SQL),
    (stored.null_key_rows, stored.NULL_KEY_ROWS_SQL),
    (stored.link_integrity_check, stored.LINK_INTEGRITY_CHECK_SQL),
    (stored.patents_per_assignee_quarter, stored.PATENTS_PER_ASSIGNEE_QUARTER_SQL),
    (stored.top_assignees_per_year, stored.TOP_ASSIGNEES_PER_YEAR_SQL),
    (stored.watchlist_term_counts, stored.WATCHLIST_TERM_COUNTS_SQL),
    (stored.patents_per_cpc_section_year, stored.PATENTS_PER_CPC_SECTION_YEAR_SQL),
    (stored.inventor_country_counts, stored.INVENTOR_COUNTRY_COUNTS_SQL),
    (stored.citation_leaders, stored.CITATION_LEADERS_SQL),
    (stored.processing_time_by_type_year, stored.PROCESSING_TIME_BY_TYPE_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), tables, sql)


def test_keep_last_is_idempotent(spark, tables):
    once = stored.keep_last_inventor_store(spark, tables)
    from nestnorm.operators.merge import keep_last

    twice = keep_last(once, ["id"], "row_pos")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))

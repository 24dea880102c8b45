"""Document selection and normalization jobs against their reference SQL."""

from __future__ import annotations

import pytest

from nestnorm.plans import documents, normalized
from tests.compare import assert_same

CASES = [
    (documents.filter_window, documents.FILTER_WINDOW_SQL),
    (documents.filter_quarter, documents.FILTER_QUARTER_SQL),
    (documents.filter_child_contains, documents.FILTER_CHILD_CONTAINS_SQL),
    (documents.filter_watchlist, documents.FILTER_WATCHLIST_SQL),
    (documents.select_documents, documents.SELECT_DOCUMENTS_SQL),
    (documents.watchlist_quarter_patents, documents.WATCHLIST_QUARTER_PATENTS_SQL),
    (documents.select_fields, documents.SELECT_FIELDS_SQL),
    (documents.page_slice, documents.PAGE_SLICE_SQL),
    (normalized.patent_fact, normalized.PATENT_FACT_SQL),
    (normalized.inventor_dim, normalized.INVENTOR_DIM_SQL),
    (normalized.assignee_dim, normalized.ASSIGNEE_DIM_SQL),
    (normalized.cpc_dim, normalized.CPC_DIM_SQL),
    (normalized.patent_inventor_links, normalized.PATENT_INVENTOR_LINKS_SQL),
    (normalized.patent_assignee_links, normalized.PATENT_ASSIGNEE_LINKS_SQL),
    (normalized.patent_cpc_links, normalized.PATENT_CPC_LINKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), tables, sql)

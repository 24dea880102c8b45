"""Histories of patents and loads against reference SQL, and their laws."""

from __future__ import annotations

from nestnorm.plans import history
from tests.compare import assert_same


def test_patent_history_matches_reference_sql(spark, tables):
    found = history.patent_history(spark, tables)
    assert_same(found, tables, history.PATENT_HISTORY_SQL)
    assert found.where("valid_to IS NULL").count() == found.select("patent_number").distinct().count()


def test_load_history_matches_reference_sql(spark, tables):
    assert_same(history.load_history(spark, tables), tables, history.LOAD_HISTORY_SQL)

"""Audit, withdrawal and repair of stored tables against reference SQL."""

from __future__ import annotations

import pytest

from nestnorm.plans import repairs
from tests.compare import assert_same

CASES = [
    (repairs.audit_stored_patents, repairs.AUDIT_STORED_PATENTS_SQL),
    (repairs.withdraw_run, repairs.WITHDRAW_RUN_SQL),
    (repairs.repair_null_ids, repairs.REPAIR_NULL_IDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), tables, sql)


def test_repaired_tables_hold_one_row_per_id(spark, tables, tmp_path):
    found = {(r.table_name, r.row_pos): r.id for r in repairs.repair_null_ids(spark, tables, str(tmp_path / "out")).collect()}
    for name in ("assignee", "inventor"):
        rows = spark.read.parquet(str(tmp_path / "out" / name)).select("id", "row_pos").collect()
        ids = [r.id for r in rows if r.id is not None]
        assert len(ids) == len(set(ids))
        assert {r.row_pos for r in rows if r.id is None} == {pos for (table, pos), new in found.items() if table == name and new is None}

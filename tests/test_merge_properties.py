"""Keep-last and upsert against a brute-force model on random small tables."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from nestnorm.operators.merge import dedup, keep_last, upsert

KEYS = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "A", "a "]))
ROWS = st.lists(st.tuples(KEYS, st.one_of(st.none(), st.sampled_from(["x", "y", "z"]))), min_size=0, max_size=12)
SCHEMA = "row_pos bigint, k string, v string"


def model_keep_last(rows):
    last = {}
    nulls = []
    for pos, k, v in rows:
        if k is None:
            nulls.append((pos, k, v))
        elif k not in last or last[k][0] < pos:
            last[k] = (pos, k, v)
    return sorted(nulls + list(last.values()), key=repr)


def numbered(rows, start=0):
    return [(start + i, k, v) for i, (k, v) in enumerate(rows)]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ROWS)
def test_keep_last_matches_model(spark, rows):
    data = numbered(rows)
    got = sorted((tuple(r) for r in keep_last(spark.createDataFrame(data, SCHEMA), ["k"]).collect()), key=repr)
    assert got == model_keep_last(data)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ROWS, ROWS)
def test_upsert_matches_append_then_keep_last(spark, stored, batch):
    current = numbered(stored)
    appended = numbered(batch, start=len(current))
    got = upsert(spark.createDataFrame(current, SCHEMA), spark.createDataFrame(appended, SCHEMA), ["k"])
    assert sorted((tuple(r) for r in got.collect()), key=repr) == model_keep_last(current + appended)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ROWS)
def test_dedup_keeps_one_whole_row_per_key(spark, rows):
    data = numbered(rows)
    got = [tuple(r) for r in dedup(spark.createDataFrame(data, SCHEMA), ["k"]).collect()]
    keys = [r[1] for r in got]
    assert sorted(keys, key=repr) == sorted({r[1] for r in data}, key=repr)
    assert set(got) <= set(data)

"""Networks of inventors and assignees against reference SQL, and components of odd graphs."""

from __future__ import annotations

import random

import pytest

from nestnorm.operators.components import components
from nestnorm.plans import networks
from tests.compare import assert_same

CASES = [
    (networks.co_inventor_clusters, networks.CO_INVENTOR_CLUSTERS_SQL),
    (networks.inventor_careers, networks.INVENTOR_CAREERS_SQL),
    (networks.assignee_technology_profile, networks.ASSIGNEE_TECHNOLOGY_PROFILE_SQL),
    (networks.suggest_watchlist_organizations, networks.SUGGEST_WATCHLIST_ORGANIZATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), tables, sql)


def test_components_of_long_chains_and_large_stars(spark, tmp_path):
    name = "{:05d}".format
    chain = [(name(k), name(k + 1)) for k in range(3000)]
    star = [(name(20_000), name(k)) for k in range(10_000, 13_000)]
    links = [*chain, *star, (name(50), name(49)), (name(30_000), name(30_000)), ("x", "é"), ("é", "x")]
    random.Random(1).shuffle(links)
    found = components(spark.createDataFrame(links, "a string, b string").repartition(4), str(tmp_path / "c")).collect()
    assert len(found) == 3001 + 3001 + 2 and len({r.node for r in found}) == len(found)
    assert all(r.component == ("x" if r.node in "xé" else name(0) if r.node <= name(3000) else name(10_000)) for r in found)
    assert components(spark.createDataFrame([], "a string, b string"), str(tmp_path / "none")).collect() == []

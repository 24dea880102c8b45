"""Families of near-duplicate texts against a comparison of all pairs."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
import regex

from nestnorm.operators.similar_sets import connect, similar_sets
from nestnorm.plans.families import near_duplicate_links, word_sequences
from nestnorm.sources.tables import read_table


def families(sets: dict[int, set]) -> tuple[dict[int, int], dict[tuple[int, int], float]]:
    """The smallest id in every linked set's group, and the similarity of every linked pair."""
    top, links = {k: k for k in sets}, {}

    def find(k: int) -> int:
        while top[k] != k:
            k = top[k]
        return k

    ids = sorted(k for k in sets if sets[k])
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            common = len(sets[a] & sets[b])
            if 9 * common >= 4 * (len(sets[a]) + len(sets[b])):
                links[a, b] = common / len(sets[a] | sets[b])
                low, high = sorted((find(a), find(b)))
                top[high] = low
    linked = {k for pair in links for k in pair}
    return {k: find(k) for k in linked}, links


def shingles(text: str | None) -> set:
    words = regex.findall(r"[\p{L}\p{Nd}]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def test_families_of_abstracts(spark, tables):
    texts = {r.text_id: shingles(r.abstract) for r in read_table(spark, tables, "abstract_texts").collect()}
    group, links = families(texts)
    found = near_duplicate_links(spark, tables).collect()
    assert len(found) == len(group) > 0 and {r.text_id: r.group_id for r in found} == group
    sizes = list(group.values())
    for r in found:
        assert r.group_size == sizes.count(r.group_id)
        assert r.similarity == pytest.approx(links[tuple(sorted((r.text_id, r.linked_id)))])


@pytest.mark.parametrize("seed", range(2))
def test_no_link_is_lost_in_chains_stars_and_borderline_sets(spark, tmp_path, seed):
    rng, sets = random.Random(seed), {}
    for k in range(500):
        base = set(sets[rng.randrange(k)]) if k and rng.random() < 0.8 else set(rng.sample(range(300), rng.choice([1, 4, 5, 9, 20, 40])))
        for _ in range(rng.randrange(0, 1 + len(base) // 8)):
            base.discard(rng.choice(sorted(base)))
            base.add(rng.randrange(300 + k))
        sets[k] = base
    rows = spark.createDataFrame([(k, sorted(v)) for k, v in sets.items()] + [(-1, []), (-2, None)], "id bigint, items array<bigint>")
    got = {(min(r.a, r.b), max(r.a, r.b)): r.similarity for r in similar_sets(rows, str(tmp_path / "s")).collect()}
    group, links = families(sets)
    assert got.items() <= links.items()
    top = {k: k for k in sets}
    for _ in range(len(sets)):
        before = dict(top)
        for a, b in got:
            top[a] = top[b] = min(top[a], top[b])
        if top == before:
            break
    assert {k: top[k] for k in group} == group


def test_words_ignore_case_space_and_punctuation(spark):
    texts = [(1, "A b-C  d"), (2, "a B, c; D"), (3, "a b"), (4, None), (5, ""), (6, "a b c a b c a b c")]
    found = {r.id: r["items"] for r in word_sequences(spark.createDataFrame(texts, "t bigint, x string"), "t", "x").collect()}
    assert found[1] == found[2] and len(found[1]) == 2 and len(found[6]) == 3 and not {3, 4, 5} & set(found)


def drifting_family(size: int, seed: int = 3) -> dict[int, set]:
    """Sets that each repeat an earlier one with some items replaced, so many are nearly similar."""
    rng, sets = random.Random(seed), {0: set(range(60))}
    for k in range(1, size):
        base = sorted(sets[rng.randrange(k)])
        changed = rng.sample(base, rng.choice([1, 3, 6, 9]))
        sets[k] = set(base) - set(changed) | {100 * k + x for x in range(len(changed))}
    return sets


def groups_of(links: list[tuple[int, int]]) -> dict[int, int]:
    top = {k: k for pair in links for k in pair}
    for _ in range(len(top)):
        before = dict(top)
        for a, b in links:
            top[a] = top[b] = min(top[a], top[b])
        if top == before:
            break
    return top


def test_a_large_family_gives_fewer_links_than_it_has_sets():
    sets = drifting_family(600)
    rows = pa.table({"id": pa.array(sets, pa.int64()), "n": [len(s) for s in sets.values()], "items": pa.array(map(sorted, sets.values()), pa.list_(pa.int64()))})
    found, (group, links) = connect(rows, 80).to_pylist(), families(sets)
    assert len(found) < len(sets) < len(links)
    assert all(r["similarity"] == pytest.approx(links[min(r["a"], r["b"]), max(r["a"], r["b"])]) for r in found)
    assert groups_of([(r["a"], r["b"]) for r in found]) == group


def test_no_link_is_lost_between_parts_of_a_family(spark, tmp_path):
    sets = drifting_family(200)
    rows = spark.createDataFrame([(k, sorted(v)) for k, v in sets.items()], "id bigint, items array<bigint>")
    found = similar_sets(rows, str(tmp_path / "s"), task_items=3000).collect()
    assert groups_of([(r.a, r.b) for r in found]) == families(sets)[0]

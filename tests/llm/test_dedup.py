"""Repeated passages and near duplicates against brute force."""

from __future__ import annotations

import re
from collections import Counter
from math import comb

import numpy as np
import pytest

from nestnorm.llm import repeats, suffix_dedup, window_dedup
from nestnorm.llm.near_dedup import SKETCH, drop_near_duplicates, most_differing, multisets, near_duplicates, signatures
from nestnorm.llm.suffix_array import common_prefixes, suffix_array
from nestnorm.llm.suffix_dedup import remove_repeated_bytes
from nestnorm.llm.window_dedup import remove_repeated_windows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def repeated(items: list, size: int) -> list[list[bool]]:
    """For every element of every sequence: is it in a window that starts twice or more?"""
    seen = Counter(tuple(x[i : i + size]) for x in items for i in range(len(x) - size + 1))
    out = []
    for x in items:
        gone = [False] * len(x)
        for i in range(len(x) - size + 1):
            if seen[tuple(x[i : i + size])] > 1:
                gone[i : i + size] = [True] * size
        out.append(gone)
    return out


def test_repeated_word_windows(corpus, texts):
    words = [WORD.findall(t or "") for _, t, _ in texts]
    gone = repeated(words, 35)
    want = Counter((r[0], len(w), sum(g), " ".join(x for x, y in zip(w, g) if not y)) for r, w, g in zip(texts, words, gone))
    found = remove_repeated_windows(corpus)
    assert found.columns == [*corpus.columns, "n_words", "n_removed"]
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.text) for r in found.collect()) == want


def test_kept_spacing(spark):
    passage = " ".join(f"w{k}" for k in range(35))
    rows = [(1, f"first\n\nline  {passage}\tend"), (2, f"{passage} other")]
    found = remove_repeated_windows(spark.createDataFrame(rows, "doc_id int, text string"), keep_spacing=True)
    assert {r.doc_id: r.text for r in found.collect()} == {1: "first\n\nline  end", 2: "other"}


def test_repeated_bytes(corpus, texts):
    data = [(t or "").encode() for _, t, _ in texts if len(t or "") < 50_000]
    rows = [r for r in texts if len(r[1] or "") < 50_000]
    want = Counter()
    for r, b, g in zip(rows, data, repeated(data, 200)):
        spans = sum(y and not x for x, y in zip([False, *g], g))
        want[r[0], len(b), sum(g), spans, bytes(x for x, y in zip(b, g) if not y)] += 1
    found = remove_repeated_bytes(corpus.where("text IS NULL OR length(text) < 50000"))
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.text)) for r in found.collect()) == want


@pytest.mark.parametrize("fan", [2, 5, 256])
def test_repeats_are_found_across_many_groups(spark, monkeypatch, fan):
    """Small groups and few packets a sender, so that relays work in one to six steps."""
    rng = np.random.default_rng(fan)
    passages = [" ".join(f"w{x}" for x in rng.integers(0, 10_000, 50)) for _ in range(30)]
    texts = [" ".join(x for k in rng.integers(0, 60, 3) for x in (passages[k] if k < 30 else f"u{rng.integers(1 << 60)}", "and")) for _ in range(250)]
    monkeypatch.setattr(repeats, "FAN", fan)
    for module in (window_dedup, suffix_dedup):
        monkeypatch.setattr(module, "deal", lambda docs, text_col: repeats.deal(docs, text_col, 4000))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    words = [t.split() for t in texts]
    want = {k: " ".join(x for x, y in zip(w, g) if not y) for k, (w, g) in enumerate(zip(words, repeated(words, 35)))}
    assert {r.doc_id: r.text for r in remove_repeated_windows(docs).collect()} == want
    data = [t.encode() for t in texts]
    want = {k: bytes(x for x, y in zip(b, g) if not y) for k, (b, g) in enumerate(zip(data, repeated(data, 200)))}
    assert {r.doc_id: bytes(r.text) for r in remove_repeated_bytes(docs).collect()} == want


def test_suffix_array_and_prefixes():
    rng = np.random.default_rng(3)
    for letters in (1, 2, 5, 200):
        for n in (0, 1, 7, 40, 300):
            text = np.append(rng.integers(1, letters + 1, n), 0).astype(np.uint8)
            data, order = text.tobytes(), suffix_array(text, 256)
            assert order.tolist() == sorted(range(n + 1), key=lambda i: data[i:])
            before, agree = common_prefixes(text, order)
            for a, b in zip(order[1:], order):
                assert before[a] == b
                k = agree[a]
                assert data[a : a + k] == data[b : b + k] and data[a + k : a + k + 1] != data[b + k : b + k + 1]


def shingles(text: str | None) -> Counter:
    w = WORD.findall(text or "")
    return Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()


def test_near_duplicate_classes(corpus, texts):
    bags = [shingles(t) for _, t, _ in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(bags):
        for j in range(i):
            if texts[i][1] == texts[j][1] or {texts[i][1], texts[j][1]} == {None, ""} or (a and sum((a & bags[j]).values()) >= 0.8 * sum((a | bags[j]).values())):
                x, y = label[i], label[j]
                label = [min(x, y) if k in (x, y) else k for k in label]
    smallest = {}
    for r, k in zip(texts, label):
        if r[0] is not None:
            smallest[k] = min(smallest.get(k, r[0]), r[0])
    want = Counter((r[0], smallest.get(k)) for r, k in zip(texts, label))
    assert Counter(tuple(r) for r in near_duplicates(corpus).collect()) == want
    kept = drop_near_duplicates(corpus)
    assert kept.columns == corpus.columns and kept.count() == len(set(label))


def test_sketches_hardly_ever_part_similar_texts():
    bits = SKETCH * 64  # at similarity 0.8, each differs with a chance of a tenth
    lost = sum(comb(bits, k) * 9 ** (bits - k) for k in range(most_differing(0.8) + 1, bits + 1))
    assert lost * 1_000_000 < 10**bits


def test_signatures_estimate_weighted_similarity():
    a, b = "x y " * 30 + "p q r s t u v w", "x y " * 20 + "p q r s t u v z"
    data = np.frombuffer((a + b).encode(), np.uint8)
    row, found, count = multisets(data, np.array([0, len(a), len(a) + len(b)]))
    one, two = signatures(row, found, count, 2, size=4000)
    x, y = shingles(a), shingles(b)
    assert abs((one == two).mean() - sum((x & y).values()) / sum((x | y).values())) < 0.04


def test_empty_tables(corpus):
    none = corpus.where("false")
    for run in (remove_repeated_windows, remove_repeated_bytes, near_duplicates, drop_near_duplicates):
        assert run(none).count() == 0

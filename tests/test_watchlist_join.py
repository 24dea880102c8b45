"""Watchlist matching against brute force; names and terms are made up for the test."""

from __future__ import annotations

from nestnorm.operators.selection import term_matches

NAMES = [["Acme_Corp", None, "100% Öl"], ["acme"], [], None, [None], ["x\u0001y", "ACME CORP."], ["acme"], ["Zebra 17"]]
TERMS = ["  acme ", "_", "%", "ö", "", "  ", None, "\u0001", "corp.", "ACME", "longer than any of the names", *(f"zebra {k}" for k in range(3000))]


def test_any_terms_and_any_number_of_them(spark):
    docs = spark.createDataFrame([(k, None if n is None else [(x,) for x in n]) for k, n in enumerate(NAMES)], "id int, owners array<struct<name string>>")
    want = {}
    for k, names in enumerate(NAMES):
        found = [i for i, t in enumerate(TERMS) if t and t.strip(" ") and any(t.strip(" ").lower() in n.lower() for n in names or [] if n)]
        if found:
            want[k] = found
    for terms in (TERMS, TERMS[:11]):
        watchlist = spark.createDataFrame(list(enumerate(terms)), "term_id bigint, term string")
        got = {r.id: r.matched_terms for r in term_matches(docs, "owners", "name", watchlist).collect()}
        assert got == {k: kept for k, v in want.items() if (kept := [i for i in v if i < len(terms)])}
    assert term_matches(docs, "owners", "name", watchlist.where("false")).count() == 0

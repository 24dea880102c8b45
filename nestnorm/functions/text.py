"""Literal, case-insensitive substring matching for search terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_term(term: Column | str) -> Column:
    """Trim leading and trailing white space from a term column."""
    c = F.col(term) if isinstance(term, str) else term
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def contains_ci(text: Column, term: str | Column, case_sensitive: bool = False) -> Column:
    """True when ``text`` contains ``term`` literally; ``%``, ``_`` and ``.`` are ordinary.

    Both sides are lower-cased with Unicode rules unless ``case_sensitive``. A null text
    gives false, never null, so the result can be used directly inside ``exists``.
    """
    t = F.lit(term) if isinstance(term, str) else term
    if case_sensitive:
        return F.coalesce(text.contains(t), F.lit(False))
    return F.coalesce(F.lower(text).contains(F.lower(t)), F.lit(False))

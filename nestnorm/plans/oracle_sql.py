"""Fragments shared by the reference SQL (DuckDB dialect) kept beside the jobs.

The reference SQL states, over the same Parquet tables registered as views under their
names, what a job returns; the test suite compares each job with its statement.
"""

from __future__ import annotations

TRIM = r"regexp_replace(term, '^\s+|\s+$', '', 'g')"

# The watchlist's usable terms, lower-cased, as (term_id, t).
TERMS_CTE = f"terms AS (SELECT term_id, term, lower({TRIM}) AS t FROM watchlist WHERE length({TRIM}) > 0)"


def iso_date_sql(col: str) -> str:
    """DuckDB date of text written exactly as yyyy-MM-dd, else NULL."""
    return f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END)"


def whole_sql(col: str) -> str:
    """DuckDB bigint of whole-number text, else NULL."""
    return f"(CASE WHEN regexp_full_match({col}, '-?[0-9]+') THEN TRY_CAST({col} AS BIGINT) END)"


def children_sql(array: str, keep: str) -> str:
    """One row per element of ``array`` with ``child_pos`` (0-based) and the record ``r``."""
    return f"(SELECT {keep}, i - 1 AS child_pos, {array}[i] AS r FROM (SELECT *, generate_subscripts({array}, 1) AS i FROM patent_docs))"


def latest_sql(table: str, key: str) -> str:
    """Per non-null key, the stored row with the highest row_pos."""
    return f"(SELECT * FROM {table} WHERE {key} IS NOT NULL QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY row_pos DESC) = 1)"

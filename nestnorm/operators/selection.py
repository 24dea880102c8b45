"""Document selection: date windows, child-record text matches, watchlists, paging.

These are the predicates a quarterly search request states (window bounds, an
organization watchlist, a field list, a page), expressed as Spark column expressions so
they run next to the scan and are pushed into it where the source allows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestnorm.functions.dates import iso_date, quarter_bounds
from nestnorm.functions.text import contains_ci, normalize_term

# Joins the values of one child field into a single text per document. A term without the
# separator that lies in the joined text lies in one of the values.
SEPARATOR = "\u0001"


def in_window(date_col: Column | str, start: str, end: str) -> Column:
    """``start <= date < end`` for text dates written exactly as yyyy-MM-dd; never null.

    The leading text-range conjuncts are implied by the date test (valid yyyy-MM-dd text
    sorts like the dates it names) and are plain comparisons on the column, so the
    Parquet scan receives them as pushed filters and skips row groups by statistics.
    """
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    d = iso_date(c)
    exact = F.coalesce((d >= F.lit(start).cast("date")) & (d < F.lit(end).cast("date")), F.lit(False))
    return (c >= F.lit(start)) & (c < F.lit(end)) & exact


def in_quarter(date_col: Column | str, day: str) -> tuple[Column, str, str]:
    """Predicate for the calendar quarter containing ``day``, and the quarter bounds."""
    start, end = quarter_bounds(day)
    return in_window(date_col, start, end), start, end


def child_contains(array: str, field: str, term: str, case_sensitive: bool = False) -> Column:
    """True when some element of ``array`` has ``field`` containing ``term`` literally."""
    if SEPARATOR in term:
        return F.coalesce(F.exists(F.col(array), lambda e: contains_ci(e.getField(field), term, case_sensitive)), F.lit(False))
    text = F.array_join(F.col(array).getField(field), SEPARATOR)
    return contains_ci(text, term, case_sensitive)


def count_matching(array: str, field: str, term: str, case_sensitive: bool = False) -> Column:
    """Number of elements whose ``field`` contains ``term``; 0 for a null array."""
    return F.coalesce(
        F.array_size(F.filter(F.col(array), lambda e: contains_ci(e.getField(field), term, case_sensitive))), F.lit(0)
    )


def match_terms(names: DataFrame, name_col: str, terms: DataFrame, id_col: str = "term_id", term_col: str = "term") -> DataFrame:
    """Distinct ``(name_col, term_id)`` pairs where the name contains the term.

    Matching is literal and case-insensitive; terms are trimmed, and empty ones match
    nothing. Every substring of a distinct name that is as long as some term is joined to
    the terms, so the work never grows with names times terms. Only the distinct lengths
    of the terms are read to the driver.
    """
    t = terms.select(F.col(id_col).alias("term_id"), F.lower(normalize_term(term_col)).alias("_t")).where(F.length("_t") > 0)
    lengths = [r["n"] for r in t.select(F.length("_t").alias("n")).distinct().collect()]
    distinct_names = names.select(name_col, F.lower(name_col).alias("_low")).where(F.col(name_col).isNotNull()).distinct()
    sized = distinct_names.select(name_col, "_low", F.explode(F.array(*map(F.lit, lengths)).cast("array<int>")).alias("_len"))
    starts = F.sequence(F.lit(1), F.greatest(F.length("_low") - F.col("_len") + 1, F.lit(1)))
    parts = F.array_distinct(F.transform(starts, lambda i: F.substring("_low", i, F.col("_len"))))
    return sized.select(name_col, F.explode(parts).alias("_t")).join(t, "_t").select(name_col, "term_id").distinct()


def term_matches(docs: DataFrame, array: str, field: str, watchlist: DataFrame, out_col: str = "matched_terms") -> DataFrame:
    """The documents where some element's ``field`` contains a watchlist term, plus
    ``out_col``, the ascending ids of those terms.

    Each distinct list of names is matched once and joined back to the documents that
    carry it, whatever the length of the watchlist.
    """
    named = docs.withColumn("_names", F.array_compact(F.col(array).getField(field)))
    each = named.select("_names").distinct().select("_names", F.explode("_names").alias("_name"))
    hits = each.join(match_terms(each, "_name", watchlist), "_name").groupBy("_names").agg(F.array_sort(F.collect_set("term_id")).alias(out_col))
    return named.join(hits, "_names").drop("_names")


def select_documents(docs: DataFrame, *predicates: Column) -> DataFrame:
    """Keep the documents for which every predicate holds."""
    if not predicates:
        return docs
    return docs.where(reduce(lambda a, b: a & b, predicates))


def select_fields(docs: DataFrame, fields: Sequence[str], arrays: dict[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """Project one flat field list spanning document and child fields.

    ``arrays`` maps a child-field prefix to its array (``{"assignee_": "assignees"}``).
    Document fields become columns; child fields narrow their array's elements to the
    listed fields, keeping element order and count, null arrays null and empty ones empty.
    """
    top = [f for f in fields if not any(f.startswith(p) for p in arrays)]
    cols: list[Column] = [F.col(c) for c in keep] + [F.col(f) for f in top]
    for prefix, array in arrays.items():
        wanted = [f for f in fields if f.startswith(prefix)]
        if wanted:
            cols.append(F.transform(F.col(array), _narrow(wanted)).alias(array))
    return docs.select(*cols)


def _narrow(fields: Sequence[str]):
    def narrow(e: Column) -> Column:
        return F.struct(*[e.getField(f).alias(f) for f in fields])

    return narrow


def page_slice(df: DataFrame, order_by: Sequence[Column], page: int, per_page: int, rank_col: str = "slice_rank") -> DataFrame:
    """Rows ranked ``(page-1)*per_page + 1`` to ``page*per_page`` in a stable order.

    Runs as a top-k: each task keeps only its first ``page*per_page`` rows, so no task
    ever holds the whole table. ``rank_col`` numbers the rows 1..per_page.
    """
    if page < 1 or per_page < 1:
        raise ValueError("page and per_page start at 1")
    skip = (page - 1) * per_page
    top = df.orderBy(*order_by).offset(skip).limit(per_page)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))

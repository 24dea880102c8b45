"""Array helpers for child-record arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_field(array: Column | str, field: str) -> Column:
    """Field of element 0 in array order; null for a null or empty array.

    Written as ``get(array.field, 0)`` so the Parquet reader can prune the array down
    to the one field, and because ``get`` returns null out of bounds where ``getItem``
    fails under ANSI mode.
    """
    c = F.col(array) if isinstance(array, str) else array
    return F.get(c.getField(field), 0)


def size_or_null(array: Column | str) -> Column:
    """Number of elements; null (not -1) for a null array."""
    c = F.col(array) if isinstance(array, str) else array
    return F.array_size(c)


def non_null_distinct(array: Column | str, field: str) -> Column:
    """Sorted distinct non-null values of one field across an array of records."""
    c = F.col(array) if isinstance(array, str) else array
    return F.array_sort(F.array_distinct(F.filter(c.getField(field), lambda v: v.isNotNull())))

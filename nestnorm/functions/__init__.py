"""Column expressions shared by the operators. All run inside the JVM (no Python UDFs)."""

from nestnorm.functions.arrays import first_field, non_null_distinct, size_or_null
from nestnorm.functions.dates import iso_date, quarter_bounds, quarter_start, window_start
from nestnorm.functions.numbers import is_whole_number, whole_number
from nestnorm.functions.text import contains_ci, normalize_term

__all__ = [
    "contains_ci", "first_field", "iso_date", "is_whole_number", "non_null_distinct",
    "normalize_term", "quarter_bounds", "quarter_start", "size_or_null", "whole_number",
    "window_start",
]

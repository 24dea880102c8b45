"""Numbers sent as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_NUMBER_PATTERN = r"^-?[0-9]+\z"
UNSIGNED_PATTERN = r"^[0-9]+\z"


def is_whole_number(col: Column | str, signed: bool = True) -> Column:
    """True when the text is a whole number in decimal digits (optional leading minus)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(WHOLE_NUMBER_PATTERN if signed else UNSIGNED_PATTERN), F.lit(False))


def whole_number(col: Column | str, signed: bool = True) -> Column:
    """``bigint`` value of whole-number text; null for anything else or on overflow."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(is_whole_number(c, signed), c.try_cast("bigint"))

"""Date handling for dates sent as text.

Documents carry dates as strings and some arrive in other formats (``20190215``,
``02/15/2019``). Only text written exactly as ``yyyy-MM-dd`` that names a real calendar
day counts as a date; everything else reads as null rather than failing the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def iso_date(col: Column | str) -> Column:
    """``DateType`` value of text written exactly as yyyy-MM-dd, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def quarter_start(date_col: Column) -> Column:
    """First day of the calendar quarter containing a date."""
    return F.trunc(date_col, "quarter")


def window_start(window_end: Column | str) -> Column:
    """Start of the quarter window that ends (exclusively) at ``window_end``."""
    c = F.col(window_end) if isinstance(window_end, str) else window_end
    return F.add_months(iso_date(c), -3)


def quarter_bounds(day: str | dt.date) -> tuple[str, str]:
    """Half-open quarter ``[start, end)`` containing ``day``, as yyyy-MM-dd strings.

    This is the window a quarterly run binds into its search request.
    """
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    start = dt.date(d.year, 3 * ((d.month - 1) // 3) + 1, 1)
    end_month = start.month + 3
    end = dt.date(start.year + (end_month > 12), (end_month - 1) % 12 + 1, 1)
    return start.isoformat(), end.isoformat()

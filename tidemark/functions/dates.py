"""Calendar expressions used by the period questions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c, months: int = 0) -> Column:
    """First day of the date's month, shifted by ``months`` whole months."""
    first = F.trunc(_col(c), "month")
    return F.add_months(first, months) if months else first


def months_ago(c, months: int) -> Column:
    """The date ``months`` calendar months earlier, clamped to the end of a shorter month."""
    return F.add_months(_col(c), -months)


def duration_days(start, end) -> Column:
    """Whole days from ``start`` to ``end``; NULL when either is NULL."""
    return F.datediff(_col(end), _col(start))


def year_start(as_of, years_back: int = 0) -> Column:
    """January 1 of the year ``years_back`` years before the year of ``as_of``."""
    return F.make_date(F.year(_col(as_of)) - years_back, F.lit(1), F.lit(1))


def year_end(as_of, years_back: int = 0) -> Column:
    """December 31 of the year ``years_back`` years before the year of ``as_of``."""
    return F.make_date(F.year(_col(as_of)) - years_back, F.lit(12), F.lit(31))

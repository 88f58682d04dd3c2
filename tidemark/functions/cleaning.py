"""Column expressions that clean raw observation text.

All are native Spark expressions, so they stay inside whole-stage code
generation and never cross into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal numeral: optional sign, digits with an optional fraction or
# a fraction alone, then an optional exponent; white space around it is ignored.
NUMERAL_PATTERN = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"

# Timestamp text of the staging files; the time part is always midnight.
STAGING_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c) -> Column:
    """Remove white space of any kind, such as tabs and line ends, at both ends."""
    return F.btrim(_col(c), F.lit(" \t\n\x0b\x0c\r"))


def strip_quotes(c) -> Column:
    """Remove every leading and trailing single quote; NULL stays NULL."""
    return F.btrim(_col(c), F.lit("'"))


def coerce_numeric(c) -> Column:
    """Parse text as a finite double, giving NULL for anything that is not a decimal numeral.

    Rejects '.', empty text, thousands separators, hex floats, type suffixes
    such as '1d', 'NaN', 'inf', '#N/A' and numerals that overflow a double.
    Quotes are not removed here; apply :func:`strip_quotes` first.
    """
    text = _col(c)
    numeral = F.regexp_extract(text, NUMERAL_PATTERN, 1)
    number = numeral.try_cast("double")
    return F.when(text.rlike(NUMERAL_PATTERN) & ~F.isnan(number) & (F.abs(number) != F.lit(float("inf"))),
                  number)


def clean_value(c) -> Column:
    """The value rule of the ingest: strip quotes, then coerce to a number."""
    return coerce_numeric(strip_quotes(c))


def format_date(c) -> Column:
    """Render a date as the fixed-width staging timestamp text 'yyyy-MM-dd 00:00:00'."""
    return F.date_format(F.to_date(_col(c)), STAGING_TIMESTAMP_FORMAT)


def normalize_ticker(c) -> Column:
    """Tickers compare after trimming white space and upper-casing."""
    return F.upper(trim_space(c))

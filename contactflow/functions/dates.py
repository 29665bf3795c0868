"""Birth-date cleansers: drop the time, read month/day/year, fix the century."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month, day and a four- or two-digit year, ASCII digits only, whole text.
_MDY = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})\z"
# Two-digit years below this mean 20xx; the rest mean 19xx.
TWO_DIGIT_YEAR_PIVOT = 70
CENTURY_YEARS = 100


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dob_strip_time(c: Column | str) -> Column:
    """Trim U+0020 spaces, then keep the text before the first space."""
    return F.substring_index(F.trim(_col(c)), " ", 1)


def dob_parse(c: Column | str) -> Column:
    """Read birth-date text as month/day/year at midnight, or NULL.

    The time is dropped first.  Month and day take one or two digits; a
    two-digit year below 70 means 20xx, otherwise 19xx.  An impossible date
    (30 February) or any other layout gives NULL.
    """
    text = dob_strip_time(c)
    # One regular expression validates the layout; the parts then come from
    # a plain split on '/', which needs no further pattern matching.
    parts = F.split(text, "/")
    month, day, year_text = F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)
    year = year_text.try_cast("int")
    year = (
        F.when(F.length(year_text) == 4, year)
        .when(year < TWO_DIGIT_YEAR_PIVOT, year + 2000)
        .otherwise(year + 1900)
    )
    parsed = F.try_make_timestamp_ntz(
        year, month.try_cast("int"), day.try_cast("int"), F.lit(0), F.lit(0), F.lit(0)
    )
    return F.when(text.rlike(_MDY), parsed)


def dob_century_fix(parsed: Column | str, as_of: dt.date | Column | None = None) -> Column:
    """Move a birth date in or after the year of ``as_of`` back 100 years, once.

    ``as_of`` defaults to today.  29 February landing in a common year
    becomes 28 February.
    """
    parsed = _col(parsed)
    if as_of is None:
        as_of_col = F.current_date()
    elif isinstance(as_of, Column):
        as_of_col = as_of
    else:
        as_of_col = F.lit(as_of)
    moved = parsed - F.make_ym_interval(F.lit(CENTURY_YEARS), F.lit(0))
    return F.when(F.year(parsed) >= F.year(as_of_col), moved).otherwise(parsed)

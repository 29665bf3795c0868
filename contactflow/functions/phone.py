"""Phone number cleansers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Punctuation removed from typed numbers: hyphen, space and parentheses.
PHONE_PUNCTUATION = "- ()"
# Prefix for a local number that has no area code.
AREA_CODE = "09"
# Prefix for a long number that has no country code.
COUNTRY_CODE = "64"
# Longest stripped number, in UTF-8 bytes, still read as a local number.
LOCAL_MAX_BYTES = 7


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def phone_strip(c: Column | str) -> Column:
    """Delete every hyphen, U+0020 space and parenthesis; keep everything else."""
    return F.translate(_col(c), PHONE_PUNCTUATION, "")


def phone_rule(c: Column | str) -> Column:
    """Name of the normalisation rule a raw phone value falls into.

    ``null`` (NULL or blank), ``kept_09``, ``added_09``, ``kept_64`` or ``added_64``.
    """
    c = _col(c)
    s = phone_strip(c)
    return (
        F.when(c.isNull() | (F.trim(c) == F.lit("")), F.lit("null"))
        .when(s.startswith(AREA_CODE), F.lit("kept_09"))
        .when(F.octet_length(s) <= LOCAL_MAX_BYTES, F.lit("added_09"))
        .when(s.startswith(COUNTRY_CODE), F.lit("kept_64"))
        .otherwise(F.lit("added_64"))
    )


def phone_normalize(c: Column | str) -> Column:
    """Strip punctuation, then add area code 09 or country code 64.

    The first matching rule wins: a number starting with 09 is kept; one of
    at most 7 UTF-8 bytes gets 09; one starting with 64 is kept; any other
    gets 64.  Nothing is validated, so ``n/a`` gives ``09n/a``.  Blank input
    gives NULL, tested before stripping, so ``()`` gives ``09``.
    """
    c = _col(c)
    s = phone_strip(c)
    normalized = (
        F.when(s.startswith(AREA_CODE), s)
        .when(F.octet_length(s) <= LOCAL_MAX_BYTES, F.concat(F.lit(AREA_CODE), s))
        .when(s.startswith(COUNTRY_CODE), s)
        .otherwise(F.concat(F.lit(COUNTRY_CODE), s))
    )
    return F.when(F.trim(c) != F.lit(""), normalized)

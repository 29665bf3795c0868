"""Report line rendering and phone owner names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quoted_line(fields: list[Column | str], last_unguarded: bool = False) -> Column:
    """Join fields into one ``"a","b"`` line, a NULL field shown as empty.

    Quotes inside values are not escaped.  With ``last_unguarded`` a NULL in
    the last field leaves that field out altogether, one field fewer, as the
    contact export does with NULL notes.
    """
    cols = [_col(f) for f in fields]
    guarded = [F.coalesce(c, F.lit("")) for c in (cols[:-1] if last_unguarded else cols)]
    parts = guarded + ([cols[-1]] if last_unguarded else [])
    return F.concat(F.lit('"'), F.concat_ws('","', *parts), F.lit('"'))


def datetime_text(c: Column | str) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss``, whatever the session's time zone."""
    return F.substring(_col(c).cast("string"), 1, 19)


def owner_name(
    phone_type: Column | str,
    first_name: Column | str,
    last_name: Column | str,
    company_name: Column | str,
) -> Column:
    """Name stored with a phone: personal names first for Mobile and Home,
    the company first for Work, Fax and Other."""
    return F.when(
        _col(phone_type).isin("Mobile", "Home"), personal_name(first_name, last_name, company_name)
    ).otherwise(business_name(first_name, last_name, company_name))


def personal_name(first_name, last_name, company_name) -> Column:
    """First non-NULL of first name, last name, company (Mobile and Home phones)."""
    return F.coalesce(_col(first_name), _col(last_name), _col(company_name))


def business_name(first_name, last_name, company_name) -> Column:
    """First non-NULL of company, first name, last name (Work, Fax and Other phones)."""
    return F.coalesce(_col(company_name), _col(first_name), _col(last_name))

"""Text cleansers for names, titles, company names and notes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contactflow.schemas import ACCEPTED_TITLES

# A token is either a run of characters that are not separators, or one
# separator.  Separators are the space, the hyphen and the apostrophe.
_CASE_TOKEN = "[^ '-]+|[ '-]"

NOTES_WIDTH = 255


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """NULL for NULL, '' or text made only of U+0020 spaces; otherwise the value untouched.

    Spark's ``trim`` strips U+0020 only, so tabs and no-break spaces are kept.
    """
    c = _col(c)
    return F.when(F.trim(c) != F.lit(""), c)


def proper_case(c: Column | str) -> Column:
    """Lower-case the text, then upper-case its first character and every
    character that directly follows a space, hyphen or apostrophe.

    Spacing and length are kept.  ``initcap`` alone does not do it: it only
    treats spaces as word breaks (it gives ``O'neil-smith``) and title-cases
    rather than upper-cases outside ASCII.  So ``initcap`` serves only ASCII
    text without hyphens or apostrophes, where the two rules agree; other
    text is cut into separator and non-separator tokens and each token has
    its first character upper-cased (a separator is unchanged by that).
    """
    c = _col(c)
    tokens = F.regexp_extract_all(F.lower(c), F.lit(_CASE_TOKEN), 0)
    general = F.array_join(
        F.transform(tokens, lambda t: F.concat(F.upper(F.substring(t, 1, 1)), F.substring(t, 2, 1 << 30))),
        "",
    )
    simple = (F.length(c) == F.octet_length(c)) & (F.instr(c, "-") == 0) & (F.instr(c, "'") == 0)
    cased = F.when(simple, F.initcap(c)).otherwise(general)
    return F.when(F.trim(c) != F.lit(""), cased)


def title_normalize(c: Column | str) -> Column:
    """Remove every dot, then proper-case: ``MR.`` gives ``Mr``, ``.`` gives NULL."""
    return proper_case(F.replace(_col(c), F.lit("."), F.lit("")))


def is_accepted_title(title: Column | str, accepted: list[str] | None = None) -> Column:
    """True when a normalised title is exactly one of the accepted salutations."""
    return F.coalesce(_col(title).isin(accepted or ACCEPTED_TITLES), F.lit(False))


def company_normalize(c: Column | str) -> Column:
    """Upper-case a leading dotted acronym and proper-case the rest.

    Without a dot the value is proper-cased.  With ``d`` dots anywhere, the
    first ``2d + 1`` characters are upper-cased and joined by one space to
    the proper-cased, space-trimmed remainder; an empty remainder makes the
    whole result NULL (``i.b.m``).  Dots that are not an acronym give odd
    results on purpose (``acme ltd.`` gives ``ACM E Ltd.``).
    """
    c = _col(c)
    dots = F.length(c) - F.length(F.replace(c, F.lit("."), F.lit("")))
    head_len = dots * 2 + 1
    head = F.upper(c.substr(F.lit(1), head_len))
    rest = F.trim(c.substr(head_len + 1, F.lit(1 << 30)))
    acronym = F.concat(head, F.lit(" "), proper_case(rest))
    return F.when(F.instr(c, ".") > 0, acronym).otherwise(proper_case(c))


def notes_truncate(c: Column | str, width: int = NOTES_WIDTH) -> Column:
    """First ``width`` characters (code points) of the text; nothing else changes."""
    return cut_to_width(c, width)


def cut_to_width(c: Column | str, width: int) -> Column:
    """Cut text to its first ``width`` characters, as a declared column width does."""
    return F.substring(_col(c), 1, width)

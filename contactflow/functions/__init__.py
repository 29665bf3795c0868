"""Column-level cleansing rules, each a native Spark expression."""

from contactflow.functions.dates import dob_century_fix, dob_parse, dob_strip_time
from contactflow.functions.phone import phone_normalize, phone_rule, phone_strip
from contactflow.functions.render import owner_name, quoted_line
from contactflow.functions.text import (
    blank_to_null,
    company_normalize,
    cut_to_width,
    is_accepted_title,
    notes_truncate,
    proper_case,
    title_normalize,
)

__all__ = [
    "blank_to_null",
    "company_normalize",
    "cut_to_width",
    "dob_century_fix",
    "dob_parse",
    "dob_strip_time",
    "is_accepted_title",
    "notes_truncate",
    "owner_name",
    "phone_normalize",
    "phone_rule",
    "phone_strip",
    "proper_case",
    "quoted_line",
    "title_normalize",
]

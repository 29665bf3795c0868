"""Reference SQL (DuckDB dialect) for the cleansing rules.

Each job that has an exactly stated result carries a top-level constant
with a plain SQL statement of the same result, built from these
expressions; the tests run it in DuckDB over the same parquet tables and
compare.  The SQL is written independently of the Spark expressions.  Two
case mappings are aligned with the JVM's (upper-case sharp s is ``SS``,
lower-case dotted capital I keeps its dot) so the comparison stays exact.
"""

from __future__ import annotations

AS_OF_YEAR = 2020
MDY = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})$"


def blank(x: str) -> str:
    return f"(CASE WHEN trim({x}, ' ') <> '' THEN {x} END)"


def _upper(x: str) -> str:
    return f"replace(upper({x}), 'ẞ', 'SS')"


def proper(x: str) -> str:
    tokens = f"regexp_extract_all(lower(replace({x}, 'İ', 'i̇')), '[^ ''-]+|[ ''-]')"
    cased = f"array_to_string(list_transform({tokens}, lambda t: {_upper('substring(t, 1, 1)')} || substring(t, 2)), '')"
    return f"(CASE WHEN trim({x}, ' ') <> '' THEN {cased} END)"


def title(x: str) -> str:
    return proper(f"replace({x}, '.', '')")


def accepted(x: str) -> str:
    return f"coalesce({x} IN ('Mr', 'Mrs', 'Miss', 'Ms', 'Dr'), false)"


def company(x: str) -> str:
    dots = f"(length({x}) - length(replace({x}, '.', '')))"
    head = f"{_upper(f'substring({x}, 1, 2 * {dots} + 1)')}"
    rest = f"trim(substring({x}, 2 * {dots} + 2), ' ')"
    return f"(CASE WHEN strpos({x}, '.') > 0 THEN {head} || ' ' || {proper(rest)} ELSE {proper(x)} END)"


def strip(x: str) -> str:
    return f"replace(replace(replace(replace({x}, '-', ''), ' ', ''), '(', ''), ')', '')"


def phone(x: str) -> str:
    s = strip(x)
    rule = (
        f"CASE WHEN starts_with({s}, '09') THEN {s} WHEN strlen({s}) <= 7 THEN '09' || {s} "
        f"WHEN starts_with({s}, '64') THEN {s} ELSE '64' || {s} END"
    )
    return f"(CASE WHEN trim({x}, ' ') <> '' THEN {rule} END)"


def phone_rule(x: str) -> str:
    s = strip(x)
    return (
        f"(CASE WHEN {x} IS NULL OR trim({x}, ' ') = '' THEN 'null' WHEN starts_with({s}, '09') THEN 'kept_09' "
        f"WHEN strlen({s}) <= 7 THEN 'added_09' WHEN starts_with({s}, '64') THEN 'kept_64' ELSE 'added_64' END)"
    )


def strip_time(x: str) -> str:
    return f"split_part(trim({x}, ' '), ' ', 1)"


def parse(x: str) -> str:
    t = strip_time(x)

    def g(n: int) -> str:
        return f"regexp_extract({t}, '{MDY}', {n})"

    year = (
        f"(CASE WHEN length({g(3)}) = 4 THEN {g(3)}::INT WHEN {g(3)}::INT < 70 THEN 2000 + {g(3)}::INT "
        f"ELSE 1900 + {g(3)}::INT END)"
    )
    text = f"{year}::VARCHAR || '-' || {g(1)} || '-' || {g(2)}"
    return f"(CASE WHEN regexp_matches({t}, '{MDY}') THEN try_strptime({text}, '%Y-%m-%d') END)"


def fix(p: str, year: int = AS_OF_YEAR) -> str:
    return f"(CASE WHEN year({p}) >= {year} THEN {p} - INTERVAL 100 YEAR ELSE {p} END)"


def special(notes: str) -> str:
    return f"coalesce(regexp_matches({notes}, '[^ -~]'), false)"


# Staging text columns as cleaned, before they are cut to their widths.
CLEANED_TEXT = {
    "title": title("title"),
    "first_name": proper("first_name"),
    "last_name": proper("last_name"),
    "company_name": company("business"),
    "notes": "notes",
    "street1": proper("address_line1"),
    "street2": proper("address_line2"),
    "suburb": proper("suburb"),
    "city": proper("city"),
    "post_code": "post_code",
    "home_number": phone("home_number"),
    "fax_number": phone("fax_number"),
    "work_number": phone("work_number"),
    "mobile_number": phone("mobile_number"),
    "other_number": phone("other_number"),
}


def staging(source: str = "contact_list", keep: tuple[str, ...] = ()) -> str:
    """SELECT producing staging (ids in load order) from the raw table."""
    extra = "".join(f", {k}" for k in keep)
    return f"""
SELECT row_number() OVER (ORDER BY file_name, line_no, loaded_at) AS contact_id,
  substring({title('title')}, 1, 10) AS title,
  substring({proper('first_name')}, 1, 64) AS first_name,
  substring({proper('last_name')}, 1, 64) AS last_name,
  substring({company('business')}, 1, 64) AS company_name,
  {fix(parse('date_of_birth'))} AS date_of_birth,
  substring(notes, 1, 255) AS notes,
  substring({proper('address_line1')}, 1, 100) AS street1,
  substring({proper('address_line2')}, 1, 100) AS street2,
  substring({proper('suburb')}, 1, 64) AS suburb,
  substring({proper('city')}, 1, 64) AS city,
  substring(post_code, 1, 16) AS post_code,
  substring({phone('home_number')}, 1, 64) AS home_number,
  substring({phone('fax_number')}, 1, 64) AS fax_number,
  substring({phone('work_number')}, 1, 64) AS work_number,
  substring({phone('mobile_number')}, 1, 64) AS mobile_number,
  substring({phone('other_number')}, 1, 64) AS other_number{extra}
FROM {source}"""


def quoted(fields: list[str], last_unguarded: bool = False) -> str:
    parts = [f"coalesce({f}, '')" for f in (fields[:-1] if last_unguarded else fields)]
    if last_unguarded:
        parts.append(fields[-1])
    return "'\"' || concat_ws('\",\"', " + ", ".join(parts) + ") || '\"'"


def ts_text(x: str) -> str:
    return f"strftime({x}, '%Y-%m-%d %H:%M:%S')"


def issues(stg: str = "stg") -> str:
    return f"""
SELECT contact_id, company_name AS business, first_name, 'Special char in Notes' AS issue, notes AS issue_data
FROM {stg} WHERE {special('notes')}
UNION ALL
SELECT contact_id, company_name, first_name, 'Duplicate Phone numbers',
  CASE WHEN home_number = mobile_number THEN home_number ELSE work_number END
FROM {stg} WHERE coalesce(home_number = mobile_number, false) OR coalesce(work_number = mobile_number, false)"""


def phone_rows(stg: str = "stg") -> str:
    branches = []
    for rank, (t, c) in enumerate(
        [("Mobile", "mobile_number"), ("Home", "home_number"), ("Work", "work_number"), ("Fax", "fax_number"), ("Other", "other_number")]
    ):
        name = "coalesce(first_name, last_name, company_name)" if t in ("Mobile", "Home") else "coalesce(company_name, first_name, last_name)"
        branches.append(
            f"SELECT contact_id, {rank} AS type_rank, {name} AS name, {c} AS content, '{t}' AS type FROM {stg} "
            f"WHERE {c} IS NOT NULL AND {c} <> ''"
        )
    return " UNION ALL ".join(branches)


def export_lines(contact: str, address: str, phone_table: str) -> str:
    fields = [
        "c.company_name", "c.title", "c.first_name", "c.last_name", ts_text("c.date_of_birth"),
        "a.street1", "a.street2", "a.suburb", "a.city", "a.post_code",
        "p.home", "p.fax", "p.work", "p.mobile", "p.other", "c.notes",
    ]
    return f"""
SELECT {quoted(fields, last_unguarded=True)} AS rpt_fld
FROM {contact} c
LEFT JOIN (SELECT contact_id,
    max(CASE WHEN type = 'Home' THEN content END) AS home,
    max(CASE WHEN type = 'Fax' THEN content END) AS fax,
    max(CASE WHEN type = 'Work' THEN content END) AS work,
    max(CASE WHEN type = 'Mobile' THEN content END) AS mobile,
    max(CASE WHEN type = 'Other' THEN content END) AS other
  FROM {phone_table} GROUP BY contact_id) p ON p.contact_id = c.id
LEFT JOIN {address} a ON a.contact_id = c.id"""

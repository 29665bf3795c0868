"""Column names, declared widths and accepted values of every relation."""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 text fields of one contact CSV record, in file order.
RAW_COLUMNS = [
    "business",
    "title",
    "first_name",
    "last_name",
    "date_of_birth",
    "address_line1",
    "address_line2",
    "suburb",
    "city",
    "post_code",
    "home_number",
    "fax_number",
    "work_number",
    "mobile_number",
    "other_number",
    "notes",
]

# Declared widths of the raw text fields, in characters.
RAW_WIDTHS = {
    "business": 100,
    "title": 100,
    "first_name": 255,
    "last_name": 255,
    "date_of_birth": 40,
    "address_line1": 4000,
    "address_line2": 4000,
    "suburb": 4000,
    "city": 255,
    "post_code": 20,
    "home_number": 100,
    "fax_number": 100,
    "work_number": 100,
    "mobile_number": 100,
    "other_number": 100,
    "notes": 4000,
}

# Raw phone columns.
RAW_PHONE_COLUMNS = ["home_number", "fax_number", "work_number", "mobile_number", "other_number"]

# Columns of a loaded raw table: the 16 fields plus where and when they were loaded.
LOAD_COLUMNS = ["file_name", "line_no", "loaded_at"]

# Staging columns in table order.
STAGING_COLUMNS = [
    "contact_id",
    "title",
    "first_name",
    "last_name",
    "company_name",
    "date_of_birth",
    "notes",
    "street1",
    "street2",
    "suburb",
    "city",
    "post_code",
    "home_number",
    "fax_number",
    "work_number",
    "mobile_number",
    "other_number",
]

# Declared widths of the staging text columns, in characters.
STAGING_WIDTHS = {
    "title": 10,
    "first_name": 64,
    "last_name": 64,
    "company_name": 64,
    "notes": 255,
    "street1": 100,
    "street2": 100,
    "suburb": 64,
    "city": 64,
    "post_code": 16,
    "home_number": 64,
    "fax_number": 64,
    "work_number": 64,
    "mobile_number": 64,
    "other_number": 64,
}

# Salutations accepted into the contact table.
ACCEPTED_TITLES = ["Mr", "Mrs", "Miss", "Ms", "Dr"]

# Phone types, paired with the staging column each one comes from, in the
# order phone ids are handed out within one contact.
PHONE_TYPES = [
    ("Mobile", "mobile_number"),
    ("Home", "home_number"),
    ("Work", "work_number"),
    ("Fax", "fax_number"),
    ("Other", "other_number"),
]
PHONE_TYPE_NAMES = [t for t, _ in PHONE_TYPES]

# Output tables and their declared text widths.
CONTACT_COLUMNS = ["id", "title", "first_name", "last_name", "company_name", "date_of_birth", "notes"]
ADDRESS_COLUMNS = ["id", "contact_id", "street1", "street2", "suburb", "city", "post_code"]
PHONE_COLUMNS = ["id", "contact_id", "name", "content", "type"]

TABLE_WIDTHS = {
    "contact": {"first_name": 64, "last_name": 64, "company_name": 64, "notes": 255},
    "address": {"street1": 100, "street2": 100, "suburb": 64, "city": 64, "post_code": 16},
    "phone": {"name": 64, "content": 64},
}
TABLE_ENUMS = {
    "contact": {"title": ACCEPTED_TITLES},
    "phone": {"type": PHONE_TYPE_NAMES},
}
TABLE_NOT_NULL = {
    "contact": ["id"],
    "address": ["id", "contact_id"],
    "phone": ["id", "contact_id"],
}

# Report headers, exactly as the reports print them.
EXPORT_HEADER = (
    "company_name,title,first_name,last_name,date_of_birth,Address_Line1,Address_Line2,"
    "suburb,city,post_code,Home_Number,Fax_Number,work_Number,Mobile_Number,Other_number,notes"
)
INTEGRITY_HEADER = "Business,First_Name,Issue,Issue_Data"
CONTACT_LINE_HEADER = "company_name,title,first_name,last_name,date_of_birth,notes"

ISSUE_SPECIAL_CHARS = "Special char in Notes"
ISSUE_DUPLICATE_PHONES = "Duplicate Phone numbers"

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

LOADED_RAW_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("loaded_at", T.TimestampNTZType(), False),
    ]
)

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("received_at", T.TimestampNTZType(), False),
        T.StructField("content", T.StringType(), False),
    ]
)

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("decision_id", T.LongType(), False),
        T.StructField("left_file", T.StringType(), False),
        T.StructField("left_line", T.LongType(), False),
        T.StructField("right_file", T.StringType(), False),
        T.StructField("right_line", T.LongType(), False),
        T.StructField("same_contact", T.BooleanType(), False),
        T.StructField("reviewer", T.StringType(), False),
        T.StructField("decided_at", T.TimestampNTZType(), False),
    ]
)

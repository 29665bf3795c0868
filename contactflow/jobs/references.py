"""Index of the jobs that carry reference SQL, by job name."""

from __future__ import annotations

from contactflow.jobs import cleansing, loads, stored
from contactflow.jobs import staging as staging_jobs

REFERENCE_SQL = {
    "blank_to_null": cleansing.BLANK_TO_NULL_VALUES_SQL,
    "proper_case": cleansing.PROPER_CASE_VALUES_SQL,
    "title_normalize": cleansing.TITLE_NORMALIZE_VALUES_SQL,
    "company_normalize": cleansing.COMPANY_NORMALIZE_VALUES_SQL,
    "phone_strip": cleansing.PHONE_STRIP_VALUES_SQL,
    "phone_normalize": cleansing.PHONE_NORMALIZE_VALUES_SQL,
    "dob_strip_time": cleansing.DOB_STRIP_TIME_VALUES_SQL,
    "dob_parse": cleansing.DOB_PARSE_VALUES_SQL,
    "dob_century_fix": cleansing.DOB_CENTURY_FIX_VALUES_SQL,
    "notes_truncate": cleansing.NOTES_TRUNCATE_VALUES_SQL,
    "phone_owner_name": cleansing.PHONE_OWNER_NAMES_SQL,
    "surrogate_keys": staging_jobs.SURROGATE_KEYS_SQL,
    "stage_contacts": staging_jobs.STAGE_CONTACTS_SQL,
    "strict_stage_load": staging_jobs.STRICT_STAGE_LOAD_SQL,
    "contact_table": staging_jobs.CONTACT_TABLE_SQL,
    "address_table": staging_jobs.ADDRESS_TABLE_SQL,
    "phone_table": staging_jobs.PHONE_TABLE_SQL,
    "phone_unpivot": staging_jobs.PHONE_UNPIVOT_SQL,
    "check_special_chars": staging_jobs.CHECK_SPECIAL_CHARS_SQL,
    "check_duplicate_phones": staging_jobs.CHECK_DUPLICATE_PHONES_SQL,
    "check_home_work_phones": staging_jobs.CHECK_HOME_WORK_PHONES_SQL,
    "issues_union": staging_jobs.ISSUES_UNION_SQL,
    "integrity_report": staging_jobs.INTEGRITY_REPORT_SQL,
    "contact_list_export": staging_jobs.CONTACT_LIST_EXPORT_SQL,
    "table_full_refresh": staging_jobs.TABLE_FULL_REFRESH_SQL,
    "contact_export_report": stored.CONTACT_EXPORT_REPORT_SQL,
    "quoted_line_render": stored.QUOTED_LINE_RENDER_SQL,
    "header_union_distinct": stored.HEADER_UNION_DISTINCT_SQL,
    "phone_pivot": stored.PHONE_PIVOT_SQL,
    "join_contact_phones": stored.JOIN_CONTACT_PHONES_SQL,
    "join_contact_address": stored.JOIN_CONTACT_ADDRESS_SQL,
    "db_duplicate_contacts": stored.DB_DUPLICATE_CONTACTS_SQL,
    "phone_type_conflicts": stored.PHONE_TYPE_CONFLICTS_SQL,
    "db_orphan_rows": stored.DB_ORPHAN_ROWS_SQL,
    "contacts_without_phone": stored.CONTACTS_WITHOUT_PHONE_SQL,
    "shared_phone_numbers": stored.SHARED_PHONE_NUMBERS_SQL,
    "phone_table_renormalize": stored.PHONE_TABLE_RENORMALIZE_SQL,
    "stored_phone_formats": stored.STORED_PHONE_FORMATS_SQL,
    "stored_contact_merge": stored.STORED_CONTACT_MERGE_SQL,
    "export_changes": stored.EXPORT_CHANGES_SQL,
    "sql_cleansing_functions": stored.SQL_CLEANSING_FUNCTIONS_SQL,
    "report_views": stored.REPORT_VIEWS_SQL,
    "unfinished_deliveries": loads.UNFINISHED_DELIVERIES_SQL,
    "file_reload_dedupe": loads.FILE_RELOAD_DEDUPE_SQL,
    "contact_history": loads.CONTACT_HISTORY_SQL,
    "exact_duplicate_records": loads.EXACT_DUPLICATE_RECORDS_SQL,
}

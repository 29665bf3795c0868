"""The cleansers as SQL functions, so SQL users can call them on any table."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Bodies follow contactflow.functions.text.proper_case and
# contactflow.functions.phone.phone_normalize rule for rule.
PROPER_CASE_SQL = """
CASE WHEN trim(s) != '' THEN
  array_join(
    transform(regexp_extract_all(lower(s), '[^ ''-]+|[ ''-]', 0),
              t -> concat(upper(substr(t, 1, 1)), substr(t, 2))),
    '')
END
"""

PHONE_NORMALIZE_SQL = """
CASE WHEN trim(s) != '' THEN
  CASE
    WHEN startswith(translate(s, '- ()', ''), '09') THEN translate(s, '- ()', '')
    WHEN octet_length(translate(s, '- ()', '')) <= 7 THEN concat('09', translate(s, '- ()', ''))
    WHEN startswith(translate(s, '- ()', ''), '64') THEN translate(s, '- ()', '')
    ELSE concat('64', translate(s, '- ()', ''))
  END
END
"""


def register_sql_functions(spark: SparkSession) -> None:
    """Create temporary SQL functions ``proper_case(s)`` and ``phone_normalize(s)``.

    They are SQL functions, so Catalyst inlines their bodies and no Python
    runs per row.
    """
    for name, body in (("proper_case", PROPER_CASE_SQL), ("phone_normalize", PHONE_NORMALIZE_SQL)):
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRING RETURN {body}")

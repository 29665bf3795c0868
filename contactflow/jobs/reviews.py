"""Stewards' verdicts on pairs of records: what they were based on and how far to trust them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from contactflow.jobs.common import REPORT_DATE, raw_contacts
from contactflow.operators import reviews
from contactflow.operators.dedupe import RECORD_KEY
from contactflow.operators.pairs import latest_keys, pair_features
from contactflow.operators.reliability import steward_error_rates
from contactflow.sources.tables import read_table


def record_at_decision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each record said when a steward judged it."""
    return reviews.records_at_decision(read_table(spark, tables_dir, "review_decisions"), raw_contacts(spark, tables_dir))


def steward_reliability(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """How often each steward wrongly joins or wrongly separates records."""
    decisions = read_table(spark, tables_dir, "review_decisions")
    named = reviews.judged_records(decisions).select(*RECORD_KEY).distinct()
    return steward_error_rates(pair_features(decisions, latest_keys(raw_contacts(spark, tables_dir), as_of, named)))

"""Duplicate people: linked groups, surviving records, name variants, pair scores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.jobs.common import REPORT_DATE, cleaned, raw_contacts, staged
from contactflow.operators import matching
from contactflow.operators.dedupe import RECORD_KEY
from contactflow.operators.pairs import candidate_pairs, latest_keys, pair_features, score_pairs, train_pair_model
from contactflow.operators.people import split_people
from contactflow.operators.reviews import judged_records
from contactflow.session import job_dir
from contactflow.sources.scratch import Scratch
from contactflow.sources.tables import read_table, replace_table

# Decisions held out from training.
HELD_OUT = "decision_id % 5 = 0"


def duplicate_contact_groups(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Every staged record with the id of the group of records describing the same person."""
    return matching.duplicate_groups(staged(spark, tables_dir, as_of, columns=["mobile_number", *matching.PERSON_FIELDS]))


def split_chained_groups(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Duplicate groups split into people, where a shared number chained different ones together."""
    stg = staged(spark, tables_dir, as_of, columns=["mobile_number", *matching.PERSON_FIELDS])
    stg = Scratch(spark, "chained").store(stg)
    return split_people(stg, matching.duplicate_groups(stg))


def _stored_staging(spark: SparkSession, tables_dir: str, out: str, as_of: dt.date) -> DataFrame:
    stg = staged(spark, tables_dir, as_of, keep=["file_name", "line_no", "loaded_at"])
    return replace_table(stg, f"{out}/staging", ["contact_id"])


def golden_contact_record(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """One best record per duplicate group, stored as the golden contact table."""
    out = job_dir(spark, "golden_contact_record")
    stg = _stored_staging(spark, tables_dir, out, as_of)
    golden = matching.golden_records(stg, matching.duplicate_groups(stg))
    return replace_table(golden, f"{out}/golden_contact", ["group_id"])


def golden_record_sources(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Which staged record supplied each field of each golden record, for stewards to audit."""
    stg = _stored_staging(spark, tables_dir, job_dir(spark, "golden_record_sources"), as_of)
    return matching.golden_sources(stg, matching.duplicate_groups(stg))


def near_duplicate_names(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Pairs of distinct cleaned last names one edit apart."""
    return matching.one_edit_pairs(cleaned(spark, tables_dir, as_of).select("last_name"), "last_name")


def duplicate_pair_classifier(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Score held-out reviewed pairs with a model trained on the other verdicts.

    Decisions with ``decision_id % 5 = 0`` are held out and never trained on.
    The trained model is stored for scoring new pairs.
    """
    scratch = Scratch(spark, "classifier")
    decisions = read_table(spark, tables_dir, "review_decisions")
    # Training reads its input many times.
    named = judged_records(decisions).select(*RECORD_KEY).distinct()
    records = scratch.store(latest_keys(raw_contacts(spark, tables_dir), as_of, named))
    features = scratch.store(pair_features(decisions, records))
    model = train_pair_model(features.where(f"NOT ({HELD_OUT})"))
    model.write().overwrite().save(f"{job_dir(spark, 'duplicate_pair_classifier')}/model")
    return score_pairs(model, features.where(HELD_OUT)).select("decision_id", "p_same")


def duplicate_candidate_search(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Pairs of records anywhere in the contact list that probably describe one person.

    Pairs that agree on a person's name with a birth date, city or mobile number are scored
    by a model that learned from stewards' verdicts; those likelier than not are returned.
    """
    scratch = Scratch(spark, "candidates")
    verdicts = read_table(spark, tables_dir, "review_decisions").where(f"NOT ({HELD_OUT})")
    # Records are marked where their loads meet, so that training need not search all of them.
    judged = judged_records(verdicts).select(*RECORD_KEY).distinct().withColumn("judged", F.lit(True))
    marked = scratch.store(latest_keys(raw_contacts(spark, tables_dir), as_of).join(judged, RECORD_KEY, "left"))
    records = marked.drop("judged")
    model = train_pair_model(scratch.store(pair_features(verdicts, marked.where("judged").drop("judged"))))
    pairs = scratch.store(candidate_pairs(records))
    scored = score_pairs(model, pair_features(pairs, records))
    return scored.where("p_same > 0.5").select(*pairs.columns, "p_same")

"""Scoring whether two raw contact records describe the same person.

Pair features are built from native column expressions (exact and
edit-distance name similarity, birth dates, phone number endings, company
and address agreement); a gradient-boosted tree model from Spark ML learns
from stewards' verdicts and scores new pairs.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactflow.functions import company_normalize, dob_century_fix, dob_parse
from contactflow.operators.dedupe import RECORD_KEY, latest_loads
from contactflow.session import ensure_checkpoint_dir

# Phone numbers are compared on their last digits, which survive every
# prefix style (09, 64, +64, 0064, trunk zero).
PHONE_TAIL_DIGITS = 7
PHONE_FIELDS = ["home_number", "work_number", "mobile_number", "other_number", "fax_number"]

# What records are compared on.
COMPARED_FIELDS = [
    "first_name",
    "last_name",
    "date_of_birth",
    "business",
    "address_line1",
    "city",
    "post_code",
    *PHONE_FIELDS,
]

FEATURES = [
    "first_same",
    "first_sim",
    "last_same",
    "last_sim",
    "last_sound",
    "dob_same",
    "dob_both",
    "dob_year_gap",
    "phone_matches",
    "mobile_same",
    "company_same",
    "company_sim",
    "street_same",
    "city_same",
    "post_same",
    "missing",
]


def _norm(c: Column) -> Column:
    """Case-folded text with runs of whitespace collapsed, for comparison only."""
    t = F.trim(F.regexp_replace(F.lower(c), r"\s+", " "))
    return F.when(t != F.lit(""), t)


def _tail(c: Column) -> Column:
    digits = F.regexp_replace(c, "[^0-9]", "")
    return F.when(F.length(digits) >= PHONE_TAIL_DIGITS, F.substring(digits, -PHONE_TAIL_DIGITS, PHONE_TAIL_DIGITS))


def record_keys(raw: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Comparison keys of each raw record, keyed by (file_name, line_no)."""
    return raw.select(
        "file_name",
        "line_no",
        _norm(F.col("first_name")).alias("first"),
        _norm(F.col("last_name")).alias("last"),
        dob_century_fix(dob_parse("date_of_birth"), as_of).alias("dob"),
        _norm(company_normalize("business")).alias("company"),
        _norm(F.col("address_line1")).alias("street"),
        _norm(F.col("city")).alias("city"),
        _norm(F.col("post_code")).alias("post"),
        _tail(F.col("mobile_number")).alias("mobile"),
        F.array_compact(F.array(*[_tail(F.col(c)) for c in PHONE_FIELDS])).alias("phones"),
    )


def latest_keys(raw: DataFrame, as_of: dt.date | None = None, named: DataFrame | None = None) -> DataFrame:
    """Comparison keys of the latest load of each record, or only of those in ``named``.

    Only the fields that are compared move to their record; notes, the widest, stay.
    """
    loads = raw.select(*RECORD_KEY, "loaded_at", *COMPARED_FIELDS)
    if named is not None:
        loads = loads.join(named, RECORD_KEY, "left_semi")
    return record_keys(latest_loads(loads), as_of)


# Two records are worth scoring if they agree on all fields of one of these.
CANDIDATE_KEYS = [("first", "last", "dob"), ("first", "last", "city"), ("first", "mobile"), ("last", "mobile")]


def candidate_pairs(keys: DataFrame) -> DataFrame:
    """Pairs of different records that agree on one of ``CANDIDATE_KEYS``, each pair once.

    ``keys`` comes from :func:`record_keys`, best read from a stored table so that a key
    with very many records can be split.  Every key names a person rather than a company
    or a shared number, so its records are mostly pairs to report.  A pair that agrees on
    several keys is formed under the first one only.
    """
    hashes = [
        F.when(reduce(and_, [F.col(c).isNotNull() for c in parts]), F.xxhash64(*parts)) for parts in CANDIDATE_KEYS
    ]
    keyed = keys.select(F.struct("file_name", "line_no").alias("record"), F.array(*hashes).alias("all"))
    keyed = keyed.select("record", "all", F.posexplode("all").alias("kind", "key")).where("key IS NOT NULL")
    # A key needs only those before it to tell whether a pair was formed already.
    keyed = keyed.select("record", "kind", "key", F.slice("all", F.lit(1), F.col("kind")).alias("before"))
    left, right = keyed.alias("l"), keyed.alias("r")
    agree = F.zip_with("l.before", "r.before", lambda a, b: F.coalesce(a == b, F.lit(False)))
    first_shared = ~F.array_contains(agree, True)
    same_key = (F.col("l.kind") == F.col("r.kind")) & (F.col("l.key") == F.col("r.key"))
    return left.join(right, same_key & (F.col("l.record") < F.col("r.record")) & first_shared).select(
        F.col("l.record.file_name").alias("left_file"),
        F.col("l.record.line_no").alias("left_line"),
        F.col("r.record.file_name").alias("right_file"),
        F.col("r.record.line_no").alias("right_line"),
    )


def _same(a: str, b: str) -> Column:
    return F.coalesce((F.col(a) == F.col(b)).cast("double"), F.lit(0.0))


def _sim(a: str, b: str) -> Column:
    longest = F.greatest(F.length(a), F.length(b))
    return F.coalesce(1 - F.levenshtein(a, b) / longest, F.lit(0.0)).cast("double")


def pair_features(pairs: DataFrame, keys: DataFrame) -> DataFrame:
    """Attach both records' keys to each pair and compute the feature columns.

    ``pairs`` carries ``left_file, left_line, right_file, right_line``.
    """
    left = keys.select(*[F.col(c).alias(f"l_{c}") for c in keys.columns])
    right = keys.select(*[F.col(c).alias(f"r_{c}") for c in keys.columns])
    joined = pairs.join(
        left, (pairs["left_file"] == left["l_file_name"]) & (pairs["left_line"] == left["l_line_no"]), "left"
    ).join(right, (pairs["right_file"] == right["r_file_name"]) & (pairs["right_line"] == right["r_line_no"]), "left")
    shared_phones = F.size(F.array_intersect("l_phones", "r_phones"))
    missing = F.lit(0.0)
    for c in ["first", "last", "dob"]:
        missing = missing + F.col(f"l_{c}").isNull().cast("double") + F.col(f"r_{c}").isNull().cast("double")
    return joined.select(
        *pairs.columns,
        _same("l_first", "r_first").alias("first_same"),
        _sim("l_first", "r_first").alias("first_sim"),
        _same("l_last", "r_last").alias("last_same"),
        _sim("l_last", "r_last").alias("last_sim"),
        F.coalesce((F.soundex("l_last") == F.soundex("r_last")).cast("double"), F.lit(0.0)).alias("last_sound"),
        _same("l_dob", "r_dob").alias("dob_same"),
        (F.col("l_dob").isNotNull() & F.col("r_dob").isNotNull()).cast("double").alias("dob_both"),
        F.coalesce(F.abs(F.year("l_dob") - F.year("r_dob")).cast("double"), F.lit(-1.0)).alias("dob_year_gap"),
        F.coalesce(shared_phones.cast("double"), F.lit(0.0)).alias("phone_matches"),
        _same("l_mobile", "r_mobile").alias("mobile_same"),
        _same("l_company", "r_company").alias("company_same"),
        _sim("l_company", "r_company").alias("company_sim"),
        _same("l_street", "r_street").alias("street_same"),
        _same("l_city", "r_city").alias("city_same"),
        _same("l_post", "r_post").alias("post_same"),
        missing.alias("missing"),
    )


def train_pair_model(features: DataFrame, label: str = "same_contact", seed: int = 7) -> PipelineModel:
    """Fit a gradient-boosted tree model on labelled pair features.

    Boosting checkpoints its intermediate predictions every 10 trees into
    the shared folder, so a lost executor does not replay all iterations.
    """
    ensure_checkpoint_dir(features.sparkSession)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=40, maxDepth=4, stepSize=0.1, seed=seed, checkpointInterval=10)
    data = features.withColumn("label", F.col(label).cast("double"))
    return Pipeline(stages=[assembler, gbt]).fit(data)


def score_pairs(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Pairs with ``p_same``, the model's probability that both records are one person."""
    scored = model.transform(features)
    return scored.withColumn("p_same", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")

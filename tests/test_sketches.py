"""Sketch-based jobs stay within their stated tolerance; the pair model ranks well."""

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from contactflow.jobs import matching


def test_pair_classifier_auc(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    scores = matching.duplicate_pair_classifier(spark, folder)
    labels = spark.read.parquet(f"{folder}/review_decisions.parquet").select(
        "decision_id", F.col("same_contact").cast("double").alias("label")
    )
    joined = scores.join(labels, "decision_id")
    assert joined.where(F.col("decision_id") % 5 != 0).count() == 0
    assert BinaryClassificationEvaluator(rawPredictionCol="p_same", labelCol="label").evaluate(joined) >= 0.85

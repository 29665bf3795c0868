"""Error rates of stewards, estimated without known answers."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactflow.operators.pairs import FEATURES
from contactflow.sources.scratch import Scratch

#: Rounds of refitting.  With a few wrong verdicts in a hundred, the third hardly changes the
#: rates any more; with one in six, the eighth.
ROUNDS = 8

#: Each rate starts from so many imagined verdicts, of which 5% are wrong.
IMAGINED = 4.0


def _rates(judged: DataFrame) -> DataFrame:
    """Error rates by steward, given how likely each pair they judged is one person."""

    def rate(wrong: Column, weight: Column) -> Column:
        return (F.sum(wrong * weight) + 0.05 * IMAGINED) / (F.sum(weight) + IMAGINED)

    verdict, p_same = F.col("verdict"), F.col("p_same")
    return judged.groupBy("reviewer").agg(
        F.count(F.lit(1)).alias("decisions"),
        rate(verdict, 1 - p_same).alias("wrongly_same"),
        rate(1 - verdict, p_same).alias("wrongly_different"),
    )


def steward_error_rates(features: DataFrame) -> DataFrame:
    """How often each ``reviewer`` wrongly joins or wrongly separates two records.

    ``features`` are reviewed pairs with their feature columns, verdict ``same_contact`` and
    the records they name.  Expectation-maximisation fits two things in turn: how likely a
    pair is one person, from a logistic model of its features and from all verdicts on it,
    each trusted as far as its steward; and the stewards' rates, from how their verdicts
    compare with that.  Returns ``reviewer``, ``decisions``, ``wrongly_same`` and
    ``wrongly_different``.
    """
    scratch = Scratch(features.sparkSession, "reliability")
    sides = [F.struct(F.col(f"{s}_file").alias("file"), F.col(f"{s}_line").alias("line")) for s in ("left", "right")]
    verdict = F.col("same_contact").cast("double")
    start = (0.05 + 0.9 * verdict).alias("p_same")
    pairs = scratch.store(
        features.select("reviewer", verdict.alias("verdict"), F.to_json(F.array_sort(F.array(*sides))).alias("pair"), *FEATURES, start)
    )
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(labelCol="label", weightCol="weight", regParam=0.001, maxIter=50),
        ]
    )
    if pairs.isEmpty():
        return _rates(pairs)
    judged = pairs
    for _ in range(ROUNDS):
        rates = scratch.store(_rates(judged))
        outcomes = F.array(
            F.struct(F.lit(1.0).alias("label"), F.col("p_same").alias("weight")),
            F.struct(F.lit(0.0).alias("label"), (1 - F.col("p_same")).alias("weight")),
        )
        fitted = model.fit(judged.select(*FEATURES, F.inline(outcomes)))
        prior = F.greatest(F.least(vector_to_array("probability")[1], F.lit(0.999)), F.lit(0.001))
        scored = fitted.transform(pairs).select(*pairs.columns, prior.alias("prior")).join(rates, "reviewer")
        says_same = F.log((1 - F.col("wrongly_different")) / F.col("wrongly_same"))
        says_different = F.log(F.col("wrongly_different") / (1 - F.col("wrongly_same")))
        scored = scored.withColumn("evidence", F.when(F.col("verdict") == 1, says_same).otherwise(says_different))
        evidence = scored.groupBy("pair").agg(F.sum("evidence").alias("total"))
        odds = F.log(F.col("prior") / (1 - F.col("prior"))) + F.col("total")
        judged = scratch.store(scored.join(evidence, "pair").withColumn("p_same", 1 / (1 + F.exp(-odds))).select(*pairs.columns))
    return _rates(judged)

"""Joining events with the latest fact known at their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(events: DataFrame, facts: DataFrame, keys: list[str], event_time: str, fact_time: str) -> DataFrame:
    """``events`` with ``fact_time``: the greatest of a fact with the same ``keys`` not after the event.

    It is NULL if there is none.  Events and facts of a key are merged in order of time
    within each day, and days pass their latest fact on, so even a key with very many
    events and facts is spread over tasks and no pairs of them are formed.
    """
    merged = events.select(*keys, F.col(event_time).alias("time"), F.lit(1).alias("kind"), F.struct("*").alias("event"))
    known = facts.select(*keys, F.col(fact_time).alias("time")).where("time IS NOT NULL").distinct()
    merged = merged.unionByName(known.withColumn("kind", F.lit(0)), allowMissingColumns=True)
    merged = merged.withColumn("day", F.col("time").cast("date"))

    fact = F.when(F.col("kind") == 0, F.col("time"))
    until_now = Window.partitionBy(*keys, "day").orderBy("time", "kind").rowsBetween(Window.unboundedPreceding, 0)
    in_day = merged.withColumn("same_day", F.max(fact).over(until_now)).where("kind = 1")

    days = known.groupBy(*keys, F.col("time").cast("date").alias("day")).agg(F.max("time").alias("latest"))
    days = days.unionByName(in_day.where("same_day IS NULL").select(*keys, "day").distinct(), allowMissingColumns=True)
    days = days.groupBy(*keys, "day").agg(F.max("latest").alias("latest"))
    earlier = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("earlier", F.max("latest").over(earlier)).drop("latest")
    return in_day.join(days, [*keys, "day"], "left").select("event.*", F.coalesce("same_day", "earlier").alias(fact_time))

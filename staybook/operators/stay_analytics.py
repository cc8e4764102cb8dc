"""Further stay and outcome analytics: stay length by outcome, the monthly
mix of outcome types, and how often animals come back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from staybook.functions.dates import month_start
from staybook.shelter import LONG_STAY_DAYS


def stay_length_by_outcome(stays: DataFrame, long_days: int = LONG_STAY_DAYS) -> DataFrame:
    """Per (animal_type, outcome_type): stays, mean_length, p50_length and
    p90_length (exact, interpolated), long_share (share of stays of at least
    ``long_days`` days).  Exact percentiles count distinct lengths, so memory
    follows the number of distinct lengths per group, not the stays."""
    q = F.percentile(F.col("length_of_stay"), F.array(F.lit(0.5), F.lit(0.9)))
    return (
        stays.groupBy("animal_type", "outcome_type")
        .agg(
            F.count("*").alias("stays"),
            F.avg("length_of_stay").alias("mean_length"),
            q.alias("_q"),
            (F.count_if(F.col("length_of_stay") >= long_days) / F.count("*")).alias("long_share"),
        )
        .select(
            "animal_type", "outcome_type", "stays", "mean_length",
            F.col("_q")[0].alias("p50_length"), F.col("_q")[1].alias("p90_length"), "long_share",
        )
        .orderBy(F.desc("stays"))
    )


def monthly_outcome_mix(outcomes: DataFrame, date_col: str = "outcome_date") -> DataFrame:
    """Per calendar month and outcome type (null type included): outcomes and
    share of the month's outcomes.  Null dates are left out.  The share uses a
    window over each month's few outcome types, after aggregation."""
    counts = (
        outcomes.where(F.col(date_col).isNotNull())
        .groupBy(month_start(F.col(date_col)).alias("month"), "outcome_type")
        .agg(F.count("*").alias("outcomes"))
    )
    total = F.sum("outcomes").over(W.partitionBy("month"))
    return counts.select("month", "outcome_type", "outcomes", (F.col("outcomes") / total).alias("share")).orderBy(
        "month", F.desc("outcomes")
    )


def repeat_visit_profile(stays: DataFrame, key: str = "animal_id") -> DataFrame:
    """How many animals completed 1, 2, 3, ... stays: stays_per_animal, animals,
    and the share of all animals with a completed stay."""
    per_animal = stays.groupBy(key).agg(F.count("*").alias("stays_per_animal"))
    dist = per_animal.groupBy("stays_per_animal").agg(F.count("*").alias("animals"))
    return dist.select(
        "stays_per_animal", "animals", (F.col("animals") / F.sum("animals").over(W.partitionBy())).alias("share")
    ).orderBy("stays_per_animal")


def stay_length_by_month(stays: DataFrame) -> DataFrame:
    """Per calendar month of the outcome: stays completed, mean_length and the
    exact p50_length and p95_length (interpolated), to track whether stays
    grow.  One row per month with at least one completed stay."""
    q = F.percentile(F.col("length_of_stay"), F.array(F.lit(0.5), F.lit(0.95)))
    return (
        stays.groupBy(month_start(F.col("outcome_date")).alias("month"))
        .agg(F.count("*").alias("stays"), F.avg("length_of_stay").alias("mean_length"), q.alias("_q"))
        .select("month", "stays", "mean_length", F.col("_q")[0].alias("p50_length"), F.col("_q")[1].alias("p95_length"))
        .orderBy("month")
    )

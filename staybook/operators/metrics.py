"""Gold layer: adoption metrics, long stays and monthly capacity trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from staybook.functions.dates import month_start
from staybook.shelter import ADOPTION, ADOPTION_SPECIES, LONG_STAY_DAYS, MIN_SEGMENT_STAYS


def round_places(x: Column, places: int) -> Column:
    """Round a double to ``places`` decimals by scaling to an integer first, so
    values just below a half (in binary) round down, as most SQL engines do."""
    scale = 10 ** places
    return F.round(x * F.lit(float(scale))) / F.lit(float(scale))


def adoption_metrics(
    stays: DataFrame,
    species=ADOPTION_SPECIES,
    min_stays: int = MIN_SEGMENT_STAYS,
    adoption: str = ADOPTION,
) -> DataFrame:
    """Per (animal_type, breed_standardized) of the given species with at least
    ``min_stays`` stays: total_stays, adoptions (outcome exactly ``adoption``),
    adoption_rate (3 places) and avg_days_to_adoption over adopted stays (1
    place, null when none)."""
    adopted = F.col("outcome_type") == adoption
    grouped = (
        stays.where(F.col("animal_type").isin(*species))
        .groupBy("animal_type", "breed_standardized")
        .agg(
            F.count("*").alias("total_stays"),
            F.count_if(adopted).alias("adoptions"),
            F.avg(F.when(adopted, F.col("length_of_stay"))).alias("_mean_days"),
        )
        .where(F.col("total_stays") >= min_stays)
    )
    return grouped.select(
        "animal_type",
        "breed_standardized",
        "total_stays",
        "adoptions",
        round_places(F.col("adoptions") / F.col("total_stays"), 3).alias("adoption_rate"),
        round_places(F.col("_mean_days"), 1).alias("avg_days_to_adoption"),
    )


LONG_STAY_COLUMNS = (
    "animal_id", "animal_type", "breed_standardized", "age_group", "intake_date",
    "outcome_date", "outcome_type", "length_of_stay",
)


def long_stays(stays: DataFrame, min_days: int = LONG_STAY_DAYS) -> DataFrame:
    """Stays of at least ``min_days`` days, every animal type."""
    return stays.where(F.col("length_of_stay") >= min_days).select(*LONG_STAY_COLUMNS)


def monthly_event_counts(
    intakes: DataFrame,
    outcomes: DataFrame,
    intake_date: str = "intake_date",
    outcome_date: str = "outcome_date",
    labels=("silver_intakes", "silver_outcomes"),
) -> DataFrame:
    """Rows per calendar month and log: relation, month (first day), events.
    Null dates form one null-month row per log; empty months are absent."""
    i = intakes.select(F.lit(labels[0]).alias("relation"), month_start(F.col(intake_date)).alias("month"))
    o = outcomes.select(F.lit(labels[1]).alias("relation"), month_start(F.col(outcome_date)).alias("month"))
    return i.unionByName(o).groupBy("relation", "month").agg(F.count("*").alias("events"))


def monthly_net_flow(counts: DataFrame, labels=("silver_intakes", "silver_outcomes")) -> DataFrame:
    """Align the two monthly series: month, intakes, outcomes (0 when a side is
    missing) and net_flow.  Null months do not match each other, so each log's
    null-month count stays a row of its own."""
    null_side = F.when(F.col("month").isNull(), F.col("relation"))

    def per_side(label: str) -> Column:
        return F.sum(F.when(F.col("relation") == label, F.col("events")).otherwise(F.lit(0))).cast("long")

    return (
        counts.groupBy("month", null_side.alias("_null_side"))
        .agg(per_side(labels[0]).alias("intakes"), per_side(labels[1]).alias("outcomes"))
        .select("month", "intakes", "outcomes", (F.col("intakes") - F.col("outcomes")).alias("net_flow"))
    )


def capacity_trends(intakes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Monthly intakes, outcomes, net_flow and cumulative_net_change, the
    running sum of net flow from zero (not a headcount).  Every event counts,
    paired or not.  Null-month rows sort last and carry the overall sum.
    """
    return with_running_total(monthly_net_flow(monthly_event_counts(intakes, outcomes)))


def with_running_total(flow: DataFrame) -> DataFrame:
    """Monthly rows in order, with the running sum of their net flow.

    The running total is a window without partitioning over one row per
    month: the data is bounded by the calendar span, not by the event count.
    """
    w = W.orderBy(F.col("month").asc_nulls_last())
    return flow.select(
        "month", "intakes", "outcomes", "net_flow",
        F.sum("net_flow").over(w).cast("long").alias("cumulative_net_change"),
    ).orderBy(F.col("month").asc_nulls_last())


def intake_outcome_mix(intakes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Events per calendar month, log and type, with their share of the log's
    events of that month: month, log, event_type, events, share.

    Every type of a log has a row in every month in which either log has an
    event; a month without events of the log has a null share.  A null type is
    a type of its own; rows without a date take no part.  All steps after the
    first count work on one row per month and type.
    """
    def dated(log: DataFrame, label: str, kind: str, day: str) -> DataFrame:
        columns = [F.lit(label).alias("log"), F.col(kind).alias("event_type"), month_start(F.col(day)).alias("month")]
        return log.where(F.col(day).isNotNull()).select(*columns)

    events = dated(intakes, "intakes", "intake_type", "intake_date").unionByName(
        dated(outcomes, "outcomes", "outcome_type", "outcome_date")
    )
    counts = events.groupBy("log", "event_type", "month").agg(F.count("*").alias("events"))
    types = counts.groupBy("log", "event_type").agg(F.map_from_entries(F.collect_list(F.struct("month", "events"))).alias("held"))
    months = F.array_distinct(F.flatten(F.collect_list(F.map_keys("held")).over(W.partitionBy())))
    aligned = types.select("*", months.alias("months")).select("log", "event_type", "held", F.explode("months").alias("month"))
    found = F.coalesce(F.try_element_at("held", F.col("month")), F.lit(0)).alias("events")
    total = F.sum("events").over(W.partitionBy("log", "month"))
    return aligned.select("month", "log", "event_type", found).withColumn("share", F.try_divide("events", total))

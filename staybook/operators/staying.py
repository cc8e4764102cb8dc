"""How long animals stay, which ones stay long, and how many come back.

All operators take cleaned logs with intake_time and outcome_time and order an
animal's events by time, arrivals before departures at equal times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from staybook.operators.pairing import linked_times, timed_stays
from staybook.operators.presence import event_times
from staybook.shelter import ADOPTION, ADOPTION_SPECIES, LONG_STAY_DAYS, MIN_SEGMENT_STAYS

STAY_FACTORS = (
    "animal_type", "breed_standardized", "age_group", "intake_type", "intake_condition", "sex_upon_intake", "color",
)


def stay_survival(intakes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Share of animals still present after each number of days (Kaplan-Meier):
    scope, animal_type, days, at_risk, departures, share_staying.

    An intake that is its animal's last event is an open stay.  It counts as at
    risk up to the latest date in the logs, so animals that have not left yet
    are not ignored.  Scope ``all`` covers every stay, scope ``type`` those of
    one animal type (null is a type); each has a row per length at which a stay
    ended.  All steps after the first count work on one row per type and length.
    """
    times = linked_times(event_times(intakes, outcomes))
    day, arrived = F.to_date("day"), F.col("n_starts") > 0
    left = F.when(F.col("n_ends") > 0, day).when(F.col("next.n_starts") == 0, F.to_date("next.day"))
    is_open = arrived & (F.col("n_ends") == 0) & F.col("next").isNull()
    counts = times.select(
        F.array_max("kinds")["animal_type"].alias("animal_type"),
        F.when(arrived, F.datediff(left, day)).alias("length"),
        F.when(is_open, day).alias("open_since"),
        day.alias("day"),
    ).groupBy("animal_type", "length", "open_since").agg(F.count("*").alias("stays"), F.max("day").alias("last"))

    length = F.coalesce("length", F.datediff(F.max("last").over(W.partitionBy()), "open_since")).cast("long")
    ended = F.when(F.col("length").isNotNull(), F.col("stays")).otherwise(0)
    curves = F.array(
        F.struct(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("animal_type")),
        F.struct(F.lit("type").alias("scope"), F.col("animal_type")),
    )
    lengths = counts.select("animal_type", length.alias("days"), "stays", ended.alias("ended")).where("days IS NOT NULL")
    lengths = lengths.select(F.inline(curves), "days", "stays", "ended").groupBy("scope", "animal_type", "days").agg(
        F.sum("stays").alias("stays"), F.sum("ended").alias("departures")
    )
    curve = W.partitionBy("scope", "animal_type")
    at_risk = lengths.withColumn("at_risk", F.sum("stays").over(curve.orderBy(F.desc("days"))))
    staying = F.product((F.col("at_risk") - F.col("departures")) / F.col("at_risk")).over(curve.orderBy("days"))
    return at_risk.where("departures > 0").select(
        "scope", "animal_type", "days", "at_risk", "departures", staying.alias("share_staying")
    )


def long_stay_factors(
    intakes: DataFrame,
    outcomes: DataFrame,
    factors: Sequence[str] = STAY_FACTORS,
    long_days: int = LONG_STAY_DAYS,
    min_stays: int = MIN_SEGMENT_STAYS,
) -> DataFrame:
    """Share of long stays for every value of every factor, a column of the intakes:
    factor, value, stays, long_stays, long_share and lift, the share relative to
    that of all stays (null if no stay is long).

    Null is a value of its own.  Values with fewer than ``min_stays`` stays are left out.
    """
    stays = timed_stays(intakes, outcomes, start_attrs=factors)
    pairs = F.array(*[F.struct(F.lit(c).alias("factor"), F.col(c).alias("value")) for c in factors])
    counts = stays.select(F.inline(pairs), (F.col("length_of_stay") >= long_days).alias("long")).groupBy("factor", "value").agg(
        F.count("*").alias("stays"), F.count_if("long").alias("long_stays")
    )
    every = W.partitionBy("factor")  # each stay has one value of every factor
    overall = F.sum("long_stays").over(every) / F.sum("stays").over(every)
    share = F.col("long_stays") / F.col("stays")
    shares = counts.select("*", share.alias("long_share"), F.try_divide(share, overall).alias("lift"))
    return shares.where(F.col("stays") >= min_stays)


def adoption_returns(
    intakes: DataFrame,
    outcomes: DataFrame,
    species: Sequence[str] = ADOPTION_SPECIES,
    min_adoptions: int = MIN_SEGMENT_STAYS,
) -> DataFrame:
    """How many adopted animals come back, per breed: animal_type,
    breed_standardized, adoptions, returned, return_rate, mean_days_to_return.

    An adoption is returned if the animal has an intake at a later time; the
    first one counts.  Within a day, only the day's last intake is needed to tell
    that; beyond it, adoptions are counted per animal, day and breed, so an id
    that many animals share brings no more rows than that to the window over its days.
    """
    kind = F.struct("animal_type", "breed_standardized")
    adopted = outcomes.where((F.col("outcome_type") == ADOPTION) & F.col("animal_type").isin(*species))
    adopted = adopted.select("animal_id", F.col("outcome_time").alias("time"), kind.alias("kind"))
    arrived = intakes.select("animal_id", F.col("intake_time").alias("time"), F.lit(None).cast(adopted.schema["kind"].dataType).alias("kind"))
    events = adopted.union(arrived).where("animal_id IS NOT NULL AND time IS NOT NULL").withColumn("day", F.to_date("time"))

    last_intake = F.max(F.when(F.col("kind").isNull(), F.col("time"))).over(W.partitionBy("animal_id", "day"))
    days = events.withColumn("same_day", F.col("time") < last_intake).groupBy("animal_id", "day", "kind").agg(
        F.count("*").alias("events"), F.count_if("same_day").alias("same_day")
    )
    later = W.partitionBy("animal_id").orderBy(-F.unix_date("day")).rangeBetween(W.unboundedPreceding, -1)
    days = days.withColumn("back", F.min(F.when(F.col("kind").isNull(), F.col("day"))).over(later)).where("kind IS NOT NULL")
    later_day = F.when(F.col("back").isNotNull(), F.col("events") - F.col("same_day")).otherwise(0)
    return (
        days.groupBy("kind")
        .agg(
            F.sum("events").alias("adoptions"),
            F.sum(F.col("same_day") + later_day).alias("returned"),
            F.sum(later_day * F.coalesce(F.datediff("back", "day"), F.lit(0))).alias("waited"),
        )
        .where(F.col("adoptions") >= min_adoptions)
        .select(
            "kind.*", "adoptions", "returned", (F.col("returned") / F.col("adoptions")).alias("return_rate"),
            F.try_divide("waited", "returned").alias("mean_days_to_return"),
        )
    )

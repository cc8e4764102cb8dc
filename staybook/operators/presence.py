"""Which animals are in the shelter, and which events fit no stay.

Both operators work on the event list behind :func:`pairing.timed_stays`: each
animal's events by time, arrivals before departures at equal times.  The list is
reduced to one row per animal and time, so equal events are counted, not listed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from staybook.operators.pairing import linked_times, one_row_per_event


def _dated(time: str) -> Column:
    return F.col("animal_id").isNotNull() & F.col(time).isNotNull()


def event_times(intakes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per animal and time with events: animal_id, day (the time),
    n_starts, n_ends and kinds, the animal types among the intakes."""
    arrived = intakes.where(_dated("intake_time")).select(
        "animal_id", F.col("intake_time").alias("day"), F.struct("animal_type").alias("kind")
    )
    left = outcomes.where(_dated("outcome_time")).select(
        "animal_id", F.col("outcome_time").alias("day"), F.lit(None).cast(arrived.schema["kind"].dataType).alias("kind")
    )
    return arrived.unionByName(left).groupBy("animal_id", "day").agg(
        F.count("kind").alias("n_starts"), F.count_if(F.col("kind").isNull()).alias("n_ends"), F.collect_set("kind").alias("kinds")
    )


def shelter_census(intakes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Animals present at the end of each day, per animal type: day, animal_type, animals.

    An intake directly followed by an outcome is present from its date until the
    day before the outcome's, an animal's last event, if an intake, through the
    last day.  An intake followed by another one never counts, as nobody knows
    when the animal left.  Of several intakes at one time the one with the
    highest animal_type (null lowest) is the last.

    Every stay adds 1 on its first day and takes it off on the day of leaving;
    running sums of these changes are the headcount, so a long stay costs no more
    than a short one.  All steps after the first sum work on one row per type,
    with a map of its days.  Every type found among the intakes has a row for
    every day from the first event of either log to the last.
    """
    times = linked_times(event_times(intakes, outcomes))
    day, kind = F.to_date("day"), F.array_max("kinds")
    follows = F.col("next.n_starts") == 0
    stays = (F.col("n_starts") > 0) & (F.col("n_ends") == 0) & (F.col("next").isNull() | follows)

    def change(kind: Column, day: Column, by: int) -> Column:
        return F.struct(kind.alias("kind"), day.alias("day"), F.lit(by).cast("long").alias("change"))

    changes = F.concat(
        F.array(change(F.lit(None).cast("struct<animal_type: string>"), day, 0)),
        F.transform("kinds", lambda k: change(k, day, 0)),
        F.filter(F.array(change(kind, day, 1)), lambda _: stays),
        F.filter(F.array(change(kind, F.to_date("next.day"), -1)), lambda _: stays & follows),
    )
    daily = times.select(F.explode(changes).alias("c")).groupBy("c.kind", "c.day").agg(F.sum("c.change").alias("change"))
    # The rows without a kind hold the days of all events; they only give the span.
    kinds = daily.groupBy("kind").agg(
        F.map_from_entries(F.collect_list(F.struct("day", "change"))).alias("changes"), F.min("day").alias("first"), F.max("day").alias("last")
    )
    everywhere = W.partitionBy()
    span = F.sequence(F.min("first").over(everywhere), F.max("last").over(everywhere))
    dense = kinds.select("*", span.alias("span")).where("kind IS NOT NULL").select("kind", "changes", F.explode("span").alias("day"))
    running = F.sum(F.coalesce(F.try_element_at("changes", F.col("day")), F.lit(0))).over(W.partitionBy("kind").orderBy("day"))
    return dense.select("day", "kind.animal_type", running.alias("animals"))


def unmatched_events(intakes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every event that is part of no stay: log, animal_id, event_time, reason.

    The reasons are ``no id or time``; ``open`` for an intake after which the
    animal has no event; ``outcome missing`` for an intake followed by another
    one; ``intake missing`` for an outcome that does not directly follow an
    intake.  Equal events give a row each.
    """
    times = linked_times(event_times(intakes, outcomes).drop("kinds"))
    both = (F.col("n_starts") > 0) & (F.col("n_ends") > 0)
    last_open = (F.col("n_ends") == 0) & F.col("next").isNull() & (F.col("n_starts") > 0)
    start_paired = both | ((F.col("n_starts") > 0) & F.coalesce(F.col("next.n_starts") == 0, F.lit(False)))
    end_paired = both | ((F.col("n_ends") > 0) & F.coalesce(F.col("previous.n_ends") == 0, F.lit(False)))

    def left_over(log: str, reason: str, events: Column) -> Column:
        return F.struct(F.lit(log).alias("log"), F.lit(reason).alias("reason"), events.cast("long").alias("events"))

    reasons = F.array(
        left_over("intakes", "open", last_open.cast("int")),
        left_over("intakes", "outcome missing", F.col("n_starts") - (start_paired | last_open).cast("int")),
        left_over("outcomes", "intake missing", F.col("n_ends") - end_paired.cast("int")),
    )
    counted = times.select("animal_id", F.col("day").alias("event_time"), F.inline(reasons))
    listed = one_row_per_event(counted, "events", ["log", "animal_id", "event_time", "reason"])

    def unlisted(rows: DataFrame, log: str, time: str) -> DataFrame:
        lost = rows.where(~_dated(time))
        return lost.select(F.lit(log).alias("log"), "animal_id", F.col(time).alias("event_time"), F.lit("no id or time").alias("reason"))

    columns = ["log", "animal_id", "event_time", "reason"]
    return listed.select(*columns).union(unlisted(intakes, "intakes", "intake_time")).union(unlisted(outcomes, "outcomes", "outcome_time"))

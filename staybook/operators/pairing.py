"""Pairing arrivals with departures when no key links them.

Every operator here first reduces each log to one row per (entity, day) with a
map-side partial aggregate, then orders each entity's days with a window.  An
entity's day rows are bounded by the number of calendar days in the data, not
by its number of events, so a hot entity (the shared placeholder id can hold a
large share of all rows) never has to be sorted event by event in one task.

Pairing rule: list an entity's events by date, arrivals before departures on
the same date; a stay is an arrival immediately followed by a departure.  On
the day level that means: a day with both kinds pairs its last arrival with its
first departure; a day with arrivals only pairs its last arrival with the first
departure of the next event day, provided that day has no arrivals.  Events are
never re-matched, so of several arrivals before one departure only the last
pairs, and a departure and a re-arrival on one date pair with each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

INTAKE_ATTRS = ("animal_type", "breed_standardized", "age_group")
OUTCOME_ATTRS = ("outcome_type", "outcome_subtype")

# What pairing needs to know of the next row, and where linked rows hold it.
NEXT_FIELDS = {"next_day": "next.day", "next_starts": "next.n_starts", "next_end": "next.end_attrs"}


def _choice_struct(cols: Sequence[str]) -> Column:
    """Struct whose ordering picks one row among same-day ties: the attribute
    values with nulls as empty text first, then the values themselves."""
    keys = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"_k{i}") for i, c in enumerate(cols)]
    return F.struct(*keys, *[F.col(c) for c in cols])


def day_summaries(
    starts: DataFrame,
    ends: DataFrame,
    key: str = "animal_id",
    start_date: str = "intake_date",
    end_date: str = "outcome_date",
    start_attrs: Sequence[str] = INTAKE_ATTRS,
    end_attrs: Sequence[str] = OUTCOME_ATTRS,
) -> DataFrame:
    """One row per (key, day) with any event: n_starts, n_ends, the chosen
    (last) start's attributes and the chosen (first) end's attributes.  Rows
    with a null key or date take no part."""
    s_struct = _choice_struct(start_attrs)
    e_struct = _choice_struct(end_attrs)
    s_type = starts.select(s_struct.alias("s")).schema["s"].dataType
    e_type = ends.select(e_struct.alias("e")).schema["e"].dataType
    s = starts.where(F.col(key).isNotNull() & F.col(start_date).isNotNull()).select(
        F.col(key),
        F.col(start_date).alias("day"),
        F.lit(True).alias("is_start"),
        s_struct.alias("start_attrs"),
        F.lit(None).cast(e_type).alias("end_attrs"),
    )
    e = ends.where(F.col(key).isNotNull() & F.col(end_date).isNotNull()).select(
        F.col(key),
        F.col(end_date).alias("day"),
        F.lit(False).alias("is_start"),
        F.lit(None).cast(s_type).alias("start_attrs"),
        e_struct.alias("end_attrs"),
    )
    return s.unionByName(e).groupBy(key, "day").agg(
        F.count_if(F.col("is_start")).alias("n_starts"),
        F.count_if(~F.col("is_start")).alias("n_ends"),
        F.max("start_attrs").alias("start_attrs"),
        F.min("end_attrs").alias("end_attrs"),
    )


def pair_days(days: DataFrame, key: str = "animal_id") -> DataFrame:
    """Stays from :func:`day_summaries` rows (one window over each key's days)."""
    return stays_of_linked_days(with_next(days, key), key)


def with_next(days: DataFrame, key: str = "animal_id") -> DataFrame:
    """Adds what the key's next day row holds: next_day, next_starts, next_end."""
    order = W.partitionBy(key).orderBy("day")
    return days.select(
        "*",
        F.lead("day").over(order).alias("next_day"),
        F.lead("n_starts").over(order).alias("next_starts"),
        F.lead("end_attrs").over(order).alias("next_end"),
    )


def stays_of_linked_days(days: DataFrame, key: str = "animal_id") -> DataFrame:
    """Stays from the rows of :func:`with_next`; no row needs another one any more."""
    return _stays(days, key, INTAKE_ATTRS, OUTCOME_ATTRS, "intake_date", "outcome_date", "length_of_stay")


def _stays(
    days: DataFrame, key: str, start_attrs: Sequence[str], end_attrs: Sequence[str], start: str, end: str, length: str
) -> DataFrame:
    same_day = F.col("n_ends") > 0
    next_day = F.col("next_starts") == 0
    t = days.where(F.col("n_starts") > 0).select(
        F.col(key),
        F.col("start_attrs"),
        F.col("day").alias(start),
        F.when(same_day, F.col("day")).when(next_day, F.col("next_day")).alias(end),
        F.when(same_day, F.col("end_attrs")).when(next_day, F.col("next_end")).alias("end_attrs"),
    ).where(F.col(end).isNotNull())
    return t.select(
        F.col(key),
        *[F.col("start_attrs")[c].alias(c) for c in start_attrs],
        F.col(start),
        F.col(end),
        *[F.col("end_attrs")[c].alias(c) for c in end_attrs],
        F.datediff(F.col(end), F.col(start)).cast("long").alias(length),
    )


def linked_times(times: DataFrame, key: str = "animal_id", held: Sequence[str] = ("day", "n_starts", "n_ends")) -> DataFrame:
    """Adds the columns ``held`` of the rows before and after each (key, day) row, as structs `previous` and `next`.

    Rows are linked within each entity's calendar day first.  Only a day's first
    and last row then share the window over the whole entity, so a hot id brings
    two rows per calendar day to it, not all of its events.  A row linked on both
    sides already has a window of its own there: all rows take one path, and what
    comes before is worked out and shuffled once.
    """
    row = F.struct(*held)
    in_day = W.partitionBy(key, F.to_date("day")).orderBy("day")
    linked = times.withColumns({"previous": F.lag(row).over(in_day), "next": F.lead(row).over(in_day)})
    inner = F.col("previous").isNotNull() & F.col("next").isNotNull()
    whole = W.partitionBy(key, F.when(inner, F.col("day"))).orderBy("day")
    return linked.withColumns({
        "previous": F.coalesce("previous", F.lag(row).over(whole)),
        "next": F.coalesce("next", F.lead(row).over(whole)),
    })


def timed_stays(
    intakes: DataFrame, outcomes: DataFrame, key: str = "animal_id", start_attrs: Sequence[str] = INTAKE_ATTRS
) -> DataFrame:
    """Stays paired by time of day, from logs with intake_time and outcome_time:
    an animal that leaves and returns on one date keeps both stays.  The stays
    carry the intake's ``start_attrs``."""
    times = day_summaries(intakes, outcomes, key, "intake_time", "outcome_time", start_attrs)
    # The ties are settled: only the values themselves go on.
    chosen = {"start_attrs": start_attrs, "end_attrs": OUTCOME_ATTRS}
    times = times.withColumns({
        name: F.when(F.col(name).isNotNull(), F.struct(*[F.col(name)[c].alias(c) for c in attrs])) for name, attrs in chosen.items()
    })
    rows = linked_times(times, key, ("day", "n_starts", "end_attrs")).withColumns({n: F.col(c) for n, c in NEXT_FIELDS.items()})
    return _stays(rows, key, start_attrs, OUTCOME_ATTRS, "intake_time", "outcome_time", "length_of_stay")


def animal_stays(intakes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Completed stays, one row per stay, unique on (animal_id, intake_date):
    animal_id, animal_type, breed_standardized, age_group (from the intake),
    intake_date, outcome_date, outcome_type, outcome_subtype (from the outcome)
    and length_of_stay in days.

    Exact repeats do not change the result, so the inputs may be the silver
    tables or their projections before de-duplication.
    """
    return pair_days(day_summaries(intakes, outcomes))


def timeline_counts(
    starts: DataFrame,
    ends: DataFrame,
    key: str = "animal_id",
    start_date: str = "intake_date",
    end_date: str = "outcome_date",
    keep_null_dates: bool = False,
    keep_null_keys: bool = False,
) -> DataFrame:
    """Rows per (key, day) on each side: key, day, n_starts, n_ends."""
    s = starts.select(F.col(key), F.col(start_date).alias("day"), F.lit(True).alias("is_start"))
    e = ends.select(F.col(key), F.col(end_date).alias("day"), F.lit(False).alias("is_start"))
    u = s.unionByName(e)
    if not keep_null_keys:
        u = u.where(F.col(key).isNotNull())
    if not keep_null_dates:
        u = u.where(F.col("day").isNotNull())
    return u.groupBy(key, "day").agg(
        F.count_if(F.col("is_start")).alias("n_starts"),
        F.count_if(~F.col("is_start")).alias("n_ends"),
    )


def event_sequence(df: DataFrame, key: str = "animal_id", time: str = "intake_date", seq: str = "intake_seq") -> DataFrame:
    """Number each entity's rows 1, 2, ... in ascending ``time``, nulls last.

    Rows sharing a date are interchangeable in the output (key, seq, time), so
    the numbers are produced per (key, day) from a running count over the
    entity's days; no per-event sort is needed.  A null key is a group of its own.
    """
    counts = df.groupBy(key, time).agg(F.count("*").alias("_n"))
    w = W.partitionBy(key).orderBy(F.col(time).asc_nulls_last()).rowsBetween(
        W.unboundedPreceding, -1
    )
    offset = F.coalesce(F.sum("_n").over(w), F.lit(0))
    rows = one_row_per_event(counts.select(key, time, "_n", offset.alias("_before")), "_n", [key, time])
    return rows.select(key, (F.col("_before") + F.col("_number") + 1).cast("long").alias(seq), time)


def one_row_per_event(days: DataFrame, count: str, keys: Sequence[str]) -> DataFrame:
    """Each row as often as its ``count`` says, numbered from 0 in ``_number``.

    A window leaves all days of a hot entity in one task.  Counts are therefore
    cut into blocks first, and the blocks dealt out by key, so no task writes
    the whole entity and no array holds a whole day's events.
    """
    last = F.col(count).cast("long") - 1

    def cut(rows: DataFrame, size: int, step: int) -> DataFrame:
        end = F.least(F.col("_number") + size - 1, last)
        starts = F.sequence(F.col("_number"), end, F.lit(step).cast("long"))
        return rows.withColumn("_number", F.explode(starts))

    whole = days.where(F.col(count) > 0).withColumn("_number", F.lit(0).cast("long"))
    blocks = cut(cut(whole, 1 << 60, 1_000_000), 1_000_000, 1_000)
    # With a set number, adaptive execution keeps the partitions apart: it would judge
    # them by their size before the rows are repeated.
    partitions = int(days.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cut(blocks.repartition(partitions, *keys, "_number"), 1_000, 1)


def asof_next_outcome(intakes: DataFrame, outcomes: DataFrame, key: str = "animal_id") -> DataFrame:
    """For each intake row, the same entity's earliest outcome date on or after
    it: animal_id, intake_date, outcome_date, gap_days.  Intakes without one
    are left out; several intake rows on one date give one row each."""
    t = timeline_counts(intakes, outcomes, key)
    w = W.partitionBy(key).orderBy("day").rowsBetween(W.currentRow, W.unboundedFollowing)
    nxt = F.min(F.when(F.col("n_ends") > 0, F.col("day"))).over(w)
    t = t.select(key, "day", "n_starts", nxt.alias("outcome_date")).where(
        F.col("outcome_date").isNotNull()
    )
    return one_row_per_event(t, "n_starts", [key, "day"]).select(
        F.col(key),
        F.col("day").alias("intake_date"),
        F.col("outcome_date"),
        F.datediff("outcome_date", "day").cast("long").alias("gap_days"),
    )


def asof_prior_intake(intakes: DataFrame, outcomes: DataFrame, key: str = "animal_id") -> DataFrame:
    """For each outcome row, the same entity's latest intake date on or before
    it: animal_id, outcome_date, intake_date, gap_days.  Outcomes without one
    are left out; several outcome rows on one date give one row each."""
    t = timeline_counts(intakes, outcomes, key)
    w = W.partitionBy(key).orderBy("day").rowsBetween(W.unboundedPreceding, W.currentRow)
    prev = F.max(F.when(F.col("n_starts") > 0, F.col("day"))).over(w)
    t = t.select(key, "day", "n_ends", prev.alias("intake_date")).where(
        F.col("intake_date").isNotNull()
    )
    return one_row_per_event(t, "n_ends", [key, "day"]).select(
        F.col(key),
        F.col("day").alias("outcome_date"),
        F.col("intake_date"),
        F.datediff("day", "intake_date").cast("long").alias("gap_days"),
    )


def same_day_ambiguities(intakes: DataFrame, outcomes: DataFrame, key: str = "animal_id") -> DataFrame:
    """Entity-days with at least two intake rows or two outcome rows, whose
    event order cannot be resolved: animal_id, event_date, intakes, outcomes."""
    t = timeline_counts(intakes, outcomes, key)
    return t.where((F.col("n_starts") >= 2) | (F.col("n_ends") >= 2)).select(
        F.col(key),
        F.col("day").alias("event_date"),
        F.col("n_starts").alias("intakes"),
        F.col("n_ends").alias("outcomes"),
    )


def candidate_pair_counts(intakes: DataFrame, outcomes: DataFrame, key: str = "animal_id") -> DataFrame:
    """What the candidate pairs of each intake add up to, without listing them:
    per intake row with at least one same-animal outcome on or after it,
    later_outcomes (the number of such outcome rows), gap_days_total (the sum
    of their gaps in days), first_outcome_date and last_outcome_date.

    Every candidate pair of an intake on day d is an outcome row on a day at or
    after d, so suffix sums over the animal's day timeline give the counts and
    gap totals linearly, where listing the pairs would be quadratic in an
    animal's events.  Several intake rows on one date give one row each.
    """
    t = timeline_counts(intakes, outcomes, key)
    day_no = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date")).cast("long")
    w = W.partitionBy(key).orderBy("day").rowsBetween(W.currentRow, W.unboundedFollowing)
    t = t.select(
        key,
        "day",
        "n_starts",
        day_no.alias("day_no"),
        F.sum("n_ends").over(w).alias("later"),
        F.sum(F.col("n_ends") * day_no).over(w).alias("later_day_sum"),
        F.min(F.when(F.col("n_ends") > 0, F.col("day"))).over(w).alias("first_outcome_date"),
        F.max(F.when(F.col("n_ends") > 0, F.col("day"))).over(w).alias("last_outcome_date"),
    ).where(F.col("later") > 0)
    return one_row_per_event(t, "n_starts", [key, "day"]).select(
        F.col(key),
        F.col("day").alias("intake_date"),
        F.col("later").cast("long").alias("later_outcomes"),
        (F.col("later_day_sum") - F.col("later") * F.col("day_no")).cast("long").alias("gap_days_total"),
        "first_outcome_date",
        "last_outcome_date",
    )

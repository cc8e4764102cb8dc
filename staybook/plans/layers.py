"""Jobs of the medallion layers: silver tables, stays and the gold tables.

Each job reads the raw logs below ``source_dir`` and builds its relation from
them.  Jobs that publish a table replace it under the session's table root and
return it read back, re-sorted where the relation has an order (file order is
not kept by a read).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staybook.operators import cleaning, likelihood, metrics, pairing, presence, staying
from staybook.sources.logs import read_log
from staybook.sources.tables import replace_table


def publish(df: DataFrame, name: str, order: Sequence[Column] = ()) -> DataFrame:
    """Replace table ``name`` with ``df`` and return it read back in ``order``."""
    table = replace_table(df, name)
    return table.orderBy(*order) if order else table


def silver_frames(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Lazy silver intakes and outcomes (de-duplicated)."""
    return (
        cleaning.silver_intakes(read_log(spark, source_dir, "intakes")),
        cleaning.silver_outcomes(read_log(spark, source_dir, "outcomes")),
    )


def projected_frames(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Silver columns before de-duplication, for operators that exact repeats
    cannot change (pairing, distinct values); saves the de-duplication shuffle."""
    return (
        cleaning.project_intakes(read_log(spark, source_dir, "intakes")),
        cleaning.project_outcomes(read_log(spark, source_dir, "outcomes")),
    )


def stays_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    intakes, outcomes = projected_frames(spark, source_dir)
    return pairing.animal_stays(intakes, outcomes)


def silver_intakes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the raw intakes and replace table silver_intakes."""
    return publish(cleaning.silver_intakes(read_log(spark, source_dir, "intakes")), "silver_intakes")


def silver_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the raw outcomes and replace table silver_outcomes."""
    return publish(cleaning.silver_outcomes(read_log(spark, source_dir, "outcomes")), "silver_outcomes")


def animal_stays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pair intakes with outcomes into stays and publish int_animal_stays."""
    return publish(stays_frame(spark, source_dir), "int_animal_stays")


def adoption_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Adoption rate and days to adoption per dog and cat breed; replaces
    gold_adoption_metrics."""
    gold = metrics.adoption_metrics(stays_frame(spark, source_dir))
    return publish(gold, "gold_adoption_metrics", [F.desc("total_stays")])


def long_stay_animals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stays of 70 days or more, longest first; replaces gold_long_stay_animals."""
    gold = metrics.long_stays(stays_frame(spark, source_dir))
    return publish(gold, "gold_long_stay_animals", [F.desc("length_of_stay")])


def capacity_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    intakes, outcomes = silver_frames(spark, source_dir)
    return metrics.capacity_trends(intakes, outcomes)


def capacity_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly intakes, outcomes, net flow and running net change; replaces
    gold_capacity_trends."""
    return publish(capacity_frame(spark, source_dir), "gold_capacity_trends", [F.col("month").asc_nulls_last()])


def event_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each animal's silver intakes numbered from 1 in date order."""
    intakes, _ = silver_frames(spark, source_dir)
    return pairing.event_sequence(intakes)


def asof_next_outcome(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each silver intake with the animal's earliest outcome on or after it."""
    intakes, outcomes = silver_frames(spark, source_dir)
    return pairing.asof_next_outcome(intakes, outcomes)


def asof_prior_intake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each silver outcome with the animal's latest intake on or before it."""
    intakes, outcomes = silver_frames(spark, source_dir)
    return pairing.asof_prior_intake(intakes, outcomes)


def candidate_pair_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per silver intake: how many outcomes of the animal fall on or after it,
    their total gap in days, and the first and last of them."""
    intakes, outcomes = silver_frames(spark, source_dir)
    return pairing.candidate_pair_counts(intakes, outcomes)


def timed_frames(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Lazy silver intakes and outcomes with their times of day."""
    return (
        cleaning.timed_intakes(read_log(spark, source_dir, "intakes")),
        cleaning.timed_outcomes(read_log(spark, source_dir, "outcomes")),
    )


def timed_stays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stays paired by time of day, so that leaving and returning on one date keeps both stays."""
    return pairing.timed_stays(*timed_frames(spark, source_dir))


def shelter_census(spark: SparkSession, source_dir: str) -> DataFrame:
    """Animals in the shelter at the end of every day, per animal type."""
    return presence.shelter_census(*timed_frames(spark, source_dir))


def unmatched_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Intakes and outcomes that belong to no stay, each with the reason."""
    return presence.unmatched_events(*timed_frames(spark, source_dir))


def adoption_likelihood(spark: SparkSession, source_dir: str, cutoff: dt.datetime = dt.datetime(2017, 1, 1)) -> DataFrame:
    """How likely each arrival since ``cutoff`` is to end in adoption, learned from stays that ended before."""
    return likelihood.adoption_likelihood(*timed_frames(spark, source_dir), cutoff)


def stay_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of animals still in the shelter after each number of days, open stays included."""
    return staying.stay_survival(*timed_frames(spark, source_dir))


def long_stay_factors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of long stays for every type, breed, age group, sex, colour, arrival reason and condition."""
    return staying.long_stay_factors(*timed_frames(spark, source_dir))


def adoption_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of adopted dogs and cats that later come back, per breed, and after how many days."""
    return staying.adoption_returns(*timed_frames(spark, source_dir))


def intake_outcome_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly share of each intake type and outcome type, both logs on the same months."""
    intakes, outcomes = silver_frames(spark, source_dir)
    return metrics.intake_outcome_mix(intakes, outcomes)


def same_day_ambiguities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Animal-days with several intakes or several outcomes on one date."""
    intakes, outcomes = silver_frames(spark, source_dir)
    return pairing.same_day_ambiguities(intakes, outcomes)


def monthly_event_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver events per calendar month, per log."""
    intakes, outcomes = silver_frames(spark, source_dir)
    return metrics.monthly_event_counts(intakes, outcomes)


def monthly_net_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly intake and outcome counts aligned, with net flow."""
    intakes, outcomes = silver_frames(spark, source_dir)
    return metrics.monthly_net_flow(metrics.monthly_event_counts(intakes, outcomes))

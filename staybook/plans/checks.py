"""Data-quality jobs: single checks on the built relations, and the declared
suite of 28 checks over silver, stays and gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staybook.operators import metrics, pairing, quality
from staybook.operators.quality import Check
from staybook.plans.layers import capacity_frame, silver_frames, stays_frame
from staybook.session import reliable_checkpoint
from staybook.shelter import (
    AGE_GROUPS,
    FULL_DATA_TAG,
    INTAKE_TYPES,
    LONG_STAY_DAYS,
    MIN_SEGMENT_STAYS,
    OUTCOME_TYPES,
    SILVER_ROW_BAND,
)

# The declared checks of the built relations, in declaration order.
SHELTER_CHECKS = (
    Check("silver_intakes", "row_count", (), lo=SILVER_ROW_BAND[0], hi=SILVER_ROW_BAND[1], tags=(FULL_DATA_TAG,)),
    Check("silver_intakes", "not_null", ("animal_id",)),
    Check("silver_intakes", "accepted", ("intake_type",), values=INTAKE_TYPES),
    Check("silver_intakes", "range", ("age_in_days",), lo=0),
    Check("silver_intakes", "in_set", ("age_group",), values=AGE_GROUPS, where="age_group IS NOT NULL"),
    Check("silver_outcomes", "row_count", (), lo=SILVER_ROW_BAND[0], hi=SILVER_ROW_BAND[1], tags=(FULL_DATA_TAG,)),
    Check("silver_outcomes", "not_null", ("animal_id",)),
    Check("silver_outcomes", "accepted", ("outcome_type",), values=OUTCOME_TYPES),
    Check("silver_outcomes", "range", ("age_in_days",), lo=0),
    Check("silver_outcomes", "in_set", ("age_group",), values=AGE_GROUPS),
    Check("int_animal_stays", "unique_combination", ("animal_id", "intake_date")),
    Check("int_animal_stays", "range", ("length_of_stay",), lo=0),
    Check("int_animal_stays", "not_null", ("animal_id",)),
    Check("int_animal_stays", "not_null", ("intake_date",)),
    Check("int_animal_stays", "not_null", ("outcome_date",)),
    Check("int_animal_stays", "accepted", ("outcome_type",), values=OUTCOME_TYPES),
    Check("gold_adoption_metrics", "range", ("total_stays",), lo=MIN_SEGMENT_STAYS),
    Check("gold_adoption_metrics", "range", ("adoption_rate",), lo=0, hi=1),
    Check("gold_long_stay_animals", "range", ("length_of_stay",), lo=LONG_STAY_DAYS),
    Check("gold_capacity_trends", "unique", ("month",)),
    Check("gold_capacity_trends", "not_null", ("month",)),
    Check("gold_capacity_trends", "not_null", ("intakes",)),
    Check("gold_capacity_trends", "not_null", ("outcomes",)),
    Check("gold_capacity_trends", "not_null", ("net_flow",)),
    Check("gold_capacity_trends", "not_null", ("cumulative_net_change",)),
    Check("gold_capacity_trends", "range", ("intakes",), lo=0),
    Check("gold_capacity_trends", "range", ("outcomes",), lo=0),
    Check("gold_capacity_trends", "no_month_gaps", ("month",)),
)


def built_relations(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The six relations of the refresh, without publishing them: silver and
    stays are checkpointed once, and the gold relations and checks read them."""
    si, so = silver_frames(spark, source_dir)
    si, so = reliable_checkpoint(si), reliable_checkpoint(so)
    stays = reliable_checkpoint(pairing.animal_stays(si, so))
    return {
        "silver_intakes": si,
        "silver_outcomes": so,
        "int_animal_stays": stays,
        "gold_adoption_metrics": metrics.adoption_metrics(stays),
        "gold_long_stay_animals": metrics.long_stays(stays),
        "gold_capacity_trends": metrics.capacity_trends(si, so),
    }


def quality_suite(spark: SparkSession, source_dir: str, skip_tags=()) -> DataFrame:
    """Evaluate the 28 declared checks: relation, check, failures, passed."""
    return quality.quality_report(built_relations(spark, source_dir), SHELTER_CHECKS, skip_tags)


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver intake rows without an animal id."""
    si, _ = silver_frames(spark, source_dir)
    return quality.check_not_null(si, "animal_id")


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months held by more than one capacity row."""
    return quality.check_unique(capacity_frame(spark, source_dir), "month")


def check_unique_combination(spark: SparkSession, source_dir: str) -> DataFrame:
    """(animal_id, intake_date) pairs held by more than one stay."""
    return quality.check_unique_combination(stays_frame(spark, source_dir), ["animal_id", "intake_date"])


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver intake types outside the accepted list."""
    si, _ = silver_frames(spark, source_dir)
    return quality.check_accepted_values(si, "intake_type", INTAKE_TYPES)


def check_in_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver outcome rows whose age group is not one of the five groups."""
    _, so = silver_frames(spark, source_dir)
    return quality.check_in_set(so, "age_group", AGE_GROUPS).select(
        "animal_id", "animal_type", "age_upon_outcome", "age_group"
    )


def check_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver intakes with a negative age in days."""
    si, _ = silver_frames(spark, source_dir)
    return quality.check_range(si, "age_in_days", lo=0).select("animal_id", "age_upon_intake", "age_in_days")


def check_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """The silver intake table's size when it lies outside the expected band."""
    si, _ = silver_frames(spark, source_dir)
    return quality.check_row_count(si, SILVER_ROW_BAND[0], SILVER_ROW_BAND[1], "silver_intakes")


def check_no_month_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Capacity rows against the inclusive month span, when they differ."""
    return quality.check_no_month_gaps(capacity_frame(spark, source_dir), "month")


def worst_violations(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The k stays with the most negative length, with the total number of
    negative stays (always none for correctly paired stays)."""
    return negative_stays(stays_frame(spark, source_dir), k)


def negative_stays(stays: DataFrame, k: int = 20) -> DataFrame:
    """Stays with length_of_stay below 0: the k lowest, plus ``negatives``."""
    bad = stays.where(F.col("length_of_stay") < 0)
    total = bad.agg(F.count("*")).scalar()
    lowest = bad.orderBy("length_of_stay").limit(k)
    return lowest.withColumn("negatives", total).orderBy("length_of_stay")

"""Silver layer: cleaned, de-duplicated intake and outcome events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staybook.functions.ages import age_group, age_to_days
from staybook.functions.breeds import protect_label_tokens, standardize_breed
from staybook.functions.dates import parse_event_date
from staybook.shelter import INTAKE_TIME_PATTERN, OUTCOME_TIME_PATTERN

SILVER_INTAKE_COLUMNS = (
    "animal_id", "animal_type", "intake_type", "intake_condition", "sex_upon_intake",
    "age_upon_intake", "found_location", "color", "name", "breed", "breed_cleaned",
    "age_in_days", "breed_standardized", "age_group", "intake_date",
)
SILVER_OUTCOME_COLUMNS = (
    "animal_id", "animal_type", "outcome_type", "outcome_subtype", "sex_upon_outcome",
    "age_upon_outcome", "name", "color", "breed", "breed_cleaned", "age_in_days",
    "breed_standardized", "age_group", "outcome_date", "date_of_birth",
)

# Columns worked out from the others of the same row.
DERIVED_COLUMNS = ("breed_cleaned", "age_in_days", "breed_standardized", "age_group")


def dedup_events(df: DataFrame) -> DataFrame:
    """Remove identical rows (nulls equal to nulls).  Applied after times
    become dates, so rows differing only in time of day merge; rows are
    never merged on the id alone."""
    return df.distinct()


def _sources(bronze: DataFrame, columns: Sequence[str], dates: dict[str, Column], *more: Column) -> DataFrame:
    """The silver columns that come straight from the log, with its times as dates."""
    return bronze.select(*[dates.get(c, F.col(c)).alias(c) for c in columns if c not in DERIVED_COLUMNS], *more)


def _derive(events: DataFrame, columns: Sequence[str], age_col: str) -> DataFrame:
    """Silver columns in order, the breed and age columns worked out from the others."""
    cleaned = protect_label_tokens(F.col("breed"))
    days = age_to_days(F.col(age_col))
    values = (cleaned, days, standardize_breed(cleaned), age_group(F.col("animal_type"), days))
    derived = dict(zip(DERIVED_COLUMNS, values))
    return events.select(*[derived.get(c, F.col(c)).alias(c) for c in columns])


def _intake_sources(bronze: DataFrame, time_pattern: str, *more: Column) -> DataFrame:
    dates = {"intake_date": parse_event_date(F.col("datetime"), time_pattern)}
    return _sources(bronze, SILVER_INTAKE_COLUMNS, dates, *more)


def _outcome_sources(bronze: DataFrame, time_pattern: str, *more: Column) -> DataFrame:
    dates = {
        "outcome_date": parse_event_date(F.col("datetime"), time_pattern),
        "date_of_birth": parse_event_date(F.col("date_of_birth"), time_pattern),
    }
    return _sources(bronze, SILVER_OUTCOME_COLUMNS, dates, *more)


def project_intakes(bronze: DataFrame, time_pattern: str = INTAKE_TIME_PATTERN) -> DataFrame:
    """Silver intake columns before de-duplication."""
    return _derive(_intake_sources(bronze, time_pattern), SILVER_INTAKE_COLUMNS, "age_upon_intake")


def project_outcomes(bronze: DataFrame, time_pattern: str = OUTCOME_TIME_PATTERN) -> DataFrame:
    """Silver outcome columns before de-duplication."""
    return _derive(_outcome_sources(bronze, time_pattern), SILVER_OUTCOME_COLUMNS, "age_upon_outcome")


def silver_intakes(bronze: DataFrame) -> DataFrame:
    """Cleaned intakes: ten raw columns, breed_cleaned, age_in_days,
    breed_standardized, age_group and intake_date; one row per distinct row.

    Repeats merge before the derived columns are worked out: these follow from
    the others, so the shuffle is narrower and fewer rows are parsed."""
    events = dedup_events(_intake_sources(bronze, INTAKE_TIME_PATTERN))
    return _derive(events, SILVER_INTAKE_COLUMNS, "age_upon_intake")


def silver_outcomes(bronze: DataFrame) -> DataFrame:
    """Cleaned outcomes: nine raw columns, the derived breed and age columns,
    outcome_date and date_of_birth; one row per distinct row."""
    events = dedup_events(_outcome_sources(bronze, OUTCOME_TIME_PATTERN))
    return _derive(events, SILVER_OUTCOME_COLUMNS, "age_upon_outcome")


def timed_intakes(bronze: DataFrame) -> DataFrame:
    """Cleaned intakes with intake_time, the earliest time among the log rows merged into each."""
    time = F.col("datetime").try_cast("timestamp_ntz").alias("intake_time")
    events = _first_times(_intake_sources(bronze, INTAKE_TIME_PATTERN, time), "intake_time")
    return _derive(events, (*SILVER_INTAKE_COLUMNS, "intake_time"), "age_upon_intake")


def timed_outcomes(bronze: DataFrame) -> DataFrame:
    """Cleaned outcomes with outcome_time, the earliest time among the log rows merged into each."""
    time = F.col("datetime").try_cast("timestamp_ntz").alias("outcome_time")
    events = _first_times(_outcome_sources(bronze, OUTCOME_TIME_PATTERN, time), "outcome_time")
    return _derive(events, (*SILVER_OUTCOME_COLUMNS, "outcome_time"), "age_upon_outcome")


def _first_times(events: DataFrame, time: str) -> DataFrame:
    return events.groupBy(*[c for c in events.columns if c != time]).agg(F.min(time).alias(time))

"""Profiling, reconciliation and analysis jobs over the raw and cleaned logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staybook.functions.ages import age_group, age_to_days
from staybook.functions.breeds import protect_label_tokens, standardize_breed
from staybook.operators import analyses, profiling, reconcile, spellings, stay_analytics
from staybook.operators import cleaning
from staybook.plans.layers import silver_frames, stays_frame
from staybook.sources.logs import read_raw_logs

# Case-insensitive patterns for spelling variants of known breeds and age units.
BREED_PATTERNS = (
    "pit bull", "pitbull", "labrador", "^lab ", "chihuahua", "dachshund", "german shepherd",
    "husky", "australian cattle", "staffordshire", "domestic shorthair", "domestic short hair",
    "domestic longhair", "domestic long hair", "domestic medium hair", "domestic mediumhair",
    " sh ", "oriental",
)
AGE_UNIT_PATTERNS = ("days|day",)

# Category columns profiled by value_counts, per raw log.
VALUE_COUNT_COLUMNS = {
    "intakes": ("breed", "intake_type", "animal_type"),
    "outcomes": ("breed", "outcome_type", "animal_type", "outcome_subtype"),
}
PREVIEW_COLUMNS = ("animal_id", "animal_type", "breed", "age_upon_intake")


def _both(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    intakes, outcomes = read_raw_logs(spark, source_dir)
    return {"intakes": intakes, "outcomes": outcomes}


def _silver_of(logs: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Silver logs built from raw logs the job has already read."""
    return cleaning.silver_intakes(logs["intakes"]), cleaning.silver_outcomes(logs["outcomes"])


def breed_standardize_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw breed value of both logs with its cleaned and standardised
    forms and its row count (rules applied once per distinct value)."""
    logs = _both(spark, source_dir)
    breeds = logs["intakes"].select("breed").unionByName(logs["outcomes"].select("breed"))
    counts = breeds.groupBy("breed").agg(F.count("*").alias("rows"))
    cleaned = protect_label_tokens(F.col("breed"))
    return counts.select("breed", cleaned.alias("breed_cleaned"), standardize_breed(cleaned).alias("breed_standardized"), "rows")


def breed_spelling_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Breed values of both logs that are probably spellings of one breed, with the most frequent of each group."""
    logs = _both(spark, source_dir)
    return spellings.spelling_clusters(logs["intakes"].select("breed").unionByName(logs["outcomes"].select("breed")), "breed")


def age_parse_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each (animal_type, age text) of both logs with its days, age group and
    row count."""
    logs = _both(spark, source_dir)
    ages = logs["intakes"].select("animal_type", F.col("age_upon_intake").alias("age_text")).unionByName(
        logs["outcomes"].select("animal_type", F.col("age_upon_outcome").alias("age_text"))
    )
    counts = ages.groupBy("animal_type", "age_text").agg(F.count("*").alias("rows"))
    days = age_to_days(F.col("age_text"))
    return counts.select(
        "animal_type", "age_text", days.alias("age_in_days"), age_group(F.col("animal_type"), days).alias("age_group"), "rows"
    )


def dedup_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows, silver rows and rows merged away as repeats, per log."""
    logs = _both(spark, source_dir)
    si, so = _silver_of(logs)
    return profiling.merged_rows(logs["intakes"], si, "silver_intakes").unionByName(
        profiling.merged_rows(logs["outcomes"], so, "silver_outcomes")
    )


def bronze_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per column of both raw logs: type, filled and null counts, distinct
    values, most frequent value and its frequency."""
    return profiling.column_stats(_both(spark, source_dir))


def column_info(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of silver_intakes with type and non-null count."""
    si, _ = silver_frames(spark, source_dir)
    return profiling.column_info(si)


def describe_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """count, unique, top and freq per column of the raw intakes."""
    return profiling.describe_strings(_both(spark, source_dir)["intakes"])


def null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls per column of silver_outcomes."""
    _, so = silver_frames(spark, source_dir)
    return profiling.null_counts(so)


def duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeat rows per raw and cleaned log."""
    logs = _both(spark, source_dir)
    si, so = _silver_of(logs)
    out = profiling.duplicate_rows(logs["intakes"], "intakes")
    for df, name in ((logs["outcomes"], "outcomes"), (si, "silver_intakes"), (so, "silver_outcomes")):
        out = out.unionByName(profiling.duplicate_rows(df, name))
    return out


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows beyond the first per animal id, per raw log."""
    logs = _both(spark, source_dir)
    return profiling.duplicate_keys(logs["intakes"], "animal_id", "intakes").unionByName(
        profiling.duplicate_keys(logs["outcomes"], "animal_id", "outcomes")
    )


def _value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    logs = _both(spark, source_dir)
    out = None
    for name, cols in VALUE_COUNT_COLUMNS.items():
        part = profiling.value_counts(logs[name], cols, name)
        out = part if out is None else out.unionByName(part)
    return out


def value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequencies of the main category columns of both raw logs."""
    return _value_counts(spark, source_dir).orderBy("relation", "column_name", F.desc("count"), "value")


def top_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 50 dog and cat intake breeds, top 30 age texts per raw log."""
    logs = _both(spark, source_dir)
    i, o = logs["intakes"], logs["outcomes"]
    lists = [
        (i.where(F.col("animal_type") == "Dog"), "intakes", "breed", "Dog", 50),
        (i.where(F.col("animal_type") == "Cat"), "intakes", "breed", "Cat", 50),
        (i, "intakes", "age_upon_intake", "all", 30),
        (o, "outcomes", "age_upon_outcome", "all", 30),
    ]
    out = None
    for df, rel, col, scope, k in lists:
        counts = (
            df.where(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("value"))
            .agg(F.count("*").alias("count"))
            .select(F.lit(rel).alias("relation"), F.lit(col).alias("column_name"), F.lit(scope).alias("scope"), "value", "count")
        )
        part = profiling.top_values(counts, k)
        out = part if out is None else out.unionByName(part)
    return out.select("relation", "column_name", "scope", F.col("rank").cast("int"), "value", "count")


def distinct_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw breed values among dog intakes and among cat intakes."""
    i = _both(spark, source_dir)["intakes"]
    return profiling.distinct_counts(i, "breed", "animal_type", ("Dog", "Cat"), "distinct_breeds")


def pattern_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spelling variants of known breeds and age units, with frequencies."""
    logs = _both(spark, source_dir)
    breed = profiling.pattern_variants(profiling.value_counts(logs["intakes"], ["breed"], "intakes"), BREED_PATTERNS)
    ages = profiling.pattern_variants(
        profiling.value_counts(logs["intakes"], ["age_upon_intake"], "intakes").unionByName(
            profiling.value_counts(logs["outcomes"], ["age_upon_outcome"], "outcomes")
        ),
        AGE_UNIT_PATTERNS,
    )
    return breed.unionByName(ages).select("relation", "column_name", "pattern", "value", "count")


def column_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether datetime and datetime2 of the raw intakes agree on every row."""
    return profiling.column_agreement(_both(spark, source_dir)["intakes"], "datetime", "datetime2")


def vocabulary_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Breed values found in one raw log but never in the other."""
    logs = _both(spark, source_dir)
    return profiling.vocabulary_diff(
        logs["outcomes"], logs["intakes"], "breed", labels=("outcomes_only", "intakes_only")
    ).orderBy("side", F.desc("count"), "value")


def joint_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequencies of (age text, age group) per cleaned log."""
    si, so = silver_frames(spark, source_dir)
    a = profiling.joint_counts(si.select(F.col("age_upon_intake").alias("age_text"), "age_group"), ["age_text", "age_group"])
    b = profiling.joint_counts(so.select(F.col("age_upon_outcome").alias("age_text"), "age_group"), ["age_text", "age_group"])
    return a.select(F.lit("silver_intakes").alias("relation"), "*").unionByName(
        b.select(F.lit("silver_outcomes").alias("relation"), "*")
    )


def unclassified_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dogs and cats without an age group, per cleaned log."""
    si, so = silver_frames(spark, source_dir)
    cond = F.col("animal_type").isin("Dog", "Cat") & F.col("age_group").isNull()
    return si.agg(F.count_if(cond).alias("unclassified")).select(F.lit("silver_intakes").alias("relation"), "unclassified").unionByName(
        so.agg(F.count_if(cond).alias("unclassified")).select(F.lit("silver_outcomes").alias("relation"), "unclassified")
    )


def layer_preview(spark: SparkSession, source_dir: str, k: int = 30) -> DataFrame:
    """First k raw and cleaned intake rows in a fixed order."""
    raw = _both(spark, source_dir)["intakes"]
    si = cleaning.silver_intakes(raw)
    return profiling.layer_preview(raw, PREVIEW_COLUMNS, k, "bronze").unionByName(
        profiling.layer_preview(si, PREVIEW_COLUMNS, k, "silver")
    )


def _entity_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    si, so = silver_frames(spark, source_dir)
    return reconcile.entity_event_counts(si, so)


def entity_event_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per animal: silver intakes, silver outcomes and their difference."""
    return _entity_counts(spark, source_dir)


def imbalance_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Animals per difference between intake and outcome counts."""
    return reconcile.imbalance_distribution(_entity_counts(spark, source_dir))


def silver_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many animals balance their intakes and outcomes."""
    return reconcile.reconciliation_summary(_entity_counts(spark, source_dir))


def stay_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Negative-length stays and a summary of stay length."""
    stays = stays_frame(spark, source_dir)
    negative = F.count_if(F.col("length_of_stay") < 0).alias("negative_stays")
    summary = profiling.describe_numeric(stays, "length_of_stay", negative)
    names = {"count": "stays", "min": "min_length", "max": "max_length", "mean": "mean_length", "std": "std_length"}
    return summary.withColumnsRenamed(names).select(
        "stays", "negative_stays", "min_length", "max_length", "mean_length", "std_length", "p25", "p50", "p75"
    )


def long_stay_threshold(spark: SparkSession, source_dir: str, p: float = 0.95) -> DataFrame:
    """Exact 95th percentile of stay length."""
    return analyses.stay_percentile(stays_frame(spark, source_dir), p)


def long_stay_threshold_approx(spark: SparkSession, source_dir: str, p: float = 0.95, rank_error: float = 0.01) -> DataFrame:
    """One-pass estimate of the 95th percentile of stay length."""
    return analyses.stay_percentile_approx(stays_frame(spark, source_dir), p, rank_error)


def seasonal_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    """December adoptions against the neighbouring November and January."""
    _, so = silver_frames(spark, source_dir)
    return analyses.seasonal_lift(so)


def distinct_animals_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct animal ids across both raw logs."""
    logs = _both(spark, source_dir)
    ids = logs["intakes"].select("animal_id").unionByName(logs["outcomes"].select("animal_id"))
    return analyses.distinct_estimate(ids, "animal_id")


def stay_length_by_outcome(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stay length per animal type and outcome type: count, mean, median, 90th
    percentile and share of long stays."""
    return stay_analytics.stay_length_by_outcome(stays_frame(spark, source_dir))


def monthly_outcome_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly counts and shares of each outcome type in the cleaned outcomes."""
    _, so = silver_frames(spark, source_dir)
    return stay_analytics.monthly_outcome_mix(so)


def repeat_visit_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Animals by number of completed stays."""
    return stay_analytics.repeat_visit_profile(stays_frame(spark, source_dir))


def stay_length_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed-stay length per outcome month: count, mean, median, 95th percentile."""
    return stay_analytics.stay_length_by_month(stays_frame(spark, source_dir))

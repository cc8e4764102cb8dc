"""Dashboard jobs over the gold relations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staybook.operators import explore, metrics
from staybook.plans.layers import capacity_frame, stays_frame


def _metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.adoption_metrics(stays_frame(spark, source_dir))


def _long(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.long_stays(stays_frame(spark, source_dir))


def reliable_segments(spark: SparkSession, source_dir: str, animal_type: str = "Dog", min_stays: int = 50) -> DataFrame:
    """Dog breeds with at least 50 stays, highest adoption rate first."""
    return explore.reliable_segments(_metrics(spark, source_dir), animal_type, min_stays)


def adoption_extremes(spark: SparkSession, source_dir: str, n: int | None = None) -> DataFrame:
    """Most and least adoptable dog breeds among the reliable segments."""
    return explore.adoption_extremes(reliable_segments(spark, source_dir), n)


def filter_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sorted distinct animal and outcome types among long stays."""
    return explore.filter_options(_long(spark, source_dir))


def long_stay_slice(spark: SparkSession, source_dir: str, types=None, outcomes=None) -> DataFrame:
    """Long stays of the chosen animal and outcome types, longest first."""
    return explore.long_stay_slice(_long(spark, source_dir), types, outcomes)


def stay_histogram(spark: SparkSession, source_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of long-stay lengths, empty bins kept."""
    return explore.stay_histogram(long_stay_slice(spark, source_dir), bins=bins)


def capacity_unpivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly capacity counts in long form."""
    return explore.capacity_unpivot(capacity_frame(spark, source_dir))

"""Analyses over stays and outcomes: stay-length percentiles, seasonal
adoption lift and approximate distinct counts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staybook.functions.dates import month_start
from staybook.shelter import ADOPTION


def stay_percentile(stays: DataFrame, p: float = 0.95, col: str = "length_of_stay") -> DataFrame:
    """p, stays, threshold: the exact continuous percentile (linear
    interpolation at position p * (n - 1)); null without stays.  Spark's exact
    percentile counts distinct values, so memory follows the distinct lengths."""
    return stays.agg(
        F.count(col).alias("stays"),
        F.percentile(F.col(col), F.lit(p)).alias("threshold"),
    ).select(F.lit(float(p)).alias("p"), "stays", F.col("threshold").cast("double"))


def stay_percentile_approx(
    stays: DataFrame, p: float = 0.95, rank_error: float = 0.01, col: str = "length_of_stay"
) -> DataFrame:
    """p, stays (exact), threshold: a length from the data whose rank is within
    ``rank_error * n`` of ceil(p * n), from one pass of mergeable quantile
    summaries.  The summary accuracy is set ten times tighter than asked."""
    accuracy = int(math.ceil(10.0 / rank_error))
    return stays.agg(
        F.count(col).alias("stays"),
        F.percentile_approx(F.col(col), F.lit(p), F.lit(accuracy)).alias("threshold"),
    ).select(F.lit(float(p)).alias("p"), "stays", F.col("threshold").cast("long"))


def seasonal_lift(outcomes: DataFrame, month: int = 12, date_col: str = "outcome_date", adoption: str = ADOPTION) -> DataFrame:
    """Per year Y whose December, November Y and January Y+1 all have outcomes:
    year, december_adoptions, neighbour_mean, lift_pct, december_share,
    neighbour_share.  Monthly counts are a small table (one row per month), so
    the neighbour lookups are joins on shifted months."""
    monthly = (
        outcomes.where(F.col(date_col).isNotNull())
        .groupBy(month_start(F.col(date_col)).alias("month"))
        .agg(
            F.count_if(F.col("outcome_type") == adoption).alias("adoptions"),
            F.count("*").alias("outcomes"),
        )
    )
    target = monthly.where(F.month("month") == month)
    prev = monthly.select(F.add_months("month", 1).alias("month"), F.col("adoptions").alias("p_a"), F.col("outcomes").alias("p_o"))
    nxt = monthly.select(F.add_months("month", -1).alias("month"), F.col("adoptions").alias("n_a"), F.col("outcomes").alias("n_o"))
    j = target.join(prev, "month").join(nxt, "month")
    mean = (F.col("p_a") + F.col("n_a")) / F.lit(2.0)
    return j.select(
        F.year("month").cast("int").alias("year"),
        F.col("adoptions").cast("long").alias("december_adoptions"),
        mean.alias("neighbour_mean"),
        F.when(mean != 0, F.lit(100.0) * (F.col("adoptions") / mean - F.lit(1.0))).alias("lift_pct"),
        (F.col("adoptions") / F.col("outcomes")).alias("december_share"),
        ((F.col("p_a") + F.col("n_a")) / (F.col("p_o") + F.col("n_o"))).alias("neighbour_share"),
    ).orderBy("year")


def distinct_estimate(df: DataFrame, col: str, log_entries: int = 16) -> DataFrame:
    """distinct_animals: an estimate of the distinct non-null values from one
    mergeable theta sketch.  It is exact up to about 2^log_entries values and
    has a relative standard error of 2^(-log_entries / 2) beyond (0.4% at 16)."""
    sketch = F.theta_sketch_agg(col, log_entries)
    return df.agg(F.round(F.theta_sketch_estimate(sketch)).cast("long").alias("distinct_animals"))

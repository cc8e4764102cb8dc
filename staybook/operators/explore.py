"""Dashboard computations as table operators: segments, extremes, filter
options, slices, histogram and long-form capacity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from staybook.shelter import EXTREMES_DEFAULT, EXTREMES_MAX, EXTREMES_MIN, HISTOGRAM_BINS, RELIABLE_MIN_STAYS


def reliable_segments(metrics: DataFrame, animal_type: str = "Dog", min_stays: int = RELIABLE_MIN_STAYS) -> DataFrame:
    """One type's breed segments with at least ``min_stays`` stays, highest rate first."""
    return metrics.where(
        (F.col("animal_type") == animal_type) & (F.col("total_stays") >= min_stays)
    ).orderBy(F.desc("adoption_rate"))


def adoption_extremes(segments: DataFrame, n: int | None = None) -> DataFrame:
    """Label the n highest-rate rows 'Most adoptable' and the n lowest 'Least
    adoptable' (never both); with n = 0 the zero or one row is 'Most adoptable'.

    Both ends come from one total order (rate descending, then breed), so ties
    cannot make the groups overlap.  With m half the row
    count, the group size is m below 4, else ``n`` held between 3 and the smaller
    of 12 and m (by default 8); it comes from the same pass.
    The input is one type's reliable segments, one row per breed, so the
    whole-table windows work on a small table.
    """
    order = [F.desc("adoption_rate"), F.col("breed_standardized").asc_nulls_last()]
    ranked = segments.select(
        "*",
        F.row_number().over(W.orderBy(*order)).alias("_rank"),
        F.count("*").over(W.partitionBy()).alias("_rows"),
    )
    m = F.floor(F.col("_rows") / 2)
    wanted = F.lit(n) if n is not None else F.least(F.lit(EXTREMES_DEFAULT), m)
    k = F.when(m < 4, m).otherwise(F.greatest(F.lit(EXTREMES_MIN), F.least(wanted, F.lit(EXTREMES_MAX), m)))
    label = (
        F.when(k == 0, F.lit("Most adoptable"))
        .when(F.col("_rank") <= k, F.lit("Most adoptable"))
        .when(F.col("_rank") > F.col("_rows") - k, F.lit("Least adoptable"))
    )
    return (
        ranked.withColumn("group", label)
        .where(F.col("group").isNotNull())
        .orderBy("_rank")
        .drop("_rank", "_rows")
    )


def filter_options(df: DataFrame, cols: Sequence[str] = ("animal_type", "outcome_type")) -> DataFrame:
    """Sorted distinct values per field (field, value); a null is listed once."""
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in cols])).alias("o")
    ).select("o.field", "o.value")
    return long.distinct().orderBy("field", F.col("value").asc_nulls_last())


def long_stay_slice(
    df: DataFrame, types: Sequence[str] | None = None, outcomes: Sequence[str] | None = None
) -> DataFrame:
    """Rows whose animal_type is in ``types`` and outcome_type in ``outcomes``
    (exact; a null never matches, an empty list selects nothing), longest
    first.  ``None`` means every non-null value of the column."""

    def member(col: str, values: Sequence[str] | None):
        if values is None:
            return F.col(col).isNotNull()
        if len(values) == 0:
            return F.lit(False)
        return F.col(col).isin(*values)

    return df.where(member("animal_type", types) & member("outcome_type", outcomes)).orderBy(
        F.desc("length_of_stay")
    )


def stay_histogram(df: DataFrame, col: str = "length_of_stay", bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram of whole numbers with empty bins kept: bin,
    stay_days (left edge, rounded half to even), animals.

    Edges are lo + i * (hi - lo) / bins; value v is in bin i when it is at or
    above edge i and below the next, and hi is in the last bin.  Constant input
    widens the range by 0.5 each way, empty input uses 0 to 1.

    One pass: rows are counted per length first, and the window that finds the
    range reads that small table, one row per number of days.
    """
    lengths = df.where(F.col(col).isNotNull()).groupBy(F.col(col).cast("double").alias("v")).agg(F.count("*").alias("n"))
    everything = W.partitionBy()
    low, high = F.min("v").over(everything), F.max("v").over(everything)
    widen = F.when(low == high, 0.5).otherwise(0.0)
    ranged = lengths.select("v", "n", (low - widen).alias("lo"), (high + widen).alias("hi"))
    place = F.floor((F.col("v") - F.col("lo")) * bins / (F.col("hi") - F.col("lo"))).cast("int")
    filled = ranged.groupBy(F.least(place, F.lit(bins - 1)).alias("bin"), "lo", "hi").agg(F.sum("n").alias("n"))
    whole = filled.agg(
        F.coalesce(F.first("lo"), F.lit(0.0)).alias("lo"),
        F.coalesce(F.first("hi"), F.lit(1.0)).alias("hi"),
        F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("counts"),
    )
    each = whole.select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    edge = F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / bins
    return each.select(
        "bin",
        F.bround(edge, 0).cast("long").alias("stay_days"),
        F.coalesce(F.try_element_at("counts", F.col("bin")), F.lit(0)).cast("long").alias("animals"),
    ).orderBy("bin")


def capacity_unpivot(df: DataFrame) -> DataFrame:
    """Wide monthly counts to long form: month, series, animals; nulls last."""
    return df.unpivot("month", ["intakes", "outcomes"], "series", "animals").orderBy(
        F.col("month").asc_nulls_last(), "series"
    )

"""Reconciling arrival and departure counts per entity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staybook.operators.metrics import round_places


def entity_event_counts(starts: DataFrame, ends: DataFrame, key: str = "animal_id") -> DataFrame:
    """Per non-null id in either log: n_intakes, n_outcomes (0 if none) and
    their difference.  A hot id is collapsed by the map-side partial count."""
    s = starts.select(F.col(key), F.lit(True).alias("is_start"))
    e = ends.select(F.col(key), F.lit(False).alias("is_start"))
    counts = (
        s.unionByName(e)
        .where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count_if("is_start").alias("n_intakes"), F.count_if(~F.col("is_start")).alias("n_outcomes"))
    )
    return counts.withColumn("difference", F.col("n_intakes") - F.col("n_outcomes"))


def reconciliation_summary(counts: DataFrame) -> DataFrame:
    """total_ids, mismatched_ids and percentage, one_to_one_ids and percentage
    (1 place; null when there are no ids)."""
    agg = counts.agg(
        F.count("*").alias("total_ids"),
        F.count_if(F.col("n_intakes") != F.col("n_outcomes")).alias("mismatched_ids"),
        F.count_if((F.col("n_intakes") == 1) & (F.col("n_outcomes") == 1)).alias("one_to_one_ids"),
    )

    def pct(c: str):
        return round_places(F.try_divide(F.col(c) * F.lit(100.0), F.col("total_ids")), 1)

    return agg.select(
        "total_ids",
        "mismatched_ids",
        pct("mismatched_ids").alias("mismatched_pct"),
        "one_to_one_ids",
        pct("one_to_one_ids").alias("one_to_one_pct"),
    )


def imbalance_distribution(counts: DataFrame) -> DataFrame:
    """Ids per difference value, ascending."""
    return counts.groupBy("difference").agg(F.count("*").alias("animals")).orderBy("difference")

"""Adds newly delivered log records to the tables of an earlier refresh.

Only what a delivery touches is worked out again: the stays of the animals it
names, the figures of the breeds these stays belong to and the months its events
fall in.  All other rows are taken over as they are.

Nothing depends on how far an earlier run came.  What is touched follows from the
delivery, not from what is new in it, records are added only where they are
missing, and stays are replaced last, when all that is derived from the change is
in place.  Running a delivery again, whole or after a stop, gives the same tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staybook.functions.dates import month_start
from staybook.operators import cleaning, metrics, pairing, quality
from staybook.operators.common import broadcast_if_small
from staybook.plans.checks import SHELTER_CHECKS
from staybook.plans.refresh import BRONZE_COLUMNS, REFRESH_RELATIONS, export_lines, refresh_from_bronze
from staybook.session import reliable_checkpoint
from staybook.sources.csv_lines import EXPORT_KINDS, load_bronze
from staybook.sources.logs import read_log
from staybook.sources.tables import append_table, read_table, replace_table

# Sets of touched keys up to this size are sent to all tasks, so that large tables are not shuffled.
MAX_BROADCAST_KEYS = 500_000


def among(rows: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose values in the columns of ``keys`` are listed there; ``left_anti``
    gives the others.  A null equals a null."""
    names = keys.columns
    keys = keys.toDF(*[f"_key_{name}" for name in names])
    same = [F.col(name).eqNullSafe(F.col(f"_key_{name}")) for name in names]
    return rows.join(keys, same, how)


def touched(tables: Sequence[DataFrame], *columns: str) -> DataFrame:
    """The distinct values of ``columns`` in any of the tables."""
    keys = tables[0].select(*columns)
    for table in tables[1:]:
        keys = keys.union(table.select(*columns))
    return broadcast_if_small(reliable_checkpoint(keys.distinct()), MAX_BROADCAST_KEYS)


def add_missing(rows: DataFrame, name: str, animals: DataFrame) -> DataFrame:
    """Adds the cleaned ``rows`` that table ``name`` lacks.  They are compared with the records of the same animals."""
    known = among(read_table(rows.sparkSession, name), animals)
    return append_table(rows.subtract(known), name)


def merge_delivery(bronze_intakes: DataFrame, bronze_outcomes: DataFrame, skip_tags=()) -> dict[str, DataFrame]:
    """Brings silver, stays and gold up to date with delivered raw records, then
    evaluates the declared checks and keeps their result as ``quality_results``.

    The tables end up as a full refresh from all records would build them.
    Returns them read back, with ``quality_results``.
    """
    spark = bronze_intakes.sparkSession
    new_intakes = reliable_checkpoint(cleaning.silver_intakes(bronze_intakes))
    new_outcomes = reliable_checkpoint(cleaning.silver_outcomes(bronze_outcomes))
    animals = touched([new_intakes, new_outcomes], "animal_id")
    intakes = add_missing(new_intakes, "silver_intakes", animals)
    outcomes = add_missing(new_outcomes, "silver_outcomes", animals)

    old_stays = read_table(spark, "int_animal_stays")
    changed = reliable_checkpoint(pairing.animal_stays(among(intakes, animals), among(outcomes, animals)))
    stays = among(old_stays, animals, "left_anti").unionByName(changed)

    breeds = touched([among(old_stays, animals), changed], "animal_type", "breed_standardized")
    adoption = read_table(spark, "gold_adoption_metrics")
    adoption = among(adoption, breeds, "left_anti").unionByName(metrics.adoption_metrics(among(stays, breeds)))
    long_stays = among(read_table(spark, "gold_long_stay_animals"), animals, "left_anti").unionByName(metrics.long_stays(changed))

    built = {
        "silver_intakes": intakes,
        "silver_outcomes": outcomes,
        "gold_adoption_metrics": replace_table(adoption, "gold_adoption_metrics"),
        "gold_long_stay_animals": replace_table(long_stays, "gold_long_stay_animals"),
        "gold_capacity_trends": replace_table(_capacity(intakes, outcomes, new_intakes, new_outcomes), "gold_capacity_trends"),
        "int_animal_stays": replace_table(stays, "int_animal_stays"),
    }
    built["quality_results"] = replace_table(quality.quality_report(built, SHELTER_CHECKS, skip_tags), "quality_results")
    return built


def _capacity(intakes: DataFrame, outcomes: DataFrame, new_intakes: DataFrame, new_outcomes: DataFrame) -> DataFrame:
    """Monthly figures with the months of the new events counted again."""
    month = lambda log, day: log.withColumn("month", month_start(F.col(day)))
    months = touched([month(new_intakes, "intake_date"), month(new_outcomes, "outcome_date")], "month")
    counts = metrics.monthly_event_counts(
        among(month(intakes, "intake_date"), months), among(month(outcomes, "outcome_date"), months)
    )
    kept = among(read_table(intakes.sparkSession, "gold_capacity_trends"), months, "left_anti").drop("cumulative_net_change")
    return metrics.with_running_total(kept.unionByName(metrics.monthly_net_flow(counts)))


def table_sizes(spark: SparkSession, names: Sequence[str] = REFRESH_RELATIONS) -> dict[str, int]:
    """Rows of each table's newest version."""
    return {name: read_table(spark, name).count() for name in names}


def delivery_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds all relations from the raw logs, adds the records of the CSV export
    files, and reports how each relation grew: relation, rows_before, rows_after."""
    refresh_from_bronze(read_log(spark, source_dir, "intakes"), read_log(spark, source_dir, "outcomes"))
    before = table_sizes(spark)
    lines = export_lines(spark, source_dir)
    merge_delivery(*[load_bronze(lines, prefix, columns=BRONZE_COLUMNS[table]) for prefix, table in EXPORT_KINDS])
    after = table_sizes(spark)
    rows = [(name, before[name], after[name]) for name in REFRESH_RELATIONS]
    return spark.createDataFrame(rows, "relation string, rows_before long, rows_after long")

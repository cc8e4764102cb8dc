"""Whole-chain jobs: load bronze from CSV export lines, and rebuild silver,
stays and gold in dependency order, checking the result.

Every relation is written as a table that replaces its earlier version, and
each step reads the previous step's table back, which cuts the lineage: a lost
executor recomputes from the last written table, not from the raw files.  A
rerun, or a rerun after a stop part-way, rewrites each table whole and so
leaves the same tables and counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staybook.operators import cleaning, metrics, pairing, quality
from staybook.plans.checks import SHELTER_CHECKS
from staybook.shelter import INTAKE_COLUMNS, OUTCOME_COLUMNS
from staybook.sources import csv_lines
from staybook.sources.csv_lines import EXPORT_KINDS, file_row_counts, load_bronze
from staybook.sources.logs import read_log
from staybook.sources.tables import read_raw_csv, replace_table

REFRESH_RELATIONS = (
    "silver_intakes", "silver_outcomes", "int_animal_stays",
    "gold_adoption_metrics", "gold_long_stay_animals", "gold_capacity_trends",
)

# Columns of a bronze table when no export file of its kind has arrived.
BRONZE_COLUMNS = {"bronze_intakes": INTAKE_COLUMNS, "bronze_outcomes": OUTCOME_COLUMNS}


def refresh_from_bronze(bronze_intakes: DataFrame, bronze_outcomes: DataFrame, skip_tags=()) -> dict[str, DataFrame]:
    """Build and replace the six relations from the two bronze logs, then
    evaluate the declared checks and keep their result as ``quality_results``.
    Returns the written tables (plus ``quality_results``)."""
    si = replace_table(cleaning.silver_intakes(bronze_intakes), "silver_intakes")
    so = replace_table(cleaning.silver_outcomes(bronze_outcomes), "silver_outcomes")
    stays = replace_table(pairing.animal_stays(si, so), "int_animal_stays")
    built = {
        "silver_intakes": si,
        "silver_outcomes": so,
        "int_animal_stays": stays,
        "gold_adoption_metrics": replace_table(metrics.adoption_metrics(stays), "gold_adoption_metrics"),
        "gold_long_stay_animals": replace_table(metrics.long_stays(stays), "gold_long_stay_animals"),
        "gold_capacity_trends": replace_table(metrics.capacity_trends(si, so), "gold_capacity_trends"),
    }
    built["quality_results"] = replace_table(quality.quality_report(built, SHELTER_CHECKS, skip_tags), "quality_results")
    return built


def relation_sizes(spark: SparkSession, tables: dict[str, DataFrame], names) -> DataFrame:
    """relation, row_count for the named tables (counts come from the written
    Parquet files)."""
    rows = [(n, int(tables[n].count())) for n in names]
    return spark.createDataFrame(rows, "relation string, row_count long")


def medallion_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild silver, stays and gold from the raw logs, run the checks, and
    report each relation's size."""
    built = refresh_from_bronze(read_log(spark, source_dir, "intakes"), read_log(spark, source_dir, "outcomes"))
    return relation_sizes(spark, built, REFRESH_RELATIONS)


def export_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/export_lines.parquet")


def ingest_lines(lines: DataFrame) -> dict[str, DataFrame]:
    """Replace bronze_intakes and bronze_outcomes from CSV export lines."""
    return {
        table: replace_table(load_bronze(lines, prefix, columns=BRONZE_COLUMNS[table]), table)
        for prefix, table in EXPORT_KINDS
    }


def ingest_csv_files(spark: SparkSession, intakes_path: str, outcomes_path: str) -> dict[str, DataFrame]:
    """Replace bronze_intakes and bronze_outcomes from headed CSV export files
    (a file, folder or glob each), every column as text."""
    return {
        "bronze_intakes": replace_table(read_raw_csv(spark, intakes_path), "bronze_intakes"),
        "bronze_outcomes": replace_table(read_raw_csv(spark, outcomes_path), "bronze_outcomes"),
    }


def refresh_from_csv_files(spark: SparkSession, intakes_path: str, outcomes_path: str) -> DataFrame:
    """Load bronze from CSV export files, rebuild silver, stays and gold, run
    the checks and report the size of all eight relations."""
    bronze = ingest_csv_files(spark, intakes_path, outcomes_path)
    built = refresh_from_bronze(bronze["bronze_intakes"], bronze["bronze_outcomes"])
    built.update(bronze)
    return relation_sizes(spark, built, ("bronze_intakes", "bronze_outcomes") + REFRESH_RELATIONS)


def bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the intake and outcome export files into the bronze tables and
    report the records loaded per file: file_name, relation, rows_loaded."""
    lines = export_lines(spark, source_dir)
    ingest_lines(lines)
    return file_row_counts(lines).orderBy("file_name")


def end_to_end_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """CSV export lines to gold in one job: bronze, silver, stays, gold and
    checks; reports the size of all eight relations."""
    bronze = ingest_lines(export_lines(spark, source_dir))
    built = refresh_from_bronze(bronze["bronze_intakes"], bronze["bronze_outcomes"])
    built.update(bronze)
    return relation_sizes(spark, built, ("bronze_intakes", "bronze_outcomes") + REFRESH_RELATIONS)


def csv_scan_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed export files in long form: file_name, line_no, column_name, value."""
    return csv_lines.csv_scan_raw(export_lines(spark, source_dir))

"""Table and CSV round trips, entity sampling and the sampled fixture export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staybook.operators import cleaning, sampling
from staybook.session import reliable_checkpoint
from staybook.sources.logs import read_log, read_raw_logs
from staybook.sources.tables import csv_export_sorted as write_sorted_csv
from staybook.sources.tables import complete_versions, new_version, read_csv_text, replace_table, table_path
from staybook.shelter import SAMPLE_SEED, SAMPLE_SIZE

HISTORY_COLUMNS = ("animal_id", "name", "datetime", "animal_type", "breed", "color", "event_type", "age_text")
HISTORY_RENAMES = {
    "intakes": {"event_type": "intake_type", "age_text": "age_upon_intake"},
    "outcomes": {"event_type": "outcome_type", "age_text": "age_upon_outcome"},
}
EXPORT_ORDER = ("animal_id", "datetime")


def table_replace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the intake log as it is to table ``raw_intakes``, replacing any
    earlier copy, and read it back."""
    raw = spark.read.parquet(f"{source_dir.rstrip('/')}/intakes.parquet")
    return replace_table(raw, "raw_intakes")


def table_retention(spark: SparkSession, source_dir: str, keep: int = 3) -> DataFrame:
    """Replace table ``outcomes_to_date`` with the cleaned outcomes up to each
    year, one year after the other, and read back the versions that are kept:
    version (from 1), year, row_count."""
    outcomes = reliable_checkpoint(cleaning.silver_outcomes(read_log(spark, source_dir, "outcomes")))
    year = F.year("outcome_date")
    years = [r[0] for r in outcomes.select(year).distinct().dropna().orderBy(year).collect()]
    for last in years:
        replace_table(outcomes.where(year <= last), "outcomes_to_date", keep=keep)
    kept = complete_versions(spark, table_path(spark, "outcomes_to_date")).get("", [])[: min(keep, len(years))]
    numbered = zip(range(len(years), 0, -1), reversed(years), kept)
    rows = [(number, last, spark.read.parquet(path).count()) for number, last, path in numbered]
    return spark.createDataFrame(rows, "version long, year int, row_count long").orderBy("version")


def export_and_read(df: DataFrame, name: str) -> DataFrame:
    """Export ``df`` as a headed CSV ordered by animal_id then datetime, and read
    it back as text in file order (part files in name order, rows in sort order)."""
    spark = df.sparkSession
    path = new_version(table_path(spark, f"exports/{name}"))
    write_sorted_csv(df, path, EXPORT_ORDER)
    back = read_csv_text(spark, path, multi_line=True)
    return back.orderBy(
        F.col("_metadata.file_name"), *[F.col(c).asc_nulls_last() for c in EXPORT_ORDER]
    ).select(*df.columns)


def csv_export_sorted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the outcome log as a sorted headed CSV and read it back."""
    return export_and_read(read_log(spark, source_dir, "outcomes"), "outcomes_sorted")


def sample_entities(spark: SparkSession, source_dir: str, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """A seeded sample of intake animal ids that contains every Black/Tan animal."""
    return sampling.sample_entities(read_log(spark, source_dir, "intakes"), n=n, seed=seed)


def _logs(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    intakes, outcomes = read_raw_logs(spark, source_dir)
    return {"intakes": intakes, "outcomes": outcomes}


def sample_histories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every intake and outcome row of the sampled animals, in one long table."""
    logs = _logs(spark, source_dir)
    ids = sampling.sample_entities(logs["intakes"])
    return sampling.history_rows(sampling.sample_histories(logs, ids), HISTORY_RENAMES, HISTORY_COLUMNS)


def sample_coverage(spark: SparkSession, source_dir: str, n: int = SAMPLE_SIZE) -> DataFrame:
    """Sample size against the target, and forced animals missing from the
    sampled intake rows."""
    intakes = read_log(spark, source_dir, "intakes")
    ids = sampling.sample_entities(intakes, n=n)
    rows = sampling.sample_histories({"intakes": intakes}, ids)["intakes"]
    return sampling.sample_coverage(ids, intakes, rows, n)


def sample_month_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each sampled log covers every month between its first and last event."""
    logs = _logs(spark, source_dir)
    hist = sampling.sample_histories(logs, sampling.sample_entities(logs["intakes"]))
    return sampling.month_coverage(hist["intakes"], "datetime", "intakes").unionByName(
        sampling.month_coverage(hist["outcomes"], "datetime", "outcomes")
    )


def fixture_sample(spark: SparkSession, source_dir: str, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """Draw the sample, export both sampled logs as sorted headed CSV files,
    verify them (size, forced ids, month coverage; kept as table
    ``fixture_checks``) and return the sampled ids."""
    logs = _logs(spark, source_dir)
    ids = replace_table(sampling.sample_entities(logs["intakes"], n=n, seed=seed), "fixture_sample_ids")
    hist = sampling.sample_histories(logs, ids)
    exported = {name: export_and_read(df, f"fixture_{name}") for name, df in hist.items()}
    coverage = sampling.sample_coverage(ids, logs["intakes"], exported["intakes"], n)
    months = sampling.month_coverage(exported["intakes"], "datetime", "intakes").unionByName(
        sampling.month_coverage(exported["outcomes"], "datetime", "outcomes")
    )
    checks = coverage.select(
        F.lit("sample_coverage").alias("check"), F.col("passed"), F.to_json(F.struct("*")).alias("detail")
    ).unionByName(
        months.select(
            F.concat(F.lit("month_coverage_"), F.col("relation")).alias("check"),
            F.col("passed"),
            F.to_json(F.struct("*")).alias("detail"),
        )
    )
    replace_table(checks, "fixture_checks")
    return ids

"""Pairing by time of day, hot ids, and logs without rows, on small hand-made histories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from staybook.operators import cleaning, metrics, pairing, profiling
from staybook.plans.checks import negative_stays
from staybook.plans.refresh import BRONZE_COLUMNS
from staybook.shelter import INTAKE_COLUMNS, OUTCOME_COLUMNS
from staybook.sources.csv_lines import load_bronze
from staybook.sources.tables import csv_export_sorted, read_csv_text


def log(spark, columns, rows):
    schema = ", ".join(f"{c} string" for c in columns)
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], schema)


def intake_log(spark, *events):
    rows = [{"animal_id": a, "datetime": f"{t}.000", "intake_type": k} for a, t, k in events]
    return log(spark, INTAKE_COLUMNS, rows)


def outcome_log(spark, *events):
    rows = [{"animal_id": a, "datetime": t, "outcome_type": k} for a, t, k in events]
    return log(spark, OUTCOME_COLUMNS, rows)


def test_return_on_the_day_of_leaving_keeps_both_stays(spark):
    intakes = intake_log(
        spark, ("A", "2020-01-01T09:00:00", "Stray"), ("A", "2020-01-05T15:00:00", "Stray"),
        ("A", "2020-01-05T17:00:00", "Stray"), ("B", "2020-01-02T08:00:00", "Stray"), (None, "2020-01-02T08:00:00", "Stray"),
    )
    outcomes = outcome_log(
        spark, ("A", "2020-01-05T10:00:00", "Adoption"), ("A", "2020-01-09T12:00:00", "Died"),
        ("B", "2020-01-02T08:00:00", "Transfer"), ("B", "2020-01-02T09:00:00", "Adoption"),
    )
    stays = pairing.timed_stays(cleaning.timed_intakes(intakes), cleaning.timed_outcomes(outcomes))
    got = sorted((r.animal_id, r.intake_time, r.outcome_type, r.length_of_stay) for r in stays.collect())
    # The two later intakes of A differ in time only: they merge, and the earlier time counts.
    assert got == [
        ("A", dt.datetime(2020, 1, 1, 9), "Adoption", 4),
        ("A", dt.datetime(2020, 1, 5, 15), "Died", 4),
        ("B", dt.datetime(2020, 1, 2, 8), "Transfer", 0),
    ]


def test_each_log_is_worked_out_once_for_timed_stays(spark):
    intakes = intake_log(spark, ("A", "2020-01-01T09:00:00", "Stray"))
    outcomes = outcome_log(spark, ("A", "2020-01-05T10:00:00", "Adoption"))
    stays = pairing.timed_stays(cleaning.timed_intakes(intakes), cleaning.timed_outcomes(outcomes))
    plan = stays._jdf.queryExecution().executedPlan().toString()
    # One shuffle merges each log; events of a time, of a day and of an animal then meet in one each.
    assert plan.count("Exchange hashpartitioning") == 5


def test_mix_aligns_both_logs_on_the_same_months(spark):
    intakes = intake_log(spark, ("A", "2020-01-01T09:00:00", "Stray"), ("B", "2020-01-02T09:00:00", None))
    outcomes = outcome_log(spark, ("A", "2020-03-05T10:00:00", "Adoption"))
    mix = metrics.intake_outcome_mix(cleaning.silver_intakes(intakes), cleaning.silver_outcomes(outcomes))
    got = {(r.month.month, r.log, r.event_type): (r.events, r.share) for r in mix.collect()}
    assert got == {
        (1, "intakes", "Stray"): (1, 0.5), (1, "intakes", None): (1, 0.5), (1, "outcomes", "Adoption"): (0, None),
        (3, "intakes", "Stray"): (0, None), (3, "intakes", None): (0, None), (3, "outcomes", "Adoption"): (1, 1.0),
    }


def test_hot_id_is_written_by_many_tasks(spark):
    days = spark.range(20_000).select(
        F.lit("hot").alias("animal_id"), F.date_add(F.lit("2020-01-01").cast("date"), (F.col("id") % 2).cast("int")).alias("intake_date")
    )
    rows = pairing.event_sequence(days).withColumn("task", F.spark_partition_id())
    sizes = [r["count"] for r in rows.groupBy("task").count().collect()]
    assert sum(sizes) == 20_000 and max(sizes) <= 10_000
    assert rows.agg(F.count_distinct("intake_seq"), F.min("intake_seq"), F.max("intake_seq")).first()[:] == (20_000, 1, 20_000)


def test_empty_logs_keep_their_rows_in_profiles(spark):
    empty = outcome_log(spark)
    assert profiling.merged_rows(empty, cleaning.silver_outcomes(empty), "o").first()[:] == ("o", 0, 0, 0)
    described = profiling.describe_strings(empty).collect()
    assert [r.column_name for r in described] == list(OUTCOME_COLUMNS)
    assert {r[1:] for r in described} == {(0, 0, None, 0)}
    counts = profiling.distinct_counts(empty, "breed", "animal_type", ("Dog", "Cat"), "breeds").collect()
    assert sorted(counts) == [("Cat", 0), ("Dog", 0)]


def test_kind_without_export_files_gives_an_empty_table(spark):
    lines = spark.createDataFrame([("intakes_export_1.csv", 1, "animal_id"), ("intakes_export_1.csv", 2, "A")], "file_name string, line_no int, line string")
    table = load_bronze(lines, "outcomes_export_", columns=BRONZE_COLUMNS["bronze_outcomes"])
    assert table.columns == list(OUTCOME_COLUMNS) and table.count() == 0


def test_csv_export_keeps_spaces_and_line_breaks(spark, tmp_path):
    rows = [("1", " x "), ("2", "two\nlines"), ("3", 'a "b", c'), ("4", None)]
    csv_export_sorted(spark.createDataFrame(rows, "id string, text string"), f"{tmp_path}/out", ["id"])
    written = "".join(p.read_text() for p in sorted((tmp_path / "out").glob("part-*")))
    assert '" x "' in written and '"4",""\n' in written
    assert sorted(read_csv_text(spark, f"{tmp_path}/out", multi_line=True).collect()) == rows


def test_worst_negative_stays_with_their_total(spark):
    stays = spark.createDataFrame([(n,) for n in (-3, 5, -1, -7, 0)], "length_of_stay long")
    assert [tuple(r) for r in negative_stays(stays, 2).collect()] == [(-7, 3), (-3, 3)]

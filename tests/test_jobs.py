"""Whole jobs on the small tables: reruns leave the same tables, the sampled
fixture verifies itself, and plans keep the shapes that make them scale."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from staybook.operators import profiling
from staybook.plans import checks, exports, refresh
from staybook.sources.tables import read_table
from tests.conftest import data_dir


def test_medallion_refresh_rerun_gives_same_tables(spark):
    src = data_dir("sf0.001")
    first = {r.relation: r.row_count for r in refresh.medallion_refresh(spark, src).collect()}
    stays_first = sorted(map(tuple, read_table(spark, "int_animal_stays").collect()), key=str)
    second = {r.relation: r.row_count for r in refresh.medallion_refresh(spark, src).collect()}
    stays_second = sorted(map(tuple, read_table(spark, "int_animal_stays").collect()), key=str)
    assert first == second
    assert stays_first == stays_second
    results = read_table(spark, "quality_results").collect()
    assert len(results) == 28


def test_bronze_ingest_rerun_loads_each_record_once(spark):
    src = data_dir("sf0.001")
    loaded = refresh.bronze_ingest(spark, src).collect()
    again = refresh.bronze_ingest(spark, src).collect()
    assert loaded == again
    total = sum(r.rows_loaded for r in loaded if r.relation == "bronze_intakes")
    assert read_table(spark, "bronze_intakes").count() == total


def test_end_to_end_matches_its_parts(spark):
    src = data_dir("sf0.001")
    sizes = {r.relation: r.row_count for r in refresh.end_to_end_refresh(spark, src).collect()}
    assert set(sizes) == {
        "bronze_intakes", "bronze_outcomes", "silver_intakes", "silver_outcomes", "int_animal_stays",
        "gold_adoption_metrics", "gold_long_stay_animals", "gold_capacity_trends",
    }
    assert sizes["silver_intakes"] <= sizes["bronze_intakes"]


def test_refresh_from_csv_files_matches_refresh_from_tables(spark):
    src = data_dir("sf0.001")
    folder = tempfile.mkdtemp(prefix="csv-refresh-", dir="/tmp")
    for name in ("intakes", "outcomes"):
        raw = spark.read.parquet(f"{src}/{name}.parquet")
        raw.write.option("header", True).option("escape", '"').option("nullValue", "").option(
            "ignoreLeadingWhiteSpace", False
        ).option("ignoreTrailingWhiteSpace", False).csv(os.path.join(folder, name))
    from_csv = {r.relation: r.row_count for r in refresh.refresh_from_csv_files(
        spark, os.path.join(folder, "intakes"), os.path.join(folder, "outcomes")).collect()}
    from_tables = {r.relation: r.row_count for r in refresh.medallion_refresh(spark, src).collect()}
    assert {k: v for k, v in from_csv.items() if k in from_tables} == from_tables


def test_quality_suite_skips_full_data_checks(spark):
    src = data_dir("sf0.001")
    full = checks.quality_suite(spark, src).collect()
    fixture = checks.quality_suite(spark, src, skip_tags=("full_data",)).collect()
    assert len(full) == 28 and len(fixture) == 26
    assert {r.check for r in full} - {r.check for r in fixture} == {"row_count"}


def test_fixture_sample_exports_and_verifies(spark):
    src = data_dir("sf0.01")
    ids = exports.fixture_sample(spark, src, n=500).collect()
    assert len({r.animal_id for r in ids}) == len(ids) >= 500
    verdicts = {r.check: r.passed for r in read_table(spark, "fixture_checks").collect()}
    assert set(verdicts) == {"sample_coverage", "month_coverage_intakes", "month_coverage_outcomes"}
    assert verdicts["sample_coverage"] == (len(ids) == 500)


def test_top_values_is_a_top_k(spark):
    counts = spark.range(1000).select(
        F.col("id").cast("string").alias("value"), (F.col("id") % 7).alias("count"),
    )
    top = profiling.top_values(counts, 5)
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    rows = top.orderBy("rank").collect()
    assert [(r.rank, r["count"]) for r in rows] == [(1, 6), (2, 6), (3, 6), (4, 6), (5, 6)]
    assert [r.value for r in rows] == sorted(r.value for r in rows)

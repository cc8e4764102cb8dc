"""Each job against its DuckDB statement on the sf0.01 tables."""

from __future__ import annotations

import pytest

from staybook.plans import checks, dashboard, exports, layers, profiles, refresh
from staybook.plans.reference_sql import QUERIES
from staybook.streaming import jobs as streams
from tests.compare import assert_same_rows, duckdb_with_views
from tests.conftest import data_dir

JOBS = {
    "silver_intakes": layers.silver_intakes,
    "silver_outcomes": layers.silver_outcomes,
    "animal_stays": layers.animal_stays,
    "adoption_metrics": layers.adoption_metrics,
    "long_stay_animals": layers.long_stay_animals,
    "capacity_trends": layers.capacity_trends,
    "event_sequence": layers.event_sequence,
    "asof_next_outcome": layers.asof_next_outcome,
    "asof_prior_intake": layers.asof_prior_intake,
    "monthly_event_counts": layers.monthly_event_counts,
    "monthly_net_flow": layers.monthly_net_flow,
    "same_day_ambiguities": layers.same_day_ambiguities,
    "check_not_null": checks.check_not_null,
    "check_unique": checks.check_unique,
    "check_unique_combination": checks.check_unique_combination,
    "check_accepted_values": checks.check_accepted_values,
    "check_in_set": checks.check_in_set,
    "check_range": checks.check_range,
    "check_row_count": checks.check_row_count,
    "check_no_month_gaps": checks.check_no_month_gaps,
    "worst_violations": checks.worst_violations,
    "quality_suite": checks.quality_suite,
    "medallion_refresh": refresh.medallion_refresh,
    "bronze_ingest": refresh.bronze_ingest,
    "table_replace": exports.table_replace,
    "csv_export_sorted": exports.csv_export_sorted,
    "reliable_segments": dashboard.reliable_segments,
    "filter_options": dashboard.filter_options,
    "long_stay_slice": dashboard.long_stay_slice,
    "capacity_unpivot": dashboard.capacity_unpivot,
    "breed_standardize_map": profiles.breed_standardize_map,
    "age_parse_map": profiles.age_parse_map,
    "dedup_events": profiles.dedup_events,
    "null_counts": profiles.null_counts,
    "duplicate_rows": profiles.duplicate_rows,
    "duplicate_keys": profiles.duplicate_keys,
    "value_counts": profiles.value_counts,
    "distinct_count": profiles.distinct_count,
    "column_agreement": profiles.column_agreement,
    "vocabulary_diff": profiles.vocabulary_diff,
    "joint_counts": profiles.joint_counts,
    "unclassified_count": profiles.unclassified_count,
    "layer_preview": profiles.layer_preview,
    "entity_event_counts": profiles.entity_event_counts,
    "imbalance_distribution": profiles.imbalance_distribution,
    "silver_reconciliation": profiles.silver_reconciliation,
    "stay_validation": profiles.stay_validation,
    "long_stay_threshold": profiles.long_stay_threshold,
    "seasonal_lift": profiles.seasonal_lift,
    "csv_scan_raw": refresh.csv_scan_raw,
    "end_to_end_refresh": refresh.end_to_end_refresh,
    "top_values": profiles.top_values,
    "pattern_variants": profiles.pattern_variants,
    "bronze_profile": profiles.bronze_profile,
    "describe_strings": profiles.describe_strings,
    "column_info": profiles.column_info,
    "adoption_extremes": dashboard.adoption_extremes,
    "stay_histogram": dashboard.stay_histogram,
    "capacity_stream": streams.capacity_stream_job,
    "stay_stream": streams.stay_stream_job,
    "stay_length_by_outcome": profiles.stay_length_by_outcome,
    "monthly_outcome_mix": profiles.monthly_outcome_mix,
    "repeat_visit_profile": profiles.repeat_visit_profile,
    "sample_coverage": exports.sample_coverage,
    "candidate_pair_counts": layers.candidate_pair_counts,
    "stay_length_by_month": profiles.stay_length_by_month,
}


DATASETS = ("sf0.01", "odd")


@pytest.fixture(scope="module")
def connections(spark, scratch):
    """DuckDB with the raw tables and, as Spark makes them, the cleaned logs and stays."""
    layered = {"cleaned_intakes": layers.silver_intakes, "cleaned_outcomes": layers.silver_outcomes, "paired_stays": layers.animal_stays}
    out = {}
    for name in DATASETS:
        out[name] = duckdb_with_views(data_dir(name))
        for view, job in layered.items():
            path = f"{scratch}/{name}-{view}"
            job(spark, data_dir(name)).write.parquet(path)
            out[name].execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    return out


def test_every_statement_has_a_job():
    assert set(QUERIES) <= set(JOBS)


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_sql(spark, connections, name, dataset):
    assert_same_rows(JOBS[name](spark, data_dir(dataset)), connections[dataset], QUERIES[name])

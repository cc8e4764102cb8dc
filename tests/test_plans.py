"""Plan shapes that matter at scale: pruned scans, no Python in the hot path,
and partial aggregation before the shuffles of the pairing job."""

from __future__ import annotations

import contextlib
import io

import pytest

from staybook.plans import layers, profiles
from staybook.shelter import INTAKE_COLUMNS
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        layers.stays_frame,
        layers.capacity_frame,
        layers.event_sequence,
        layers.asof_next_outcome,
        profiles.bronze_profile,
        profiles.value_counts,
        profiles.entity_event_counts,
        profiles.stay_length_by_outcome,
    ],
)
def test_no_python_in_plans(spark, job):
    plan = plan_text(job(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_pairing_scans_only_needed_columns(spark):
    text = formatted(layers.stays_frame(spark, data_dir("sf0.001")))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert len(schemas) == 2
    for schema in schemas:
        assert "found_location" not in schema and "color" not in schema and "name:" not in schema


def test_pairing_aggregates_before_each_shuffle(spark):
    text = plan_text(layers.stays_frame(spark, data_dir("sf0.001")))
    assert text.count("Exchange hashpartitioning") == 2
    assert "partial_" in text and "Join" not in text


def test_profile_counts_each_column_on_its_own(spark):
    text = formatted(profiles.describe_strings(spark, data_dir("sf0.001")))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert len(set(schemas)) == len(INTAKE_COLUMNS)
    assert all(schema.count(":string") == 1 for schema in schemas)

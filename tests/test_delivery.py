"""Merged deliveries against a refresh from all records."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from staybook.plans import delivery, refresh
from staybook.sources.csv_lines import EXPORT_KINDS, load_bronze
from staybook.sources.logs import read_log
from staybook.sources.tables import read_table
from tests.conftest import data_dir


def contents(spark):
    return {name: Counter(map(tuple, read_table(spark, name).collect())) for name in (*refresh.REFRESH_RELATIONS, "quality_results")}


def logs(spark, source):
    return [read_log(spark, data_dir(source), name) for name in ("intakes", "outcomes")]


def files(spark, source, where="true"):
    lines = refresh.export_lines(spark, data_dir(source)).where(where)
    return [load_bronze(lines, prefix, columns=refresh.BRONZE_COLUMNS[table]) for prefix, table in EXPORT_KINDS]


@pytest.mark.parametrize("source", ["sf0.001", "odd"])
def test_merge_equals_a_refresh_from_all_records(spark, source):
    old, new = logs(spark, source), files(spark, source)
    refresh.refresh_from_bronze(*[a.unionByName(b) for a, b in zip(old, new)])
    want = contents(spark)
    refresh.refresh_from_bronze(*old)
    before = contents(spark)
    delivery.merge_delivery(*new)
    assert contents(spark) == want != before
    delivery.merge_delivery(*new)
    assert contents(spark) == want


def test_late_records_of_known_animals_in_two_deliveries(spark):
    """Every third record arrives late: it changes stays, breeds and months that are already published."""
    whole = logs(spark, "sf0.001")
    part = lambda k: [log.where(F.pmod(F.xxhash64("animal_id", "datetime", "name"), F.lit(6)) == k) for log in whole]
    first = [log.where(F.pmod(F.xxhash64("animal_id", "datetime", "name"), F.lit(6)) > 1) for log in whole]
    refresh.refresh_from_bronze(*whole)
    want = contents(spark)
    refresh.refresh_from_bronze(*first)
    delivery.merge_delivery(*part(1))
    delivery.merge_delivery(*part(0))
    assert contents(spark) == want


@pytest.mark.parametrize("stop_at", ["gold_adoption_metrics", "int_animal_stays"])
def test_a_run_after_a_stop_ends_alike(spark, monkeypatch, stop_at):
    whole = logs(spark, "sf0.001")
    late = F.pmod(F.xxhash64("animal_id", "datetime", "name"), F.lit(4)) == 0
    refresh.refresh_from_bronze(*whole)
    want = contents(spark)
    refresh.refresh_from_bronze(*[log.where(~late) for log in whole])
    replace = delivery.replace_table

    def stopping(df, name):
        if name == stop_at:
            raise RuntimeError("stopped")
        return replace(df, name)

    monkeypatch.setattr(delivery, "replace_table", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        delivery.merge_delivery(*[log.where(late) for log in whole])
    monkeypatch.setattr(delivery, "replace_table", replace)
    delivery.merge_delivery(*[log.where(late) for log in whole])
    assert contents(spark) == want

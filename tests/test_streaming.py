"""Streaming jobs: batches of any size, copies split across batches, late
rows and a restart all end at the batch results on the whole tables."""

from __future__ import annotations

import datetime
import os
import tempfile

import pyarrow.parquet as pq

from staybook.operators import cleaning, metrics, pairing
from staybook.sources import tables
from staybook.sources.logs import read_log
from staybook.streaming import jobs
from tests.conftest import data_dir


def split_files(src: str, folder: str, parts: int, first: int | None = None, prefix: str = "part") -> None:
    """Write the table's rows, in row order, as ``parts`` files (only the first
    ``first`` of them when given)."""
    table = pq.read_table(src)
    n = table.num_rows
    step = -(-n // parts)
    os.makedirs(folder, exist_ok=True)
    for k in range(parts if first is None else first):
        pq.write_table(table.slice(k * step, step), os.path.join(folder, f"{prefix}-{k:03d}.parquet"))


def as_set(df):
    return sorted(map(tuple, df.collect()), key=str)


def batch_results(spark):
    src = data_dir("sf0.001")
    si = cleaning.silver_intakes(read_log(spark, src, "intakes"))
    so = cleaning.silver_outcomes(read_log(spark, src, "outcomes"))
    return metrics.capacity_trends(si, so), pairing.animal_stays(si, so)


def test_streams_match_batch_after_restart(spark):
    src = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="streams-", dir="/tmp")
    i_dir, o_dir = os.path.join(root, "intakes"), os.path.join(root, "outcomes")
    split_files(f"{src}/intakes.parquet", i_dir, 5, first=2)
    split_files(f"{src}/outcomes.parquet", o_dir, 5, first=2)
    jobs.capacity_stream(spark, i_dir, o_dir, max_files=1)
    jobs.stay_stream(spark, i_dir, o_dir, max_files=1)
    split_files(f"{src}/intakes.parquet", i_dir, 5)
    split_files(f"{src}/outcomes.parquet", o_dir, 5)
    capacity = jobs.capacity_stream(spark, i_dir, o_dir, max_files=1)
    stays = jobs.stay_stream(spark, i_dir, o_dir, max_files=2)
    want_capacity, want_stays = batch_results(spark)
    assert as_set(capacity) == as_set(want_capacity)
    assert as_set(stays) == as_set(want_stays)


def test_copies_in_different_batches_count_once(spark):
    src = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="streams-", dir="/tmp")
    i_dir, o_dir = os.path.join(root, "intakes"), os.path.join(root, "outcomes")
    split_files(f"{src}/intakes.parquet", i_dir, 3)
    split_files(f"{src}/outcomes.parquet", o_dir, 3)
    # the whole intake table once more, as a late file of repeats
    split_files(f"{src}/intakes.parquet", i_dir, 1, prefix="repeat")
    capacity = jobs.capacity_stream(spark, i_dir, o_dir, max_files=1)
    want_capacity, _ = batch_results(spark)
    assert as_set(capacity) == as_set(want_capacity)


def write_rows(spark, rows, columns, folder, name):
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)).coalesce(1).write.parquet(
        os.path.join(folder, name)
    )


def test_late_intake_revises_a_stay(spark):
    from staybook.shelter import INTAKE_COLUMNS, OUTCOME_COLUMNS

    root = tempfile.mkdtemp(prefix="streams-late-", dir="/tmp")
    i_dir, o_dir = os.path.join(root, "intakes"), os.path.join(root, "outcomes")

    def intake(day):
        values = {"animal_id": "A1", "datetime": f"2020-01-0{day}T10:00:00.000", "animal_type": "Dog",
                  "intake_type": "Stray", "breed": "Pug", "age_upon_intake": "2 years"}
        return tuple(values.get(c) for c in INTAKE_COLUMNS)

    def outcome(day):
        values = {"animal_id": "A1", "datetime": f"2020-01-0{day}T10:00:00", "animal_type": "Dog",
                  "outcome_type": "Adoption", "breed": "Pug", "age_upon_outcome": "2 years"}
        return tuple(values.get(c) for c in OUTCOME_COLUMNS)

    write_rows(spark, [intake(1)], INTAKE_COLUMNS, i_dir, "batch1")
    write_rows(spark, [outcome(5)], OUTCOME_COLUMNS, o_dir, "batch1")
    first = jobs.stay_stream(spark, i_dir + "/*", o_dir + "/*")
    assert [(r.intake_date.day, r.outcome_date.day) for r in first.collect()] == [(1, 5)]
    # the intake of day 3 arrives late: the outcome now pairs with it instead
    write_rows(spark, [intake(3)], INTAKE_COLUMNS, i_dir, "batch2")
    second = jobs.stay_stream(spark, i_dir + "/*", o_dir + "/*")
    assert [(r.intake_date.day, r.outcome_date.day) for r in second.collect()] == [(3, 5)]


def test_late_row_counts_in_its_own_month(spark):
    from staybook.shelter import INTAKE_COLUMNS, OUTCOME_COLUMNS

    root = tempfile.mkdtemp(prefix="streams-month-", dir="/tmp")
    i_dir, o_dir = os.path.join(root, "intakes"), os.path.join(root, "outcomes")

    def intake(month, animal):
        values = {"animal_id": animal, "datetime": f"2020-{month:02d}-10T10:00:00.000", "animal_type": "Cat",
                  "intake_type": "Stray"}
        return tuple(values.get(c) for c in INTAKE_COLUMNS)

    def outcome(month, animal):
        values = {"animal_id": animal, "datetime": f"2020-{month:02d}-20T10:00:00", "animal_type": "Cat",
                  "outcome_type": "Transfer"}
        return tuple(values.get(c) for c in OUTCOME_COLUMNS)

    write_rows(spark, [intake(3, "A1"), intake(3, "A2")], INTAKE_COLUMNS, i_dir, "batch1")
    write_rows(spark, [outcome(3, "A1")], OUTCOME_COLUMNS, o_dir, "batch1")
    jobs.capacity_stream(spark, i_dir + "/*", o_dir + "/*")
    # a January intake entered late, and a repeat of a March row
    write_rows(spark, [intake(1, "A3"), intake(3, "A2")], INTAKE_COLUMNS, i_dir, "batch2")
    got = [tuple(r) for r in jobs.capacity_stream(spark, i_dir + "/*", o_dir + "/*").collect()]
    jan, mar = datetime.date(2020, 1, 1), datetime.date(2020, 3, 1)
    assert got == [(jan, 1, 0, 1, 1), (mar, 2, 1, 1, 2)]


def test_continuous_stream_updates_one_bucket(spark):
    """A running query takes up new files; a batch that names one animal writes its bucket alone."""
    from staybook.shelter import INTAKE_COLUMNS, OUTCOME_COLUMNS

    root = tempfile.mkdtemp(prefix="streams-run-", dir="/tmp")
    i_dir, o_dir = os.path.join(root, "intakes"), os.path.join(root, "outcomes")

    def event(columns, animal, day, fraction=""):
        values = {"animal_id": animal, "datetime": f"2020-01-{day:02d}T10:00:00{fraction}", "animal_type": "Dog"}
        return tuple(values.get(c) for c in columns)

    animals = [f"A{k}" for k in range(40)]
    write_rows(spark, [event(INTAKE_COLUMNS, a, 1, ".000") for a in animals], INTAKE_COLUMNS, i_dir, "batch0")
    write_rows(spark, [event(OUTCOME_COLUMNS, "B", 1)], OUTCOME_COLUMNS, o_dir, "batch0")
    paths = (i_dir + "/*", o_dir + "/*")
    assert jobs.read_stays(spark, *paths).count() == 0 and jobs.read_capacity(spark, *paths).count() == 0
    query = jobs.start_stay_stream(spark, *paths, every="100 milliseconds")
    try:
        query.processAllAvailable()
        folder = jobs._place(spark, "stays", *paths)[1]
        first = tables.complete_versions(spark, folder, "bucket")
        for day in range(2, 8):
            write_rows(spark, [event(OUTCOME_COLUMNS, "A7", day)], OUTCOME_COLUMNS, o_dir, f"batch{day}")
            query.processAllAvailable()
            assert [(r.animal_id, r.length_of_stay) for r in jobs.read_stays(spark, *paths).collect()] == [("A7", 1)]
    finally:
        query.stop()
    last = tables.complete_versions(spark, folder, "bucket")
    changed = [name for name in first if last[name] != first[name]]
    assert len(first) > 10 and len(changed) == 1 and len(last[changed[0]]) == jobs.KEPT_RESULTS

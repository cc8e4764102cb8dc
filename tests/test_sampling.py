"""Entity sampling: forced ids kept, size reached, stable across partitionings."""

from __future__ import annotations

from staybook.operators import sampling


def intakes(spark, partitions):
    rows = [(f"A{k:04d}", "Black/Tan Hound" if k % 50 == 0 else "Pug") for k in range(1000)]
    rows += [("A0001", "Pug"), (None, "Black/Tan Hound")]
    return spark.createDataFrame(rows, "animal_id string, breed string").repartition(partitions)


def test_sample_keeps_forced_and_reaches_size(spark):
    got = sampling.sample_entities(intakes(spark, 3), n=100, seed=42).collect()
    ids = [r.animal_id for r in got]
    assert len(ids) == len(set(ids)) == 100
    assert {r.animal_id for r in got if r.forced} == {f"A{k:04d}" for k in range(0, 1000, 50)}


def test_sample_is_stable_under_repartitioning(spark):
    a = {r.animal_id for r in sampling.sample_entities(intakes(spark, 1), n=100, seed=42).collect()}
    b = {r.animal_id for r in sampling.sample_entities(intakes(spark, 7), n=100, seed=42).collect()}
    c = {r.animal_id for r in sampling.sample_entities(intakes(spark, 7), n=100, seed=43).collect()}
    assert a == b and a != c


def test_forced_beyond_target_all_kept(spark):
    got = sampling.sample_entities(intakes(spark, 2), n=5, seed=42).collect()
    assert len(got) == 20 and all(r.forced for r in got)


def test_histories_and_coverage(spark):
    src = intakes(spark, 2)
    ids = sampling.sample_entities(src, n=100, seed=42)
    rows = sampling.sample_histories({"intakes": src}, ids)["intakes"]
    assert rows.count() == 100 + (1 if "A0001" in {r.animal_id for r in ids.collect()} else 0)
    cov = sampling.sample_coverage(ids, src, rows, 100).first()
    assert (cov.target, cov.sample_size, cov.forced_ids, cov.missing_forced, cov.passed) == (100, 100, 20, 0, True)
    short = sampling.sample_coverage(ids, src, rows.where("animal_id != 'A0000'"), 100).first()
    assert short.missing_forced == 1 and not short.passed


def test_month_coverage(spark):
    df = spark.createDataFrame(
        [("2020-01-05T00:00:00",), ("2020-03-01T00:00:00",), (None,)], "datetime string"
    )
    r = sampling.month_coverage(df, "datetime", "x").first()
    assert (r.months_present, r.months_expected, r.passed) == (2, 3, False)
    empty = sampling.month_coverage(df.where("datetime IS NULL"), "datetime", "x").first()
    assert (empty.months_present, empty.months_expected, empty.passed) == (0, 0, True)

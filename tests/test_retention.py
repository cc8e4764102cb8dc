"""Old versions of a table go, recent ones stay readable."""

from __future__ import annotations

from staybook.plans import exports
from staybook.sources import tables


def test_storage_stays_bounded_over_100_replacements(spark):
    folder = tables.table_path(spark, "kept_few")
    read = []
    for k in range(100):
        read.append(tables.replace_table(spark.range(k, k + 1).coalesce(1), "kept_few", keep=3))
        assert len(tables.complete_versions(spark, folder)[""]) == min(k + 1, 3)
    assert [df.first()[0] for df in read[-3:]] == [97, 98, 99]
    assert tables.read_table(spark, "kept_few").first()[0] == 99


def test_versions_of_other_runs_and_unfinished_ones_stay(spark):
    folder = tables.table_path(spark, "shared")
    for name in ("version-001", "version-002"):
        spark.range(1).write.parquet(f"{folder}/{name}")
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{folder}/version-003")
    for _ in range(3):
        tables.replace_table(spark.range(2), "shared", keep=1)
    names = [path.rsplit("/", 1)[1] for path in tables.complete_versions(spark, folder)[""]]
    assert len(names) == 3 and names[1:] == ["version-002", "version-001"]
    assert spark.read.parquet(f"{folder}/version-003").count() == 1


def test_yearly_versions(spark, tmp_path):
    # Outcomes made up for the test: one in 2014, two in 2015 and so on, and one without a time.
    times = [f"{2013 + n}-05-0{k + 1}T10:00:00" for n in range(1, 6) for k in range(n)] + [None]
    columns = "animal_id name monthyear date_of_birth outcome_type outcome_subtype animal_type sex_upon_outcome age_upon_outcome breed color"
    schema = "datetime string, " + ", ".join(f"{c} string" for c in columns.split())
    spark.createDataFrame([(t, *["1 year" if c == "age_upon_outcome" else None for c in columns.split()]) for t in times], schema).write.parquet(f"{tmp_path}/outcomes.parquet")
    for _ in range(2):
        rows = [tuple(r) for r in exports.table_retention(spark, str(tmp_path)).collect()]
        assert rows == [(3, 2016, 6), (4, 2017, 10), (5, 2018, 15)]
        assert len(tables.complete_versions(spark, tables.table_path(spark, "outcomes_to_date"))[""]) == 3
    assert exports.table_retention(spark, str(tmp_path), keep=9).count() == 5

"""Dashboard operators on tie, empty and constant inputs."""

from __future__ import annotations

import datetime

from staybook.operators import explore

METRIC_SCHEMA = (
    "animal_type string, breed_standardized string, total_stays long, adoptions long, "
    "adoption_rate double, avg_days_to_adoption double"
)


def segments(spark, n):
    rows = [("Dog", f"B{k:02d}", 60, k, k / 100.0, 1.0) for k in range(n)]
    return spark.createDataFrame(rows, METRIC_SCHEMA)


def test_extremes_sizes(spark):
    one = explore.adoption_extremes(segments(spark, 1)).collect()
    assert [r.group for r in one] == ["Most adoptable"]
    seven = explore.adoption_extremes(segments(spark, 7)).collect()
    assert [r.group for r in seven] == ["Most adoptable"] * 3 + ["Least adoptable"] * 3
    thirty = explore.adoption_extremes(segments(spark, 30)).collect()
    assert [r.group for r in thirty].count("Most adoptable") == 8
    assert [r.group for r in thirty].count("Least adoptable") == 8
    assert [r.adoption_rate for r in thirty] == sorted([r.adoption_rate for r in thirty], reverse=True)
    assert explore.adoption_extremes(segments(spark, 0)).count() == 0


def test_extremes_never_overlap_on_ties(spark):
    rows = [("Dog", f"B{k}", 60, 1, 0.5, 1.0) for k in range(9)]
    got = explore.adoption_extremes(spark.createDataFrame(rows, METRIC_SCHEMA)).collect()
    names = [r.breed_standardized for r in got]
    assert len(names) == len(set(names)) == 8


def test_extremes_group_size_stays_in_bounds(spark):
    def size(rows, n):
        groups = explore.adoption_extremes(segments(spark, rows), n).collect()
        return [r.group for r in groups].count("Least adoptable")

    assert [size(30, 12), size(30, 1), size(100, 40), size(10, 9), size(6, 9)] == [12, 3, 12, 5, 3]


def lengths(spark, values):
    return spark.createDataFrame([(v,) for v in values], "length_of_stay long")


def test_histogram_constant_input(spark):
    rows = explore.stay_histogram(lengths(spark, [70, 70])).collect()
    assert len(rows) == 20
    assert [r.bin for r in rows if r.animals] == [10]
    assert rows[10].animals == 2


def test_histogram_empty_and_edges(spark):
    empty = explore.stay_histogram(lengths(spark, [])).collect()
    assert len(empty) == 20 and sum(r.animals for r in empty) == 0
    assert [r.stay_days for r in empty][:3] == [0, 0, 0]
    rows = explore.stay_histogram(lengths(spark, [70, 80, 90, 100, 170, None])).collect()
    assert sum(r.animals for r in rows) == 5
    assert rows[0].stay_days == 70 and rows[19].animals == 1
    assert rows[2].animals == 1 and rows[4].animals == 1 and rows[6].animals == 1


def test_slice_and_options(spark):
    df = spark.createDataFrame(
        [("A", "Dog", "Adoption", 90), ("B", None, "Transfer", 80), ("C", "Cat", None, 75), ("D", "Dog", "Transfer", 95)],
        "animal_id string, animal_type string, outcome_type string, length_of_stay long",
    )
    assert [r.animal_id for r in explore.long_stay_slice(df).collect()] == ["D", "A"]
    assert explore.long_stay_slice(df, types=[]).count() == 0
    assert [r.animal_id for r in explore.long_stay_slice(df, ["Cat", "Dog"], ["Transfer"]).collect()] == ["D"]
    opts = [tuple(r) for r in explore.filter_options(df).collect()]
    assert opts == [
        ("animal_type", "Cat"), ("animal_type", "Dog"), ("animal_type", None),
        ("outcome_type", "Adoption"), ("outcome_type", "Transfer"), ("outcome_type", None),
    ]


def test_capacity_unpivot(spark):
    m = datetime.date(2020, 1, 1)
    df = spark.createDataFrame([(None, 1, 0), (m, 3, 2)], "month date, intakes long, outcomes long")
    got = [tuple(r) for r in explore.capacity_unpivot(df).collect()]
    assert got == [(m, "intakes", 3), (m, "outcomes", 2), (None, "intakes", 1), (None, "outcomes", 0)]


def test_histogram_value_on_an_edge_opens_its_bin(spark):
    rows = explore.stay_histogram(lengths(spark, [70, 2002, 2646, None])).collect()
    assert [r.bin for r in rows if r.animals] == [0, 15, 19]

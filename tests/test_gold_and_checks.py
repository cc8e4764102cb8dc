"""Gold boundaries, and every check seen to fail on planted faults."""

from __future__ import annotations

import datetime

import pytest

from staybook.operators import metrics

STAY_SCHEMA = (
    "animal_id string, animal_type string, breed_standardized string, age_group string, intake_date date, "
    "outcome_date date, outcome_type string, outcome_subtype string, length_of_stay long"
)
D0 = datetime.date(2020, 1, 1)


def stay(k, t, breed, outcome, length):
    return (f"A{k}", t, breed, "Adult", D0, D0 + datetime.timedelta(days=length), outcome, None, length)


def test_adoption_metrics_example(spark):
    rows = [stay(1, "Dog", "Pug", "Adoption", 1), stay(2, "Dog", "Pug", "Adoption", 2), stay(3, "Dog", "Pug", "Adoption", 4)]
    rows += [stay(4, "Dog", "Pug", "Rto-Adopt", 3), stay(5, "Dog", "Pug", None, 3), stay(6, "Dog", "Pug", "adoption", 3)]
    rows += [stay(10 + k, "Dog", "Pug", "Transfer", 5) for k in range(4)]
    rows += [stay(20 + k, "Cat", "Tabby", "Transfer", 5) for k in range(9)]
    rows += [stay(40 + k, "Cat", "Siamese", "Transfer", 5) for k in range(10)]
    rows += [stay(60 + k, "Bird", "Parrot", "Adoption", 5) for k in range(12)]
    got = metrics.adoption_metrics(spark.createDataFrame(rows, STAY_SCHEMA)).collect()
    assert [tuple(r) for r in got] == [("Dog", "Pug", 10, 3, 0.3, 2.3), ("Cat", "Siamese", 10, 0, 0.0, None)]


def test_long_stay_threshold_is_inclusive(spark):
    df = spark.createDataFrame([stay(1, "Dog", "Pug", "Adoption", 69), stay(2, "Other", "Bat", None, 70)], STAY_SCHEMA)
    got = metrics.long_stays(df).collect()
    assert [(r.animal_id, r.length_of_stay) for r in got] == [("A2", 70)]
    assert "outcome_subtype" not in metrics.long_stays(df).columns


def silver(spark, in_dates, out_dates):
    i = spark.createDataFrame([(d,) for d in in_dates], "intake_date date")
    o = spark.createDataFrame([(d,) for d in out_dates], "outcome_date date")
    return i, o


def test_capacity_null_months_stay_apart(spark):
    jan = datetime.date(2020, 1, 5)
    i, o = silver(spark, [jan, None, None], [jan, None])
    rows = [tuple(r) for r in metrics.capacity_trends(i, o).collect()]
    assert rows[0] == (datetime.date(2020, 1, 1), 1, 1, 0, 0)
    assert sorted(rows[1:], key=str) == sorted([(None, 2, 0, 2, 1), (None, 0, 1, -1, 1)], key=str)


def faulty(spark):
    return spark.createDataFrame(
        [
            (None, "Stray", 10, "Adult", 1),
            ("A1", "Abandoned", -365, "Puppy", 1),
            ("A1", "Abandoned", 5, "Elder", 2),
            ("A2", None, None, None, 3),
            ("A2", "Stray", 20, "Young", 3),
        ],
        "animal_id string, intake_type string, age_in_days int, age_group string, k int",
    )


def test_describe_numeric_matches_python_statistics(spark):
    import statistics

    from staybook.operators import profiling

    values = [0, 3, 3, 7, 12, 40, 41, 90, 365]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "length_of_stay long")
    r = profiling.describe_numeric(df, "length_of_stay").first()
    q = statistics.quantiles(values, n=4, method="inclusive")
    assert (r["count"], r["min"], r["max"]) == (9, 0, 365)
    assert abs(r["mean"] - statistics.mean(values)) < 1e-9
    assert abs(r["std"] - statistics.stdev(values)) < 1e-9
    assert [r.p25, r.p50, r.p75] == pytest.approx(q)

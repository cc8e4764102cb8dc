"""Pairing golden cases, and the timeline form against a brute-force
statement of the mutual-nearest rule on random tie-heavy histories."""

from __future__ import annotations

import datetime
import random

from staybook.operators import pairing

BASE = datetime.date(2020, 1, 1)


def day(n):
    return BASE + datetime.timedelta(days=n)


def frames(spark, intakes, outcomes):
    i = spark.createDataFrame(
        [(a, day(d), t, b, g) for a, d, t, b, g in intakes],
        "animal_id string, intake_date date, animal_type string, breed_standardized string, age_group string",
    )
    o = spark.createDataFrame(
        [(a, day(d), t, s) for a, d, t, s in outcomes],
        "animal_id string, outcome_date date, outcome_type string, outcome_subtype string",
    )
    return i, o


CASES = [
    ("simple", [1], [5], [(1, 5)]),
    ("same day", [3], [3], [(3, 3)]),
    ("repeat visitor", [1, 10], [5, 12], [(1, 5), (10, 12)]),
    ("two intakes compete", [1, 3], [5], [(3, 5)]),
    ("two outcomes compete", [1], [5, 8], [(1, 5)]),
    ("no re-matching", [1, 3], [5, 8], [(3, 5)]),
    ("same-day turnaround", [1, 5], [5, 9], [(5, 5)]),
    ("tied intakes", [1, 1], [4, 6], [(1, 4)]),
    ("never left", [1], [], []),
    ("outcome first", [5], [2], []),
]


def test_golden_cases(spark):
    intakes, outcomes, expected = [], [], []
    for k, (name, ins, outs, stays) in enumerate(CASES):
        a = f"A{k:03d}"
        intakes += [(a, d, "Dog", "Pug", "Adult") for d in ins]
        outcomes += [(a, d, "Adoption", None) for d in outs]
        expected += [(a, day(s), day(e), e - s) for s, e in stays]
    i, o = frames(spark, intakes, outcomes)
    got = pairing.animal_stays(i, o).select("animal_id", "intake_date", "outcome_date", "length_of_stay")
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_null_ids_and_dates_never_pair(spark):
    i = spark.createDataFrame(
        [(None, day(1), "Dog", None, None), ("A1", None, "Dog", None, None)],
        "animal_id string, intake_date date, animal_type string, breed_standardized string, age_group string",
    )
    o = spark.createDataFrame(
        [(None, day(2), "Adoption", None), ("A1", day(2), "Adoption", None)],
        "animal_id string, outcome_date date, outcome_type string, outcome_subtype string",
    )
    assert pairing.animal_stays(i, o).count() == 0


def brute_force(intakes, outcomes):
    """The mutual-nearest rule over all candidate pairs, with ties ordered by
    (date, attributes)."""
    stays = set()
    ids = {a for a, *_ in intakes} | {a for a, *_ in outcomes}
    for a in ids:
        ins = sorted(((d, t, b, g) for x, d, t, b, g in intakes if x == a), key=lambda r: tuple(v or "" for v in r[1:]))
        ins.sort(key=lambda r: r[0])
        outs = sorted(((d, t, s) for x, d, t, s in outcomes if x == a), key=lambda r: tuple(v or "" for v in r[1:]))
        outs.sort(key=lambda r: r[0])
        for ii, (d_in, *attrs) in enumerate(ins):
            cands = [jj for jj, (d_out, *_) in enumerate(outs) if d_out >= d_in]
            if not cands:
                continue
            jj = cands[0]
            d_out = outs[jj][0]
            prior = [k for k, (d, *_) in enumerate(ins) if d <= d_out]
            if prior[-1] == ii:
                stays.add((a, day(d_in), day(d_out), d_out - d_in))
    return stays


def test_timeline_equals_brute_force(spark):
    rng = random.Random(7)
    intakes, outcomes = [], []
    for k in range(300):
        a = f"B{k:04d}"
        for _ in range(rng.randint(0, 5)):
            intakes.append((a, rng.randint(0, 12), "Dog", rng.choice(["Pug", "Lab", None]), "Adult"))
        for _ in range(rng.randint(0, 5)):
            outcomes.append((a, rng.randint(0, 12), rng.choice(["Adoption", "Transfer"]), None))
    # one hot entity with many same-day events
    for _ in range(400):
        intakes.append(("HOT", rng.randint(0, 30), "Other", None, None))
        outcomes.append(("HOT", rng.randint(0, 30), "Transfer", None))
    i, o = frames(spark, intakes, outcomes)
    got = pairing.animal_stays(i, o).select("animal_id", "intake_date", "outcome_date", "length_of_stay")
    assert set(map(tuple, got.collect())) == brute_force(intakes, outcomes)
    assert got.count() == len(brute_force(intakes, outcomes))


def test_event_sequence_numbers_each_group(spark):
    df = spark.createDataFrame(
        [("A", day(3)), ("A", day(1)), ("A", day(1)), ("A", None), (None, day(2)), (None, day(1))],
        "animal_id string, intake_date date",
    )
    got = sorted(map(tuple, pairing.event_sequence(df).collect()), key=lambda r: (r[0] or "~", r[1]))
    assert got == [("A", 1, day(1)), ("A", 2, day(1)), ("A", 3, day(3)), ("A", 4, None), (None, 1, day(1)), (None, 2, day(2))]


def test_asof_lookups(spark):
    i, o = frames(
        spark,
        [("A", 1, "Dog", None, None), ("A", 1, "Cat", None, None), ("A", 6, "Dog", None, None), ("B", 9, "Dog", None, None)],
        [("A", 1, "Adoption", None), ("A", 4, "Transfer", None), ("B", 3, "Adoption", None)],
    )
    nxt = sorted(map(tuple, pairing.asof_next_outcome(i, o).collect()))
    assert nxt == [("A", day(1), day(1), 0), ("A", day(1), day(1), 0)]
    prv = sorted(map(tuple, pairing.asof_prior_intake(i, o).collect()))
    assert prv == [("A", day(1), day(1), 0), ("A", day(4), day(1), 3)]


def test_no_python_udf_and_no_join_in_pairing(spark):
    i, o = frames(spark, [("A", 1, "Dog", None, None)], [("A", 2, "Adoption", None)])
    plan = pairing.animal_stays(i, o)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan

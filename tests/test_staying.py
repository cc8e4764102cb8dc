"""Survival curves, long-stay factors and returns against a walk through random histories."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from staybook.operators import staying
from tests.test_presence import START, frames, histories, walk


def stays(lists):
    """(type, days, ended) of every completed and open stay."""
    last = max(e[0] for mine in lists.values() for e in mine).date()
    for mine in lists.values():
        for own, following in zip(mine, [*mine[1:], None]):
            if own[1] == 0 and (following is None or following[1] == 1):
                yield own[3], ((following[0].date() if following else last) - own[0].date()).days, following is not None


def curve(lengths):
    share, out = 1.0, {}
    for days in sorted({d for d, ended in lengths if ended}):
        risk, gone = sum(d >= days for d, _ in lengths), lengths.count((days, True))
        share *= (risk - gone) / risk
        out[days] = (risk, gone, share)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_survival_agrees_with_a_walk_through_each_history(spark, seed):
    logs = histories(seed)
    groups = defaultdict(list)
    for kind, days, ended in stays(walk(*logs)):
        groups["all", None].append((days, ended))
        groups["type", kind].append((days, ended))
    want = {(*g, days): row for g, lengths in groups.items() for days, row in curve(lengths).items()}
    got = {(r.scope, r.animal_type, r.days): (r.at_risk, r.departures, r.share_staying) for r in staying.stay_survival(*frames(spark, *logs)).collect()}
    assert got.keys() == want.keys()
    for k, row in got.items():
        assert row[:2] == want[k][:2] and math.isclose(row[2], want[k][2], abs_tol=1e-12)


def test_survival_by_hand(spark):
    """Two stays end after 1 and 3 days; one is open for 2 days and leaves the risk set in between."""
    day = lambda n: START + dt.timedelta(days=n)
    logs = frames(spark, [("a", "Dog", day(0)), ("b", "Dog", day(0)), ("c", "Dog", day(1))], [("a", "Dog", day(1)), ("b", "Dog", day(3))])
    got = [tuple(r) for r in staying.stay_survival(*logs).where("scope = 'all'").orderBy("days").collect()]
    assert got == [("all", None, 1, 3, 1, 2 / 3), ("all", None, 3, 1, 1, 0.0)]
    assert staying.stay_survival(*frames(spark, [], [])).count() == 0


def returns(intakes, outcomes, least):
    found = defaultdict(list)
    for animal, kind, breed, how, time in outcomes:
        if how == "Adoption" and kind in ("Dog", "Cat") and animal and time:
            back = [t for a, t in intakes if a == animal and t and t > time]
            found[kind, breed].append((min(back).date() - time.date()).days if back else None)
    out = {}
    for k, waits in found.items():
        back = [w for w in waits if w is not None]
        if len(waits) >= least:
            out[k] = (len(waits), len(back), len(back) / len(waits), sum(back) / len(back) if back else None)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_returns_agree_with_a_search_for_each_adoption(spark, seed):
    pick = random.Random(seed)
    animal = lambda: pick.choice(["hot"] * 20 + [None] + [f"a{k}" for k in range(60)])
    time = lambda: pick.choice([START + dt.timedelta(hours=6 * pick.randrange(200))] * 20 + [None])
    intakes = [(animal(), time()) for _ in range(150)]
    outcomes = [
        (animal(), pick.choice(["Dog", "Cat", "dog", None]), pick.choice(["Pug", "pug", None]), pick.choice(["Adoption"] * 3 + ["Died", None]), time())
        for _ in range(300)
    ]
    got = staying.adoption_returns(
        spark.createDataFrame(intakes, "animal_id string, intake_time timestamp_ntz"),
        spark.createDataFrame(outcomes, "animal_id string, animal_type string, breed_standardized string, outcome_type string, outcome_time timestamp_ntz"),
    ).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in got} == returns(intakes, outcomes, 10)


def test_factors_count_every_stay_once(spark):
    day = lambda n: START + dt.timedelta(days=n)
    plan = [("x", 80)] * 3 + [("x", 5)] * 9 + [(None, 70)] * 12 + [("rare", 1)] * 2
    starts = [(str(k), value, "same", day(0)) for k, (value, _) in enumerate(plan)]
    ends = [(str(k), "Adoption", None, day(n)) for k, (_, n) in enumerate(plan)]
    logs = (
        spark.createDataFrame(starts, "animal_id string, color string, age_group string, intake_time timestamp_ntz"),
        spark.createDataFrame(ends, "animal_id string, outcome_type string, outcome_subtype string, outcome_time timestamp_ntz"),
    )
    got = {(r.factor, r.value): tuple(r[2:]) for r in staying.long_stay_factors(*logs, factors=("color", "age_group")).collect()}
    overall = 15 / 26
    assert got == {
        ("color", "x"): (12, 3, 0.25, 0.25 / overall),
        ("color", None): (12, 12, 1.0, 1 / overall),
        ("age_group", "same"): (26, 15, overall, 1.0),
    }

"""Headcounts and unmatched events against an event-by-event walk through random histories."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from staybook.operators import cleaning, pairing, presence
from staybook.sources.logs import read_log
from tests.conftest import data_dir

START = dt.datetime(2020, 1, 1)


def histories(seed, hot=400):
    """Random events (animal, type, time) of both logs, with ties, gaps and an id that holds most of them."""
    pick = random.Random(seed)
    ids = ["a", "b", "c", "d", None] + ["hot"] * 8
    time = lambda: pick.choice([START + dt.timedelta(hours=6 * pick.randrange(240))] * 20 + [None])
    event = lambda: (pick.choice(ids), pick.choice(["Dog", "Cat", "dog", "", None]), time())
    return [event() for _ in range(hot)], [event() for _ in range(hot)]


def walk(intakes, outcomes):
    """Each animal's events in order: (time, 0 for an intake or 1, type)."""
    lists = {}
    for side, log in enumerate((intakes, outcomes)):
        for animal, kind, time in log:
            if animal is not None and time is not None:
                lists.setdefault(animal, []).append((time, side, (kind is not None, kind or "") if side == 0 else (), kind))
    return {animal: sorted(events, key=lambda e: e[:3]) for animal, events in lists.items()}


def census(lists):
    events = [e for mine in lists.values() for e in mine]
    first, last = min(e[0] for e in events).date(), max(e[0] for e in events).date()
    days = [first + dt.timedelta(k) for k in range((last - first).days + 1)]
    count = {(day, e[3]): 0 for e in events if e[1] == 0 for day in days}
    for mine in lists.values():
        for own, following in zip(mine, [*mine[1:], None]):
            if own[1] == 0 and (following is None or following[1] == 1):
                for day in days:
                    count[day, own[3]] += own[0].date() <= day and (following is None or day < following[0].date())
    return count


def left_over(intakes, outcomes):
    out = Counter()
    for log, events in (("intakes", intakes), ("outcomes", outcomes)):
        out.update((log, a, t, "no id or time") for a, _, t in events if a is None or t is None)
    for animal, mine in walk(intakes, outcomes).items():
        for k, (time, side, *_) in enumerate(mine):
            if side == 1 and (k == 0 or mine[k - 1][1] == 1):
                out["outcomes", animal, time, "intake missing"] += 1
            elif side == 0 and k + 1 == len(mine):
                out["intakes", animal, time, "open"] += 1
            elif side == 0 and mine[k + 1][1] == 0:
                out["intakes", animal, time, "outcome missing"] += 1
    return out


def frames(spark, intakes, outcomes):
    schema = "animal_id string, animal_type string, {} timestamp_ntz"
    return spark.createDataFrame(intakes, schema.format("intake_time")), spark.createDataFrame(outcomes, schema.format("outcome_time"))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_agree_with_a_walk_through_each_history(spark, seed):
    logs = histories(seed)
    got = presence.shelter_census(*frames(spark, *logs)).collect()
    assert len(got) == len({r[:2] for r in got})
    assert {(r.day, r.animal_type): r.animals for r in got} == census(walk(*logs))
    assert Counter(tuple(r) for r in presence.unmatched_events(*frames(spark, *logs)).collect()) == left_over(*logs)


def test_same_day_stay_is_present_on_no_day(spark):
    day = lambda n, hour=9: START + dt.timedelta(days=n, hours=hour)
    logs = frames(spark, [("a", "Dog", day(0)), ("b", "Cat", day(1)), ("c", "Dog", day(2))], [("a", "Dog", day(0, 12)), ("b", "Cat", day(3))])
    got = {(r.day.day, r.animal_type): r.animals for r in presence.shelter_census(*logs).collect()}
    assert got == {(1, "Dog"): 0, (2, "Dog"): 0, (3, "Dog"): 1, (4, "Dog"): 1, (1, "Cat"): 0, (2, "Cat"): 1, (3, "Cat"): 1, (4, "Cat"): 0}
    assert [tuple(r) for r in presence.unmatched_events(*logs).collect()] == [("intakes", "c", day(2), "open")]


def test_logs_without_events(spark):
    logs = frames(spark, [], [])
    assert presence.shelter_census(*logs).count() == 0 and presence.unmatched_events(*logs).count() == 0


@pytest.mark.parametrize("source", ["sf0.01", "odd"])
def test_every_event_is_in_a_stay_or_unmatched(spark, source):
    intakes = cleaning.timed_intakes(read_log(spark, data_dir(source), "intakes"))
    outcomes = cleaning.timed_outcomes(read_log(spark, data_dir(source), "outcomes"))
    rows = intakes.count() + outcomes.count()
    assert rows == 2 * pairing.timed_stays(intakes, outcomes).count() + presence.unmatched_events(intakes, outcomes).count()

"""The adoption model on histories made up for the test, and its error on the test tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from staybook.operators import cleaning, pairing
from staybook.operators.likelihood import adoption_likelihood
from staybook.sources.logs import read_log
from tests.conftest import data_dir

CUTOFF = dt.datetime(2017, 1, 1)
INTAKE = (
    "animal_id string, animal_type string, breed_standardized string, age_group string, sex_upon_intake string, "
    "intake_type string, intake_condition string, intake_time timestamp_ntz"
)
OUTCOME = "animal_id string, outcome_type string, outcome_subtype string, outcome_time timestamp_ntz"


def made_up(spark, n, seed=5):
    """Sick animals are adopted in 2 of 10 cases, others in 8 of 10."""
    pick = random.Random(seed)
    intakes, outcomes = [], []
    for k in range(n):
        start = dt.datetime(2015, 1, 1) + dt.timedelta(days=pick.randrange(1000), hours=pick.randrange(24))
        condition = pick.choice(["Sick", "Normal", None])
        intakes.append((f"A{k}", pick.choice(["Dog", "Cat"]), None, "Adult", "Unknown", "Stray", condition, start))
        adopted = pick.random() < (0.2 if condition == "Sick" else 0.8)
        outcomes.append((f"A{k}", "Adoption" if adopted else "Transfer", None, start + dt.timedelta(days=9)))
    return spark.createDataFrame(intakes, INTAKE), spark.createDataFrame(outcomes, OUTCOME)


def test_learns_what_raises_the_odds(spark):
    intakes, outcomes = made_up(spark, 3000)
    scores = adoption_likelihood(intakes, outcomes, CUTOFF).join(intakes, ["animal_id", "intake_time"])
    mean = {r[0]: r[1] for r in scores.groupBy("intake_condition").agg(F.avg("likelihood")).collect()}
    assert mean["Sick"] == pytest.approx(0.2, abs=0.08) and mean["Normal"] == pytest.approx(0.8, abs=0.08)


def test_later_events_change_no_score(spark):
    intakes, outcomes = made_up(spark, 400)
    last = dt.datetime(2017, 6, 1)
    early = adoption_likelihood(intakes.where(F.col("intake_time") < F.lit(last)), outcomes.where(F.col("outcome_time") < F.lit(last)), CUTOFF)
    late = {(r[0], r[1]): r[2] for r in adoption_likelihood(intakes, outcomes, CUTOFF).collect()}
    rows = early.collect()
    assert 20 < len(rows) < len(late)
    assert all(late[r[0], r[1]] == pytest.approx(r[2], abs=1e-6) for r in rows)


def test_every_arrival_has_a_score_without_stays_to_learn_from(spark):
    intakes, outcomes = made_up(spark, 60)
    arrivals = intakes.where(F.col("intake_time") >= F.lit(CUTOFF))
    more = arrivals.union(arrivals).union(spark.createDataFrame([(None, *[None] * 6, CUTOFF), ("B", *[None] * 7)], INTAKE))
    assert {r.likelihood for r in adoption_likelihood(more, outcomes, CUTOFF).collect()} == {0.5}
    assert adoption_likelihood(more, outcomes, CUTOFF).count() == 2 * arrivals.count()
    never = outcomes.withColumn("outcome_type", F.lit(None).cast("string"))
    assert {r.likelihood for r in adoption_likelihood(intakes, never, CUTOFF).collect()} == {0.0}


def test_scores_read_the_stored_arrivals(spark):
    scores = adoption_likelihood(*made_up(spark, 400), CUTOFF)
    plan = scores._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan


@pytest.mark.parametrize("source", ["sf0.01", "odd"])
def test_error_stays_near_that_of_shares_by_type(spark, source):
    intakes = cleaning.timed_intakes(read_log(spark, data_dir(source), "intakes"))
    outcomes = cleaning.timed_outcomes(read_log(spark, data_dir(source), "outcomes"))
    stays = pairing.timed_stays(intakes, outcomes).withColumn("adopted", F.expr("int(coalesce(outcome_type = 'Adoption', false))"))
    share = stays.where(F.col("outcome_time") < F.lit(CUTOFF)).groupBy("animal_type").agg(F.avg("adopted").alias("share"))
    scores = adoption_likelihood(intakes, outcomes, CUTOFF).distinct()
    paired = scores.join(stays.join(share, "animal_type"), ["animal_id", "intake_time"])
    n, own, plain = paired.agg(F.count("*"), F.expr("avg(pow(likelihood - adopted, 2))"), F.expr("avg(pow(share - adopted, 2))")).first()
    assert n > 1000 and own <= 1.03 * plain
    print(source, n, own / plain)

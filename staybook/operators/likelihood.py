"""How likely a stay is to end in adoption, estimated on arrival from earlier stays."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staybook.operators.pairing import timed_stays
from staybook.session import reliable_checkpoint, stored
from staybook.shelter import ADOPTION

# What is known of an animal when it arrives.
FEATURES = (
    "animal_type", "breed_standardized", "age_group", "sex_upon_intake", "intake_type", "intake_condition", "month", "returning",
)
# How far a single value usually moves the log odds. Values seen in few stays
# move them less; with more stays this assumption loses its weight.
USUAL_EFFECT = 0.3
HASHED_FEATURES = 1 << 14


def with_features(intakes: DataFrame) -> DataFrame:
    """Adds the calendar month of each arrival and whether the animal was here before."""
    first = intakes.where(F.col("animal_id").isNotNull()).groupBy("animal_id").agg(F.min("intake_time").alias("first_time"))
    joined = intakes.join(first, "animal_id", "left")
    returning = F.when(F.col("intake_time") > F.col("first_time"), "yes").otherwise("no")
    return joined.withColumns({"month": F.month("intake_time").cast("string"), "returning": returning}).drop("first_time")


def adoption_likelihood(intakes: DataFrame, outcomes: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """The likelihood of adoption for every arrival from ``cutoff`` on: animal_id, intake_time, likelihood.

    A logistic regression learns from the stays that ended before the cutoff.
    It sees the values in ``FEATURES`` alone, so nothing that happens after an
    arrival changes its score.  Stays with equal values and result are counted
    before the model sees them: the training data grows with the combinations
    of values, not with the stays.  Where all earlier stays ended alike, the
    likelihood is 0 or 1; without any, it is one half.

    The arrivals with their features are worked out once and stored, for the
    stays and for the scores.  Which events pair before the cutoff does not depend
    on later ones, so only the earlier ones are paired.
    """
    start = F.lit(cutoff).cast("timestamp_ntz")
    dated = intakes.where(F.col("animal_id").isNotNull() & F.col("intake_time").isNotNull())
    known = stored(with_features(dated).select("animal_id", "intake_time", *FEATURES))
    stays = timed_stays(known.where(F.col("intake_time") < start), outcomes.where(F.col("outcome_time") < start), start_attrs=FEATURES)
    adopted = F.coalesce(F.col("outcome_type") == ADOPTION, F.lit(False)).cast("double")
    examples = reliable_checkpoint(stays.groupBy(*FEATURES, adopted.alias("adopted")).agg(F.count("*").cast("double").alias("stays")))
    total, positive = examples.agg(F.sum("stays"), F.sum(F.col("stays") * F.col("adopted"))).first()

    arrivals = known.where(F.col("intake_time") >= start)
    if not total or positive in (0, total):
        return arrivals.select("animal_id", "intake_time", F.lit(positive / total if total else 0.5).alias("likelihood"))
    hasher = FeatureHasher(inputCols=list(FEATURES), outputCol="features", numFeatures=HASHED_FEATURES)
    learner = LogisticRegression(
        labelCol="adopted", weightCol="stays", standardization=False, regParam=1 / (total * USUAL_EFFECT**2), maxIter=50
    )
    model = learner.fit(hasher.transform(examples))
    scored = model.transform(hasher.transform(arrivals.select("animal_id", "intake_time", *FEATURES)))
    return scored.select("animal_id", "intake_time", vector_to_array("probability")[1].alias("likelihood"))

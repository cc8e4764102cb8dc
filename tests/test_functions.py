"""Golden cases for the column expressions: breeds, ages, dates, null tokens."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from staybook.functions import age_group, age_to_days, parse_event_date, protect_label_tokens, standardize_breed
from staybook.functions.nulls import null_tokens_to_null
from staybook.shelter import INTAKE_TIME_PATTERN, NULL_TOKENS, OUTCOME_TIME_PATTERN

BREEDS = [
    ("Pug/Chihuahua", "Pug Mix"),
    ("Black/Tan Hound", "Black-Tan Hound"),
    ("Black/Tan Hound/Beagle", "Black-Tan Hound Mix"),
    ("black/tan hound", "black Mix"),
    ("American Pit Bull Terrier", "Pit Bull"),
    ("American Pit Bull Terrier Mix", "Pit Bull Mix"),
    ("American Pit Bull Terrier/Boxer", "American Pit Bull Terrier Mix"),
    ("QUEENSLAND HEELER", "Australian Cattle Dog"),
    ("Queensland Heeler Mix", "Australian Cattle Dog Mix"),
    ("Queensland Heeler/Pug", "Queensland Heeler Mix"),
    ("Oriental Sh Mix", "Oriental Shorthair Mix"),
    ("Oriental Sh", "Oriental Sh"),
    ("Lop/Rex", "Lop Mix"),
    ("/Pug", " Mix"),
    (" Labrador Retriever ", " Labrador Retriever "),
    (None, None),
]


def test_breed_rules(spark):
    df = spark.createDataFrame([(b,) for b, _ in BREEDS], "breed string")
    cleaned = protect_label_tokens(F.col("breed"))
    got = [r[0] for r in df.select(standardize_breed(cleaned)).collect()]
    assert got == [s for _, s in BREEDS]


AGES = [
    ("Dog", "12 months", 360, "Puppy"),
    ("Cat", "3 WEEKS", 21, "Kitten"),
    ("Cat", "364 days", 364, "Kitten"),
    ("Dog", "1 year", 365, "Young"),
    ("Dog", "3 years", 1095, "Adult"),
    ("Cat", "8 years", 2920, "Senior"),
    ("Dog", "-1 years", -365, "Puppy"),
    ("Dog", "+2 weeks", 14, "Puppy"),
    ("Bird", "2 years", 730, None),
    ("dog", "2 years", 730, None),
    ("Dog", "Unknown", None, None),
    ("Dog", "2  years", None, None),
    ("Dog", "2 fortnights", None, None),
    ("Dog", None, None, None),
]


def test_age_days_and_groups(spark):
    df = spark.createDataFrame([(t, a) for t, a, _, _ in AGES], "animal_type string, age string")
    days = age_to_days(F.col("age"))
    got = [tuple(r) for r in df.select(days, age_group(F.col("animal_type"), days)).collect()]
    assert got == [(d, g) for _, _, d, g in AGES]


@pytest.mark.parametrize("text", ["x years", "1.5 years"])
def test_age_with_unit_but_no_integer_fails(spark, text):
    df = spark.createDataFrame([(text,)], "age string")
    with pytest.raises(Exception, match="integer"):
        df.select(age_to_days(F.col("age"))).collect()


def test_age_lenient_mode_gives_null(spark):
    df = spark.createDataFrame([("x years",)], "age string")
    assert df.select(age_to_days(F.col("age"), strict=False)).first()[0] is None


def test_event_dates(spark):
    df = spark.createDataFrame(
        [("2015-03-04T10:00:00.000", "2015-03-04T23:59:59"), (None, None)], "i string, o string"
    )
    got = df.select(
        parse_event_date(F.col("i"), INTAKE_TIME_PATTERN), parse_event_date(F.col("o"), OUTCOME_TIME_PATTERN)
    ).collect()
    assert tuple(got[0]) == (datetime.date(2015, 3, 4), datetime.date(2015, 3, 4))
    assert tuple(got[1]) == (None, None)


@pytest.mark.parametrize(
    "text,pattern",
    [("2015-03-04T10:00:00", INTAKE_TIME_PATTERN), ("2015-03-04T10:00:00.000", OUTCOME_TIME_PATTERN), ("soon", OUTCOME_TIME_PATTERN)],
)
def test_other_timestamp_text_fails(spark, text, pattern):
    df = spark.createDataFrame([(text,)], "t string")
    with pytest.raises(Exception, match="does not match"):
        df.select(parse_event_date(F.col("t"), pattern)).collect()


def test_null_tokens_exact_and_case_sensitive(spark):
    values = list(NULL_TOKENS) + ["na", "Null", " NA", "N/A ", "value"]
    df = spark.createDataFrame([(v, 1) for v in values], "s string, n int")
    got = [r[0] for r in null_tokens_to_null(df).collect()]
    assert got == [None] * len(NULL_TOKENS) + ["na", "Null", " NA", "N/A ", "value"]


def python_age_days(text):
    """The age rule in plain Python: split at single spaces, unit from the
    second piece lower-cased, count from the first piece."""
    if text is None:
        return None
    pieces = text.split(" ")
    unit = pieces[1].lower() if len(pieces) > 1 else ""
    factor = {"year": 365, "years": 365, "month": 30, "months": 30, "week": 7, "weeks": 7, "day": 1, "days": 1}.get(unit)
    if factor is None:
        return None
    return int(pieces[0]) * factor


def python_age_group(animal_type, days):
    if animal_type not in ("Dog", "Cat") or days is None:
        return None
    if days < 365:
        return "Puppy" if animal_type == "Dog" else "Kitten"
    if days < 1095:
        return "Young"
    return "Adult" if days < 2920 else "Senior"


def test_age_rule_matches_plain_python_on_generated_texts(spark):
    import random

    rng = random.Random(5)
    units = ["year", "years", "Month", "MONTHS", "week", "Weeks", "day", "days", "fortnight", "", "yr"]
    rows = []
    for _ in range(500):
        n = str(rng.randint(-3, 40))
        sep = rng.choice([" ", " ", " ", "  "])
        text = rng.choice([f"{n}{sep}{rng.choice(units)}", f"{n}{sep}{rng.choice(units)} old", "Unknown", None])
        rows.append((rng.choice(["Dog", "Cat", "Bird", "dog", None]), text))
    df = spark.createDataFrame(rows, "animal_type string, age string")
    days = age_to_days(F.col("age"))
    got = [tuple(r) for r in df.select("animal_type", "age", days, age_group(F.col("animal_type"), days)).collect()]
    for t, a, d, g in got:
        want = python_age_days(a)
        assert d == want, (a, d, want)
        assert g == python_age_group(t, want), (t, a, g)


def test_accent_forms_stay_distinct(spark):
    import unicodedata

    composed = "Bichon Frisé"
    decomposed = unicodedata.normalize("NFD", composed)
    df = spark.createDataFrame([(composed,), (decomposed,), (composed,)], "breed string")
    got = df.groupBy("breed").count().select(standardize_breed(protect_label_tokens(F.col("breed"))).alias("s"), "count")
    assert sorted((r.s, r["count"]) for r in got.collect()) == sorted([(composed, 2), (decomposed, 1)])

"""Age text ("<n> <unit>") to days, and days to an age group."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staybook.shelter import (
    ADULT_FROM_DAYS,
    AGE_GROUP_SPECIES,
    AGE_UNIT_DAYS,
    BABY_GROUP,
    SENIOR_FROM_DAYS,
    YOUNG_FROM_DAYS,
)


def _unit_factor(unit: Column) -> Column:
    expr = None
    for names, days in AGE_UNIT_DAYS:
        cond = unit.isin(*names)
        expr = F.when(cond, F.lit(days)) if expr is None else expr.when(cond, F.lit(days))
    return expr


def age_to_days(text: Column, strict: bool = True) -> Column:
    """Days for an age text such as ``"3 weeks"``.

    The text is split at single spaces; the second piece, lower-cased, names the
    unit (year 365, month 30, week 7, day 1, singular or plural) and the first
    piece is read as an integer.  An unknown or missing unit gives null, so
    ``"Unknown"`` and a doubled space give null.  With ``strict`` a recognised
    unit whose number is not an integer fails the job; otherwise it gives null.
    """
    unit = F.lower(F.split_part(text, F.lit(" "), F.lit(2)))
    number = F.split_part(text, F.lit(" "), F.lit(1)).try_cast("int")
    factor = _unit_factor(unit)
    days = number * factor
    if not strict:
        return days
    return F.when(
        factor.isNotNull() & number.isNull(),
        F.raise_error(F.concat(F.lit("age text has no integer count: "), text)),
    ).otherwise(days)


def age_group(animal_type: Column, days: Column) -> Column:
    """Puppy/Kitten, Young, Adult or Senior for dogs and cats; null otherwise."""
    baby = None
    for species, label in BABY_GROUP:
        cond = animal_type == species
        baby = F.when(cond, F.lit(label)) if baby is None else baby.when(cond, F.lit(label))
    return F.when(
        animal_type.isin(*AGE_GROUP_SPECIES) & days.isNotNull(),
        F.when(days < YOUNG_FROM_DAYS, baby)
        .when(days < ADULT_FROM_DAYS, F.lit("Young"))
        .when(days < SENIOR_FROM_DAYS, F.lit("Adult"))
        .otherwise(F.lit("Senior")),
    )

"""Finds values of a text column that are probably spellings of one another."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from staybook.operators.components import connected_components

# Shorter values are too easily one character apart by chance.
MIN_LENGTH = 8


@F.pandas_udf(StringType())
def plain_form(values: pd.Series) -> pd.Series:
    """Composed Unicode form in lower case, with single spaces between words."""
    return values.map(lambda text: " ".join(unicodedata.normalize("NFC", text).lower().split()), na_action="ignore")


def one_edit_links(forms: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Links between the texts in the column ``form`` that one edit turns into each other: form, hub.

    Texts that agree but for the character at one place share a key, and so do a
    text and all texts that become it when they lose a character.  All that share
    a key are linked through one of them, never pair by pair, so that connected
    components are those of all pairs.  A text costs two keys per character.
    """
    form = F.col("form")

    def without(i):
        return F.concat(F.substring(form, F.lit(1), i - 1), F.substring(form, i + 1, F.length(form)))

    def key(place, rest, whole=False):
        return F.struct(place.cast("int").alias("place"), rest.alias("rest"), F.lit(whole).alias("whole"))

    places = F.sequence(F.lit(1), F.length(form))
    keys = F.concat(
        F.array(key(F.lit(0), form, True)),
        F.transform(places, lambda i: key(F.lit(0), without(i))),
        F.transform(places, lambda i: key(i, without(i))),
    )
    keyed = forms.where(F.length(form) >= min_length).select("form", F.inline(keys))
    same = W.partitionBy("place", "rest")
    hub = F.when(F.col("place") == 0, F.max(F.when(F.col("whole"), form)).over(same)).otherwise(F.min(form).over(same))
    return keyed.select("form", hub.alias("hub")).where("form != hub").distinct()


def spelling_clusters(values: DataFrame, column: str) -> DataFrame:
    """Groups of values that differ in case, spacing, Unicode composition or, from
    eight characters on, in one character: the column, rows, suggested.

    One row per distinct value in a group of two or more; values linked through
    others are in one group.  ``suggested`` is the group's most frequent value, of
    equals the first.  Nulls take no part.
    """
    counts = values.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("rows"))
    counts = counts.withColumn("form", plain_form(column))
    groups = connected_components(one_edit_links(counts.select("form").distinct()))
    grouped = counts.join(groups, F.col("form") == F.col("node"), "left").withColumn("group", F.coalesce("low", "form"))
    group = W.partitionBy("group")
    best = F.min(F.struct(-F.col("rows"), F.col(column).alias("value"))).over(group)["value"]
    found = grouped.select(column, "rows", best.alias("suggested"), F.count("*").over(group).alias("members"))
    return found.where("members > 1").drop("members")

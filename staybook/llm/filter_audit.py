"""Shows how text filters overlap, for every order in which they can run.

The sets of filters already applied form a lattice, and an order of the filters
is a path through it. Counting the paths that reach a state and those that leave
it gives the number of orders that use an edge, so what a filter removes over all
orders is a weighted sum over its edges, and a single order is read off the edges
it passes. Documents are counted once by the filters they fail; the lattice works
on those counts alone.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
#: The name of the filter against repeated texts.
COPIES = "E"

_EDGE = "struct<applied: long, bit: long, filter: string, orders: long, steps: array<struct<filter_order: string, step: int>>>"


def text_filters(text: Column) -> dict[str, Column]:
    """Which texts fail: few words (A), words that repeat (B), many capitals (C), symbols of markup or code (D)."""
    words = F.array_remove(F.split(text, SPACES), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals > 5 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def count_failures(documents: DataFrame, labels: DataFrame, filters: Mapping[str, Column] | None = None) -> DataFrame:
    """Counts documents by part and by the filters they fail.

    `documents` has `doc_id`, `source` and `text`, `labels` has `doc_id`,
    `quality` and `toxic`. `filters` maps names to failure conditions on the
    column `text`; filter k is bit k of `failed`. The next bit is the filter
    against copies, which all documents with one text fail but the one with the
    lowest doc_id (of several rows with that doc_id, a single one passes; rows
    without a doc_id come last). A null text is empty, a null source the part "".
    Also counts the `good` and `toxic` ones of the documents.
    """
    text = F.coalesce("text", F.lit(""))
    documents = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"))
    filters = text_filters(F.col("text")) if filters is None else filters
    failed = [F.when(fails, F.lit(1 << k)).otherwise(F.lit(0)).cast("long") for k, fails in enumerate(filters.values())]
    rows = documents.select("doc_id", "part", sum(failed, F.lit(0).cast("long")).alias("failed"), F.unhex(F.sha2("text", 256)).alias("text_id"))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = rows.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])

    # All documents with one text fail the same other filters. They shrink to a
    # row for each part and mark before the first of them is chosen.
    texts = marked.groupBy("text_id", "failed", "part", "good", "toxic").agg(F.count("*").alias("n"), F.min("doc_id").alias("lowest"))
    order = W.partitionBy("text_id").orderBy(F.col("lowest").asc_nulls_last(), "part", "good", "toxic")
    first = F.when(F.row_number().over(order) == 1, 1).otherwise(0).cast("long")
    copies = F.col("failed") + (1 << len(filters))
    split = F.array(F.struct("failed", F.col("first").alias("n")), F.struct(copies.alias("failed"), (F.col("n") - F.col("first")).alias("n")))
    counts = texts.withColumn("first", first).select("part", "good", "toxic", F.explode(split).alias("c")).select("part", "good", "toxic", "c.*")
    among = lambda mark: F.sum(F.when(F.col(mark), F.col("n")).otherwise(0)).alias(mark)
    return counts.filter("n > 0").groupBy("part", "failed").agg(F.sum("n").alias("documents"), among("good"), among("toxic"))


def lattice_edges(names: Sequence[str]) -> list[dict]:
    """Every way to apply one more filter: the filters applied before (as bits), the one added, and how many
    orders of all filters do just that, with the place it has in each."""
    full = (1 << len(names)) - 1
    reaching, leaving = [1] + [0] * full, [0] * full + [1]
    added = lambda state: [1 << k for k in range(len(names)) if not state >> k & 1]
    for state in range(full):
        for bit in added(state):
            reaching[state | bit] += reaching[state]
    for state in reversed(range(full)):
        leaving[state] = sum(leaving[state | bit] for bit in added(state))
    edges = {
        (state, bit): {"applied": state, "bit": bit, "filter": names[bit.bit_length() - 1], "orders": reaching[state] * leaving[state | bit], "steps": []}
        for state in range(full)
        for bit in added(state)
    }
    for order in permutations(range(len(names))):
        state = 0
        for step, k in enumerate(order, 1):
            edges[state, 1 << k]["steps"].append({"filter_order": "".join(names[i] for i in order), "step": step})
            state |= 1 << k
    return list(edges.values())


def audit_orders(counts: DataFrame, names: Sequence[str]) -> DataFrame:
    """What each filter does at each step of every order, from the counts of `count_failures`.

    Gives a row for each part, order and step: documents `kept` after the step
    and `removed` by it, those that fail its filter but were removed before
    (`redundant`) or fail no other (`unique_fails`), the good and toxic ones
    among the removed, and what its filter removes in all orders together
    (`shapley`). The rows of a part grow with the factorial of the filters.
    """
    edges = F.from_json(F.lit(json.dumps(lattice_edges(names))), f"array<{_EDGE}>")
    failed, applied, bit = (F.col(c) for c in ("failed", "applied", "bit"))
    before, now = failed.bitwiseAND(applied) != 0, failed.bitwiseAND(bit) != 0
    among = lambda which, count="documents": F.sum(F.when(which, F.col(count)).otherwise(0))
    by_edge = (
        counts.select("*", F.explode(edges).alias("edge"))
        .select("part", "failed", "documents", "good", "toxic", "edge.*")
        .groupBy("part", "filter", "applied", "bit")
        .agg(
            F.first("orders").alias("orders"),
            F.first("steps").alias("steps"),
            among(~before & ~now).alias("kept"),
            among(~before & now).alias("removed"),
            among(before & now).alias("redundant"),
            among(failed == bit).alias("unique_fails"),
            among(~before & now, "good").alias("good_lost"),
            among(~before & now, "toxic").alias("toxic_lost"),
        )
    )
    over_orders = F.sum(F.col("removed") * F.col("orders")).over(W.partitionBy("part", "filter"))
    figures = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    return by_edge.withColumn("shapley", over_orders).select("part", F.inline("steps"), *figures, "filter")

"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from staybook.operators.components import connected_components
from staybook.llm.near_duplicates import near_duplicates


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def lowest_reachable(nodes, links):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def edited(pick, words, share):
    return [pick.choice("qrst") + str(pick.random()) if pick.random() < share else w for w in words]


@pytest.mark.parametrize("percent", [85, 80])
def test_groups_agree_with_all_pairs(spark, percent):
    pick = random.Random(8)
    word = lambda: pick.choice("abcdefgh") + str(pick.randrange(300))
    docs = []
    for _ in range(12):
        base = [word() for _ in range(pick.choice([3, 40, 150, 700]))]
        copies = [edited(pick, base, pick.choice([0, 0.005, 0.01, 0.02, 0.05])) for _ in range(14)]
        docs += [" ".join(c) for c in copies]
    docs += [None, "", " \n", "a b", "A  B", "b a", "one"] + [" ".join(word() for _ in range(90)) for _ in range(40)]
    pick.shuffle(docs)
    sets = [shingles(d) for d in docs]
    links = [
        (a, b)
        for a in range(len(docs))
        for b in range(a)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    want = lowest_reachable(range(len(docs)), links)
    rows = spark.createDataFrame([(k, d, "x") for k, d in enumerate(docs)], "doc_id long, text string, set_id string")
    got = near_duplicates(rows.repartition(5), percent).collect()
    assert len(links) > 100
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        k: (len(sets[k]), want[k], want[k] == k) for k in range(len(docs))
    }


@pytest.mark.parametrize("percent", [85, 80])
def test_large_group_of_copies_around_the_threshold(spark, percent):
    pick = random.Random(percent)
    base = [f"w{pick.randrange(5000)}" for _ in range(600)]
    docs = []
    for _ in range(1200):
        words = list(base)
        for k in pick.sample(range(600), pick.randrange(4, 41)):
            words[k] = f"x{pick.random()}"
        docs.append(" ".join(words))
    sets = [shingles(d) for d in docs]
    known = {s: k for k, s in enumerate(shingles(" ".join(base)))}
    held = np.zeros((len(docs), len(known)), np.float32)
    for k, own in enumerate(sets):
        held[k, [known[s] for s in own if s in known]] = 1
    both, size = held @ held.T, np.array([len(s) for s in sets])
    links = np.argwhere(np.triu(100 * both >= percent * (size[:, None] + size - both), 1))
    want = lowest_reachable(range(len(docs)), links.tolist())
    got = near_duplicates(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").repartition(5), percent).collect()
    assert 50 < len(links) and len(set(want.values())) > 100
    assert {r.doc_id: r.component_id for r in got} == want


def test_rows_without_id_repeated_rows_and_no_rows(spark):
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (5, "a b c d e f"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicates(docs).collect())
    assert got[2:] == [(3, 3, True), (3, 3, True), (5, 3, False)]
    assert [g[2] for g in got[:2]] == [True, True]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    path = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    other = spark.createDataFrame([(100, 101), (100, 100), (103, 101)], "a long, b long")
    got = dict(connected_components(path.union(other)).collect())
    assert got == {k: 0 for k in range(1, 61)} | {101: 100, 103: 100}

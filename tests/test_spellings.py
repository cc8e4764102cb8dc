"""Spelling groups against a comparison of all pairs."""

from __future__ import annotations

import random
import unicodedata

from staybook.operators.spellings import spelling_clusters


def form(text):
    return " ".join(unicodedata.normalize("NFC", text).lower().split())


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(values):
    names = sorted({v for v in values if v is not None})
    group = {v: v for v in names}
    for a in names:
        for b in names:
            x, y = form(a), form(b)
            if x == y or (min(len(x), len(y)) >= 8 and one_edit(x, y)):
                old, new = group[a], group[b]
                group = {v: new if g == old else g for v, g in group.items()}
    out = set()
    for v in names:
        mine = [w for w in names if group[w] == group[v]]
        if len(mine) > 1:
            out.add((v, values.count(v), min(mine, key=lambda w: (-values.count(w), w))))
    return out


def test_groups_equal_those_of_all_pairs(spark):
    pick = random.Random(3)
    values = ["Pitbull Mix", " Pit Bull Mix", "Pit Bull Mix", "Pit Bull Mix", "Café", "Café", "Pug", "Pig", "", " ", None, "\U0001f415 dog breed", "\U0001f408 dog breed"]
    for _ in range(150):  # short alphabets make many near misses, swapped letters among them
        text = list(pick.choice(["abcabcabc", "abababab", "ccccaaaa", "abcabca"]))
        for _ in range(pick.randrange(4)):
            at = pick.randrange(len(text))
            text[at : at + pick.randrange(2)] = pick.choice(["", "a", "B", "c", "  "])
        values.append("".join(text))
    got = spelling_clusters(spark.createDataFrame([(v,) for v in values], "breed string"), "breed").collect()
    assert len(got) == len({r.breed for r in got})
    assert {tuple(r) for r in got} == expected(values)


def test_no_values(spark):
    assert spelling_clusters(spark.createDataFrame([(None,)], "breed string"), "breed").count() == 0

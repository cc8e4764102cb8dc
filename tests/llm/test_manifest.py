"""The manifest against a tree built in plain Python, run by run."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from staybook.llm.manifest import build_manifest, path_digest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, path string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(nodes):
    """The root, and the siblings above each node, level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(at):
            run = nodes[place // 3 * 3 :][:3]
            paths[k].append(("".join(run[: place % 3]), "".join(run[place % 3 + 1 :])))
            at[k] = place // 3
        nodes = [digest("".join(nodes[k : k + 3])) for k in range(0, len(nodes), 3)]
    return nodes[0], paths


def expected(rows, changed):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted((r for r in rows if r[1] == s), key=lambda r: r[0]) for s in sources}
    trees = {s: tree([leaf(r) for r in members[s]]) for s in sources}
    root, tops = tree([trees[s][0] for s in sources])
    out = {}
    for source, top in zip(sources, tops):
        for row, path in zip(members[source], trees[source][1]):
            folded = leaf(changed(row))
            for before, after in path + top:
                folded = digest(before + folded + after)
            proof = digest("".join(b + a for b, a in path + top))
            out[row[0]] = (leaf(row), trees[source][0], root, proof, folded, folded == root)
    return out


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 1, None: 1}, {None: 5, "": 1, "é": 2, "z": 3, "Z": 4, "hot": 300, "b": 28}])
def test_agrees_with_a_plain_tree(spark, sizes):
    pick = random.Random(len(sizes))
    sources = [s for s, n in sizes.items() for _ in range(n)]
    text = lambda: pick.choice([None, "", "one line", "two\nlines", "é\n\nß"])
    ids = pick.sample(range(-500, 5000), len(sources))
    rows = [(k, s, pick.choice(["en", None]), pick.choice([None, 7]), text(), "clash") for k, s in zip(ids, sources)]
    changed = lambda r: (*r[:4], r[4].replace("\n", "") if r[4] and r[0] % 2 else r[4])
    now = F.when(F.col("doc_id") % 2 != 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    got = build_manifest(spark.createDataFrame(rows, SCHEMA).repartition(7), now).withColumn("path", path_digest(F.col("path")))
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == expected(rows, changed)


def test_repeated_rows_and_no_rows(spark):
    rows = [(None, "a", None, 1, "x", ""), (4, "a", None, 1, "x", ""), (4, "a", None, 1, "x", ""), (4, "a", None, 1, "y", "")]
    got = build_manifest(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 4 and all(r.verified for r in got) and len({r.root for r in got}) == 1
    assert build_manifest(spark.createDataFrame([], SCHEMA)).count() == 0

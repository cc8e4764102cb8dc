"""The audit of filter orders against running every order document by document."""

from __future__ import annotations

import random
import re
from itertools import permutations

from staybook.llm.filter_audit import COPIES, audit_orders, count_failures, lattice_edges

NAMES = ["A", "B", "C", "D", COPIES]


def fails(text, copy):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    capitals = sum("A" <= c <= "Z" for c in text)
    tests = [len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * capitals > 5 * len(text), bool(re.search(r"[#$%&*|]", text)), copy]
    return {name for name, fails in zip(NAMES, tests) if fails}


def expected(docs, labels):
    lowest = {}
    for doc, _, text in docs:
        lowest[text or ""] = min(doc, lowest.get(text or "", doc))
    failed = [(doc, part or "", fails(text or "", lowest[text or ""] < doc)) for doc, part, text in docs]
    out = {}
    for part in {p for _, p, _ in failed}:
        mine = [(doc, f) for doc, p, f in failed if p == part]
        total = dict.fromkeys(NAMES, 0)
        for order in permutations(NAMES):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [doc for doc, f in left if name in f]
                redundant = sum(name in f for _, f in mine) - len(gone)
                left = [(doc, f) for doc, f in left if name not in f]
                total[name] += len(gone)
                good, toxic = (sum(labels.get(doc, (0, 0))[k] == 1 for doc in gone) for k in (0, 1))
                out[part, "".join(order), step] = [len(left), len(gone), redundant, sum(f == {name} for _, f in mine), good, toxic]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(total[order[step - 1]])
    return {key: tuple(row) for key, row in out.items()}


def test_agrees_with_running_every_order(spark):
    pick = random.Random(7)
    texts = [None, "", " \n", "A" * 30, "é " * 60]
    for _ in range(60):
        words = [pick.choice(["Tree", "leaf", "rain", "ÉTÉ", "x" + str(pick.random()), "y" + str(pick.random())]) for _ in range(pick.choice([10, 49, 50, 80]))]
        texts.append(pick.choice([" ", "\t", "\n "]).join(words) + pick.choice(["", "", " #", "|"]))
    docs = [(k, pick.choice(["a", "b", None, "", "hot", "hot"]), pick.choice(texts)) for k in range(300)]
    labels = {k: (pick.choice([0, 1, None]), pick.choice([0, 1])) for k in range(0, 320, 2)}
    counts = count_failures(
        spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, source string, text string, failed string").repartition(5),
        spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int"),
    )
    rows = audit_orders(counts, NAMES).collect()
    assert {tuple(r[:3]): tuple(r[3:10]) for r in rows} == expected(docs, labels)
    assert len(rows) == 600 * len({d[1] or "" for d in docs})


def test_edges_hold_every_order_once_a_step():
    edges = lattice_edges("wxyz")
    assert len(edges) == 4 * 2**3
    assert all(len(e["steps"]) == e["orders"] for e in edges)
    assert sum(e["orders"] for e in edges) == 4 * 24


def test_rows_without_id_repeated_rows_and_no_rows(spark):
    schema = "doc_id long, source string, text string"
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(None, "a", "x"), (None, "b", "x"), (3, "b", "x"), (3, "b", "x")], schema)
    got = sorted(tuple(r) for r in count_failures(docs, labels, {}).collect())
    assert got == [("a", 1, 1, 0, 0), ("b", 0, 1, 0, 0), ("b", 1, 2, 0, 0)]
    assert audit_orders(count_failures(docs.limit(0), labels), NAMES).count() == 0

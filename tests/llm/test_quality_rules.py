"""Text statistics against plain Python, and rules on data whose right answer is known."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from staybook.llm.quality_rules import FEATURES, judge_documents, learn_from_labels, learn_rules, text_statistics


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    covered = {j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(k, k + 8)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))


def test_statistics(spark):
    pick = random.Random(1)
    texts = [None, "", " \n ", "a" * 50, "x y\nx y\n \n x y\nx y", "la " * 30, "é😀 \x85\xa0 # |"]
    texts += ["".join(pick.choice(["a", "b", "cé", "#x"]) + pick.choice(" \n") for _ in range(pick.randrange(70))) for _ in range(40)]
    texts += [" ".join(f"w{k % 17}" for k in range(60)), " ".join(f"w{k}" for k in range(12)) * 2]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    for row in rows.select("doc_id", text_statistics(F.col("text")).alias("s")).collect():
        assert tuple(row.s)[:5] == expected(texts[row.doc_id]), texts[row.doc_id]


def test_rules_find_the_planted_thresholds():
    pick = random.Random(2)
    rows = [{name: pick.random() for name in FEATURES} for _ in range(3000)]
    bad = [r["symbols"] > 0.8 or (r["capitals"] > 0.6 and r["n_words"] <= 0.5) for r in rows]
    rules = learn_rules(rows, bad)
    meets = lambda row, rule: all((row[c.feature] > c.value) == c.above for c in rule)
    wrong = sum(any(meets(row, rule) for rule in rules) != b for row, b in zip(rows, bad))
    assert wrong < 0.04 * len(rows) and len(rules) < 12
    assert learn_rules([], []) == [] and learn_rules(rows, [False] * len(rows)) == []


def test_judges_documents_by_labels(spark):
    pick = random.Random(3)
    prose = lambda: " ".join("".join(pick.choice("abcdefgh") for _ in range(5)) for _ in range(60))
    texts = [(k, prose() if k % 2 else prose().replace("a", "#*")) for k in range(400)] + [(400, None), (401, "few words")]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(300)] + [(900, 1), (None, 0)], "doc_id long, quality int")
    rules = learn_from_labels(documents, labels)
    got = {r.doc_id: r.kept for r in judge_documents(documents, rules).collect()}
    assert sum(got[k] == bool(k % 2) for k in range(300, 400)) >= 97
    assert got[400] is False and got[401] is False
    assert judge_documents(documents.limit(0), learn_from_labels(documents, labels.limit(0))).count() == 0

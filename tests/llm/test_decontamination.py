"""Benchmark matches against a plain search of every window in every document."""

from __future__ import annotations

import random
import re

import pytest

from staybook.llm import decontamination
from staybook.llm.decontamination import decontaminate, find_benchmark_passages

SCHEMA = "doc_id long, text string, n_words string"


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text, items, window=10):
    doc, hit, found = words(text), set(), set()
    for name, item in items:
        item = words(item)
        size = min(window, len(item))
        for i in range(len(item) - size + 1 if item else 0):
            for j in range(len(doc) - size + 1):
                if doc[j : j + size] == item[i : i + size]:
                    hit.update(range(j, j + size))
                    found.add(name or "")
    return len(doc), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 150])
def test_matches_agree_with_a_plain_search(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    pick = random.Random(4)
    vocabulary = ["Ab", "cé", "d9", "é", "x", "The", "zz"]
    text = lambda n: "".join(pick.choice(vocabulary) + pick.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    items = [("10", text(30)), ("9", text(14)), ("2", "ab CÉ zz"), (None, text(11)), ("empty", ""), ("null", None)]
    items += [("9", items[1][1]), ("copy", items[0][1])]
    docs = [text(n) for n in (0, 1, 5, 9, 10, 60, 400)] + [None, "...", items[0][1].upper(), items[1][1] + items[0][1]]
    docs += [text(20) + items[0][1][10:90] + text(20) for _ in range(8)] + [items[1][1]] * 2
    got = find_benchmark_passages(
        spark.createDataFrame([(k, t, "clash") for k, t in enumerate(docs)], SCHEMA),
        spark.createDataFrame(items, "item_id string, text string"),
    ).collect()
    assert len(got) == len(docs)
    clean = decontaminate(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"))
    assert sorted(r.doc_id for r in clean.collect()) == sorted(r.doc_id for r in got if not r.n_hit)
    for row in got:
        assert (row.n_words, row.n_hit, row["items"]) == expected(docs[row.doc_id], items), docs[row.doc_id]
        for match in row.matches:
            same = [words(t)[match.item_word :][: match.length] for name, t in items if (name or "") == match.item_id]
            assert words(docs[row.doc_id])[match.word :][: match.length] in same


def test_a_whole_passage_is_one_match(spark):
    passage = " ".join(f"w{k}" for k in range(40))
    docs = spark.createDataFrame([(1, f"before {passage} after", ""), (2, "other words", "")], SCHEMA)
    items = spark.createDataFrame([(7, passage)], "item_id long, text string")
    first, second = find_benchmark_passages(docs, items).orderBy("doc_id").collect()
    assert [tuple(m) for m in first.matches] == [("7", 0, 1, 40)] and second.matches == []
    assert [tuple(r) for r in decontaminate(docs, items).collect()] == [(2, "other words", "")]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text", "")], SCHEMA)
    none = spark.createDataFrame([], "item_id string, text string")
    assert find_benchmark_passages(docs, none).first().n_hit == 0
    assert find_benchmark_passages(docs.limit(0), none).count() == 0

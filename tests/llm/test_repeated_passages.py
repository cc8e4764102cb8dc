"""Removal of repeated passages against a search of every window in every earlier text."""

from __future__ import annotations

import random

import pytest

from staybook.llm import repeated_passages
from staybook.llm.repeated_passages import remove_repeated_passages


def expected(docs, window):
    """docs: (doc_id, text) by rising doc_id."""
    seen, out = {}, {}
    for doc, text in docs:
        words = (text or "").encode().split()
        gone = set()
        own = [tuple(words[k : k + window]) for k in range(len(words) - window + 1)]
        for k, passage in enumerate(own):
            if seen.get(passage, doc) < doc:
                gone.update(range(k, k + window))
        for passage in own:
            seen.setdefault(passage, doc)
        out[doc] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    return out


@pytest.mark.parametrize("window, common", [(50, repeated_passages.COMMON), (50, 5), (7, 5)])
def test_agrees_with_a_plain_search(spark, monkeypatch, window, common):
    monkeypatch.setattr(repeated_passages, "COMMON", common)
    pick = random.Random(window)
    word = lambda: pick.choice("abcdé") + str(pick.randrange(40))
    passages = [[word() for _ in range(pick.choice([window - 1, window, window + 1, 3 * window, 300]))] for _ in range(12)]
    docs = [None, "", "a b", " ".join(["la"] * 130), "x " + " \n".join(["la"] * 90), "A b c\x1cd"]
    for _ in range(90):
        parts = [pick.choice(passages)[pick.choice([0, 0, 1, 9]) :] if pick.random() < 0.6 else [word() for _ in range(pick.randrange(60))] for _ in range(5)]
        docs.append(pick.choice([" ", "\n", " \t"]).join(sum(parts, [])))
    docs += docs[10:20]
    pick.shuffle(docs)
    rows = spark.createDataFrame([(k, d, "x") for k, d in enumerate(docs)], "doc_id long, text string, removed string")
    got = remove_repeated_passages(rows.repartition(6), window).collect()
    want = expected(list(enumerate(docs)), window)
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == want
    assert all(sum(s.end - s.start for s in r.removed) == r.n_removed for r in got)
    assert sum(n for _, n, _ in want.values()) > 1000


@pytest.mark.parametrize("window", [50, 7])
def test_document_that_repeats_a_partly_shared_block(spark, window):
    pick = random.Random(window)
    docs = []
    for _ in range(20):
        a, b, p, x, y = ([f"w{pick.random()}" for _ in range(n)] for n in (80, 80, window + 10, 70, 70))
        docs += [" ".join(a + p + b), " ".join(x + p + y + x + p + y)]
    rows = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(rows.repartition(6), window).collect()}
    assert got == expected(list(enumerate(docs)), window)


def test_layout_of_what_is_left(spark):
    passage = " ".join(f"p{k}" for k in range(60))
    texts = [passage, f" Über  uns\n\n{passage}\n\nEnd of\tit.\n", f"a\n{passage}", "one\n two", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in remove_repeated_passages(docs, keep_layout=True).collect()}
    assert got == {0: passage, 1: " Über  uns\n\nEnd of\tit.\n", 2: "a", 3: "one\n two", 4: None}


def test_rows_without_id_and_no_rows(spark):
    text = " ".join(f"w{k}" for k in range(80))
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (9, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(docs).collect())
    assert got == [(0, 0), (4, 0), (4, 0), (9, 80)]
    assert remove_repeated_passages(docs.limit(0)).count() == 0

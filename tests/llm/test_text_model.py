"""Token counts and the base score against plain Python, and the model's probabilities as such."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from staybook.llm import text_model
from staybook.llm.text_model import CLASSES, ROWS, score_texts


def split(text):
    return [w.lower() for w in (text or "").encode().split()] + ["end"]


def corpus():
    pick = random.Random(7)
    tongues = [[f"{c}{k}" for k in range(12)] for c in "aB"]
    text = lambda: " ".join(pick.choice(words) if pick.random() < 0.5 else words[0] for words in [pick.choice(tongues)] for _ in range(pick.randrange(5, 80)))
    return [text() for _ in range(600)] + [None, "", "new words only", "Ab\x1cc é"]


def check(spark, texts, train):
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, score string")
    got = score_texts(rows, rows.filter(f"doc_id < {train}")).collect()
    counts = Counter(w for t in texts[:train] for w in split(t))
    total = sum(counts.values())
    for row in got:
        own = split(texts[row.doc_id])
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9, abs_tol=1e-9)
        assert row.score < 0
    assert len(got) == len(texts)
    return got


def test_counts_and_gain_on_unseen_texts(spark, monkeypatch):
    texts = corpus()
    for frequent in (text_model.FREQUENT, 50):  # with all tokens at hand, and with most of them joined
        monkeypatch.setattr(text_model, "FREQUENT", frequent)
        got = check(spark, texts, 500)
        new = [r for r in got if 500 <= r.doc_id < 600]
        assert sum(r.score for r in new) > 0.97 * sum(r.base_score for r in new)


def test_nothing_to_train_on(spark):
    check(spark, ["a b", None], 0)


def test_class_chances_add_up():
    found = text_model.tokens(pa.array(["a b c a", None, "b"]))
    assert found.first.tolist() == [0, 5, 6, 8]
    weights = np.random.default_rng(1).normal(size=(ROWS, CLASSES)).astype(np.float32)
    chances = text_model._class_chances(weights, found.contexts())
    assert chances.shape == (8, CLASSES) and np.allclose(chances.sum(axis=1), 1, atol=1e-5)

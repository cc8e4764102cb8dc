"""The whole pipeline on documents made up for this test, each with one thing to decide."""

from __future__ import annotations

import os
import random

import numpy as np

import corpus_pipeline
from staybook.llm.piece_tokens import PieceModel, load_model


def test_each_stage_decides(spark, tmp_path):
    pick = random.Random(9)
    text = lambda n: " ".join("".join(pick.choice(["ka", "lo", "mi", "tu", "ren"]) for _ in range(3)) for _ in range(n))
    clean, passage, question = [text(80) + "\n" + text(30) for _ in range(30)], text(60), text(12)
    docs = dict(enumerate(clean))
    docs |= {100: "123 456", 101: None, 102: clean[3] + " more", 103: passage + " " + text(40), 105: text(70) + f" {question} " + text(50), 106: text(20)}
    tail = text(45)
    docs |= {104: f"{tail} {passage}", 107: clean[4]}
    docs[108] = f"{clean[5]} {text(25)}"  # shares 106 of 131 shingles with its source
    rows = [(k, t, "aa" if k % 3 else None, "s", len(t or "")) for k, t in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == {*range(30), 103, 104, 106}
    assert all(got[k].text == clean[k] and got[k].n_chars == len(clean[k]) for k in range(30))
    assert (got[104].text, got[104].n_chars) == (tail, len(tail))
    model = PieceModel(load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    assert all(model.decode(np.frombuffer(r.ids, "<u4").tolist()) == r.text for r in got.values())

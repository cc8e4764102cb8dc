"""Languages of unseen texts, and the error correction of the codes."""

from __future__ import annotations

import random

import numpy as np

from staybook.llm import language_id
from staybook.llm.language_id import codewords, identify_languages, keep_identified, train

SYLLABLES = {"aa": "ka lo mi tu ren", "bb": "sch ung ver ß ich", "cc": "ção lh es os mu", "dd": "на ко ря ты вер", "ee": "xi qu zh ang wo", "ff": "ea th ing he wh"}


def text(pick, lang, words=30):
    return " ".join("".join(pick.choice(SYLLABLES[lang].split()) for _ in range(pick.randrange(1, 4))) for _ in range(words))


def test_unseen_texts(spark):
    pick = random.Random(6)
    rows = [(k, text(pick, lang), lang, "x") for k, lang in enumerate(list(SYLLABLES) * 30)] + [(900, None, "aa", ""), (901, "abc", None, "")]
    schema = "doc_id long, text string, lang string, score string"
    model = train(spark.createDataFrame(rows, schema))
    new = [(k, text(pick, lang, 8), lang, "") for k, lang in enumerate(list(SYLLABLES) * 20)]
    odd = [(-1, None, "", ""), (-2, "", "", ""), (-3, "12 !? 😀", "", "")]
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame(new + odd, schema), model).collect()}
    assert sum(got[k].lang_pred == lang for k, _, lang, _ in new) >= 118
    assert all(got[k].lang_pred == "und" and got[k].score == 0 and got[k].ambiguous for k in (-1, -2, -3))
    assert all(0 <= r.score <= 1 for r in got.values())
    assert keep_identified(spark.createDataFrame(new + odd, schema), model).filter("doc_id < 0").count() == 0


def test_rare_languages_are_learned(spark, monkeypatch):
    monkeypatch.setattr(language_id, "TRAINING_ROWS", 20)
    pick = random.Random(3)
    rows = [(text(pick, "aa"), "aa") for _ in range(2000)] + [(text(pick, lang), lang) for lang in ("bb", "cc", "dd")]
    rows += [(text(pick, "ee"), "ee")] * 500
    assert train(spark.createDataFrame(rows, "text string, lang string")).languages == ["aa", "bb", "cc", "dd", "ee"]


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "text string, lang string")
    assert identify_languages(spark.createDataFrame([("abc",)], "text string"), train(none)).first().lang_pred == "und"
    one = spark.createDataFrame([("abc", "aa")], "text string, lang string")
    assert identify_languages(one, train(one)).first().lang_pred == "aa"


def test_codewords_stay_apart():
    for n in (2, 4, 6, 30):
        code = codewords(n)
        distances = (code.shape[1] - code @ code.T) / 2
        assert distances[~np.eye(n, dtype=bool)].min() >= min(3, 2 ** (n - 2))

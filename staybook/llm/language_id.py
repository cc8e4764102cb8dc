"""Identifies languages with error-correcting output codes.

Every language has a codeword. For each of its bits a binary classifier over
hashed byte trigrams tells the languages with a 1 from those with a 0. A text
gets the language whose codeword costs least, every bit weighing by how sure
its classifier is, so single wrong bits are corrected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staybook.llm.textmap import filter_texts, with_text_columns
from staybook.llm.wordscan import CHUNK_BYTES

UNKNOWN = "und"
FEATURES = 1 << 14
#: Labelled documents of each language that the classifiers are fitted on. Of a
#: language with more, about as many are taken, chosen by a hash.
TRAINING_ROWS = 5_000
TRAINING_TASKS = 16
#: Texts whose best language is less likely than this are ambiguous.
SURE = 0.5

_LETTERS = np.full(256, 32, np.uint32)
_LETTERS[65:91] = _LETTERS[97:123] = range(97, 123)
_LETTERS[128:] = range(128, 256)


def _features(text: str) -> np.ndarray | None:
    """How often each trigram place is met; only letters count. None for a text without letters."""
    data = _LETTERS[np.frombuffer(f" {text} ".encode(), np.uint8)]
    if not (data != 32).any() or not (((data > 32) & (data < 128)).any() or any(map(str.isalpha, text))):
        return None
    counts = np.zeros(FEATURES, np.int64)
    for start in range(0, len(data), CHUNK_BYTES):
        part = data[start : start + CHUNK_BYTES + 2]
        part = part[np.r_[True, (part[1:] != 32) | (part[:-1] != 32)]]
        grams = (part[:-2] | part[1:-1] << np.uint32(8) | part[2:] << np.uint32(16)) * np.uint32(0x9E3779B1)
        counts += np.bincount(grams >> np.uint32(18), minlength=FEATURES)
    return counts


def codewords(languages: int) -> np.ndarray:
    """A code of -1 and 1 with a row for each language; the best of many random ones by its closest pair."""
    if languages < 2:
        return np.zeros((languages, 0))
    if languages <= 5:
        bits = np.arange(1, 1 << (languages - 1))
        return np.stack([((bits >> k) & 1) * 2.0 - 1 for k in range(languages)])
    pick, best, distance = np.random.default_rng(0), None, -1
    for _ in range(200):
        code = pick.choice([-1.0, 1.0], (languages, 12 + 3 * languages.bit_length()))
        closest = ((code.shape[1] - code @ code.T) / 2 + np.eye(languages) * code.shape[1]).min()
        if closest > distance and (np.abs(code.sum(axis=0)) < languages).all():
            best, distance = code, closest
    return best


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and how likely it is among the known ones."""
        counts = _features(text) if text else None
        if counts is None or not self.languages:
            return UNKNOWN, 0.0
        # The log odds of a whole text grow with its length; the root tempers them.
        odds = counts @ self.weights / np.sqrt(max(1, counts.sum()))
        cost = np.logaddexp(0, -self.code * odds).sum(axis=1)
        chance = np.exp(cost.min() - cost)
        best = int(cost.argmin())
        return self.languages[best], float(chance[best] / chance.sum())


def train(labelled: DataFrame) -> LanguageModel:
    """Fits the classifiers on `text` and `lang`; rows without a language are left out.

    Every language has its own sample, so a rare one is learned in a corpus of any size.
    """
    labelled = labelled.filter("lang IS NOT NULL").select("text", F.col("lang").cast("string"))
    place = F.pmod(F.xxhash64("text", "lang"), F.lit(1 << 30))
    # The lowest place is always in, also where a language has many copies of a few texts.
    lowest = F.min(F.when(F.col("text").rlike(r"\p{L}"), place))
    limits = labelled.groupBy("lang").agg(F.greatest(F.lit(TRAINING_ROWS) / F.count("*") * (1 << 30), lowest).alias("limit"))
    chosen = labelled.join(F.broadcast(limits), "lang").filter(place <= F.col("limit")).select("text", "lang")

    def count(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
                if (found := _features(text.as_py() or "")) is not None:
                    sums[lang] = sums.get(lang, 0) + found / found.sum()
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["lang", "sums"])

    totals: dict[str, np.ndarray] = {}
    for lang, sums in chosen.repartition(TRAINING_TASKS).mapInArrow(count, "lang string, sums binary").collect():
        totals[lang] = totals.get(lang, 0) + np.frombuffer(sums)
    languages = sorted(totals)
    code = codewords(len(languages))
    shares = np.array([totals[x] / totals[x].sum() for x in languages]).reshape(-1, FEATURES) + 1e-5
    sides = [np.log((code == side).astype(float).T @ shares / np.maximum(1, (code == side).sum(axis=0))[:, None]) for side in (1, -1)]
    return LanguageModel(languages, code, (sides[0] - sides[1]).T)


def identify_languages(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Adds `lang_pred`, its `score` from 0 to 1, and `ambiguous` for texts that fit no language clearly.

    Texts without a letter, nulls among them, are `und` with a score of 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list[pa.Array]:
        found = [shared.value.predict(t.as_py()) for t in texts]
        scores = pa.array([score for _, score in found], pa.float64())
        return [pa.array([lang for lang, _ in found], pa.string()), scores, pc.less(scores, SURE)]

    return with_text_columns(documents, text, compute, "lang_pred string, score double, ambiguous boolean")


def keep_identified(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The documents whose language is clear, with their columns unchanged."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    sure = lambda texts: pa.array([shared.value.predict(t.as_py())[1] >= SURE for t in texts], pa.bool_())
    return filter_texts(documents, text, sure)

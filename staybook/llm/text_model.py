"""Scores texts with a hashed maximum-entropy language model.

Every token belongs to one of a fixed number of classes. A softmax over the
classes, fed by the tokens before (single, as a pair, and with gaps), gives the
class of the next token; within its class a token has its share of the counts.
The softmax has a fixed size and is trained by gradients summed over the whole
corpus. Token counts grow with the corpus: frequent tokens go to every task,
their number being bounded by their frequency, all others meet the documents in
a join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staybook.llm.textmap import with_text_columns
from staybook.llm.wordscan import SPACES, alphabet, mix, pieces, scan
from staybook.session import reliable_checkpoint

WORDS = alphabet(SPACES, lower=True)
CLASSES = 32
ROWS = 1 << 13
#: Gradient updates; each is summed over its own part of the training documents.
UPDATES = 3
#: A token with at least one in this many occurrences is frequent, so no more than this many are.
FREQUENT = 1 << 20
END, START = np.uint64(1), np.uint64(2)
_BLOCKS = 32
_TOKENS = 1 << 14


@dataclass(frozen=True)
class Tokens:
    """Tokens of several texts, each followed by an end token, with the softmax rows of their contexts."""

    hashes: np.ndarray
    first: np.ndarray

    def contexts(self) -> np.ndarray:
        """Rows per token: one for all, the last token, the last two together, the second and the third last."""
        place = np.arange(len(self.hashes)) - np.repeat(self.first[:-1], np.diff(self.first))
        last = [np.where(place >= k, np.roll(self.hashes, k), START) for k in (1, 2, 3)]
        keys = [last[0], last[0] * np.uint64(3) + last[1], last[1] ^ np.uint64(5), last[2] ^ np.uint64(7)]
        return np.stack([np.zeros(len(place), np.int64)] + [(mix(k) % np.uint64(ROWS - 1)).astype(np.int64) + 1 for k in keys])

    def classes(self) -> np.ndarray:
        return token_class(self.hashes)


def token_class(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes ^ np.uint64(11)) % np.uint64(CLASSES)).astype(np.int64)


def tokens(texts: pa.Array) -> Tokens:
    words = scan(texts, WORDS)
    return Tokens(np.insert(words.hashes, words.first[1:], END), words.first + np.arange(len(words.first)))


def _class_chances(weights: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    logits = weights[contexts[0]]
    for rows in contexts[1:]:
        logits += weights[rows]
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def _gradient(weights):
    """Sums per softmax row and class: what was met, and what the weights expect."""

    def run(batches):
        met, expected = np.zeros(ROWS * CLASSES), np.zeros((CLASSES, ROWS))
        for batch in pieces(batches, 0):
            found = tokens(batch.column(0))
            contexts, classes = found.contexts(), found.classes()
            for start in range(0, len(classes), _TOKENS):
                part = contexts[:, start : start + _TOKENS]
                chances = np.ascontiguousarray(_class_chances(weights.value, part).T)
                for rows in part:
                    met += np.bincount(rows * CLASSES + classes[start : start + _TOKENS], minlength=len(met))
                    for k in range(CLASSES):
                        expected[k] += np.bincount(rows, chances[k], ROWS)
        sums = np.stack([met.reshape(ROWS, CLASSES), expected.T]).astype(np.float32)
        blocks = [np.ascontiguousarray(x).tobytes() for x in np.split(sums, _BLOCKS, axis=1)]
        yield pa.RecordBatch.from_arrays([pa.array(range(_BLOCKS), pa.int32()), pa.array(blocks, pa.binary())], ["block", "sums"])

    return run


def _add_up(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_py(), np.float32).astype(np.float64) for x in table["sums"])
    return table.slice(0, 1).set_column(table.schema.get_field_index("sums"), "sums", pa.array([total.astype(np.float32).tobytes()]))


def train_classes(texts: DataFrame) -> np.ndarray:
    """The softmax weights, learned from the column `text` of all rows.

    Each update moves the weights by the gradient relative to what was expected,
    on a log scale and divided among the rows that act together, which keeps it
    stable without a step size.
    """
    weights = np.zeros((ROWS, CLASSES), np.float32)
    for update in range(UPDATES):
        part = texts.filter(F.pmod(F.xxhash64("text"), F.lit(UPDATES)) == update).select("text")
        shared = texts.sparkSession.sparkContext.broadcast(weights)
        sums = part.mapInArrow(_gradient(shared), "block int, sums binary").withColumn("part", F.spark_partition_id() % 64)
        for keys in (["block", "part"], ["block"]):  # in two steps, so no task adds up the sums of all others
            sums = sums.groupBy(*keys).applyInArrow(_add_up, sums.schema)
        found = {row.block: np.frombuffer(row.sums, np.float32).reshape(2, -1, CLASSES) for row in sums.collect()}
        if found:
            met, expected = np.concatenate([found[k] for k in range(_BLOCKS)], axis=1)
            weights = weights + np.log((met + 1) / (expected + 1)).astype(np.float32) / 5
    return weights


def count_tokens(texts: DataFrame) -> DataFrame:
    """How often each token stands in the column `text`: columns `token` (a hash) and `n`."""

    def run(batches):
        for batch in pieces(batches, 0):
            found, n = np.unique(tokens(batch.column(0)).hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["token", "n"])

    return texts.select("text").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def _lookup(hashes: np.ndarray, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Counts of the frequent tokens, 0 for all others."""
    known, counts = frequent
    if not len(known):
        return np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, counts[at], 0)


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probability of each text under a model of the texts in `training`.

    A text's tokens are its words, A-Z as a-z, and one end. Returns the columns of
    `documents` but for `text`, and `n_tokens`, `n_known` (tokens seen in
    training), `train_tokens`, `base_score` (by smoothed token counts alone) and
    `score` (by the whole model). A null text is an empty one. `doc_id` must name
    a document; rows that repeat one get the same scores.
    """
    session = documents.sparkSession
    counts = reliable_checkpoint(count_tokens(training))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    table = counts.filter(F.col("n") >= max(1, total / FREQUENT)).toArrow()
    known = table["token"].to_numpy().view(np.uint64)
    order = np.argsort(known)
    frequent = session.sparkContext.broadcast((known[order], table["n"].to_numpy()[order]))

    def class_of(batches):
        for batch in batches:
            found = token_class(batch.column(0).to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), batch.column(1)], ["class", "n"])

    sizes = np.ones(CLASSES)
    for row in counts.mapInArrow(class_of, "class int, n long").groupBy("class").agg(F.sum("n"), F.count("*")).collect():
        sizes[row[0]] += row[1] + row[2]
    model = session.sparkContext.broadcast((train_classes(training), np.log10(sizes)))

    def contexts(texts: pa.Array) -> list[pa.Array]:
        """Per text: tokens, frequent ones, their log counts, and the log probability of all classes."""
        found, (weights, log_sizes) = tokens(texts), model.value
        rows, classes = found.contexts(), found.classes()
        chance = np.empty(len(classes))
        for start in range(0, len(classes), _TOKENS):
            part = slice(start, start + _TOKENS)
            own = classes[part]
            chance[part] = np.log10(_class_chances(weights, rows[:, part])[np.arange(len(own)), own] + 1e-30) - log_sizes[own]
        n = _lookup(found.hashes, frequent.value)
        add = lambda values: np.add.reduceat(values, found.first[:-1]) if len(texts) else values[:0]
        return [pa.array(x) for x in (np.diff(found.first), add((n > 0).astype(np.int64)), add(np.log10(n + 1.0)), add(chance))]

    def rare(batches):
        """Each text's other tokens, and one row with token 0 to count the rows of a doc_id."""
        for batch in pieces(batches, 1):
            found = tokens(batch.column(1))
            row = np.repeat(np.arange(batch.num_rows), np.diff(found.first))
            others = _lookup(found.hashes, frequent.value) == 0
            row, token = np.r_[row[others], np.arange(batch.num_rows)], np.r_[found.hashes[others], np.zeros(batch.num_rows, np.uint64)]
            _, at, times = np.unique(mix(token ^ mix(row.astype(np.uint64))), return_index=True, return_counts=True)
            ids = batch.column(0).take(pa.array(row[at]))
            yield pa.RecordBatch.from_arrays([ids, pa.array(token[at].view(np.int64)), pa.array(times, pa.int32())], ["doc_id", "token", "times"])

    scored = with_text_columns(documents, "text", lambda t: [pa.nulls(len(t), pa.string()), *contexts(t)], "text string, n_tokens long, n_known long, counted double, placed double")
    tail = counts.filter(F.col("n") < max(1, total / FREQUENT))
    others = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(rare, "doc_id long, token long, times int")
    # Every document has a row with token 0, so these are spread by document instead.
    is_token = F.col("token") != 0
    key = F.when(is_token, F.col("token")).otherwise(F.xxhash64("doc_id"))
    sums = (
        others.join(tail.select(F.col("token").alias("known"), "n"), key == F.col("known"), "left")
        .groupBy("doc_id")
        .agg(
            F.sum(F.when(~is_token, F.col("times"))).alias("copies"),
            F.sum(F.when(is_token & F.col("n").isNotNull(), F.col("times"))).alias("more_known"),
            F.sum(F.when(is_token, F.col("times") * F.log10(F.col("n") + 1))).alias("more_counted"),
        )
        .select("doc_id", *(F.coalesce(F.col(c) / F.col("copies"), F.lit(0.0)).alias(c) for c in ("more_known", "more_counted")))
    )
    named = scored.drop("text").withColumnRenamed("doc_id", "_doc").join(sums, F.col("_doc").eqNullSafe(sums.doc_id), "left")
    counted = F.col("counted") + F.col("more_counted")
    kept = [F.col("_doc" if c == "doc_id" else c).alias(c) for c in documents.columns if c not in ("text", "n_tokens", "n_known", "counted", "placed", "train_tokens", "base_score", "score")]
    return named.select(
        *kept,
        "n_tokens",
        (F.col("n_known") + F.round("more_known").cast("long")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * F.lit(float(np.log10(total + distinct + 1)))).alias("base_score"),
        (counted + F.col("placed")).alias("score"),
    )

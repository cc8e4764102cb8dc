"""Judges documents by a learned list of rules over their text statistics.

Rules are learned from labelled documents by sequential covering: a rule is a
conjunction of thresholds, grown on one part of the labelled rows until it
singles out bad documents, cut back on the other part, and the rows it covers
are set aside before the next one. Statistics and rules are column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staybook.llm.columns import bind

WINDOW = 8
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Labelled documents that rules are learned from, chosen by a hash of their id.
TRAINING_ROWS = 20_000
FEATURES = ("n_words", "word_length", "symbols", "capitals", "repeated_lines", "repeated_words", "distinct_words")


def _repeated_words(words: Column) -> Column:
    """Words, given as hashes, inside runs of WINDOW words that the text has more than once."""

    def covered(hashes: Column) -> Column:
        places = F.sort_array(F.transform(hashes, lambda h, k: F.struct(h.alias("hash"), k.alias("at"))))
        same = lambda rows, k, x: F.coalesce(F.get(rows, k)["hash"] == x["hash"], F.lit(False))
        found = bind(places, lambda rows: F.filter(rows, lambda x, k: same(rows, k - 1, x) | same(rows, k + 1, x)))
        starts = F.sort_array(F.transform(found, lambda x: x["at"]))
        gaps = bind(starts, lambda s: F.transform(s, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(s, k + 1) - at, F.lit(WINDOW)))))
        return F.aggregate(gaps, F.lit(0), lambda a, b: a + b)

    windows = F.when(
        F.size(words) >= WINDOW,
        F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1), lambda k: F.xxhash64(F.slice(words, k, WINDOW))),
    )
    repeated = bind(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)))
    return F.coalesce(repeated, F.lit(0))


def text_statistics(text: Column) -> Column:
    """Counts of one text, as a struct; a null text is an empty one.

    `word_chars`: characters in words. `n_dup_lines`: lines with a word that equal
    an earlier line. `n_repeat_words`: words in 8-word runs found at least twice.
    """
    text = F.coalesce(text, F.lit(""))
    without = lambda letters: F.length(text) - F.length(F.translate(text, letters, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\x0b\f\r", "")) > 0)
    counts = lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        (F.length(text) - without(" \t\n\x0b\f\r")).cast("long").alias("word_chars"),
        without(SYMBOLS).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(words).cast("long").alias("n_repeat_words"),
        without(CAPITALS).cast("long").alias("n_capitals"),
        F.size(F.array_distinct(words)).cast("long").alias("n_distinct_words"),
    )
    spaced = F.split(F.translate(text, "\t\n\x0b\f\r", "     "), " ")
    return bind(F.transform(F.filter(spaced, lambda word: word != ""), lambda word: F.xxhash64(word)), counts)


def features() -> dict[str, Column]:
    """What rules look at, from the columns of `text_statistics`."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    shares = [F.col("n_words"), chars / words, F.col("n_symbols") / chars, F.col("n_capitals") / chars]
    shares += [F.col(name) / words for name in ("n_dup_lines", "n_repeat_words", "n_distinct_words")]
    return {name: share.cast("double") for name, share in zip(FEATURES, shares)}


@dataclass(frozen=True)
class Threshold:
    feature: str
    above: bool
    value: float


def _conditions(rows: list[dict[str, float]], steps: int) -> dict[Threshold, int]:
    """Thresholds at even ranks of each feature, with the rows that meet them as the bits of an integer."""
    out, everything = {}, (1 << len(rows)) - 1
    for feature in FEATURES:
        order = sorted(range(len(rows)), key=lambda k: rows[k][feature])
        values = sorted({rows[order[len(order) * k // steps]][feature] for k in range(steps)})
        low, at = 0, 0
        for value in values:
            while at < len(order) and rows[order[at]][feature] <= value:
                low |= 1 << order[at]
                at += 1
            out[Threshold(feature, False, value)] = low
            out[Threshold(feature, True, value)] = everything & ~low
    return out


def learn_rules(rows: list[dict[str, float]], bad: list[bool], steps: int = 40, most: int = 30) -> list[list[Threshold]]:
    """Ordered conjunctions that single out bad rows, best first; none if there is nothing to tell apart.

    Two rows in three grow a rule, the third prunes it. Learning ends when a
    pruned rule would reject at least as many good rows as bad ones.
    """
    masks = _conditions(rows, steps) if rows else {}
    target = sum(1 << k for k, b in enumerate(bad) if b)
    left = (1 << len(rows)) - 1
    pruning = sum(1 << k for k in range(2, len(rows), 3))
    rules: list[list[Threshold]] = []
    while len(rules) < most and left & target:
        rule, covered = [], left & ~pruning
        while covered & ~target and len(rule) < 4:
            hits, size = (covered & target).bit_count(), covered.bit_count()
            if not hits:
                break
            before = log2(hits / size)

            def gain(condition: Threshold) -> float:
                rest = covered & masks[condition]
                good = (rest & target).bit_count()
                return good * (log2(good / rest.bit_count()) - before) if good else 0.0

            best = max(masks, key=gain)
            if gain(best) <= 0:
                break
            rule.append(best)
            covered &= masks[best]

        def worth(length: int) -> float:
            met = left & pruning
            for condition in rule[:length]:
                met &= masks[condition]
            hits = (met & target).bit_count()
            return (2 * hits - met.bit_count()) / (met.bit_count() + 2)

        if not rule or worth(best_length := max(range(1, len(rule) + 1), key=worth)) <= 0:
            break
        rules.append(rule[:best_length])
        met = left
        for condition in rules[-1]:
            met &= masks[condition]
        left &= ~met
    return rules


def first_rule(rules: list[list[Threshold]]) -> Column:
    """The number of the first rule that a row meets, from 1; null if it meets none."""
    values, out = features(), F.lit(None).cast("int")
    for number in range(len(rules), 0, -1):
        met = F.lit(True)
        for c in rules[number - 1]:
            met &= values[c.feature] > c.value if c.above else values[c.feature] <= c.value
        out = F.when(met, F.lit(number)).otherwise(out)
    return out


def learn_from_labels(documents: DataFrame, labels: DataFrame) -> list[list[Threshold]]:
    """Learns rules from documents labelled `quality` 0 (bad) or 1, at most TRAINING_ROWS of them."""
    chosen = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "quality")), "doc_id")
    measured = texts.select("doc_id", "quality", text_statistics(F.col("text")).alias("s")).select("doc_id", "quality", "s.*")
    rows = measured.select("doc_id", "quality", *(c.alias(n) for n, c in features().items())).collect()
    rows.sort(key=lambda r: (hash((r.doc_id, 7)), r.quality))
    return learn_rules([{name: r[name] for name in FEATURES} for r in rows], [r.quality == 0 for r in rows])


def judge_documents(documents: DataFrame, rules: list[list[Threshold]]) -> DataFrame:
    """Statistics and verdict of every document.

    `base_failed`: fewer than 20 words, or more than 30 % of them in repeated
    runs. `rule` is the number of the first learned rule that rejects the
    document, and `kept` is true where neither rejects it. A null text has no
    words and fails.
    """
    rows = documents.select("doc_id", text_statistics(F.col("text")).alias("s")).select("doc_id", "s.*")
    rows = rows.withColumn("base_failed", F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words"))
    return rows.withColumn("rule", first_rule(rules)).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())

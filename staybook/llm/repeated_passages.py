"""Removes passages that repeat an earlier document, by factoring texts against each other.

Every document is parsed into phrases that occur in the documents before it, as
a relative Lempel-Ziv parse does with a reference text. Phrases are cut where
the words themselves say so, so equal passages are cut alike wherever they
stand, and all documents together are the indexed reference. Phrases found
earlier join into factors; where a factor ends, the windows that reach over its
boundary are looked up one by one, which gives its exact first and last word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staybook.llm.textmap import with_text_columns
from staybook.llm.wordscan import SPACES, Words, alphabet, mix, runs, scan

WORDS = alphabet(SPACES)
WINDOW = 50
#: Words of the run that marks a phrase.
MARK = 20
#: The most common phrases and windows are looked up in every task, so that no task gets all rows of one.
COMMON = 1_000

PHRASE = "struct<mark: long, content: long, start: int, size: int, again: array<int>>"


def _windows(words: Words, window: int) -> np.ndarray:
    """First words of all windows that lie within one text."""
    stops = np.repeat(words.first[1:], words.counts())
    starts = np.arange(len(stops))
    return starts[starts + window <= stops]


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def phrases(texts: pa.Array, window: int = WINDOW, mark: int = MARK) -> list[pa.Array]:
    """Cuts each text into phrases: neighbouring windows whose lowest-hashed run of words is the same one.

    `start` is a phrase's first window, `size` the number of its windows, and
    `content` a hash of all words the windows cover. A phrase that stands in a
    text several times is listed once, with its other first windows in `again`;
    for most phrases that is null.
    """
    words = scan(texts, WORDS)
    starts = _windows(words, window)
    marks = runs(words.hashes, mark)
    if len(starts):
        low = np.uint64((1 << 32) - 1)
        ranked = _lowest((marks & ~low) | np.arange(len(marks), dtype=np.uint64), window - mark + 1)
        chosen = (ranked[starts] & low).astype(np.int64)
        heads = np.flatnonzero(np.r_[True, np.diff(chosen) != 0])
    else:
        chosen = heads = starts
    sizes = np.diff(np.r_[heads, len(starts)])
    whole = np.r_[np.zeros(1, np.uint64), np.cumsum(mix(runs(words.hashes, window)[starts]))]
    content = mix(mix(whole[heads + sizes] - whole[heads]) ^ sizes.astype(np.uint64))
    text = np.searchsorted(words.first, starts[heads], "right") - 1
    order = np.lexsort((content, text))
    new = np.flatnonzero(np.r_[True, (np.diff(text[order]) != 0) | (np.diff(content[order]) != 0)][: len(order)])
    one = order[new]
    places = (starts[heads] - words.first[text])[order]
    times = np.diff(np.r_[new, len(order)])
    ends = np.r_[0, np.cumsum(times - 1)]
    others = pa.array(np.delete(places, new), pa.int32())
    fields = {
        "mark": pa.array(marks[chosen[heads]][one].view(np.int64)),
        "content": pa.array(content[one].view(np.int64)),
        "start": pa.array(places[new], pa.int32()),
        "size": pa.array(sizes[one], pa.int32()),
        "again": pa.ListArray.from_arrays(pa.array(ends, pa.int32(), mask=np.r_[times == 1, False]), others),
    }
    ends = np.searchsorted(text[one], np.arange(len(texts) + 1))
    return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(list(fields.values()), list(fields)))]


def _boundary_windows(window: int):
    """Hashes of the windows in the phrases that `open` lists for each text."""

    def run(batches):
        for batch in batches:
            batch = batch.filter(batch.column("open").is_valid())
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                words = scan(row.column("text"), WORDS)
                hashes = runs(words.hashes, window)
                spans = row.column("open").flatten()
                at = _expand(spans.field("start").to_numpy(), spans.field("size").to_numpy(), len(hashes))
                doc = np.full(len(at), row.column("doc_id")[0].as_py())
                yield pa.RecordBatch.from_arrays([pa.array(hashes[at].view(np.int64)), pa.array(doc), pa.array(at, pa.int32())], ["hash", "doc_id", "start"])

    return run


def _expand(starts: np.ndarray, sizes: np.ndarray, limit: int) -> np.ndarray:
    inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = np.repeat(starts, sizes).astype(np.int64) + inner
    return np.unique(at[at < limit])


def _cut(text: str | None, spans: list[list[int]]) -> str | None:
    """The text without the words of each span and the white space after them, or before them at its end."""
    if not spans:
        return text
    data, keep, last = text.encode(), [], 0
    starts = [*scan(pa.array([text]), WORDS).starts.tolist(), len(data)]
    for start, end in spans:
        keep.append(data[last : starts[start]])
        last = starts[end]
    left = b"".join([*keep, data[last:]])
    return (left.rstrip(SPACES) if spans[-1][1] == len(starts) - 1 else left).decode()


def _without(window: int, keep_layout: bool):
    """Drops the words that the repeated windows of each text cover."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def run(batches):
        for batch in batches:
            texts, repeated = batch.column("text"), batch.column("repeated")
            totals, removed, kept, spans = [], [], [], []
            for k in range(batch.num_rows):
                text = texts[k].as_py()
                words = (text or "").encode().split()
                gone = np.zeros(len(words) + 1, np.int64)
                if repeated[k].is_valid:
                    found = repeated[k].values
                    at = _expand(found.field("start").to_numpy(), found.field("size").to_numpy(), max(0, len(words) - window + 1))
                    gone[at] += 1
                    np.subtract.at(gone, at + window, 1)
                covered = np.cumsum(gone[:-1]) > 0
                edges = np.flatnonzero(np.diff(np.r_[False, covered, False])).reshape(-1, 2).tolist()
                totals.append(len(words))
                removed.append(int(covered.sum()))
                if keep_layout:
                    kept.append(_cut(text, edges))
                else:
                    ends = [0, *(end for _, end in edges)], [*(start for start, _ in edges), len(words)]
                    kept.append(b" ".join(w for start, end in zip(*ends) for w in words[start:end]).decode())
                spans.append([{"start": start, "end": end} for start, end in edges])
            out = {"text": pa.array(kept, pa.string()), "n_words": pa.array(totals, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "removed": pa.array(spans, kind)}
            others = {name: c for name, c in zip(batch.schema.names, batch.columns) if name not in ("text", "repeated")}
            yield pa.RecordBatch.from_pydict(others | out)

    return run


def _places(phrase: str = "") -> Column:
    """The first windows of a phrase at all its places, a row for each."""
    return F.explode(F.concat(F.array(phrase + "start"), F.coalesce(phrase + "again", F.array().cast("array<int>")))).alias("start")


def _repeats(rows: DataFrame, firsts: DataFrame, key: str) -> DataFrame:
    """The rows whose key an earlier document has: `firsts` holds the first document and the number of rows `n` of each key.

    Rows with one of the COMMON most frequent keys find it without a shuffle and
    are then spread by document; all others meet their key in a join.
    """
    # The filter on nulls, which the join would add, lets both uses share one shuffle.
    firsts = firsts.filter(F.col(key).isNotNull() & (F.col("n") > 1))
    common = firsts.orderBy(F.desc("n")).limit(COMMON).select(key, F.col("first").alias("common"))
    rows = rows.join(F.broadcast(common), key, "left")
    spread = F.when(F.col("common").isNotNull(), F.xxhash64("doc_id")).otherwise(F.col(key))
    found = rows.join(firsts.select(F.col(key).alias("known"), "first"), spread == F.col("known"), "left")
    return found.filter(F.coalesce("common", "first") < F.col("doc_id"))


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW, keep_layout: bool = False) -> DataFrame:
    """Removes every word that stands in a passage of `window` words which also starts in an earlier document.

    Earlier means a lower `doc_id`; passages are judged on the texts as given.
    Replaces `text` by the remaining words, joined by one space, and adds
    `n_words`, `n_removed` and the `removed` spans, counted in words. With
    `keep_layout`, what is left keeps its white space instead. Texts with
    fewer words than a window, and nulls, lose nothing; neither do rows without
    a doc_id, which have no place in the order.
    """
    everything = documents.drop("n_words", "n_removed", "removed", "repeated").withColumn("doc_id", F.col("doc_id").cast("long"))
    documents = everything.select("doc_id", "text")
    parsed = with_text_columns(documents, "text", lambda texts: [pa.nulls(len(texts), pa.string()), *phrases(texts, window, min(MARK, window))], f"text string, phrases array<{PHRASE}>")
    found = parsed.filter("doc_id IS NOT NULL").select("doc_id", F.explode("phrases").alias("phrase")).select("doc_id", "phrase.*")

    # Phrases of an earlier document are repeated as a whole. A phrase seen for
    # the first time may still share windows with others that have its mark,
    # wherever it stands in its document.
    index = found.groupBy("content").agg(
        F.min("mark").alias("mark"), F.min("doc_id").alias("first"), F.min_by(F.struct("start", "size", "again"), "doc_id").alias("span"), F.count("*").alias("n")
    )
    repeated = _repeats(found.drop("mark"), index.select("content", "first", "n"), "content").select("doc_id", _places(), "size")
    shared = index.groupBy("mark").agg(F.count("*").alias("n")).filter("n > 1")
    unsettled = index.join(shared, "mark", "left_semi").select(F.col("first").alias("doc_id"), _places("span."), "span.size")
    boundary = unsettled.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("open"))

    windows = everything.join(boundary, "doc_id", "left").mapInArrow(_boundary_windows(window), "hash long, doc_id long, start int")
    firsts = windows.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
    more = _repeats(windows, firsts.filter("first < last"), "hash").select("doc_id", "start", F.lit(1).alias("size"))

    spans = repeated.union(more).groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("repeated"))
    kept = [f for f in everything.schema if f.name not in ("doc_id", "text")]
    added = T.StructType.fromDDL("text string, n_words long, n_removed long, removed array<struct<start: int, end: int>>")
    schema = T.StructType([T.StructField("doc_id", T.LongType()), *kept, *added])
    return everything.join(spans, "doc_id", "left").mapInArrow(_without(window, keep_layout), schema)

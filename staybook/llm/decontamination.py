"""Finds benchmark passages in training documents with suffix arrays.

Each task sorts the word suffixes of its own documents (a shard) and looks up
every suffix of the benchmark in them by binary search. Documents never leave
their task, so the search needs no shuffle however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staybook.llm.textmap import filter_texts, with_text_columns
from staybook.llm.wordscan import Words, alphabet, runs, scan
from staybook.session import reliable_checkpoint

#: Letters and digits of ASCII and everything beyond ASCII; case of A-Z is ignored.
LETTERS = alphabet(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), lower=True)
WINDOW = 10
#: Benchmark text that is indexed at once, in bytes; the index takes about 17 times as much memory.
BLOCK_BYTES = 16 << 20
_FILTER_BITS = np.uint64((1 << 20) - 1)

MATCH = "struct<item_id: string, item_word: int, word: int, length: int>"


@dataclass(frozen=True)
class Suffixes:
    """Benchmark suffixes of one window length: their words as vocabulary numbers."""

    length: int
    words: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    lead: int
    filter: np.ndarray


@dataclass(frozen=True)
class Benchmark:
    names: list[str]
    vocabulary: np.ndarray
    groups: list[Suffixes]


def index_benchmark(names: list[str | None], texts: pa.Array, window: int = WINDOW) -> Benchmark:
    """Prepares the benchmark; an item shorter than a window is one window of its own length."""
    words = scan(texts, LETTERS)
    vocabulary = np.unique(words.hashes)
    numbers = np.searchsorted(vocabulary, words.hashes)
    order = sorted({name or "" for name in names})
    rank = {name: k for k, name in enumerate(order)}
    items = np.array([rank[name or ""] for name in names], np.int64)
    sizes = words.counts()
    groups = []
    for length in np.unique(np.minimum(sizes, window)):
        if not length:
            continue
        rows = np.flatnonzero(np.minimum(sizes, window) == length)
        each = sizes[rows] - length + 1
        offset = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        at = np.repeat(words.first[rows], each) + offset
        lead = min(int(length), 3)
        seen = np.zeros(int(_FILTER_BITS) + 1, bool)
        seen[runs(words.hashes, lead)[at] & _FILTER_BITS] = True
        matrix = numbers[at[:, None] + np.arange(length)]
        groups.append(Suffixes(int(length), matrix, np.repeat(items[rows], each), offset, lead, seen))
    return Benchmark(order, vocabulary, groups)


def _search(words: Words, vocabulary: np.ndarray, test: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """All places where a benchmark suffix matches a whole window: suffix number and word position."""
    length = test.length
    stops = np.repeat(words.first[1:], words.counts())
    begins = np.flatnonzero(test.filter[runs(words.hashes, test.lead) & _FILTER_BITS])
    begins = begins[begins + length <= stops[begins]]
    if not len(begins):
        return begins, begins
    hashes = words.hashes[begins[:, None] + np.arange(length)]
    numbers = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    numbers[vocabulary[numbers] != hashes] = len(vocabulary)
    order = np.lexsort(numbers.T[::-1])
    begins, numbers = begins[order], numbers[order]

    # Narrow each benchmark suffix to the range of the suffix array that agrees
    # with it so far: ranges are numbered, and found again by binary search.
    range_of = np.zeros(len(begins), np.int64)
    found, at = np.arange(len(test.words)), np.zeros(len(test.words), np.int64)
    for depth in range(length):
        key = (range_of << 32) | numbers[:, depth]
        heads = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        wanted = (at << 32) | test.words[found, depth]
        at = np.minimum(np.searchsorted(key[heads], wanted), len(heads) - 1)
        same = key[heads[at]] == wanted
        found, at = found[same], at[same]
        range_of = np.cumsum(np.r_[False, key[1:] != key[:-1]])
    sizes = np.diff(np.r_[heads, len(begins)])[at]
    inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.repeat(found, sizes), begins[np.repeat(heads[at], sizes) + inner]


def _joined(suffix: np.ndarray, place: np.ndarray, test: Suffixes) -> tuple[np.ndarray, ...]:
    """Matches at neighbouring words joined to the longest ones: item, item word, word, length."""
    item, offset = test.item[suffix], test.offset[suffix]
    order = np.lexsort((place, place - offset, item))
    item, offset, place = item[order], offset[order], place[order]
    new = np.r_[True, (np.diff(place) != 1) | (np.diff(offset) != 1) | (np.diff(item) != 0)][: len(place)]
    heads = np.flatnonzero(new)
    return item[heads], offset[heads], place[heads], np.diff(np.r_[heads, len(place)]) - 1 + test.length


def find_matches(texts: pa.Array, benchmark: Benchmark) -> list[pa.Array]:
    """Per text: words, words inside a match, items found, and the longest matches in text order."""
    words = scan(texts, LETTERS)
    edges = np.zeros(len(words.hashes) + 1, np.int64)
    parts = []
    for test in benchmark.groups:
        suffix, place = _search(words, benchmark.vocabulary, test)
        parts.append(_joined(suffix, place, test))
    item, offset, place, length = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (list(zip(*parts)) or [()] * 4))
    np.add.at(edges, place, 1)
    np.subtract.at(edges, place + length, 1)
    hit = np.r_[0, np.cumsum(np.cumsum(edges[:-1]) > 0)]
    text = np.searchsorted(words.first, place, "right") - 1
    order = np.lexsort((item, place, text))
    text, item, offset, place, length = (x[order] for x in (text, item, offset, place, length))
    names = pa.array(benchmark.names, pa.string())
    pairs = np.unique(np.stack([text, item]), axis=1)
    rows = np.arange(len(texts) + 1)
    fields = {
        "item_id": names.take(pa.array(item)),
        "item_word": pa.array(offset, pa.int32()),
        "word": pa.array(place - words.first[text], pa.int32()),
        "length": pa.array(length, pa.int32()),
    }
    return [
        pa.array(words.counts(), pa.int64()),
        pa.array(np.diff(hit[words.first]), pa.int64()),
        pa.ListArray.from_arrays(pa.array(np.searchsorted(pairs[0], rows), pa.int32()), names.take(pa.array(pairs[1]))),
        pa.ListArray.from_arrays(
            pa.array(np.searchsorted(text, rows), pa.int32()), pa.StructArray.from_arrays(list(fields.values()), list(fields))
        ),
    ]


def _block_by_block(documents: DataFrame, benchmark: DataFrame, window: int, search: Callable[[DataFrame, Broadcast], DataFrame]) -> DataFrame:
    """Applies `search` with the index of each block of the benchmark to what it returned for the last one."""
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        index = index_benchmark(rows["item_id"].to_pylist(), rows["text"].combine_chunks(), window)
        shared = documents.sparkSession.sparkContext.broadcast(index)
        documents = search(documents, shared)
        if blocks > 1:  # so that only one index is in memory at a time
            documents = reliable_checkpoint(documents)
            shared.unpersist()
    return documents


def _words_inside(matches: Column) -> Column:
    """How many words lie inside any of the matches, which are in text order."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))

    def add(state: Column, match: Column) -> Column:
        end = match["word"] + match["length"]
        more = F.greatest(F.lit(0), end - F.greatest(state["end"], match["word"]))
        return F.struct(F.greatest(state["end"], end).alias("end"), (state["n"] + more).alias("n"))

    return F.aggregate(matches, start, add)["n"]


def find_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW
) -> DataFrame:
    """Adds to each document what it shares with the benchmark, word for word.

    A match is at least `window` words long; an item with fewer words matches as
    a whole. New columns: `n_words`, `n_hit` (words inside a match), `items`
    (ids found, sorted as text) and `matches` (the longest matches, with their
    places in item and document, counted in words). A null text has no words; a
    repeated item counts once, and a null item id is reported as an empty one.
    An empty benchmark matches nothing.

    `benchmark` has the columns `item_id` and `text`. Every task holds the index
    of one block of it, about BLOCK_BYTES of text or a single longer item. A
    benchmark of several blocks takes one pass over the documents for each, with
    the matches so far kept in the checkpoint folder.
    """
    schema = f"n_words long, n_hit long, items array<string>, matches array<{MATCH}>"

    def search(rows: DataFrame, index: Broadcast) -> DataFrame:
        find = lambda texts: find_matches(texts, index.value)
        if rows is documents:
            return with_text_columns(rows, text, find, schema)
        found = with_text_columns(rows.withColumnRenamed("matches", "_matches_before"), text, find, schema)
        both = F.transform(F.concat("_matches_before", "matches"), lambda m: F.struct(m["word"].alias("word"), m["item_id"].alias("item"), m.alias("match")))
        found = found.withColumn("matches", F.array_sort(both)["match"]).drop("_matches_before")
        return found.withColumns({"n_hit": _words_inside(F.col("matches")), "items": F.array_sort(F.array_distinct("matches.item_id"))})

    return _block_by_block(documents, benchmark, window, search)


def decontaminate(documents: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """The documents that share no passage with the benchmark, with their columns unchanged.

    As above, a benchmark of several blocks takes one pass for each.
    """
    return _block_by_block(
        documents, benchmark, window,
        lambda rows, index: filter_texts(rows, text, lambda texts: pc.equal(find_matches(texts, index.value)[1], 0)),
    )

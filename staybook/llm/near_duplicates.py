"""Finds near copies of documents by min-max hashing.

Every hash function gives two signature values, the lowest and the highest hash
of a document's shingles, so half as many functions are evaluated as with plain
min-hashing. Documents that agree on a band of the signature are compared on
their full shingle sets, but never all pairs of a band: each document meets the
band's first document and its neighbour in signature order. Most copies are
linked by that. Where a band still holds documents of several groups, those
outside its largest group are compared with all of the band. So no link between
groups is left out, a group that already hangs together is not compared with
itself, and a task returns links between groups only, not pairs.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staybook.llm.textmap import with_text_columns
from staybook.llm.wordscan import SPACES, Words, alphabet, mix, pieces, runs, scan
from staybook.operators.common import broadcast_if_small
from staybook.operators.components import connected_components
from staybook.session import reliable_checkpoint

WORDS = alphabet(SPACES, lower=True)
SHINGLE = 5
#: 72 functions give 144 values, cut into bands of up to 6.
FUNCTIONS, BAND = 72, 6
#: How likely a pair at the similarity asked for may be to share no band.
MISSED = 2e-5
#: Documents compared with one other document in a single task.
GROUP = 500
#: Documents of a band that one task compares with GROUP others.
PART = 2_000
#: Rows that name the texts to compare go to all tasks up to this number, so that other texts stay where they are.
MAX_BROADCAST_ROWS = 500_000


def shingle_sets(words: Words) -> list[np.ndarray]:
    """Each text's distinct shingles, sorted; a text shorter than a shingle is one shingle as a whole."""
    shingles, sets = runs(words.hashes, SHINGLE), []
    for start, end in zip(words.first[:-1], words.first[1:]):
        if 0 < end - start < SHINGLE:
            sets.append(runs(words.hashes[start:end], int(end - start)))
        else:
            sets.append(np.unique(shingles[start : max(start, end - SHINGLE + 1)]))
    return sets


@lru_cache(maxsize=1)
def _functions() -> tuple[np.ndarray, np.ndarray]:
    factors = mix(np.arange(1, 2 * FUNCTIONS + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, -1, 1)
    return factors[0] | np.uint32(1), factors[1]


def _signature(shingles: np.ndarray) -> np.ndarray:
    factor, shift = _functions()
    out = np.empty((2, FUNCTIONS), np.uint32)
    out[0], out[1] = ~np.uint32(0), 0
    for start in range(0, len(shingles), 4096):
        hashes = (shingles[start : start + 4096] >> np.uint64(32)).astype(np.uint32) * factor + shift
        hashes ^= hashes >> np.uint32(15)
        hashes *= np.uint32(0x2C1B3C6D)
        np.minimum(out[0], hashes.min(axis=1), out=out[0])
        np.maximum(out[1], hashes.max(axis=1), out=out[1])
    return out.T.ravel()


def band_size(percent: int) -> int:
    """Values in a band: as many as still bring pairs at `percent` % together; 6 for 85 %, 5 for 80 %."""
    missed = lambda size: (1 - (percent / 100) ** size) ** (2 * FUNCTIONS // size)
    return next((size for size in range(BAND, 1, -1) if missed(size) <= MISSED), 1)


def _band_columns(signatures: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text and band: the band's key, and the next values as a sort order within the band."""
    bands = 2 * FUNCTIONS // size
    values = signatures[:, : bands * size].astype(np.uint64)
    keys = np.arange(bands, dtype=np.uint64) + np.zeros((len(values), 1), np.uint64)
    order = np.zeros_like(keys)
    for k in range(size):
        keys = mix(keys ^ values[:, k::size])
    for k in range(8):
        following = np.roll(values, -size - k, axis=1)[:, ::size]
        order = (order << np.uint64(8)) | (mix(following) >> np.uint64(56))
    return keys, order


def signatures(texts: pa.Array, percent: int) -> list[pa.Array]:
    """Per text: the size of its shingle set, a digest of the set, and its bands."""
    sets = shingle_sets(scan(texts, WORDS))
    sizes = np.array([len(s) for s in sets], np.int64)
    digests = [mix(mix(s).sum(keepdims=True) ^ np.uint64(len(s))).tobytes() + s.sum().tobytes() if len(s) else None for s in sets]
    keys, order = _band_columns(np.array([_signature(s) for s in sets if len(s)], np.uint32).reshape(-1, 2 * FUNCTIONS), band_size(percent))
    fields = [pa.array(x.ravel().view(np.int64)) for x in (keys, order)]
    starts = np.r_[0, np.cumsum((sizes > 0) * keys.shape[1])]
    return [
        pa.array(sizes),
        pa.array(digests, pa.binary()),
        pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.StructArray.from_arrays(fields, ["key", "place"])),
    ]


def _neighbours(percent: int):
    """Pairs of each document with the first of its band and with the one before it in signature order."""

    def run(batches):
        last = np.zeros((4, 1), np.int64)
        for batch in batches:
            doc, size, key, first, first_size = (c.to_numpy() for c in batch.columns)
            before = np.concatenate([last, [key, doc, size, doc]], axis=1)
            last = before[:, -1:]
            same = before[0, :-1] == key
            a = np.r_[doc, doc[same]]
            b = np.r_[first, before[1, :-1][same]]
            sizes = np.r_[size, size[same]], np.r_[first_size, before[2, :-1][same]]
            fits = (a != b) & (100 * np.minimum(*sizes) >= percent * np.maximum(*sizes))
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)[fits]), pa.array(np.maximum(a, b)[fits])], ["low", "high"])

    return run


def shared_bands(sets: DataFrame) -> DataFrame:
    """The bands of each document that others have too, with the first document of each and how many there are."""
    bands = sets.select("doc_id", "n_shingles", F.explode("bands").alias("band")).select("doc_id", "n_shingles", "band.*")
    shared = (
        bands.groupBy("key")
        .agg(F.min("doc_id").alias("first"), F.min_by("n_shingles", "doc_id").alias("first_size"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    return bands.join(shared, "key")


def candidate_pairs(bands: DataFrame, percent: int) -> DataFrame:
    """The first pairs to compare: at most two per document and band."""
    rows = bands.repartitionByRange("key", "place", "doc_id").sortWithinPartitions("key", "place", "doc_id")
    pairs = rows.select("doc_id", "n_shingles", "key", "first", "first_size").mapInArrow(_neighbours(percent), "low long, high long")
    return pairs.distinct()


def _links_between_groups(percent: int):
    """Links each document marked `outside` to one document of every other group that holds a near copy of it."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        doc, group = rows.column("doc_id").to_numpy(), rows.column("component").to_numpy()
        sets = [s for batch in pieces(rows.select(["text"]).to_batches(), "text") for s in shingle_sets(scan(batch.column(0), WORDS))]
        sizes = np.array([len(s) for s in sets])
        shingles, codes = np.unique(np.concatenate(sets), return_inverse=True)
        starts, held = np.cumsum(sizes) - sizes, np.zeros(len(shingles), np.int64)
        links = []
        for k in np.flatnonzero(rows.column("outside").to_numpy()):
            own = codes[starts[k] : starts[k] + sizes[k]]
            held[own] = 1
            both = np.add.reduceat(held[codes], starts)
            held[own] = 0
            near = np.flatnonzero((100 * both >= percent * (sizes + sizes[k] - both)) & (group != group[k]))
            links += [(doc[k], doc[n]) for n in near[np.unique(group[near], return_index=True)[1]]]
        return pa.table({name: pa.array([link[end] for link in links], pa.int64()) for end, name in enumerate(("node", "low"))})

    return run


def links_between_groups(bands: DataFrame, documents: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links that join the groups found so far, in bands that hold documents of several groups.

    Documents outside the largest group of a band are dealt out, GROUP to a task,
    and each task also gets up to PART documents of the whole band.
    """
    rows = bands.filter("n > 2").select("key", "doc_id").join(groups.select(F.col("node").alias("doc_id"), "low"), "doc_id", "left")
    rows = rows.select("key", "doc_id", F.coalesce("low", "doc_id").alias("component"))
    sizes = rows.groupBy("key", "component").agg(F.count("*").alias("n")).groupBy("key")
    sizes = sizes.agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.max("n").alias("most"), F.sum("n").alias("n"))
    open_bands = sizes.filter("most < n").withColumns({"blocks": F.ceil((F.col("n") - F.col("most")) / GROUP), "parts": F.ceil(F.col("n") / PART)})
    rows = rows.join(open_bands, "key")
    own = lambda n: F.pmod(F.xxhash64("doc_id"), n)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    columns = ["key", "doc_id", "component"]
    outside = rows.filter("component != largest").select(*columns, F.lit(True).alias("outside"), own("blocks").alias("block"), every("parts").alias("part"))
    whole = rows.select(*columns, F.lit(False).alias("outside"), own("parts").alias("part"), every("blocks").alias("block"))
    wanted = outside.unionByName(whole).groupBy("key", "block", "part", "doc_id", "component").agg(F.max("outside").alias("outside"))
    texts = documents.join(broadcast_if_small(reliable_checkpoint(wanted), MAX_BROADCAST_ROWS), "doc_id")
    return texts.groupBy("key", "block", "part").applyInArrow(_links_between_groups(percent), "node long, low long")


def _confirmed(percent: int):
    def run(batches):
        group, reference = None, None
        for batch in pieces(batches, "text"):
            low, part, doc = (batch.column(name).to_numpy() for name in ("low", "part", "doc_id"))
            out = []
            for key, own, shingles in zip(zip(low, part), doc, shingle_sets(scan(batch.column("text"), WORDS))):
                if key != group or own == key[0]:
                    group, reference = key, shingles
                    continue
                both = len(np.intersect1d(reference, shingles, assume_unique=True))
                if 100 * both >= percent * (len(reference) + len(shingles) - both):
                    out.append((key[0], own))
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in out], pa.int64()) for k in (0, 1)], ["low", "high"])

    return run


def confirm_pairs(pairs: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets have at least `percent` % of their union in common.

    A document with many partners is sent to several tasks, GROUP partners each.
    """
    pairs = reliable_checkpoint(pairs)
    parts = pairs.groupBy("low").agg(F.ceil(F.count("*") / GROUP).alias("parts"))
    dealt = pairs.join(parts, "low").withColumn("part", F.pmod(F.xxhash64("high"), "parts"))
    wanted = dealt.select("low", "part", F.col("high").alias("doc_id")).union(
        dealt.select("low", "part", F.col("low").alias("doc_id")).distinct()
    )
    texts = documents.join(broadcast_if_small(wanted, MAX_BROADCAST_ROWS), "doc_id").select("low", "part", "doc_id", "text")
    sorted_texts = texts.repartition("low", "part").sortWithinPartitions("low", "part", "doc_id")
    return sorted_texts.mapInArrow(_confirmed(percent), "low long, high long")


def near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Groups documents that are near copies of each other, directly or through others.

    Two documents are linked when their sets of five-word shingles have at least
    `percent` % of their union in common; A-Z counts as a-z. Returns `doc_id`,
    `n_shingles`, `component_id` (the lowest doc_id of the group) and `kept`,
    true for that document alone. Documents with no word are linked with nothing.
    Rows without a doc_id cannot be named as copies: they are kept, in no group.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    signed = reliable_checkpoint(
        with_text_columns(
            documents, "text", lambda texts: [pa.nulls(len(texts), pa.string()), *signatures(texts, percent)],
            "text string, n_shingles long, set_id binary, bands array<struct<key: long, place: long>>",
        ).drop("text")
    )
    named = signed.filter("doc_id IS NOT NULL AND n_shingles > 0")
    sets = named.groupBy("set_id").agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("first")).select("set_id", "first.*")
    bands = reliable_checkpoint(shared_bands(sets))
    groups = connected_components(confirm_pairs(candidate_pairs(bands, percent), documents, percent))
    more = reliable_checkpoint(links_between_groups(bands, documents, groups, percent))
    if not more.isEmpty():
        groups = connected_components(groups.union(more))
    firsts = named.groupBy("set_id").agg(F.min("doc_id").alias("node"))
    members = firsts.join(groups, "node", "left").select("set_id", F.coalesce("low", "node").alias("component_id"))
    return (
        signed.join(members, "set_id", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )

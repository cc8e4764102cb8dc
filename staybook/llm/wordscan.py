"""Splits Arrow text columns into words and hashes them, whole batches at a time.

The functions work on the bytes of a column, so their cost does not depend on
how many words or rows a batch holds. Hashes are 64-bit; equal words get equal
hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once, in bytes; a longer text is handled alone.
CHUNK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Alphabet:
    """Which bytes belong to words, and what each byte counts as."""

    in_word: np.ndarray
    folded: np.ndarray


def alphabet(separators: bytes, lower: bool = False) -> Alphabet:
    """Words are runs of bytes other than `separators`; `lower` folds A-Z into a-z."""
    in_word = np.ones(256, bool)
    in_word[list(separators)] = False
    folded = np.arange(1, 257, dtype=np.uint64)
    if lower:
        folded[65:91] = folded[97:123]
    return Alphabet(in_word, folded)


SPACES = b" \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class Words:
    """Words of several texts: byte ranges in `data`, hashes, and each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def scan(texts: pa.Array, letters: Alphabet) -> Words:
    """Words of every text; a null counts as an empty text."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = np.zeros(size + 2, bool)
    inside[1:-1] = letters.in_word[data]
    cut = np.zeros(size + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    power, inverse = _powers(max(CHUNK_BYTES, 1 << size.bit_length()))
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(letters.folded[data] * power[:size], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of `length` consecutive words, also across texts."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    for part in (10, 5, 2):
        if length > part and length % part == 0:
            inner = runs(hashes, part)
            steps = [inner[k : k + n] for k in range(0, length, part)]
            break
    else:
        steps = [hashes[k : k + n] for k in range(length)]
    out = np.full(n, length, np.uint64)
    for step in steps:
        out = (out ^ step) * np.uint64(0xD6E8FEB86659FD93)
        out ^= out >> np.uint64(32)
    return out


def pieces(batches: Iterator[pa.RecordBatch], column: int | str) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, bounded by the bytes of text in `column`."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + CHUNK_BYTES, "right")))
            yield batch.slice(start, end - start)
            start = end

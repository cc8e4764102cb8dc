"""Encodes texts into the ids of a SentencePiece BPE model and back, keeping byte offsets.

A text is first normalised by the model's character map: at every place the
longest listed prefix is replaced, and each byte written remembers the byte it
came from. The sentencepiece library merges the normalised text into pieces, and
each piece's place there leads back to its bytes in the original.
"""

from __future__ import annotations

import codecs
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as proto

from staybook.llm.textmap import with_text_columns

SPACE = "▁"
PIECE = proto.ModelProto.SentencePiece


class CharacterMap:
    """The replacements of a model: a double-array trie over UTF-8 prefixes, then the new texts."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.texts = compiled[4 + size :]

    def replace(self, data: bytes, at: int) -> tuple[bytes, int]:
        """The replacement of the longest listed prefix at `at`, or the character there, and the bytes it takes."""
        node, best = self._child(0), None
        for end in range(at, len(data)):
            node ^= data[end]
            unit = self.units[node]
            if unit & 0x800000FF != data[end]:
                break
            node ^= self._child(node)
            if unit & 0x100:
                best = self.units[node] & 0x7FFFFFFF, end + 1 - at
        if best:
            start = best[0]
            return self.texts[start : self.texts.index(b"\0", start)], best[1]
        size = 1 + (data[at] >= 0xC0) + (data[at] >= 0xE0) + (data[at] >= 0xF0)
        return data[at : at + size], size

    def _child(self, node: int) -> int:
        unit = self.units[node]
        return (unit >> 10) << ((unit & 0x200) >> 6)


class PieceModel:
    """A SentencePiece BPE model read from its serialised form."""

    def __init__(self, serialised: bytes):
        model = proto.ModelProto.FromString(serialised)
        self.spec, trainer = model.normalizer_spec, model.trainer_spec
        kinds = {p.type for p in model.pieces}
        if trainer.model_type != trainer.BPE or kinds & {PIECE.USER_DEFINED, PIECE.UNUSED} or trainer.treat_whitespace_as_suffix:
            raise ValueError("Only BPE models with plain pieces and leading word marks are supported")
        self.map = CharacterMap(self.spec.precompiled_charsmap)
        self.sizes = np.array([len(p.piece.encode()) if p.type == PIECE.NORMAL else 0 for p in model.pieces])
        self.values = np.array([int(p.piece[3:5], 16) if p.type == PIECE.BYTE else -1 for p in model.pieces])
        self.unknown = trainer.unk_id
        self.begin, self.end = trainer.bos_id, trainer.eos_id
        shown = {PIECE.CONTROL: lambda p: b"", PIECE.UNKNOWN: lambda p: trainer.unk_surface.encode(), PIECE.BYTE: lambda p: bytes([int(p.piece[3:5], 16)])}
        self.shown = [shown.get(p.type, lambda p: p.piece.replace(SPACE, " ").encode())(p) for p in model.pieces]
        self.marked = {k for k, p in enumerate(model.pieces) if p.type == PIECE.NORMAL and p.piece[0] == SPACE}
        self.control = {k for k, p in enumerate(model.pieces) if p.type == PIECE.CONTROL}
        # The merger gets texts that are normalised and marked already.
        plain = proto.ModelProto.FromString(serialised)
        plain.normalizer_spec.precompiled_charsmap = b""
        plain.normalizer_spec.add_dummy_prefix = plain.normalizer_spec.remove_extra_whitespaces = False
        self.merger = SentencePieceProcessor(model_proto=plain.SerializeToString())

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The text as the model sees it, and for each of its bytes, and its end, the original byte."""
        data, spec = text.encode(), self.spec
        if not self.map.units and not spec.remove_extra_whitespaces and spec.escape_whitespaces:
            if not data:
                return "", np.zeros(1, np.int64)
            sizes = np.where(np.frombuffer(data, np.uint8) == 32, len(SPACE.encode()), 1)
            source = np.r_[np.repeat(np.arange(len(data)), sizes), len(data)]
            if spec.add_dummy_prefix:
                return SPACE + text.replace(" ", SPACE), np.r_[0, 0, 0, source]
            return text.replace(" ", SPACE), source
        steps, at = [], 0
        while at < len(data):
            new, size = self.map.replace(data, at) if self.map.units else CharacterMap.replace(_PLAIN, data, at)
            steps.append((new, at))
            at += size
        end, mark = len(data), SPACE.encode() if spec.escape_whitespaces else b" "
        if spec.remove_extra_whitespaces:
            kept, space = [], True
            for new, start in steps:
                if new := new.lstrip(b" ") if space else new:
                    kept.append((new, start))
                    space = new.endswith(b" ")
            steps = kept
        steps = [(new.replace(b" ", mark), start) for new, start in steps]
        while spec.remove_extra_whitespaces and steps and steps[-1][0].endswith(mark):
            new, end = steps.pop()
            if new := new.removesuffix(mark):
                steps.append((new, end))
        if steps and spec.add_dummy_prefix:
            steps.insert(0, (mark, steps[0][1]))
        source = np.repeat([start for _, start in steps], [len(new) for new, _ in steps]).astype(np.int64)
        return b"".join(new for new, _ in steps).decode(), np.r_[source, end]

    def _sizes(self, normal: str, ids: np.ndarray) -> np.ndarray:
        """Bytes of the normalised text that each id stands for; of a character's byte ids, the last one has all."""
        if self.unknown in ids:
            return np.array([p.end - p.begin for p in self.merger.encode(normal, return_type="proto").pieces], np.int64)
        sizes, values = self.sizes[ids], self.values[ids]
        first = np.flatnonzero((values >= 0) & (values & 0xC0 != 0x80))
        length = 1 + (values[first] >= 0xC0) + (values[first] >= 0xE0) + (values[first] >= 0xF0)
        sizes[first + length - 1] = length
        return sizes

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids with the begin and end ids, and the original bytes where each of them starts, then the end."""
        normal, source = self.normalise(text)
        found = np.array(self.merger.encode(normal), np.int64)
        bounds = source[np.r_[0, np.cumsum(self._sizes(normal, found))]]
        ids = np.concatenate([[self.begin], found, [self.end]]).astype("<u4")
        return ids, np.concatenate([bounds[:1], bounds, bounds[-1:]]).astype("<u4")

    def decode(self, ids: list[int]) -> str:
        """The text of the ids; a byte that is no part of a character becomes U+FFFD."""
        data = b"".join(map(self.shown.__getitem__, ids))
        first = next((k for k in ids if k not in self.control), None)
        if first in self.marked and self.spec.remove_extra_whitespaces:
            data = data.lstrip(b" ")
        elif first in self.marked and self.spec.add_dummy_prefix:
            data = data[1:]
        return data.decode(errors="one-by-one")


_PLAIN = CharacterMap(b"\4\0\0\0" + bytes(4))
codecs.register_error("one-by-one", lambda e: ("�", e.start + 1))


def load_model(path: str) -> bytes:
    """The serialised model in a local file, to be sent to all tasks; such files have a few megabytes at most."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _model(serialised: bytes) -> PieceModel:
    return PieceModel(serialised)


def encode_texts(rows: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Adds the token ids of each whole text, with the begin and end ids, and their places in it.

    `ids` holds unsigned little-endian 32-bit integers, `bounds` likewise one more:
    token k covers the bytes from bounds[k] up to bounds[k + 1] of the UTF-8 text.
    A null text is encoded as an empty one.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list[pa.Array]:
        encoded = [_model(shared.value).encode(t or "") for t in texts.to_pylist()]
        return [pa.array([part[k].tobytes() for part in encoded], pa.binary()) for k in (0, 1)]

    return with_text_columns(rows, text, compute, "ids binary, bounds binary")


def decode_ids(rows: DataFrame, model: bytes, ids: str = "ids") -> DataFrame:
    """Adds the text of each row's token ids as `decoded`; null ids give an empty text."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def compute(column: pa.Array) -> list[pa.Array]:
        decode = _model(shared.value).decode
        return [pa.array([decode(np.frombuffer(x or b"", "<u4").tolist()) for x in column.to_pylist()], pa.string())]

    return with_text_columns(rows, ids, compute, "decoded string")

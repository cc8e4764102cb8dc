"""Token ids, offsets and decoded texts against the sentencepiece library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as proto

from staybook.llm.piece_tokens import PieceModel, decode_ids, encode_texts, load_model

TEXTS = ["", " ", "  a", "a  b ", "\n", "a\n\nb", "▁x ▁", "héé ﬁ Ⅷ ½ ｶﾞ é 　x", "日本語😀", "x" * 3000, "\x00\x01", "1234 5", "A" + " " * 40 + "b", " ﻿ z"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def texts():
    pick = random.Random(3)
    return TEXTS + ["".join(pick.choice("aetoin shrdé \n▁ß.,'😀") for _ in range(pick.randrange(200))) for _ in range(200)]


def test_ids_and_texts_equal_the_library(spark, path):
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts())] + [(-1, None)], "doc_id long, text string")
    model = load_model(path)
    got = decode_ids(encode_texts(rows, model), model).collect()
    assert len(got) == len(texts()) + 1
    for row in got:
        want = library.encode(row.text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == want, row.text
        assert row.decoded == library.decode(want)


def with_rules(path, rule, **settings):
    """The model with one of the library's character maps in place of its own."""
    model = proto.ModelProto.FromString(load_model(path))
    normaliser = sentencepiece.SentencePieceNormalizer(rule_name=rule)
    model.normalizer_spec.precompiled_charsmap = proto.ModelProto.FromString(normaliser.serialized_model_proto()).normalizer_spec.precompiled_charsmap
    for name, value in settings.items():
        setattr(model.normalizer_spec, name, value)
    return model.SerializeToString()


@pytest.mark.parametrize("rule", ["", "nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("remove", [False, True])
def test_normalisation_and_offsets_equal_the_library(path, rule, remove):
    serialised = with_rules(path, rule, remove_extra_whitespaces=remove) if rule else load_model(path)
    library, own = sentencepiece.SentencePieceProcessor(model_proto=serialised), PieceModel(serialised)
    for text in texts():
        ids, bounds = own.encode(text)
        want = library.encode(text, return_type="proto")
        assert ids[1:-1].tolist() == [p.id for p in want.pieces], text
        places = [(p.begin, p.end) for p in want.pieces]
        assert list(zip(bounds[1:-2].tolist(), bounds[2:-1].tolist())) == places, text


def test_stray_bytes_and_clipped_ids(path):
    library, own = sentencepiece.SentencePieceProcessor(model_file=path), PieceModel(load_model(path))
    for ids in ([], [1], [230, 231, 300], [3, 200, 130, 29871], [29871, 29871, 400], [2, 500, 1, 600], [0, 5]):
        assert own.decode(ids) == library.decode(ids), ids

"""Tokenising and packing against the tokenizers' own libraries."""

from __future__ import annotations

import bisect
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tipoff.llm import packing
from tipoff.llm import sentencepiece as pieces
from tipoff.llm.tokens import WordEncoder
from tipoff.llm.words import split_words


def _file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def _odd_texts(letters: str, count: int = 800) -> list[str]:
    rng = random.Random(2)
    return ["".join(rng.choices(letters, k=rng.randint(0, 50))) for _ in range(count)]


def test_word_ids_equal_the_tokenizer():
    raw = _file("word_bpe_49k.json")
    texts = _odd_texts("aBé 'st\t\ńİΣ×Ã.,12<|>漢") + ["a <|endoftext|> b", "x" * 90 + ".", "The ends. É"]
    ids, begins = WordEncoder(raw).encode(split_words(pa.array(texts)))
    want = Tokenizer.from_str(raw.decode()).encode_batch(texts, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(begins, begins[1:])] == [e.ids for e in want]


@pytest.mark.parametrize("unigram", [False, True])
def test_piece_ids_equal_the_library(unigram):
    raw = _file("piece_bpe_32k.model")
    if unigram:  # the same pieces read as a unigram model, with scores that leave no ties
        model = pieces.model_format.ModelProto.FromString(raw)
        model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
        rng = random.Random(1)
        for piece in model.pieces:
            piece.score = -rng.uniform(5, 15) if piece.type == 1 else 0
        raw = model.SerializeToString()
    texts = _odd_texts("the in\n\tg é漢😀1") + ["", " ", "  a", "y" * 200, "the " * 50]
    own = pieces.Pieces(raw)
    ids, begins = own.encode(pa.array(texts))
    want = sentencepiece.SentencePieceProcessor(model_proto=raw).encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(begins, begins[1:])] == want
    assert own.decode(ids, begins) == texts


def test_encoded_documents_come_back(spark):
    raw = _file("piece_bpe_32k.model")
    rows = [(1, "Some text.\n"), (2, None), (None, ""), (4, " é"), (4, " é")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert all(r["restored"] for r in pieces.encode_texts(docs, raw, verify=True).collect())
    back = pieces.decode_ids(pieces.encode_texts(docs, raw), raw).collect()
    assert sorted(map(str, back)) == sorted(str(r) for r in spark.createDataFrame(
        [(i, t or "") for i, t in rows], "doc_id long, text string").collect())


def test_packing_cuts_and_places_every_token(spark):
    raw = _file("word_bpe_49k.json")
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(["alpha", "beta", "gamma"], k=rng.randint(0, 60)))) for i in range(200)]
    rows += [(200, None), (None, "no id"), (201, "long " * 500), (202, ""), (202, "")]
    packed = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), raw, 64, keep_ids=True).toPandas()
    tokenizer = Tokenizer.from_str(raw.decode())
    want = []
    for i, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        want += [(i, k // 64, k, ids[k : k + 64]) for k in range(0, len(ids), 64)]
    got = [(None if r.doc_id != r.doc_id else int(r.doc_id), r.piece, r.start, list(r.ids)) for r in packed.itertuples()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.length == len(r.ids) for r in packed.itertuples())
    packed = packed.sort_values(["sequence_id", "offset", "length"])
    ends = packed.groupby("sequence_id")["length"].cumsum()
    assert (packed["offset"] == ends - packed["length"]).all() and ends.max() <= 64
    gaps, opened = [], 0  # plain best fit, longest first
    for size in sorted(packed["length"], reverse=True):
        at = bisect.bisect_left(gaps, size)
        gap = gaps.pop(at) if at < len(gaps) else 64
        opened += gap == 64
        if gap > size:
            bisect.insort(gaps, gap - size)
    assert packed["sequence_id"].nunique() <= opened


def test_last_stage_returns_every_token(spark):
    import corpus_pipeline

    # Made-up documents: one longer than a sequence, repeated rows, a shared id, and rows without id or text.
    rows = [(1, "Some text."), (1, "Some text."), (1, "Other text."), (None, "no id"), (None, "none"), (2, None), (3, "long one " * 3000)]
    packed = corpus_pipeline.pack(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    tokenizer = Tokenizer.from_str(_file("word_bpe_49k.json").decode())
    want = []
    for i, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        want += [(i, k // 2048, ids[k : k + 2048]) for k in range(0, len(ids), 2048)]
    assert sorted(((r["doc_id"], r["piece"], r["ids"]) for r in packed), key=str) == sorted(want, key=str)
    assert all(r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in packed)
    taken = [(r["sequence_id"], r["offset"] + k) for r in packed for k in range(len(r["ids"]))]
    assert len(set(taken)) == len(taken) and max(place for _, place in taken) < 2048

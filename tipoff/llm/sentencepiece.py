"""SentencePiece encoding and decoding of whole text columns with NumPy.

Each distinct word is encoded once per Python worker, together with all new
words of the same length.  For unigram models they advance together through
the Viterbi lattice: hashes of the substrings that end at a position are
looked up among the sorted hashes of the pieces, and the best score and its
back-pointer are taken for all words at once.  A BPE model's ids are defined
by its merges, which no best path over piece scores reproduces, so for such a
model the words take their merges together instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from tipoff.llm.merges import Merges, Remembered, in_order
from tipoff.llm.tables import text_of
from tipoff.llm.words import mixed, range_hashes, text_slices
from tipoff.session import ship_package

_SPACE = 0x2581
_NORMAL, _UNKNOWN, _CONTROL, _USER, _UNUSED, _BYTE = 1, 2, 3, 4, 5, 6
#: What an unknown character scores below the worst piece, as the format defines.
_UNKNOWN_PENALTY = 10.0


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class Pieces:
    """The pieces of a serialised model, ready for batches of words."""

    def __init__(self, model: bytes) -> None:
        proto = model_format.ModelProto.FromString(model)
        spec, train = proto.normalizer_spec, proto.trainer_spec
        if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.escape_whitespaces or train.treat_whitespace_as_suffix:
            raise ValueError("only models with the identity normalizer and leading spaces are supported")
        if any(p.type == _USER for p in proto.pieces):
            raise ValueError("models with user-defined pieces are not supported")
        self.prefix, self.merging = spec.add_dummy_prefix, train.model_type == model_format.TrainerSpec.BPE
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == _UNKNOWN)
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == _BYTE}
        self.texts = [bytes([int(p.piece[3:5], 16)]) if p.type == _BYTE else b"" if p.type == _CONTROL else
                      train.unk_surface.encode() if p.type == _UNKNOWN else p.piece.replace("▁", " ").encode()
                      for p in proto.pieces]
        normal = {p.piece: (i, p.score) for i, p in enumerate(proto.pieces) if p.type == _NORMAL}
        if any("▁" in p.lstrip("▁") for p in normal):
            raise ValueError("models with pieces across words are not supported")
        self.memory = Remembered()
        self._prepare_merges(normal) if self.merging else self._prepare_lattice(normal)

    def _prepare_merges(self, normal: dict) -> None:
        # A symbol is a piece, or a character that only occurs inside pieces, numbered after them.
        symbols = {p: i for p, (i, _) in normal.items()}
        for char in sorted({c for p in normal for c in p}):
            symbols.setdefault(char, len(self.texts) + len(symbols))
        pairs = [(symbols[p[:k]], symbols[p[k:]], -score, i) for p, (i, score) in normal.items()
                 for k in range(1, len(p)) if p[:k] in symbols and p[k:] in symbols]
        left, right, cost, merged = map(np.array, zip(*pairs))
        self.merges = Merges(left, right, np.unique(cost, return_inverse=True)[1], merged)
        chars = sorted((ord(s), i) for s, i in symbols.items() if len(s) == 1)
        self.chars, self.char_symbols = (np.array(c, np.int64) for c in zip(*chars))

    def _prepare_lattice(self, normal: dict) -> None:
        codes = [_codes(p) for p in normal]
        ends = np.cumsum([len(c) for c in codes])
        keys = range_hashes(mixed(np.concatenate(codes).astype(np.uint64)), np.append(0, ends[:-1]), ends)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.ids, self.scores = (np.array(c)[order] for c in zip(*normal.values()))
        self.longest = max(len(c) for c in codes)
        self.missing = self.scores.min() - _UNKNOWN_PENALTY

    def _merged(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.chars, words), len(self.chars) - 1)
        # An unknown character keeps its code, beyond all symbols, and merges with nothing.
        symbols = np.where(self.chars[at] == words, self.char_symbols[at], words.astype(np.int64) + (1 << 24))
        return self.merges.run(symbols)

    def _best_paths(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        count, size = words.shape
        flat = mixed(words.astype(np.uint64)).ravel()
        base = np.arange(count) * size
        best, back = np.full((size + 1, count), -np.inf), np.zeros((size + 1, count), np.int64)
        piece, best[0] = np.zeros((size + 1, count), np.int64), 0
        for end in range(1, size + 1):
            lengths = np.arange(min(end, self.longest), 0, -1)[:, None]  # of equal scores the longest piece wins
            keys = range_hashes(flat, (base + end - lengths).ravel(), np.tile(base + end, len(lengths)))
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            known = (self.keys[at] == keys).reshape(-1, count)
            at = at.reshape(-1, count)
            score = np.where(known, self.scores[at], -np.inf)
            score[-1] = np.where(known[-1], score[-1], self.missing)
            score += best[end - lengths[:, 0]]
            pick, each = score.argmax(0), np.arange(count)
            best[end], back[end] = score[pick, each], end - lengths[pick, 0]
            unknown = words[:, end - 1].astype(np.int64) + (1 << 24)
            piece[end] = np.where(known[pick, each], self.ids[at[pick, each]], unknown)
        found, at = np.full((count, size), -1, np.int64), np.full(count, size)
        while (going := np.flatnonzero(at)).size:
            found[going, at[going] - 1] = piece[at[going], going]
            at[going] = back[at[going], going]
        return found[found >= 0], (found >= 0).sum(1)

    def _spelled(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols that are no piece written as bytes, or as the unknown piece."""
        odd = np.flatnonzero(symbols >= len(self.texts))
        if not len(odd):
            return symbols, sizes
        by_symbol = dict(zip(self.char_symbols.tolist(), self.chars.tolist())) if self.merging else {}
        word, out, last = np.repeat(np.arange(len(sizes)), sizes), [], 0
        sizes = sizes.copy()
        for i in odd.tolist():
            code = int(symbols[i])
            char = chr(code - (1 << 24) if code >= 1 << 24 else by_symbol[code])
            ids = [self.bytes[b] for b in char.encode()] if self.bytes else [self.unknown]
            out += [symbols[last:i], ids]
            sizes[word[i]] += len(ids) - 1
            last = i + 1
        return np.concatenate([*out, symbols[last:]]).astype(np.int64), sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, and where each text's begin (the end last)."""
        sizes = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
        begins = np.append(0, np.cumsum(sizes))
        codes = _codes("".join(texts.to_pylist()))
        codes = np.where(codes == 32, _SPACE, codes)
        if self.prefix:
            some = sizes > 0
            codes = np.insert(codes, begins[:-1][some], _SPACE)
            begins = np.append(0, np.cumsum(sizes + some))
        # No piece has a space after another character, so each run of spaces starts a word.
        starts = codes == _SPACE
        starts[1:] &= codes[:-1] != _SPACE
        starts[begins[begins < len(codes)]] = True
        starts = np.flatnonzero(starts)
        ends = np.append(starts[1:], len(codes))[: len(starts)]

        def learn(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            lengths, parts = (ends - starts)[new], []
            for size in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == size)
                words = codes[starts[new[rows], None] + np.arange(size)]
                parts.append((rows, *self._spelled(*(self._merged if self.merging else self._best_paths)(words))))
            return in_order(parts, len(new))

        ids, edges = self.memory.ids_of(range_hashes(mixed(codes.astype(np.uint64)), starts, ends), learn)
        return ids, edges[np.searchsorted(starts, begins)]

    def decode(self, ids: np.ndarray, begins: np.ndarray) -> list[str]:
        """The text of each run of ids."""
        joined = pa.array(self.texts, pa.binary()).take(pa.array(ids))
        _, offsets, data = joined.buffers()
        edges, data = np.frombuffer(offsets, np.int32)[: len(ids) + 1][begins].tolist(), (data or pa.py_buffer(b"")).to_pybytes()
        texts = [data[a:b].decode(errors="replace") for a, b in zip(edges[:-1], edges[1:])]
        return [t[1:] if self.prefix and t.startswith(" ") else t for t in texts]


@lru_cache(maxsize=1)
def pieces(model: bytes) -> Pieces:
    """The worker's pieces, with the words they remember."""
    return Pieces(model)


def encode_texts(docs: DataFrame, model: bytes, verify: bool = False, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col``, ``ids`` and ``n_tokens`` of every document's whole text; null counts as empty and has no ids.

    With ``verify`` the ids are decoded again at once, and ``restored`` tells
    whether that gave the text back.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "_text"):
                ids, begins = pieces(model).encode(part.column("_text"))
                lists = pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(ids.astype(np.int32)))
                columns = {"_id": part.column("_id"), "ids": lists, "n_tokens": pa.array(np.diff(begins))}
                if verify:
                    decoded = pa.array(pieces(model).decode(ids, begins), pa.string())
                    columns["restored"] = pc.equal(decoded, part.column("_text").cast(pa.string()))
                yield pa.RecordBatch.from_pydict(columns)

    texts = docs.select(F.col(id_col).alias("_id"), text_of(text_col).alias("_text"))
    kind = texts.schema["_id"].dataType.simpleString()
    schema = f"_id {kind}, ids array<int>, n_tokens long" + ", restored boolean" * verify
    return texts.mapInArrow(run, schema).withColumnRenamed("_id", id_col)


def decode_ids(tokens: DataFrame, model: bytes, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``id_col`` and the ``text`` that the ids in ``ids_col`` stand for; null ids give null."""
    ship_package(tokens.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            begins = np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy()))
            texts = pa.array(pieces(model).decode(lists.flatten().to_numpy(), begins), pa.string())
            texts = pc.if_else(lists.is_valid(), texts, pa.scalar(None, pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column("_id"), texts], ["_id", "text"])

    rows = tokens.select(F.col(id_col).alias("_id"), F.col(ids_col).cast("array<int>").alias("ids"))
    kind = rows.schema["_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"_id {kind}, text string").withColumnRenamed("_id", id_col)

"""Words of whole text columns as NumPy arrays.

A word is a run of characters other than space and the control characters
from tab to carriage return.  In UTF-8 those are single bytes that never occur
inside another character, so words are found on the column's bytes, for all
texts of a batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; the arrays for them take some forty times as much.
SLICE_BYTES = 1 << 21

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_KEYS = np.random.default_rng(20).integers(0, 1 << 64, (2, 256), dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


@dataclass
class Words:
    """Words of some texts: byte ranges in ``data``, and each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def strings(self) -> pa.StringArray:
        """Every word as a string."""
        letters = ~_SPACE[self.data]
        offsets = np.zeros(len(self.starts) + 1, np.int32)
        np.cumsum(self.ends - self.starts, out=offsets[1:])
        return pa.StringArray.from_buffers(
            len(self.starts), pa.py_buffer(offsets), pa.py_buffer(self.data[letters]))


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose texts hold about ``limit`` bytes, a longer text alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def split_words(texts: pa.Array) -> Words:
    """The words of ``texts``; null has none."""
    texts = pc.fill_null(texts, "")
    if not isinstance(texts, pa.LargeStringArray):
        texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    letter = ~_SPACE[data]
    begins, stops = letter.copy(), letter.copy()
    begins[1:] &= ~letter[:-1]
    stops[:-1] &= ~letter[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins[inner] = letter[inner]
    stops[inner - 1] = letter[inner - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers, modulo 2**64, of an odd base and of its inverse."""
    global _powers
    if len(_powers[0]) < n:
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        made = []
        for base in (_BASE, inverse):
            row = np.full(n, base, np.uint64)
            row[0] = 1
            made.append(np.multiply.accumulate(row))
        _powers = tuple(made)
    return _powers[0][:n], _powers[1][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """``h`` with every input bit spread over all output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each range, equal for equal runs of values."""
    up, down = powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(words: Words, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of every word; ``seed`` is 0 or 1."""
    return range_hashes(_BYTE_KEYS[seed][words.data], words.starts, words.ends)

"""Token ids of whole text columns for a lower-casing, word-wise byte-level BPE tokenizer.

The tokenizer drops white space and never joins letters, digits and marks, so
a text's ids are those of its runs of letters, digits and marks in turn.  Each
distinct run is encoded once per Python worker: Latin letters in batches of
equal length, anything else by the tokenizer itself.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from tipoff.llm.merges import TOGETHER, Merges, Remembered, in_order
from tipoff.llm.words import Words, word_hashes

_LETTER, _DIGIT, _MARK, _OTHER, _SPACE = range(5)
#: The apostrophe starts contractions and ``<`` special tokens; the tokenizer has rules of its own for them.
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[33:127] = _MARK
_KIND[48:58] = _DIGIT
_KIND[65:91] = _KIND[97:123] = _LETTER
_KIND[[39, 60]] = _OTHER
_KIND[[9, 10, 11, 12, 13, 32]] = _SPACE
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Letters from U+00C0 on are this byte and one more; the multiplication and division signs lie among them.
_LATIN, _SIGNS = 0xC3, (0x97, 0xB7)


def _runs(words: Words) -> tuple[Words, np.ndarray]:
    """``words`` split into runs of one kind, letters lower-cased, and each run's kind.

    Words with any other character stay whole and unchanged.
    """
    data = words.data
    kind, lower = _KIND[data], _LOWER[data]
    latin = np.flatnonzero(data[:-1] == _LATIN)
    latin = latin[~np.isin(data[latin + 1], _SIGNS)]
    kind[latin] = kind[latin + 1] = _LETTER
    capital = latin[(data[latin + 1] <= 0x9E)] + 1
    lower[capital] += 0x20
    begins = np.ones(len(data), bool)
    begins[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)
    begins[words.starts] = True
    whole = np.unique(np.searchsorted(words.starts, np.flatnonzero(kind == _OTHER), "right") - 1)
    starts, sizes = words.starts[whole], (words.ends - words.starts)[whole]
    inside = np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    begins[inside], lower[inside], kind[inside] = False, data[inside], _OTHER
    begins[starts] = True
    edges = np.append(np.flatnonzero(begins), len(data))
    kinds = kind[edges[:-1]]
    some = kinds != _SPACE
    starts, ends = edges[:-1][some], edges[1:][some]
    texts = np.append(words.starts, len(data))[words.first]
    return Words(lower, starts, ends, np.searchsorted(starts, texts)), kinds[some]


class WordEncoder:
    """Encodes split texts with a serialised tokenizer; see ``encoder``."""

    def __init__(self, tokenizer: bytes) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_buffer(tokenizer)
        self.memory = Remembered()
        model = json.loads(tokenizer)["model"]
        vocabulary, end = model["vocab"], model["end_of_word_suffix"]
        left, right, merged = (np.array([vocabulary[part(a, b)] for a, b in model["merges"]])
                               for part in (lambda a, _: a, lambda _, b: b, lambda a, b: a + b))
        self.merges = Merges(left, right, np.arange(len(merged)), merged)
        # Byte-level models write a byte as the character it is in Latin-1 if that is printable, else as one from U+0100 on.
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        names = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
        self.byte, self.last = (np.array([vocabulary[names[b] + tail] for b in range(256)]) for tail in ("", end))

    def _learn(self, runs: Words, kinds: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, sizes = runs.starts[new], (runs.ends - runs.starts)[new]
        plain = (kinds[new] == _LETTER) & (sizes <= TOGETHER)
        parts = []
        for size in np.unique(sizes[plain]).tolist():
            rows = np.flatnonzero(plain & (sizes == size))
            letters = runs.data[starts[rows, None] + np.arange(size)]
            symbols = self.byte[letters]
            symbols[:, -1] = self.last[letters[:, -1]]
            parts.append((rows, *self.merges.run(symbols)))
        if len(rows := np.flatnonzero(~plain)):
            texts = [runs.data[a : a + n].tobytes().decode() for a, n in zip(starts[rows], sizes[rows])]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            parts.append((rows, np.array([i for ids in found for i in ids], np.int64), np.array([len(ids) for ids in found])))
        return in_order(parts, len(new))

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, and where each text's begin (the end last)."""
        runs, kinds = _runs(words)
        ids, begins = self.memory.ids_of(word_hashes(runs), lambda new: self._learn(runs, kinds, new))
        return ids, begins[runs.first]


@lru_cache(maxsize=1)
def encoder(tokenizer: bytes) -> WordEncoder:
    """The worker's encoder, with what it remembers."""
    return WordEncoder(tokenizer)

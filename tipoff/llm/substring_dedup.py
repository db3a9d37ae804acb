"""Removing passages that earlier documents already hold.

A window is a fixed number of consecutive words.  A word is removed when some
window over it also occurs in a document with a smaller id.

Hashing every window of every document would move several times the corpus.
Instead short anchors are hashed, and only at positions whose remainder lies
in a difference cover: whatever the two positions at which a passage occurs,
some shift aligns both with the cover, so two documents that share a window
share an anchor inside it.  Around shared anchors the match is extended: whole
windows are hashed there, and only there.

Before rows are dealt out by hash, each task settles what it can see itself
and gives those rows a key of their own, so a passage found in very many
documents reaches any other task as a few rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tipoff.llm.tables import stored, text_of
from tipoff.llm.words import Words, mixed, range_hashes, split_words, text_slices, word_hashes
from tipoff.session import ship_package

WINDOW = 50
#: Every difference modulo the period is one between two members.
PERIOD, COVER = 31, (1, 5, 11, 24, 25, 27)
#: Rows that a task gathers before it settles them.
GATHER_ROWS = 1 << 20

_ANCHORS = "h1 long, h2 long, _id long, _key long, at int, settled boolean"


def _settled(rows: list[tuple[np.ndarray, ...]], smallest_too: bool) -> pa.RecordBatch:
    """Rows of one task, marked where their hash is known to lie in a smaller (or any other) document."""
    h1, h2, ids, keys, at = (np.concatenate(c) for c in zip(*rows))
    order = np.lexsort((ids, h2, h1))
    h1, h2, ids, keys, at = (c[order] for c in (h1, h2, ids, keys, at))
    head = np.ones(len(h1), bool)
    head[1:] = (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])
    group, first = np.cumsum(head) - 1, np.flatnonzero(head)
    last = np.append(first[1:], len(h1)) - 1
    known = ids > ids[first][group]
    if smallest_too:
        known = (ids[last] != ids[first])[group]
    # The group's first row speaks for it elsewhere; the others need no partner any more.
    own = known & ~head
    alone = mixed((ids ^ keys).view(np.uint64) + at.astype(np.uint64))
    h1, h2 = np.where(own, h1 ^ alone, h1), np.where(own, alone, h2)
    return pa.RecordBatch.from_arrays(
        [pa.array(h1.view(np.int64)), pa.array(h2.view(np.int64)), pa.array(ids), pa.array(keys),
         pa.array(at.astype(np.int32)), pa.array(known)], ["h1", "h2", "_id", "_key", "at", "settled"])


def _hashed(batches: Iterator[pa.RecordBatch], rows_of: Callable, smallest_too: bool) -> Iterator[pa.RecordBatch]:
    """Runs ``rows_of(words, slice)`` over all texts; it gives word positions and their two hashes."""
    gathered, count = [], 0
    for batch in batches:
        for part in text_slices(batch, "_text"):
            words = split_words(part.column("_text"))
            where, h1, h2 = rows_of(words, part)
            doc = np.searchsorted(words.first, where, "right") - 1
            ids, keys = (part.column(c).to_numpy()[doc] for c in ("_id", "_key"))
            gathered.append((h1, h2, ids, keys, where - words.first[doc]))
            count += len(where)
            if count >= GATHER_ROWS:
                yield _settled(gathered, smallest_too)
                gathered, count = [], 0
    if count:
        yield _settled(gathered, smallest_too)


def _room(words: Words, length: int) -> np.ndarray:
    """Whether ``length`` words of the same text start at each word."""
    here = np.arange(len(words.starts))
    return here + length <= np.repeat(words.first[1:], np.diff(words.first))


def _anchors(window: int) -> Callable:
    length = window - PERIOD + 1
    cover = np.isin(np.arange(PERIOD), COVER)

    def rows_of(words: Words, _part: pa.RecordBatch):
        place = np.arange(len(words.starts)) - np.repeat(words.first[:-1], np.diff(words.first))
        at = np.flatnonzero(cover[place % PERIOD] & _room(words, length))
        return at, range_hashes(word_hashes(words), at, at + length), np.zeros(len(at), np.uint64)

    return rows_of


def _windows(window: int) -> Callable:
    def rows_of(words: Words, part: pa.RecordBatch):
        found = part.column("_at")
        doc = np.repeat(np.arange(len(part)), found.value_lengths().to_numpy())
        at = found.flatten().to_numpy() + words.first[doc]
        # Every window that holds an anchor found at ``at`` starts at most a period before it.
        edges = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(edges, np.maximum(at - PERIOD + 1, words.first[doc]), 1)
        np.add.at(edges, at + 1, -1)
        at = np.flatnonzero((np.cumsum(edges)[:-1] > 0) & _room(words, window))
        return at, *(range_hashes(word_hashes(words, seed), at, at + window) for seed in (0, 1))

    return rows_of


def _cut(window: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "_text"):
                words = split_words(part.column("_text"))
                found = part.column("_at")
                doc = np.repeat(np.arange(len(part)), found.value_lengths().fill_null(0).to_numpy())
                at = found.flatten().to_numpy() + words.first[doc]
                edges = np.zeros(len(words.starts) + 1, np.int64)
                np.add.at(edges, at, 1)
                np.add.at(edges, at + window, -1)
                gone = np.cumsum(edges)[:-1] > 0
                total = np.append(0, np.cumsum(gone))
                removed = total[words.first[1:]] - total[words.first[:-1]]
                yield pa.RecordBatch.from_arrays(
                    [part.column("_row"), _without(part.column("_text"), words, gone, removed),
                     pa.array(np.diff(words.first)), pa.array(removed)], ["_row", "_text", "n_words", "n_removed"])

    return run


def _without(texts: pa.Array, words: Words, gone: np.ndarray, removed: np.ndarray) -> pa.Array:
    """``texts`` less the words marked ``gone``, each with the space after it."""
    out = texts.to_pylist()
    for doc in np.flatnonzero(removed):
        lo, hi = words.first[doc], words.first[doc + 1]
        text, begin = out[doc].encode(), words.starts[lo]
        # ``begin`` is where the first word stands in the slice; its place in the text is what leads it.
        lead = len(text) - len(text.lstrip(b" \t\n\v\f\r"))
        starts = np.append(words.starts[lo:hi] - begin + lead, len(text))
        change = np.flatnonzero(np.diff(np.concatenate(([True], gone[lo:hi], [True]))))
        kept = [text[starts[a] : starts[b]] for a, b in zip(change[::2], change[1::2])]
        out[doc] = b"".join(kept).decode()
    return pa.array(out, pa.string())


def _positions(rows: DataFrame, smallest_too: bool) -> DataFrame:
    """Per document, where its hashes are also found in a smaller (or any other) document."""
    same = Window.partitionBy("h1", "h2")
    found = F.col("_id") > F.col("_lo")
    if smallest_too:
        found = (F.col("_lo") < F.col("_hi")) | F.col("_any")
    marked = rows.withColumns({"_lo": F.min("_id").over(same), "_hi": F.max("_id").over(same),
                               "_any": F.max("settled").over(same)})
    return marked.where(found | F.col("settled")).groupBy("_id", "_key").agg(F.collect_list("at").alias("_at"))


def remove_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the words that repeat a window of a document with a smaller id.

    All columns are kept; ``text_col`` loses the repeated words, each with the
    white space after it, and stays as it is where none repeat.  Added are
    ``n_words`` and ``n_removed``, in place of any columns so named.  Windows are judged on the input, so a
    passage is kept in the document with the smallest id.  Null text has no
    words and stays null; a null id counts as the largest; rows with equal ids
    never repeat each other.  ``window`` is at least ``PERIOD + 1`` words.
    """
    if window <= PERIOD:
        raise ValueError(f"window must be over {PERIOD} words")
    ship_package(docs.sparkSession)
    key = [F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)).alias("_id"),
           F.xxhash64(text_of(text_col)).alias("_key")]
    texts = docs.select(*key, text_of(text_col).alias("_text"))
    anchors, windows = _anchors(window), _windows(window)
    shared = _positions(texts.mapInArrow(lambda b: _hashed(b, anchors, True), _ANCHORS), True)
    # Repeated rows would only hash the same windows again.
    around = texts.join(stored(shared, "shared-anchors"), ["_id", "_key"])
    repeats = stored(_positions(around.mapInArrow(lambda b: _hashed(b, windows, False), _ANCHORS), False),
                     "repeated-windows")
    columns = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    others = F.struct(*[F.col(f"`{c}`") for c in columns if c != text_col])
    whole = docs.select(*key, F.struct(F.col(text_col).isNull().alias("empty"), others.alias("cols")).alias("_row"),
                        text_of(text_col).alias("_text")).join(repeats, ["_id", "_key"], "left")
    whole = whole.select("_row", "_text", "_at")
    schema = StructType([whole.schema["_row"]]).add("_text", "string").add("n_words", "long").add("n_removed", "long")
    cut = whole.mapInArrow(_cut(window), schema)
    text = F.when(~F.col("_row.empty"), F.col("_text"))
    return cut.select(*[text.alias(c) if c == text_col else F.col("_row.cols").getField(c).alias(c) for c in columns],
                      "n_words", "n_removed")

"""Finding and removing documents that hold passages of a benchmark.

The documents of a batch form shards.  A shard's suffix array lists its words
in the order of what follows them, so all places where some run of words
occurs lie side by side, and a binary search finds them.  Every suffix of every
benchmark item is looked up word by word in every shard: the places still left
after some words are those that match so far.  That gives the longest verbatim
match at each place of a document, and the benchmark items found there.

The benchmark is the query set.  It is sent to the tasks in blocks of bounded
size, one pass over the documents each; most benchmarks are one block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tipoff.llm.tables import stored, text_of
from tipoff.llm.words import Words, split_words, text_slices
from tipoff.session import ship_package

WINDOW = 10
#: Bytes of text under one suffix array, and of benchmark text sent to the tasks at once.
SHARD_BYTES, BLOCK_BYTES = 8 << 20, 32 << 20

_MATCHES = "array<struct<start: int, length: int>>"
# What each byte of a text counts as: letters A-Z as small ones, other ASCII but digits and a-z as a space.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 32


def plain_words(texts: pa.Array) -> Words:
    """The words of ``texts``: runs of digits, letters A-Z in lower case and characters beyond ASCII."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = _PLAIN[np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]]
    return split_words(pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(data)))


def suffix_array(words: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` in the order of the ``depth`` words from there on.

    ``words`` are numbers; all but those at ``starts`` occur once, and are
    larger than these and than the length of ``words``.  Each round compares
    twice as many words, by the places that both halves have reached.
    """
    order = starts[np.argsort(words[starts])]
    rank, key = words.astype(np.int64), words[order]
    tied, length = np.arange(len(order)), 1
    while True:
        head = np.ones(len(tied), bool)
        head[1:] = key[1:] != key[:-1]
        rank[order[tied]] = tied[np.maximum.accumulate(np.where(head, np.arange(len(tied)), 0))]
        alone = head & np.append(head[1:], True)
        tied = tied[~alone]
        if length >= depth or not len(tied):
            return order
        rows = order[tied]
        key = (rank[rows] << 32) | rank[np.minimum(rows + length, len(rank) - 1)]
        by = np.argsort(key)
        order[tied], key = rows[by], key[by]
        length *= 2


class Passages:
    """Benchmark items as numbered words, to be looked up in other texts."""

    def __init__(self, ids: Sequence[str], texts: Sequence[str | None], window: int = WINDOW) -> None:
        self.window = window
        self.ids, item = np.unique(np.array(ids, object), return_inverse=True) if len(ids) else (np.array([], object), [])
        words = plain_words(pa.array(texts, pa.large_string()))
        coded = words.strings().dictionary_encode()
        self.vocabulary, self.words = coded.dictionary, coded.indices.to_numpy()
        sizes = np.diff(words.first)
        self.item = np.repeat(np.asarray(item, np.int64), sizes)
        self.left = np.repeat(words.first[1:], sizes) - np.arange(len(self.words))
        #: A window at each word, or 0: items of fewer words are one window, from their first word.
        first = np.zeros(len(self.words), bool)
        first[words.first[:-1][sizes > 0]] = True
        self.size = np.where(self.left >= window, window, np.where(first, self.left, 0))

    def search(self, words: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, ...]:
        """Looks all suffixes up in the suffix array ``order`` of ``words``.

        Returns how many words match from each place in ``order``, and the
        ranges of places at which windows occur: first, last + 1, window, item.
        """
        reach = np.zeros(len(order) + 1, np.int64)
        at, k, found = np.arange(len(self.words)), 0, []
        lo, hi = np.zeros(len(at), np.int64), np.full(len(at), len(order))

        def first_not(small) -> np.ndarray:
            """In each range the first place whose ``k``-th word isn't ``small`` against the one wanted."""
            a, b = lo.copy(), hi.copy()
            while (open_ := np.flatnonzero(a < b)).size:
                middle = (a[open_] + b[open_]) >> 1
                less = small(words[order[middle] + k], wanted[open_])
                a[open_[less]], b[open_[~less]] = middle[less] + 1, middle[~less]
            return a

        while len(at):
            wanted = self.words[at + k]
            lo, hi = first_not(np.less), first_not(np.less_equal)
            k += 1
            at, lo, hi = (c[lo < hi] for c in (at, lo, hi))
            # Ranges of equal depth are the same or apart, and lie within those of the depth before.
            start, some = np.unique(lo, return_index=True)
            reach[start] += 1
            reach[hi[some]] -= 1
            whole = self.size[at] == k
            found.append((lo[whole], hi[whole], np.full(whole.sum(), k), self.item[at[whole]]))
            at, lo, hi = (c[self.left[at] > k] for c in (at, lo, hi))
        return np.cumsum(reach)[:-1], *(np.concatenate(c) for c in zip(*found, (np.zeros(0, np.int64),) * 4))


def _lists(owner: np.ndarray, values: pa.Array, n: int) -> pa.Array:
    """One list of ``values`` for each of ``n`` rows, dealt by ``owner``."""
    ends = np.append(0, np.cumsum(np.bincount(owner, minlength=n)))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values.take(pa.array(np.argsort(owner, kind="stable"))))


def _expanded(lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each ``lo`` up to its ``hi``, with the number of their range."""
    sizes = hi - lo
    owner = np.repeat(np.arange(len(lo)), sizes)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + lo[owner]


def _found(part: pa.RecordBatch, passages: Passages) -> tuple[pa.Array, ...]:
    """``n_words``, ``n_hit``, ``matches`` and ``items`` of one shard, with those of earlier blocks."""
    words, n = plain_words(part.column("_text")), len(part)
    doc = np.repeat(np.arange(n), np.diff(words.first))
    # One place more after each text, so that no match runs into the next one.
    place, begin = np.arange(len(doc)) + doc, words.first + np.arange(n + 1)
    known = pc.fill_null(pc.index_in(words.strings(), value_set=passages.vocabulary), -1).to_numpy()
    is_known = known >= 0
    codes = np.arange(begin[-1] + 1) + max(len(passages.vocabulary), begin[-1] + 1)
    codes[place[is_known]] = known[is_known]
    order = suffix_array(codes, place[is_known], int(passages.left.max(initial=0)))
    reach, lo, hi, size, item = passages.search(codes, order)

    # Long matches, each from the first place that it covers.
    matched = np.zeros(len(codes) + 1, np.int64)
    matched[order] = reach
    start = np.flatnonzero((matched >= passages.window) & (np.append(0, matched[:-1]) <= matched))
    length = matched[start]
    # Where windows of one size occur, each place counts once, however many items share the window.
    ranges, same = np.unique(np.stack([lo, hi, size]), axis=1, return_inverse=True)
    which, row = _expanded(ranges[0], ranges[1])
    short = ranges[2][which] < passages.window
    start, length = np.append(start, order[row[short]]), np.append(length, ranges[2][which[short]])
    owner = np.searchsorted(begin, start, "right") - 1
    before = part.column("matches")
    held = np.repeat(np.arange(n), before.value_lengths().to_numpy())
    old = before.flatten()
    start = np.append(start - begin[owner], old.field("start").to_numpy())
    length, owner = np.append(length, old.field("length").to_numpy()), np.append(owner, held)

    edges = np.zeros(len(codes) + 1, np.int64)
    np.add.at(edges, begin[owner] + start, 1)
    np.add.at(edges, begin[owner] + start + length, -1)
    hit = np.append(0, np.cumsum(np.cumsum(edges) > 0))
    matches = pa.StructArray.from_arrays([pa.array(start, pa.int32()), pa.array(length, pa.int32())], ["start", "length"])

    # Documents with their windows, then with the items that have those windows.
    inside = np.unique(which * n + np.searchsorted(begin, order[row], "right") - 1)
    by_range = np.argsort(same.ravel(), kind="stable")
    ends = np.append(0, np.cumsum(np.bincount(same.ravel(), minlength=ranges.shape[1])))
    pair, entry = _expanded(ends[inside // n], ends[inside // n + 1])
    named = np.unique((inside % n)[pair] * max(len(passages.ids), 1) + item[by_range[entry]])
    earlier = part.column("items")
    names = pa.concat_arrays([pa.array(passages.ids[named % max(len(passages.ids), 1)], pa.string()), earlier.flatten()])
    holder = np.append(named // max(len(passages.ids), 1), np.repeat(np.arange(n), earlier.value_lengths().to_numpy()))
    return (pa.array(np.diff(words.first), pa.int64()), pa.array(hit[begin[1:]] - hit[begin[:-1]], pa.int64()),
            _lists(owner, matches, n), _lists(holder, names, n))


def _blocks(items: DataFrame, limit: int) -> Iterator[tuple[list, list]]:
    """Ids and texts of ``items`` in runs of about ``limit`` bytes; at least one run."""
    ids, texts, size = [], [], 0
    for row in items.toLocalIterator():
        if ids and size >= limit:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(row[0])
        texts.append(row[1])
        size += 4 * len(row[1])
    yield ids, texts


def find_passages(docs: DataFrame, items: DataFrame, keep: Sequence[str] | None = None, window: int = WINDOW,
                  item_col: str = "item_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with what each holds of the benchmark ``items`` (``item_col`` and ``text_col``).

    A window is ``window`` consecutive words of an item, or a whole shorter
    one.  Returns the columns ``keep`` (all by default) and, in place of any
    so named, ``n_words``, ``n_hit`` (words inside windows), ``matches``
    (``start`` and ``length`` in words of the longest matches) and ``items``
    (ids of the items with windows there, as sorted strings).  Null texts have
    no words; items without words match nothing; repeated items count once and
    those without an id go by the empty one.
    """
    ship_package(docs.sparkSession)
    added = ("n_words", "n_hit", "matches", "items")
    columns = [c for c in (docs.columns if keep is None else keep) if c not in added]
    row = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in columns])
    rows = docs.select(row.alias("_row"), text_of(text_col).alias("_text"), F.array().cast(_MATCHES).alias("matches"),
                       F.array().cast("array<string>").alias("items"))
    texts = items.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")), text_of(text_col))
    head = StructType([rows.schema["_row"]])
    whole = StructType(head.fields + [rows.schema["_text"]])

    def searched(rows: DataFrame, block: tuple[list, list], schema: StructType) -> DataFrame:
        names = schema.names

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            passages = Passages(*block, window)
            for batch in batches:
                for part in text_slices(batch, "_text", SHARD_BYTES):
                    yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), *_found(part, passages)],
                                                     [*names, *added])

        found = StructType(list(schema.fields)).add("n_words", "long").add("n_hit", "long")
        return rows.mapInArrow(run, found.add(rows.schema["matches"]).add(rows.schema["items"]))

    blocks = _blocks(texts, block_bytes)
    block = next(blocks)
    for following in blocks:
        rows = stored(searched(rows, block, whole), "benchmark-matches").drop("n_words", "n_hit")
        block = following
    found = searched(rows, block, head)
    return found.select(*[F.col("_row").getField(c).alias(c) for c in columns], "n_words", "n_hit", "matches",
                        F.array_sort(F.array_distinct("items")).alias("items"))


def remove_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW, item_col: str = "item_id",
                        text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold a window of the benchmark ``items``; see ``find_passages``."""
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text_col).alias(text_col))
    clean = find_passages(row, items, ["row"], window, item_col, text_col).where("n_hit = 0")
    return clean.select(*[F.col("row").getField(c).alias(c) for c in docs.columns])

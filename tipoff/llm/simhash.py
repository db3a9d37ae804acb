"""Near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Distinct fingerprints are dealt to shards by a vantage-point tree: each node
splits by the distance to one fingerprint, and by the triangle inequality a
ball of the link distance reaches past the split only near it.  A fingerprint
visits every later shard its ball overlaps, so each close pair meets in
exactly one shard.  Visitors come in slices of bounded size, each with all
rows at home in the shard.  There the same splitting goes on in memory until blocks
are small enough to compare in full.  Shards return one link per fingerprint
and group, not all pairs, and groups are joined across shards at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.llm.components import smallest_reachable
from tipoff.llm.tables import stored, text_of
from tipoff.llm.words import split_words, text_slices
from tipoff.session import ship_package

SHINGLE_WORDS, MAX_BITS = 3, 3
#: Fingerprints per shard, and the bounded sample from which the tree over the shards is drawn.
SHARD_ROWS, TREE_SAMPLE = 50_000, 20_000
#: Pairs compared at once.
BLOCK_PAIRS = 1 << 20
_SEED = 42


def _fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """The 64-bit SimHash of each text; 0 without words."""
    words = split_words(texts)
    sizes = words.ends - words.starts
    # All words, lower-cased, with one space after each.
    begins = np.append(0, np.cumsum(sizes + 1))
    plain = np.full(begins[-1], 32, np.uint8)
    spot = np.arange(sizes.sum()) + np.repeat(begins[:-1] - np.append(0, np.cumsum(sizes))[:-1], sizes)
    source = np.arange(sizes.sum()) + np.repeat(words.starts - np.append(0, np.cumsum(sizes))[:-1], sizes)
    letters = words.data[source]
    plain[spot] = letters + ((letters >= 65) & (letters <= 90)) * np.uint8(32)
    plain = plain.tobytes()

    counts = np.diff(words.first)
    shingles = np.where(counts, np.maximum(counts - shingle + 1, 1), 0)
    doc = np.repeat(np.arange(len(counts)), shingles)
    edge = np.append(0, np.cumsum(shingles))
    start = words.first[doc] + np.arange(edge[-1]) - edge[doc]
    stop = np.minimum(start + shingle, words.first[doc + 1])
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(plain[a:b], _SEED) for a, b in zip(begins[start].tolist(), (begins[stop] - 1).tolist())),
                         np.uint64, edge[-1])
    out = np.zeros(len(counts), np.uint64)
    some = np.flatnonzero(shingles)
    for lo in range(0, len(some), 256):
        part = some[lo : lo + 256]
        a, b = edge[part[0]], edge[part[-1] + 1]
        bits = np.unpackbits(hashes[a:b].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, edge[part] - a, axis=0, dtype=np.int32)
        most = np.packbits(ones * 2 > shingles[part, None], axis=1, bitorder="little")
        out[part] = most.view("<u8").ravel()
    return out


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``_id`` and ``_print``, the SimHash of the document's whole text as a signed 64-bit number."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "_text"):
                prints = _fingerprints(part.column("_text"), shingle)
                yield pa.RecordBatch.from_arrays([part.column("_id"), pa.array(prints.view(np.int64))], ["_id", "_print"])

    texts = docs.select(F.col(id_col).cast("long").alias("_id"), text_of(text_col).alias("_text"))
    return texts.mapInArrow(run, "_id long, _print long")


def _apart(a: np.ndarray, b) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def _tree(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Vantage fingerprints and split distances of a complete binary tree, children of i at 2i + 1 and 2i + 2."""
    points, radii = np.zeros((1 << depth) - 1, np.uint64), np.zeros((1 << depth) - 1, np.int64)
    members = {0: sample}
    for node in range(len(points)):
        own = members.pop(node)
        if len(own):
            points[node] = own[0]
            far = _apart(own, own[0])
            radii[node] = int(np.median(far))
            members[2 * node + 1], members[2 * node + 2] = own[far <= radii[node]], own[far > radii[node]]
        else:
            members[2 * node + 1] = members[2 * node + 2] = own
    return points, radii


def _visits(prints: np.ndarray, tree: tuple[np.ndarray, np.ndarray], bits: int) -> tuple[np.ndarray, ...]:
    """Row numbers, shards and whether the shard is the row's home: the home, and later shards its ball overlaps."""
    points, radii = tree
    row, node, home = np.arange(len(prints)), np.zeros(len(prints), np.int64), np.ones(len(prints), bool)
    for _ in range((len(points) + 1).bit_length() - 1):
        far, radius = _apart(prints[row], points[node]).astype(np.int64), radii[node]
        inside = far <= radius
        near, out = np.where(home, inside, far <= radius + bits), far > radius - bits
        row = np.concatenate((row[near], row[out]))
        node = np.concatenate((2 * node[near] + 1, 2 * node[out] + 2))
        home = np.concatenate((home[near], (home & ~inside)[out]))
    return row, node - len(points), home


class _Groups:
    """Groups of linked rows, known by their smallest row number."""

    def __init__(self, n: int) -> None:
        self.parent = np.arange(n)

    def of(self, rows: np.ndarray) -> np.ndarray:
        up = self.parent[rows]
        while (self.parent[up] != up).any():
            up = self.parent[up]
        self.parent[rows] = up
        return up

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        a, b = self.of(a), self.of(b)
        while (apart := a != b).any():
            a, b = a[apart], b[apart]
            np.minimum.at(self.parent, np.maximum(a, b), np.minimum(a, b))
            a, b = self.of(a), self.of(b)


def _link_close(prints: np.ndarray, members: np.ndarray, visitors: np.ndarray, bits: int, among: bool = True) -> _Groups:
    """Links all member-visitor pairs at most ``bits`` apart and, if ``among``, all such pairs of members."""
    groups = _Groups(len(prints))

    def compare(a: np.ndarray, b: np.ndarray) -> None:
        step = max(1, BLOCK_PAIRS // max(len(b), 1))
        for lo in range(0, len(a), step):
            i, j = np.nonzero(_apart(prints[a[lo : lo + step], None], prints[b]) <= bits)
            i, j = a[lo : lo + step][i], b[j]
            if (other := i != j).any():
                groups.link(i[other], j[other])

    todo = [(members, None), (members, visitors)] if among else [(members, visitors)]
    while todo:
        a, b = todo.pop()
        if len(a) * len(a if b is None else b) <= BLOCK_PAIRS:
            compare(a, a if b is None else b)
            continue
        # The middle row is as good a vantage point as any: fingerprints come in no order.
        point = prints[a[len(a) // 2]]
        da = _apart(prints[a], point).astype(np.int64)
        radius = int(np.median(da))
        if (da <= radius).all():
            radius -= 1
        if b is None:
            parts = [(a[da <= radius], None), (a[da > radius], None),
                     (a[(da <= radius) & (da > radius - bits)], a[(da > radius) & (da <= radius + bits)])]
        else:
            db = _apart(prints[b], point).astype(np.int64)
            parts = [(a[da <= radius], b[db <= radius + bits]), (a[da > radius], b[db > radius - bits])]
        if any(len(x) == len(a) and (y is None or b is not None and len(y) == len(b)) for x, y in parts):
            compare(a, a if b is None else b)  # all alike as seen from here; blocks keep the memory small
        else:
            todo += [(x, y) for x, y in parts if len(x) and (y is None or len(y))]
    return groups


def _dealt(prints: DataFrame, tree: tuple[np.ndarray, np.ndarray], bits: int, shard_rows: int) -> DataFrame:
    """``prints`` at home in their ``shard`` and visiting others, in slices of about ``shard_rows`` visitors.

    The deeper the tree, the more visitors a shard has for each row at home;
    every slice of them meets all rows at home in a task of its own.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("_print").to_numpy()
            row, shard, home = _visits(values.view(np.uint64), tree, bits)
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard), pa.array(values[row]), pa.array(batch.column("_first").to_numpy()[row]), pa.array(home)],
                ["shard", "_print", "_first", "home"])

    dealt = prints.select("_print", "_first").mapInArrow(deal, "shard long, _print long, _first long, home boolean")
    # One row per shard, no more than the tree that every task holds anyway.
    slices = dealt.groupBy("shard").agg(F.greatest(F.ceil(F.count_if(~F.col("home")) / shard_rows), F.lit(1)).alias("slices"))
    own = F.array(F.pmod(F.xxhash64("_print"), F.col("slices")))
    every = F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)
    return dealt.join(F.broadcast(slices), "shard").withColumn(
        "slice", F.explode(F.when(F.col("home"), every).otherwise(own))).drop("slices")


def close_links(prints: DataFrame, bits: int = MAX_BITS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints at most ``bits`` apart into their groups.

    ``prints`` holds distinct ``_print`` values with an id ``_first`` each.
    """
    count = prints.count()
    depth = max(3, int(np.ceil(np.log2(max(count / shard_rows, 1)))))
    sample = prints.select("_print").orderBy(F.xxhash64("_print"), "_print").limit(TREE_SAMPLE).toPandas()["_print"]
    tree = _tree(sample.to_numpy(np.int64).view(np.uint64), depth)

    def search(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_first")
        values, home = group["_print"].to_numpy().view(np.uint64), group["home"].to_numpy()
        groups = _link_close(values, np.flatnonzero(home), np.flatnonzero(~home), bits, among=group["slice"].iloc[0] == 0)
        first, rows = group["_first"].to_numpy(), np.arange(len(group))
        top = groups.of(rows)
        linked = top != rows
        return pd.DataFrame({"a": first[top[linked]], "b": first[linked]})

    return _dealt(prints, tree, bits, shard_rows).groupBy("shard", "slice").applyInPandas(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, bits: int = MAX_BITS, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with its fingerprint and its group of near duplicates.

    Words are lower-cased in A-Z; the fingerprint is taken over all runs of
    ``shingle`` words (a shorter text is one run; without words it is zero).
    Returns ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id reachable over links of at most ``bits`` differing bits.
    A null id takes part but never names a group unless all its ids are null.
    Rows that share an id, or have none, are not linked by that.
    """
    prints = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = stored(prints.groupBy("_print").agg(F.min("_id").alias("_least")), "distinct-prints")
    # Fingerprints are linked as themselves: ids can be missing or shared by unlike texts.
    links = close_links(distinct.select("_print", F.col("_print").alias("_first")), bits)
    groups = smallest_reachable(stored(links, "close-prints"))
    grouped = stored(distinct.join(groups, distinct["_print"] == groups["node"], "left").select(
        "_print", "_least", F.coalesce("smallest", "_print").alias("_group")), "grouped-prints")
    named = grouped.join(grouped.groupBy("_group").agg(F.min("_least").alias("component_id")), "_group").select(
        "_print", "component_id")
    return prints.join(named, "_print").select(
        F.col("_id").alias(id_col), F.lower(F.lpad(F.hex("_print"), 16, "0")).alias("fingerprint"), "component_id")

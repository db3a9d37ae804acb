"""Packing documents into fixed-length token sequences.

Only documents longer than a sequence are cut.  Pieces are placed longest
first, each into the open sequence whose use leaves the smallest sum, over all
residual gaps, of the squared number of sequences with that gap; a new
sequence is opened when none has room.  Keeping the counts of equal gaps low
keeps many different gaps on offer for what is still to come.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.llm.tables import stored, text_of
from tipoff.llm.tokens import encoder
from tipoff.llm.words import split_words, text_slices
from tipoff.session import ship_package

SEQUENCE_TOKENS = 2048
#: Pieces packed together; each such group leaves a sequence or two partly filled.
GROUP_ROWS = 50_000


def token_pieces(docs: DataFrame, tokenizer: bytes, length: int = SEQUENCE_TOKENS, end_id: int = 0,
                 keep_ids: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The tokens of every document, closed by ``end_id`` and cut where they pass ``length``.

    ``tokenizer`` is the JSON of a word-wise byte-level BPE tokenizer.
    Returns ``id_col``, ``piece``, ``start``, ``length``, ``ids_crc32`` and,
    if asked for, ``ids``.  A document without text is its end alone.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            for part in text_slices(batch, "_text"):
                ids, begins = encode(split_words(part.column("_text")))
                sizes = np.diff(begins) + 1
                ids = np.insert(ids, begins[1:], end_id).astype("<u4")
                pieces = -(-sizes // length)
                doc = np.repeat(np.arange(len(part)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                own = np.minimum(sizes[doc] - piece * length, length)
                edges = np.append(0, np.cumsum(own))
                data = memoryview(ids.tobytes())
                crc = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
                columns = [part.column("_id").take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(piece * length),
                           pa.array(own), pa.array(crc, pa.int64())]
                if keep_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids.view(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names)

    texts = docs.select(F.col(id_col).alias("_id"), text_of(text_col).alias("_text"))
    schema = f"{texts.schema['_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    schema = "_id " + schema + ", ids array<int>" * keep_ids
    names = [field.strip().split(" ")[0] for field in schema.split(",")]
    return texts.mapInArrow(run, schema).withColumnRenamed("_id", id_col)


def placed(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece; ``lengths`` must not increase."""
    open_with = np.zeros(capacity + 1, np.int64)  # sequences by residual gap
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset, opened = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i, size in enumerate(lengths.tolist()):
        gap = capacity
        if size < capacity:
            # Using gap g changes the sum of squares by 2 * (count[g - size] - count[g]), and a constant.
            change = np.where(open_with[size:] > 0, -2 * open_with[size:], np.iinfo(np.int64).max >> 1)
            change[1:] += 2 * open_with[1 : capacity + 1 - size] + 1
            best = int(change.argmin())
            if open_with[size + best]:
                gap = size + best
        if gap < capacity:
            number = by_gap[gap].pop()
            open_with[gap] -= 1
        else:
            number, opened = opened, opened + 1
        sequence[i], offset[i] = number, capacity - gap
        if gap > size:
            by_gap[gap - size].append(number)
            open_with[gap - size] += 1
    return sequence, offset


def pack(pieces: DataFrame, length: int = SEQUENCE_TOKENS, group_rows: int = GROUP_ROWS,
         id_col: str = "doc_id") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, gapless from 0 in each sequence.

    Pieces are dealt by hash into groups of about ``group_rows``, each packed
    by one task.  Sequence ids are unique, not consecutive.
    """
    groups = max(1, round(pieces.count() / group_rows))

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), (id_col, "ascending"), ("piece", "ascending")])
        sequence, offset = placed(group["length"].to_numpy(), length)
        number = (group["_group"].to_numpy().astype(np.int64) << 32) + sequence
        return (group.drop_columns("_group").append_column("offset", pa.array(offset))
                .append_column("sequence_id", pa.array(number)))

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(id_col, "piece", "ids_crc32"), F.lit(groups)))
    schema = pieces.drop("sequence_id", "offset").schema.add("offset", "long").add("sequence_id", "long")
    return dealt.groupBy("_group").applyInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer: bytes, length: int = SEQUENCE_TOKENS, keep_ids: bool = False,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every piece of every document with its place in a sequence of at most ``length`` tokens.

    With ``keep_ids`` also its token ids.  Groups are packed on lengths alone
    and the ids joined to their places, so no task holds a whole group's ids.
    """
    pieces = token_pieces(docs, tokenizer, length, keep_ids=keep_ids, id_col=id_col, text_col=text_col)
    if not keep_ids:
        return pack(stored(pieces, "token-pieces"), length, id_col=id_col)
    # Document ids can be null or repeated; the number, once written, tells every piece apart.
    pieces = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "token-pieces")
    places = pack(pieces.drop("ids"), length, id_col=id_col)
    # Hashing the places, which are small, spares sorting the ids.
    return places.hint("shuffle_hash").join(pieces.select("_row", "ids"), "_row").drop("_row")

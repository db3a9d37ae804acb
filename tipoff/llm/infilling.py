"""Fill-in-the-middle training texts: prefix, middle and suffix in another order.

A text is cut at two of its line ends.  The line ends of all texts of a batch
form one set of places, kept as compressed bitmaps are: per 65,536 places a
container that is a list, a bitmap or runs, whichever is smallest, with running
totals of what the containers hold.  The end of the n-th line is found by its
rank: the totals name the container, which then selects within itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tipoff.llm.tables import text_of
from tipoff.llm.words import text_slices
from tipoff.session import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_CHUNK = 1 << 16


class _List:
    """Places as they are, two bytes each."""

    def __init__(self, places: np.ndarray) -> None:
        self.places = places.astype(np.uint16)
        self.size = self.places.nbytes

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self.places[ranks]


class _Bitmap:
    """A bit per place, counted by words of 64."""

    size = _CHUNK // 8

    def __init__(self, places: np.ndarray) -> None:
        bits = np.zeros(_CHUNK, bool)
        bits[places] = True
        self.words = np.packbits(bits, bitorder="little").reshape(-1, 8)
        self.before = np.append(0, np.cumsum(bits.reshape(-1, 64).sum(1)))

    def select(self, ranks: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.before, ranks, "right") - 1
        count = np.cumsum(np.unpackbits(self.words[word], axis=1, bitorder="little"), axis=1, dtype=np.int64)
        return word * 64 + np.argmax(count > (ranks - self.before[word])[:, None], axis=1)


class _Runs:
    """First place and length of every run of places."""

    def __init__(self, places: np.ndarray) -> None:
        first = np.flatnonzero(np.diff(places, prepend=-2) != 1)
        self.starts = places[first].astype(np.uint16)
        self.before = np.append(first, len(places))
        self.size = 4 * len(first)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.before, ranks, "right") - 1
        return self.starts[run] + ranks - self.before[run]


class PlaceSet:
    """A sorted set of places that gives back the one of any rank."""

    def __init__(self, places: np.ndarray) -> None:
        self.chunks, first = np.unique(places // _CHUNK, return_index=True)
        self.before = np.append(first, len(places))
        self.containers = [min((kind(places[a:b] % _CHUNK) for kind in (_List, _Runs, _Bitmap)), key=lambda c: c.size)
                           for a, b in zip(self.before[:-1], self.before[1:])]

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """The places of ``ranks``, counted from 0."""
        holder, out = np.searchsorted(self.before, ranks, "right") - 1, np.zeros(len(ranks), np.int64)
        for i in np.unique(holder):
            asked = np.flatnonzero(holder == i)
            out[asked] = self.chunks[i] * _CHUNK + self.containers[i].select(ranks[asked] - self.before[i])
        return out


def _rearranged(part: pa.RecordBatch) -> list[pa.Array]:
    """Output, lines, and characters of prefix and middle of each text in ``part``."""
    texts = part.column("_text").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    ends = np.union1d(np.flatnonzero(data == 10) + 1, offsets[1:][np.diff(offsets) > 0])
    ranks = np.searchsorted(ends, offsets, "right")
    lines = np.diff(ranks)
    cuts = np.sort([part.column(c).to_numpy() % (lines + 1) for c in ("_h1", "_h2")], axis=0)
    places = np.repeat(offsets[None, :-1], 2, axis=0)
    inner = cuts > 0
    places[inner] = PlaceSet(ends).select((ranks[:-1] + cuts - 1)[inner])

    # Bytes of the form 10xxxxxx go on with a character begun before.
    chars = np.append(0, np.cumsum(data & 0xC0 != 0x80))
    prefix, middle = chars[places[0]] - chars[offsets[:-1]], chars[places[1]] - chars[places[0]]
    forms, whole, out = part.column("form").to_pylist(), data.tobytes(), []
    mark = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    for form, start, a, b, stop in zip(forms, offsets[:-1], *places, offsets[1:]):
        p, m, s = mark[0] + whole[start:a], mark[2] + whole[a:b], mark[1] + whole[b:stop]
        out.append(whole[start:stop] if form == "plain" else p + s + m if form == "psm" else s + p + m)
    plain = np.array([f == "plain" for f in forms], bool)
    return [pa.array(out, pa.binary()).cast(pa.string()), pa.array(lines, pa.int64()),
            pa.array(prefix, pa.int64(), mask=plain), pa.array(middle, pa.int64(), mask=plain)]


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``docs`` with ``rate`` percent of the texts cut in three at line ends and rearranged.

    ``form`` says how: ``psm`` is prefix, suffix, middle, ``spm`` (of
    ``suffix_first`` percent) suffix, prefix, middle, each behind its mark, and
    ``plain`` the text itself, as are all empty ones and those that contain a
    mark.  Cuts and form depend on ``seed`` and the row's id alone; rows that
    share an id, or have none, share them.  Added are also ``n_lines``,
    ``prefix_chars`` and ``middle_chars`` (null if plain), in place of any
    columns so named.  A null text stays null and is plain, with no lines.
    """
    ship_package(docs.sparkSession)
    added = ("form", "n_lines", "prefix_chars", "middle_chars")
    columns = [c for c in docs.columns if c not in added]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    others = F.struct(F.col(text_col).isNull().alias("_"), *[F.col(f"`{c}`") for c in columns if c != text_col])
    rows = docs.select(others.alias("_row"), text_of(text_col).alias("_text"), digest.alias("_digest"))
    numbers = [F.conv(F.substring("_digest", 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    marked = (F.col("_text") == "") | F.greatest(*[F.contains("_text", F.lit(m)) for m in (PREFIX, SUFFIX, MIDDLE)])
    form = F.when(marked | (numbers[2] % 100 >= rate), "plain").when(numbers[3] % 100 < suffix_first, "spm").otherwise("psm")
    rows = rows.select("_row", "_text", form.alias("form"), numbers[0].alias("_h1"), numbers[1].alias("_h2"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "_text"):
                text, *counts = _rearranged(part)
                yield pa.RecordBatch.from_arrays([part.column("_row"), text, part.column("form"), *counts],
                                                 ["_row", "_text", *added])

    schema = StructType([rows.schema["_row"]]).add("_text", "string").add("form", "string")
    for name in added[1:]:
        schema = schema.add(name, "long")
    text = F.when(~F.col("_row").getField("_"), F.col("_text"))
    return rows.mapInArrow(run, schema).select(
        *[text.alias(c) if c == text_col else F.col("_row").getField(c).alias(c) for c in columns], *added)


def original_text(output: str | Column, form: str | Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))

    def cut(text: Column, mark: str) -> tuple[Column, Column]:
        """What comes before the first ``mark`` and after it."""
        before = F.substring_index(text, mark, 1)
        return before, F.substring(text, F.char_length(before) + len(mark) + 1, F.char_length(text))

    outer, middle = cut(output, MIDDLE)
    prefix, suffix = cut(F.substring(outer, F.lit(len(PREFIX) + 1), F.char_length(outer)), SUFFIX)
    late_suffix, late_prefix = cut(F.substring(outer, F.lit(len(SUFFIX) + 1), F.char_length(outer)), PREFIX)
    return (F.when(form == "psm", F.concat(prefix, middle, suffix))
            .when(form == "spm", F.concat(late_prefix, middle, late_suffix)).otherwise(output))

"""A text quality classifier learned from labelled documents.

Documents are described by statistics of their characters and words.  Random
Fourier features of these make a linear fit behave like one with a Gaussian
kernel; its normal equations are sums over rows, added up by partition.  The
ridge scores are turned into probabilities by isotonic regression on labelled
documents the fit has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.llm.tables import text_of
from tipoff.llm.words import split_words, text_slices, word_hashes
from tipoff.session import ship_package

STATISTICS = (
    "log_bytes", "log_words", "word_length", "letters", "capitals", "digits", "marks", "symbols", "beyond_ascii",
    "lines", "distinct_words", "repeated_next", "repeated_second", "wordless", "ends_in_symbol", "sentence_ends",
)
FEATURES, RIDGE, WIDTH = 256, 1e-3, 3.0
#: Ridge scores are counted in steps of this size for calibration.
SCORE_STEP = 1e-3


def _is(chars: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars)] = True
    return out


_UPPER, _DIGITS, _ENDS, _LINE = _is(bytes(range(65, 91))), _is(b"0123456789"), _is(b".!?"), _is(b"\n")
_LETTERS = _UPPER | _is(bytes(range(97, 123)))
_BEYOND = _is(bytes(range(128, 256)))
_MARKS = _is(bytes(range(33, 127))) & ~_LETTERS & ~_DIGITS
_SYMBOLS = _MARKS & ~_is(b".,;:!?'\"()-")


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text; all zero without words."""
    words = split_words(texts)
    data, first = words.data, words.first
    count = np.diff(first)
    edge = np.append(words.starts, len(data))[first]

    def by_text(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(flags))
        return (total[edges[1:]] - total[edges[:-1]]).astype(float)

    size, n = np.maximum(np.diff(edge), 1), np.maximum(count, 1)
    hashes, doc = word_hashes(words), np.repeat(np.arange(len(count)), count)
    order = np.lexsort((hashes, doc))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (doc[order][1:] != doc[order][:-1])

    def repeated(step: int) -> np.ndarray:
        out = np.zeros(len(hashes), bool)
        out[step:] = (hashes[step:] == hashes[:-step]) & (doc[step:] == doc[:-step])
        return out

    last = data[words.ends - 1] if len(doc) else np.zeros(0, np.uint8)
    letters = np.append(0, np.cumsum((_LETTERS | _BEYOND)[data]))
    columns = [
        np.log1p(np.diff(edge)), np.log1p(count), by_text(words.ends - words.starts, first) / n,
        *(by_text(kind[data], edge) / size for kind in (_LETTERS, _UPPER, _DIGITS, _MARKS, _SYMBOLS, _BEYOND, _LINE)),
        by_text(new, first) / n**0.7, by_text(repeated(1), first) / n, by_text(repeated(2), first) / n,
        by_text(letters[words.ends] == letters[words.starts], first) / n, by_text(_SYMBOLS[last], first) / n,
        by_text(_ENDS[last], first) / n,
    ]
    return np.column_stack(columns) * (count > 0)[:, None]


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and a column for each of ``STATISTICS``, over the whole text; null counts as empty."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "_text"):
                table = text_statistics(part.column("_text"))
                yield pa.RecordBatch.from_arrays([part.column("_id"), *map(pa.array, table.T)], ["_id", *STATISTICS])

    texts = docs.select(F.col(id_col).alias("_id"), text_of(text_col).alias("_text"))
    kind = texts.schema["_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"_id {kind}, " + ", ".join(f"{s} double" for s in STATISTICS)).withColumnRenamed("_id", id_col)


@dataclass
class QualityModel:
    """A fitted classifier; ``steps`` and ``chances`` map ridge scores to probabilities."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    chances: np.ndarray

    def features(self, table: np.ndarray) -> np.ndarray:
        turned = np.cos((table - self.mean) / self.scale @ self.directions + self.phases)
        return np.column_stack([turned * np.sqrt(2 / len(self.phases)), np.ones(len(table))])

    def raw(self, table: np.ndarray) -> np.ndarray:
        return self.features(table) @ self.weights

    def score(self, table: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(table), self.steps, self.chances)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``values`` in weighted squares."""
    blocks: list[list[float]] = []
    for value, weight in zip(values.tolist(), weights.tolist()):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            b, a = blocks.pop(), blocks.pop()
            blocks.append([(a[0] * a[1] + b[0] * b[1]) / (a[1] + b[1]), a[1] + b[1], a[2] + b[2]])
    return np.repeat([b[0] for b in blocks], [b[2] for b in blocks])


def _table(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch.column(s).to_numpy() for s in STATISTICS])


def fit_quality(labelled: DataFrame, calibration: DataFrame, features: int = FEATURES, ridge: float = RIDGE,
                width: float = WIDTH, seed: int = 11) -> QualityModel:
    """Fits on ``labelled`` and calibrates on ``calibration``: ``STATISTICS`` and a 0/1 ``label`` each.

    Rows with a null label are left out.  Without labelled rows every score is
    one half.  The driver gets sums over rows only, of a size set by
    ``features`` and ``SCORE_STEP``.
    """
    labelled, calibration = (t.where(F.col("label").isNotNull()) for t in (labelled, calibration))
    moments = labelled.agg(*[F.avg(s) for s in STATISTICS], *[F.stddev_pop(s) for s in STATISTICS]).first()
    moments = np.array([m or 0.0 for m in moments], float).reshape(2, -1)
    random = np.random.default_rng(seed)
    model = QualityModel(moments[0], np.where(moments[1] > 1e-9, moments[1], 1.0),
                         random.normal(size=(len(STATISTICS), features)) / width, random.uniform(0, 2 * np.pi, features),
                         np.zeros(features + 1), np.array([0.0, 1.0]), np.array([0.5, 0.5]))

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((features + 1, features + 2))
        for batch in batches:
            rows = model.features(_table(batch))
            total += rows.T @ np.column_stack([rows, batch.column("label").to_numpy().astype(float)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(features + 1)), pa.array(list(total))], ["row", "sums"])

    def added(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": group["row"].iloc[:1], "sums": [np.sum(np.stack(group["sums"]), axis=0)]})

    sums = labelled.mapInArrow(partial, "row long, sums array<double>").groupBy("row").applyInPandas(
        added, "row long, sums array<double>").toPandas()
    if not len(sums) or not (total := np.stack(sums.sort_values("row")["sums"]))[-1, -2]:
        return model
    rows = total[-1, -2]
    model.weights = np.linalg.solve(total[:, :-1] + ridge * rows * np.eye(features + 1) / features, total[:, -1])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = np.rint(np.clip(model.raw(_table(batch)), -2, 3) / SCORE_STEP).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(steps), batch.column("label")], ["step", "label"])

    kind = calibration.schema["label"].dataType.simpleString()
    counts = (calibration.mapInArrow(scored, f"step long, label {kind}").groupBy("step")
              .agg(F.avg("label").alias("share"), F.count(F.lit(1)).alias("n")).orderBy("step").toPandas())
    if len(counts):
        fitted = isotonic(counts["share"].to_numpy(float), counts["n"].to_numpy(float))
        # Within a level the score itself still tells texts apart, by less than any level does.
        model.steps = np.concatenate(([-2.0], counts["step"] * SCORE_STEP, [3.0]))
        model.chances = 0.998 * np.concatenate((fitted[:1], fitted, fitted[-1:])) + 0.002 * (model.steps + 2) / 5
    else:
        model.steps, model.chances = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return model


def score_quality(statistics: DataFrame, model: QualityModel, id_col: str = "doc_id") -> DataFrame:
    """``id_col`` and ``score``, the probability of label 1, for every row of ``document_statistics``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(id_col), pa.array(model.score(_table(batch)))], [id_col, "score"])

    kind = statistics.schema[id_col].dataType.simpleString()
    return statistics.mapInArrow(run, f"`{id_col}` {kind}, score double")

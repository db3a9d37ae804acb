"""Nearest neighbours by one-bit codes with error bounds.

Vectors are centred, turned by a random rotation and kept as one sign bit per
dimension, with their length and how well the bits stand for them.  From the
bits alone the distance to a query is estimated together with a bound on the
error; only vectors whose bound allows a place among the nearest are compared
in full precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipoff.llm.tables import stored
from tipoff.session import ship_package

#: Vectors coded together, and queries that meet them at once.
CELL_ROWS, QUERY_ROWS = 16_384, 16_384
#: Width of the error bound in standard deviations of the estimate.
BOUND = 3.0


class BitCodes:
    """One-bit codes of some vectors, searched with a bound on the error."""

    def __init__(self, vectors: np.ndarray, seed: int = 7) -> None:
        self.vectors, dim = vectors, vectors.shape[1]
        self.rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(dim, dim)))[0].astype(np.float32)
        self.centre = vectors.mean(0, dtype=np.float64)
        turned = (vectors - self.centre).astype(np.float32) @ self.rotation
        self.norms = np.linalg.norm(turned, axis=1)
        self.bits = np.packbits(turned > 0, axis=1)
        # The inner product of a vector with its own code; the estimate is divided by it.
        self.fit = np.abs(turned).sum(1) / np.sqrt(dim) / np.maximum(self.norms, 1e-30)
        self.fit[self.norms == 0] = 1
        self.error = np.sqrt(np.maximum(1 - self.fit**2, 0)) / self.fit / np.sqrt(max(dim - 1, 1))

    def distances(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        return np.sqrt(np.square(self.vectors[rows].astype(np.float64) - query.astype(np.float64)).sum(1))

    def nearest(self, queries: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int, bound: float = BOUND):
        """Per query: the rows and distances of its ``k`` nearest vectors, ties to smaller ``ids``, without ``own``."""
        dim = self.vectors.shape[1]
        signs = np.unpackbits(self.bits, axis=1, count=dim).astype(np.float32) * 2 - 1
        for start in range(0, len(queries), 256):
            some = queries[start : start + 256]
            turned = (some - self.centre).astype(np.float32) @ self.rotation
            lengths = np.linalg.norm(turned, axis=1)
            product = (turned @ signs.T) / np.sqrt(dim) / self.fit * self.norms
            slack = bound * self.error * self.norms * lengths[:, None]
            squares = self.norms**2 + lengths[:, None] ** 2 - 2 * product
            for i, query in enumerate(some):
                allowed = np.flatnonzero(ids != own[start + i])
                if len(allowed) > k:
                    guess = allowed[np.argpartition(squares[i, allowed], k - 1)[:k]]
                    reach = self.distances(guess, query).max() ** 2
                    allowed = allowed[squares[i, allowed] - 2 * slack[i, allowed] <= reach * (1 + 1e-5) + 1e-9]
                    allowed = np.union1d(allowed, guess)
                exact = self.distances(allowed, query)
                best = np.lexsort((ids[allowed], exact))[:k]
                yield start + i, allowed[best], exact[best]


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``_id`` and ``_vector`` of rows whose vector has only finite components, not all zero; one row per id."""
    finite = f"forall(`{vector_col}`, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    rows = vectors.where(F.col(id_col).isNotNull() & F.expr(f"{finite} and exists(`{vector_col}`, x -> x <> 0)")).select(
        F.col(id_col).cast("long").alias("_id"), F.col(vector_col).cast("array<float>").alias("_vector"))
    return rows.groupBy("_id").agg(F.min("_vector").alias("_vector"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", cell_rows: int = CELL_ROWS, query_rows: int = QUERY_ROWS,
                       bound: float = BOUND) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries``, by Euclidean distance.

    Returns ``query_id``, ``rank`` from 1, ``id_col`` and ``score``, the exact
    distance; ties go to the smaller id.  A row is never its own neighbour.
    Rows that share an id count once, with the smallest of their vectors.
    Null, zero and non-finite vectors take no part; vectors of different
    lengths never meet.  Vectors are dealt into cells and queries into blocks,
    and every block meets every cell in a task of its own.
    """
    ship_package(vectors.sparkSession)
    rows = stored(usable(vectors, id_col, vector_col), "vectors")
    asked = stored(usable(queries, id_col, vector_col), "queries")
    cells, blocks = (max(1, -(-table.count() // size)) for table, size in ((rows, cell_rows), (asked, query_rows)))

    def dealt(table: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return (table.withColumn(own, F.pmod(F.xxhash64("_id"), F.lit(parts)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))))
                .withColumn("_dim", F.size("_vector")))

    def search(asked: pd.DataFrame, cell: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(cell):
            ids, own = cell["_id"].to_numpy(), asked["_id"].to_numpy()
            codes = BitCodes(np.stack(cell["_vector"].to_numpy()))
            for i, found, exact in codes.nearest(np.stack(asked["_vector"].to_numpy()), ids, own, k, bound):
                out.append(pd.DataFrame({"query_id": own[i], id_col: ids[found], "score": exact}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], id_col: [], "score": []})

    key = ["_cell", "_block", "_dim"]
    met = (dealt(asked, "_block", blocks, "_cell", cells).groupBy(*key)
           .cogroup(dealt(rows, "_cell", cells, "_block", blocks).groupBy(*key))
           .applyInPandas(search, f"query_id long, `{id_col}` long, score double"))
    nearest = Window.partitionBy("query_id").orderBy("score", id_col)
    return (met.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", id_col, "score"))

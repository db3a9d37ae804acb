"""The team-game table as CSV: the interchange file between parsing and modelling.

Writing adds a header and a leading unnamed row number and replaces earlier
output.  Reading drops the row number and applies a declared schema, because
inferred types turn an all-empty column into strings and a repeated header
into positional names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tipoff.operators.cleaning import chronological_index, ident

ROW_NUMBER = "_c0"


def write_games_csv(games: DataFrame, path: str, order: Sequence[str] = ("date", "team", "row_no"),
                    index: bool = True) -> None:
    """Write ``games`` as CSV with a header, numbering rows from 0 in ``order``."""
    out = games
    if index:
        keys = [c for c in order if c in games.columns]
        out = chronological_index(games, keys, name=ROW_NUMBER)
        out = out.selectExpr(f"{ROW_NUMBER} AS ``", *[ident(c) for c in games.columns])
    out.write.mode("overwrite").option("header", True).csv(path)


def read_games_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
                   index: bool = True) -> DataFrame:
    """Read a team-game CSV back, without its row number.

    With ``schema`` the header is checked against it and the declared types
    are applied; without one the types are inferred.
    """
    reader = spark.read.option("header", True)
    if schema is not None:
        fields = ([T.StructField(ROW_NUMBER, T.LongType())] if index else []) + list(schema.fields)
        reader = reader.schema(T.StructType(fields)).option("enforceSchema", False)
    else:
        reader = reader.option("inferSchema", True)
    df = reader.csv(path)
    if index:
        df = df.drop(df.columns[0])
    return df


def union_games(*frames: DataFrame) -> DataFrame:
    """Stack team-game tables from separate batches, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


__all__ = ["write_games_csv", "read_games_csv", "union_games"]

"""Exact deduplication of documents by their whole text.

Copies are combined in three steps: each task first reduces its own rows (the
map side of the aggregation), salted groups then merge what the tasks found,
and the salt winners are combined last.  Every step groups by the text itself
next to its digest, so only identical texts ever meet, and a text that makes
up a large share of the table reaches the last step as one row per salt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.llm.tables import text_of

SALTS = 16


def _combined(rows: DataFrame, salts: int, first: list, again: list) -> DataFrame:
    """One row per distinct ``(_digest, _text)``: ``first`` per salt, ``again`` over the salts."""
    # Rows of one task share a salt, so the map side leaves one row per text and task.
    salted = rows.withColumn("_salt", F.pmod(F.spark_partition_id(), F.lit(salts)))
    return (salted.groupBy("_digest", "_text", "_salt").agg(*first)
            .groupBy("_digest", "_text").agg(*again))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """For every row of ``docs``: which document of its group of equal texts stays.

    Returns ``id_col``, ``keep_id`` (the group's largest id), ``group_size``,
    ``kept`` and ``text_sha256``.  Null text counts as empty.  Null ids never
    win against others; rows that repeat the winning id are all marked kept.
    """
    rows = docs.select(F.col(id_col).alias("_id"), text_of(text_col).alias("_text"))
    rows = rows.withColumn("_digest", F.sha2("_text", 256))
    groups = _combined(rows, salts,
                       [F.max("_id").alias("_keep"), F.count(F.lit(1)).alias("_n")],
                       [F.max("_keep").alias("_keep"), F.sum("_n").alias("_n")])
    # Two different texts under one digest would give a document two winners; that must not pass unseen.
    winners = (groups.groupBy("_digest")
               .agg(F.max("_keep").alias("_keep"), F.max("_n").alias("_n"), F.count(F.lit(1)).alias("_texts"))
               .where("_n > 1 or _texts > 1")
               .withColumn("_n", F.when(F.col("_texts") == 1, F.col("_n"))
                           .otherwise(F.raise_error(F.lit("different texts share a SHA-256 digest")).cast("long"))))
    joined = rows.select("_id", "_digest").join(winners, "_digest", "left")
    keep = F.when(F.col("_n").isNull(), F.col("_id")).otherwise(F.col("_keep"))
    return joined.select(
        F.col("_id").alias(id_col), keep.alias("keep_id"),
        F.coalesce("_n", F.lit(1)).cast("long").alias("group_size"),
        F.col("_id").eqNullSafe(keep).alias("kept"),
        F.col("_digest").alias("text_sha256"))


def distinct_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       salts: int = SALTS) -> DataFrame:
    """``docs`` with exactly one row per distinct text, the one with the largest id.

    All columns of the winning row are returned unchanged, whatever their
    types.  Null and empty texts form one group; repeated rows leave one, and
    of rows that share the largest id the one with the largest other values.
    """
    # Maps have no order, and the text is the same throughout a group.
    ordered = [F.col(f"`{f.name}`") for f in docs.schema.fields if f.name != text_col and "map<" not in f.dataType.simpleString()]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
                       F.struct(F.col(id_col).alias("_id"), F.struct(F.lit(0), *ordered)).alias("_rank"),
                       text_of(text_col).alias("_text")).withColumn("_digest", F.sha2("_text", 256))
    best = [F.max_by("_row", "_rank").alias("_row"), F.max("_rank").alias("_rank")]
    return _combined(rows, salts, best, best).select("_row.*")

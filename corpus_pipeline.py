"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept.  Between stages they
are written as Parquet, so a stage can be repeated without those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm import exact_dedup, jobs, packing, simhash, substring_dedup
from tipoff.llm.tables import stored


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for each row, and that column's name; ids can be missing or shared by unlike texts.

    The numbers are written with the rows, as they could differ if worked out again.
    """
    name = "row"
    while name.lower() in [c.lower() for c in docs.columns]:
        name += "_"
    return stored(docs.withColumn(name, F.monotonically_increasing_id()), "numbered"), name


def _without(numbered: DataFrame, dropped: DataFrame, row: str) -> DataFrame:
    """``numbered`` less the rows whose number is in ``dropped``, and without the numbers."""
    return numbered.join(dropped.select(row), row, "left_anti").drop(row)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from the ``labels`` table, does not reject."""
    numbered, row = _numbered(docs)
    scores = jobs.score_documents(numbered, spark.read.parquet(f"{sf_dir}/labels.parquet"), row)
    return _without(numbered, scores.where("score < 0.5"), row)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.distinct_documents(docs)


def keep_unlike(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates, in the order of the stored rows."""
    numbered, row = _numbered(docs)
    groups = simhash.near_duplicates(numbered, id_col=row)
    return _without(numbered, groups.where(F.col(row) != F.col("component_id")), row)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that earlier ones hold; those with nothing else go.

    ``n_chars``, if there, is counted anew for texts that change.
    """
    # The other columns travel as one, out of the way of those the operator adds.
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("others")
    cleaned = substring_dedup.remove_repeats(docs.select("doc_id", "text", others)).where("n_removed = 0 or n_removed < n_words")
    columns = {c: F.col("others").getField(c) for c in docs.columns} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(columns["n_chars"])
    return cleaned.select(*[column.alias(c) for c, column in columns.items()])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces, each with its token ids and its place in a training sequence."""
    return packing.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"), keep_ids=True)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_distinct),
    ("near dedup", keep_unlike),
    ("substring dedup", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

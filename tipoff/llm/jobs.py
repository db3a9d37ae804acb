"""One function per text job over the stored tables ``documents``, ``labels``, ``embeddings``, ``pages`` and ``conversations``."""

from __future__ import annotations

import datetime
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm import (
    chat,
    decontamination,
    exact_dedup,
    filter_audit,
    infilling,
    neighbours,
    packing,
    quality,
    sentencepiece,
    sharding,
    simhash,
    substring_dedup,
    warc,
)
from tipoff.llm.tables import stored, text_of
from tipoff.session import scratch_path


def tokenizer_file(name: str) -> bytes:
    """A tokenizer's file from the folder that ``TOKENIZER_DIR`` names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.copy_groups(_table(spark, root, "documents"))


def chat_texts(spark: SparkSession, root: str) -> DataFrame:
    """Logged conversations as training text, without snapshots of longer ones."""
    return chat.render_conversations(_table(spark, root, "conversations"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its place in 24 shards of nearly equal size."""
    return sharding.balanced_shards(_table(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its SimHash fingerprint and group of near duplicates."""
    return simhash.near_duplicates(_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document after removing 50-word passages that earlier documents hold."""
    cleaned = substring_dedup.remove_repeats(_table(spark, root, "documents"))
    words = F.trim(F.regexp_replace(text_of("text"), r"[ \t-\r]+", " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def sentencepiece_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether decoding them gives the text back."""
    return sentencepiece.encode_texts(_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"), verify=True)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of 2048 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    vectors = _table(spark, root, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as the record read back from the web archives it was written to."""
    folder = scratch_path(spark, "web-archives")
    folder = folder.replace("file:/", "file:///", 1) if folder.startswith("file:/") and "://" not in folder else folder
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    warc.write_archives(warc.plan_records(_table(spark, root, "pages")), folder, date)
    page = lambda column: F.substring_index(column, ":", -1).try_cast("long")
    digest = F.when(F.col("payload").isNotNull(), F.sha2("payload", 256)).otherwise(F.substring_index("payload_digest", ":", -1))
    return warc.read_archives(spark, folder).select(
        page("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type",
        page("refers_to").alias("refers_to"))


def _part(column: str = "doc_id"):
    """Documents fall into three parts by id: 0 to fit, 1 held out, 2 to calibrate."""
    return F.crc32(F.col(column).cast("string")) % 3


def score_documents(documents: DataFrame, labels: DataFrame, row_col: str = "doc_id") -> DataFrame:
    """``row_col`` and ``score`` of all documents, learned from the labels that are not held out.

    ``row_col`` names a column that tells rows apart where ``doc_id`` does not.
    """
    statistics = stored(quality.document_statistics(documents, row_col), "text-statistics")
    labels = labels.select("doc_id", F.col("quality").alias("label"))
    if row_col != "doc_id":
        labels = documents.select(row_col, "doc_id").join(labels, "doc_id")
    labelled = statistics.join(labels, row_col)
    model = quality.fit_quality(labelled.where(_part() == 0), labelled.where(_part() == 2))
    return quality.score_quality(statistics, model, row_col)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score and class, from a classifier that never sees a third of the labels."""
    scores = score_documents(_table(spark, root, "documents"), _table(spark, root, "labels"))
    return scores.select("doc_id", (F.coalesce(_part(), F.lit(0)) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document with how much of it stands in the benchmark, and in which items."""
    found = decontamination.find_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"), ["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What each of five quality filters removes in every order, per language, and what good or toxic text goes with it."""
    labels = _table(spark, root, "labels").select("doc_id", F.col("quality").alias("good"), "toxic")
    counts = filter_audit.mask_counts(_table(spark, root, "documents"), labels)
    return filter_audit.audit_filters(counts, [*filter_audit.TEXT_RULES, filter_audit.COPY_RULE])


def infilled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document rearranged for infilling, and the digest of the text restored from that."""
    made = infilling.fill_in_middle(_table(spark, root, "documents").select("doc_id", text_of("text").alias("text")))
    return made.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("text", 256).alias("output_sha256"),
                       F.sha2(infilling.original_text("text", "form"), 256).alias("restored_sha256"))

"""Every text operator and pipeline stage on odd tables: nulls, repeats, clashing names, no rows.  All rows are made up."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tipoff.llm import chat, exact_dedup, jobs, neighbours, packing, quality, sentencepiece, sharding, simhash, substring_dedup, warc

#: Names that the operators use or return themselves.
CLASHING = ("_id", "_text", "_key", "_row", "_digest", "_first", "_n", "size", "shard", "score", "label", "keep_id", "kept",
            "component_id", "fingerprint", "n_words", "n_removed", "ids", "length", "piece", "sequence_id", "offset", "TEXT_", "a.b")
TEXTS = [None, None, "", " \n", "word", "word", "two words", "Ça va? 漢字 😀", "long " * 60_000, "x" * 200_000, "tie a b", "tie a b"]


def _file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i % 5 else None, t, None, None, None) for i, t in enumerate(TEXTS)]
    rows.append(rows[6])
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return table.select("*", *[F.lit("x").alias(c) for c in CLASHING])


OPERATORS = {
    "copies": exact_dedup.copy_groups,
    "near copies": simhash.near_duplicates,
    "passages": substring_dedup.remove_repeats,
    "shards": sharding.balanced_shards,
    "statistics": quality.document_statistics,
    "pieces": lambda d: sentencepiece.encode_texts(d, _file("piece_bpe_32k.model"), verify=True),
    "packing": lambda d: packing.pack_documents(d, _file("word_bpe_49k.json")).where("piece = 0"),
    "records": lambda d: warc.plan_records(d, "doc_id", "source", "text"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_per_document(docs, name):
    assert OPERATORS[name](docs).count() == len(TEXTS) + 1
    assert OPERATORS[name](docs.limit(0)).count() == 0


def test_vectors_and_chats(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0], "x"), (1, [1.0, 0.0], "x"), (None, [1.0, 1.0], "x"), (2, [0.0, 1.0], "x"), (3, [], "x")],
                                  "vec_id long, embedding array<float>, label string")
    table = table.select("*", *[F.lit("x").alias(c) for c in ("_id", "_vector", "score", "rank", "query_id", "_dim", "_cell")])
    found = neighbours.nearest_neighbours(table, table.where("vec_id = 2")).collect()
    assert {(r["query_id"], r["vec_id"]) for r in found} == {(2, 1)}
    assert neighbours.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0
    turns = spark.createDataFrame([(1, None, None, None), (1, None, None, None), (None, 0, "user", "x" * 200_000)],
                                  "conv_id long, turn long, role string, text string")
    turns = turns.select("*", *[F.lit("x").alias(c) for c in ("_part", "_n", "_h1", "_kept", "line", "part", "copies", "n_turns")])
    assert chat.render_conversations(turns).count() == 2


def test_a_repeated_query_row_still_gets_all_its_neighbours(spark):
    rows = [(i, [float(i), 1.0]) for i in range(20)] + [(0, [0.0, 1.0]), (5, [5.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    found = neighbours.nearest_neighbours(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"]) for r in found] == [(i, i) for i in range(1, 11)]


def test_archived_pages_without_ids(spark, tmp_path):
    # Made-up pages: two without an id, one of them alone with its payload, and a page stored twice.
    rows = [(None, None, "a" * 200), (4, "u", "a" * 200), (7, "u", "a" * 200), (None, "u", "b" * 200), (9, "u", "c" * 200), (9, "u", "c" * 200), (3, "u", None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = [(r["page_id"], r["payload_bytes"], r["record_type"], r["refers_to"]) for r in jobs.archived_pages(spark, str(tmp_path)).collect()]
    assert sorted(found, key=str) == sorted([
        (None, 200, "revisit", 4), (4, 200, "response", None), (7, 200, "revisit", 4), (None, 200, "response", None),
        (9, 200, "response", None), (9, 200, "response", None), (3, 0, "response", None)], key=str)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_pipeline_stages(spark, docs, tmp_path, name, stage):
    spark.createDataFrame([(1, 1, 0), (4, 0, 0), (6, 1, None), (7, None, 0)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    for table in (docs, docs.limit(0)):
        out = stage(spark, table, str(tmp_path))
        if name != "packing":
            assert out.columns == docs.columns
            assert out.where(" or ".join(f"`{c}` <> 'x'" for c in CLASHING)).count() == 0
        assert (out.count() > 0) == (table is docs)


def test_near_copies_go_row_by_row(spark):
    # Made-up texts: near copies without ids or with the id of an unlike text, which has to stay.
    words = [f"w{i}" for i in range(400)]
    near = next(t for k in range(400) if (t := words[:k] + ["other"] + words[k + 1:]) and _bits(" ".join(t), " ".join(words)) <= 3)
    unlike = " ".join(f"v{i}" for i in range(300))
    for ids in ((None, None, None), (1, 2, 2), (2, 1, 2)):
        rows = list(zip(ids, (" ".join(words), " ".join(near), unlike)))
        kept = corpus_pipeline.keep_unlike(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
        assert len(kept) == 2 and unlike in [r["text"] for r in kept]


def test_rejected_texts_go_row_by_row(spark, monkeypatch, tmp_path):
    # Scores made up for the test: short texts are bad.
    def scores(documents, labels, row):
        return documents.select(row, (F.length("text") / 10).alias("score"))

    monkeypatch.setattr(corpus_pipeline.jobs, "score_documents", scores)
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = [(1, "bad"), (1, "good text"), (None, "bad"), (None, "good as well")]
    kept = corpus_pipeline.keep_good(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert sorted(r["text"] for r in kept.collect()) == ["good as well", "good text"]


def _bits(a: str, b: str) -> int:
    prints = [int(simhash._fingerprints(pa.array([t]), 3)[0]) for t in (a, b)]
    return (prints[0] ^ prints[1]).bit_count()

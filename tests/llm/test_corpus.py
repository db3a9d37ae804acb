"""Chat rendering, shards, vector search, web archives, the classifier and the pipeline."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from conftest import data_root
from tipoff.llm import chat, neighbours, quality, sharding, warc


def test_snapshots_of_longer_conversations_go(spark):
    # Made-up chat turns: 1 is logged again longer as 2; 3 copies 2; 4 only shares the first turn.
    talk = ["hi", "hello <|im_end|>", "how?", "so."]
    turns = lambda conv, texts: [(conv, i, "user" if i % 2 == 0 else "assistant", t) for i, t in enumerate(texts)]
    rows = turns(1, talk[:2]) + turns(2, talk) + turns(3, talk) + turns(4, ["hi", "bye"]) + turns(2, talk)[:1]
    rows += [(5, None, None, None), (None, 0, "user", "no id")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for size in (512, 1, 2):
        parts = chat.render_conversations(table, size).orderBy("conv_id", "part").collect()
        texts = {}
        for p in parts:
            texts[p["conv_id"]] = texts.get(p["conv_id"], "") + p["text"]
        assert set(texts) == {2, 4, 5, None}
        assert texts[4] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nbye<|im_end|>\n"
        assert "hello < |im_end|><|im_end|>" in texts[2] and texts[2].count("<|im_start|>") == 4
        assert texts[5] == "<|im_start|>unknown\n<|im_end|>\n"
        assert {p["copies"] for p in parts if p["conv_id"] == 2} == {2}
    assert chat.render_conversations(table.limit(0)).count() == 0


def test_shards_are_even_though_one_text_fills_a_third(spark):
    rng = np.random.default_rng(1)
    rows = [(i, "copy " * 20 if i % 3 == 0 else "x" * int(rng.integers(0, 200))) for i in range(6000)] + [(None, None), (7, None)]
    table = sharding.balanced_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=6).toPandas()
    assert len(table) == len(rows)
    sizes = table.groupby("shard")["size"].sum()
    assert len(sizes) == 6 and sizes.max() - sizes.min() < 0.03 * sizes.mean()
    for _, slots in table.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert sharding.balanced_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_equal_texts_share_a_shard_beside_a_very_common_one(spark):
    # Made-up texts: one fills a third of all bytes, the others come four times each.
    rows = [(i, "copy " * 20 if i % 3 == 0 else f"text {i % 1000} " * 9) for i in range(12000)]
    texts = dict(rows)
    table = sharding.balanced_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=6).toPandas()
    spread = table.groupby(table["doc_id"].map(texts))["shard"].nunique()
    assert spread.pop("copy " * 20) > 1 and spread.max() == 1
    sizes = table.groupby("shard")["size"].sum()
    assert len(table) == len(rows) and sizes.max() - sizes.min() < 0.03 * sizes.mean()


def test_texts_of_all_sizes_fill_shards_evenly(spark):
    # Made-up texts: some take half a shard with their copies, one document is larger than a shard, most are small.
    rng = np.random.default_rng(6)
    texts = ["z" * 90_000] + [f"{i} " * 2_000 for i in range(5) for _ in range(4)] + [f"{i // 2} " * int(rng.integers(1, 40)) for i in range(9000)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for block in (1 << 20, 300):
        found = sharding.balanced_shards(table, shards=8, rows_per_block=block).toPandas().sort_values("doc_id")
        assert found["size"].tolist() == [len(t) + 8 for t in texts]
        assert found["text_crc32"].tolist() == [zlib.crc32(t.encode()) for t in texts]
        assert found.groupby(np.array(texts)[found["doc_id"]])["shard"].nunique().max() == 1
        sizes = found.groupby("shard")["size"].sum()
        others = sizes.drop(found["shard"].iloc[0])
        assert len(sizes) == 8 and others.max() - others.min() < 0.01 * others.mean()
        for _, slots in found.groupby("shard")["slot"]:
            assert sorted(slots) == list(range(len(slots)))


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(1500, 24)) + 3 * rng.normal(size=(8, 24))[rng.integers(8, size=1500)]).astype(np.float32)
    vectors[700:900] = vectors[700]  # ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2100, [0.0] * 24), (2200, [float("nan")] * 24), (2300, [None] * 24), (2400, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0"), cell_rows=400, query_rows=10).toPandas()
    assert set(found["query_id"]) == set(range(0, 1500, 50))
    hits = 0
    for query, rows in found.sort_values("rank").groupby("query_id"):
        exact = np.sqrt(np.square(vectors.astype(float) - vectors[query].astype(float)).sum(1))
        exact[query] = np.inf
        want = np.lexsort((np.arange(1500), exact))[:10]
        assert np.allclose(rows["score"], exact[rows["vec_id"]]) and rows["rank"].tolist() == list(range(1, 11))
        hits += len(set(want) & set(rows["vec_id"]))
    assert hits >= 0.98 * found["query_id"].nunique() * 10


def test_archives_round_trip(spark, tmp_path):
    # Made-up pages, some with equal payloads, below and above the size from which copies are not stored again.
    body = "<p>" + "é text " * 40
    rows = [(i, f"http://h/{i}\n x", body + str(i % 30)) for i in range(200)] + [(200, None, "small"), (201, "u", "small"), (202, "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = f"file://{tmp_path}/archives"
    written = warc.write_archives(warc.plan_records(pages), folder, "2025-01-01T00:00:00Z")
    assert written.groupBy().sum("records").first()[0] == len(rows)
    records = {int(r["record_id"].split(":")[-1]): r for r in warc.read_archives(spark, folder).collect()}
    for i, _, html in rows:
        payload, first = (html or "").encode(), i % 30 if i < 200 else i
        record = records[i]
        assert record["payload_bytes"] == len(payload)
        assert record["refers_to"] == (None if first == i else f"urn:page:{first}")
        assert record["payload"] == (payload if first == i else None)


def test_damaged_archives_are_noticed():
    # Deliberately damaged for the test: a cut frame, no dictionary frame, a wrong length.
    row = {"_id": 1, "_first": 1, "_url": "u", "_digest": "d", "_body": b"x" * 50}
    record = warc._record(row, "2025-01-01T00:00:00Z")
    whole = warc.archive([record])
    assert list(warc._frames(memoryview(whole), "a")) == [record]
    for data in (whole[:-3], whole[8:]):
        with pytest.raises(ValueError):
            list(warc._frames(memoryview(data), "a"))
    with pytest.raises(ValueError):
        warc.parse_record(record[:-5])


def test_isotonic_fit():
    assert quality.isotonic(np.array([0.0, 0.6, 0.2, 1.0]), np.array([1.0, 1.0, 3.0, 1.0])).tolist() == pytest.approx([0, 0.3, 0.3, 1])


def test_classifier_tells_held_out_documents_apart(spark):
    from tipoff.llm import jobs

    root = os.path.join(data_root(), "sf0.01")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scored = jobs.quality_scores(spark, root).join(labels, "doc_id").where("held_out").toPandas()
    good, bad = (scored[scored["quality"] == q]["score"].to_numpy() for q in (1, 0))
    assert (good[:, None] > bad).mean() > 0.95
    none = jobs.score_documents(spark.read.parquet(f"{root}/documents.parquet").limit(5), labels.limit(0))
    assert {r["score"] for r in none.collect()} == {0.5}


def test_pipeline_hands_on_documents(spark):
    import corpus_pipeline
    from tipoff.llm.tables import stored

    root = os.path.join(data_root(), "odd")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, root), "stage")
        if name != "packing":
            assert docs.columns == columns
            counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.7 * counts[0]
    assert docs.select("doc_id").distinct().count() == counts[-1]

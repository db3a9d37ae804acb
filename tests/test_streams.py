"""Streaming jobs reach the batch answer whatever the arrival order and batch boundaries."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from conftest import data_root, rows_of
from tipoff.jobs.crawl import APPEND_PAGES_SQL
from tipoff.jobs.streams import ROLLING_FORM_STREAM_SQL, attempt_stream
from tipoff.sources import pages as store
from tipoff.sources.tables import read_table
from tipoff.streaming import frontier, page_store, rolling_form
from tipoff.streaming.sources import read_stream
from tipoff.plans.crawl import crawl_frontier
from conftest import duck


def _shuffled_copy(spark, src, dst, name, parts, seed):
    """Write a table as several files with rows in a scrambled order (one file per micro-batch)."""
    df = read_table(spark, src, name).withColumn("_r", F.rand(seed)).orderBy("_r").drop("_r")
    df.repartition(parts).write.mode("overwrite").parquet(os.path.join(dst, f"{name}.parquet"))


def test_streams_match_batch_answers(spark, tmp_path):
    src = os.path.join(data_root(), "sf0.01")
    dst = str(tmp_path / "tables")
    for name, parts in (("crawl_pages", 3), ("boxscore_pages", 4), ("game_log", 5)):
        _shuffled_copy(spark, src, dst, name, parts, seed=11)

    stored = page_store.run_store(attempt_stream(spark, dst, max_files=1), str(tmp_path / "store"), str(tmp_path / "c1"))
    want = duck(src).execute(APPEND_PAGES_SQL).df()
    assert rows_of(stored.toPandas()) == rows_of(want)

    front = frontier.run_frontier(attempt_stream(spark, dst, max_files=1), str(tmp_path / "front"), str(tmp_path / "c2"))
    batch = crawl_frontier(read_table(spark, src, "crawl_pages"), read_table(spark, src, "boxscore_pages"))
    assert sorted(tuple(r) for r in front.collect()) == sorted(tuple(r) for r in batch.collect())

    form = rolling_form.run_form(read_stream(spark, dst, "game_log", max_files=1), str(tmp_path / "form"),
                                 str(tmp_path / "c3"))
    assert rows_of(form.toPandas()) == rows_of(duck(src).execute(ROLLING_FORM_STREAM_SQL).df())


def test_restart_adds_nothing(spark, tmp_path):
    src = os.path.join(data_root(), "sf0.01")
    out, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    first = page_store.run_store(attempt_stream(spark, src), out, ckpt).count()
    second = page_store.run_store(attempt_stream(spark, src), out, ckpt).count()
    assert first == second == store.store_view(store.read_attempts(spark, src)).count()


def test_store_takes_an_earlier_fetch_that_arrives_later(spark, tmp_path):
    """Attempts made up for the test: a first fetch, then a batch with an earlier, a later, a failed and a new one."""
    tables, out, ckpt = (str(tmp_path / n) for n in ("attempts", "store", "ckpt"))
    schema = "page_id long, kind string, url string, page_key string, status int, fetched_at timestamp, html string"

    def arrive(*rows):
        made = [(i, "schedule", f"/{key}", key, status, datetime.datetime(2024, 1, day), f"page {i}") for i, key, status, day in rows]
        spark.createDataFrame(made, schema).write.mode("append").parquet(tables)
        stream = spark.readStream.schema(schema).parquet(tables)
        return {r["page_key"]: r["page_id"] for r in page_store.run_store(stream, out, ckpt).collect()}

    assert arrive((5, "a", 200, 5), (5, "a", 200, 5), (6, "b", 200, 5)) == {"a": 5, "b": 6}
    assert arrive((7, "a", 200, 4), (8, "b", 200, 6), (9, "b", 404, 1), (10, "c", 200, 9)) == {"a": 7, "b": 6, "c": 10}
    log = spark.read.parquet(out)
    assert sorted(r["page_id"] for r in log.collect()) == [5, 6, 7, 10]

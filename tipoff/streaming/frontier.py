"""Crawl frontier kept current while fetch attempts arrive as a stream.

The frontier is every linked key that is not stored, with its smallest URL.
That is one streaming aggregation per ``(kind, page_key)``: link rows carry a
URL, stored rows carry a flag, and the state keeps ``min(url)`` and
``max(stored)``, one small row per key.  Both are order-independent, so late,
repeated or out-of-order attempts and any batch boundaries give the same
frontier.  Each micro-batch appends the keys it changed to a change log (one
folder per batch id, rewritten if a batch is replayed), and the frontier is
the latest state of each key that is linked and not stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.functions.scalars import ARCHIVE_HOST, last_segment, resolve
from tipoff.operators import extract, links
from tipoff.sources.pages import succeeded
from tipoff.streaming.sources import run_to_end

LOG_SCHEMA = "kind string, page_key string, url string, stored boolean, batch long"


def found_links(attempts: DataFrame, host: str = ARCHIVE_HOST, spread: bool = True) -> DataFrame:
    """Links of successful index and schedule fetches: schedules from index pages, box scores from schedules."""
    ok = attempts.where(succeeded() & F.col("kind").isin("index", "schedule"))
    found = extract.anchors(ok.select("page_id", "kind", "html"), ["page_id", "kind"], spread=spread)
    nonempty = F.col("href").isNotNull() & (F.col("href") != "")
    sched = found.where((F.col("kind") == "index") & nonempty).select(F.lit("schedule").alias("kind"), "href")
    box = links.filter_links(found.where(F.col("kind") == "schedule")).select(F.lit("boxscore").alias("kind"), "href")
    both = sched.unionByName(box).withColumn("url", resolve(F.col("href"), host))
    return both.select("kind", last_segment(F.col("url")).alias("page_key"), "url")


def frontier_state(attempt_stream: DataFrame, host: str = ARCHIVE_HOST) -> DataFrame:
    """Streaming aggregation: per key, the smallest linked URL and whether the key is stored."""
    linked = found_links(attempt_stream, host, spread=False).withColumn("stored", F.lit(False))
    stored = attempt_stream.where(succeeded()).select(
        "kind", "page_key", F.lit(None).cast("string").alias("url"), F.lit(True).alias("stored")
    )
    return linked.unionByName(stored).groupBy("kind", "page_key").agg(
        F.min("url").alias("url"), F.max("stored").alias("stored")
    )


def maintain_frontier(attempt_stream: DataFrame, base: str, checkpoint: str, host: str = ARCHIVE_HOST):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/log/batch={batch_id}")

    return (
        frontier_state(attempt_stream, host).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch).trigger(availableNow=True).start()
    )


def read_frontier(spark, base: str) -> DataFrame:
    """The frontier as of the last committed batch: linked keys that are not stored."""
    log = spark.read.schema(LOG_SCHEMA).parquet(f"{base}/log")
    latest = log.groupBy("kind", "page_key").agg(F.max_by(F.struct("url", "stored"), "batch").alias("s"))
    return latest.where(F.col("s.url").isNotNull() & ~F.col("s.stored")).select("kind", "page_key", "s.url")


def run_frontier(attempt_stream: DataFrame, base: str, checkpoint: str) -> DataFrame:
    run_to_end(maintain_frontier(attempt_stream, base, checkpoint))
    return read_frontier(attempt_stream.sparkSession, base)

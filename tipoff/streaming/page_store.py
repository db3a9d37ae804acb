"""Page store maintained from a stream of fetch attempts.

Each micro-batch writes the first successful attempt of every key that the
store lacks or has only from a later time: one folder per batch id, overwritten
if a batch is replayed after a failure.  What is already stored is read from
the store's own key and time columns, so pages are written once and never held
as stream state.  The store is the earliest attempt per key over all batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.sources.pages import STORE_COLUMNS, first_attempts, first_success, pages_at
from tipoff.streaming.sources import run_to_end

LOG_SCHEMA = "kind string, page_key string, page_id bigint, url string, fetched_at timestamp, html string"


KEYS = ["kind", "page_key"]


def _log(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA + ", batch long").parquet(out_path)


def maintain_store(attempt_stream: DataFrame, out_path: str, checkpoint: str, trigger_once: bool = True):
    """Start the query that keeps the store at ``out_path``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        first = first_attempts(batch, KEYS)
        if batch_id:
            when = F.struct("fetched_at", "page_id")
            stored = (_log(batch.sparkSession, out_path).where(F.col("batch") < batch_id)
                      .groupBy(*KEYS).agg(F.min(when).alias("_stored")))
            first = first.join(stored, KEYS, "left").where(F.col("_stored").isNull() | (when < F.col("_stored")))
        pages_at(batch, first, KEYS).select(*STORE_COLUMNS).write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    writer = attempt_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_store(spark: SparkSession, out_path: str) -> DataFrame:
    """The store as of the last committed batch."""
    return first_success(_log(spark, out_path).withColumn("status", F.lit(200)), KEYS).select(*STORE_COLUMNS)


def run_store(attempt_stream: DataFrame, out_path: str, checkpoint: str) -> DataFrame:
    run_to_end(maintain_store(attempt_stream, out_path, checkpoint))
    return read_store(attempt_stream.sparkSession, out_path)

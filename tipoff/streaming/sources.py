"""Streaming readers of the stored tables and run helpers.

A table may be one Parquet file or a folder of them.  The file source of
Structured Streaming watches folders or patterns, so either is named by a
pattern that matches just it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tipoff.sources.tables import SCHEMAS, table_path


def stream_path(root: str, name: str) -> str:
    path = table_path(root, name)
    return path[:-1] + f"[{path[-1]}]"


def read_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(stream_path(root, name))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything, then surface errors."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))

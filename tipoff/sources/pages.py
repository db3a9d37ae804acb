"""The page store: fetch attempts in, first successful fetch per key out.

A fetch attempt succeeds when its status is 200 and it carries HTML.  The
store keeps, per ``(kind, page_key)``, the successful attempt with the
smallest ``(fetched_at, page_id)`` and never replaces it.  That attempt is
found on keys and times alone; only then are the pages of the attempts found
read and shuffled, once, and never sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.sources.tables import read_table

STORE_COLUMNS = ["kind", "page_key", "page_id", "url", "fetched_at", "html"]


def succeeded() -> Column:
    return (F.col("status") == 200) & F.col("html").isNotNull()


def attempts(crawl_pages: DataFrame, boxscore_pages: DataFrame) -> DataFrame:
    """All fetch attempts with their kind; box-score rows get kind 'boxscore'."""
    cols = ["page_id", "kind", "league", "url", "page_key", "status", "fetched_at", "html"]
    box = boxscore_pages.withColumn("kind", F.lit("boxscore")).select(*cols)
    return crawl_pages.select(*cols).unionByName(box)


def read_attempts(spark: SparkSession, root: str) -> DataFrame:
    return attempts(read_table(spark, root, "crawl_pages"), read_table(spark, root, "boxscore_pages"))


def first_attempts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, ``fetched_at`` and ``page_id`` of its first successful attempt."""
    first = df.where(succeeded()).groupBy(*keys).agg(F.min(F.struct("fetched_at", "page_id")).alias("_w"))
    return first.select(*keys, "_w.fetched_at", "_w.page_id")


def pages_at(df: DataFrame, first: DataFrame, keys: list[str]) -> DataFrame:
    """The successful attempts that ``first`` names, with their pages; repeated rows count once.

    Attempts are dealt by key and time together, so a key fetched very often
    is spread over the tasks.  Their number is fixed: what follows takes time
    per page, and sizing tasks by bytes would leave small stores to one core.
    """
    # Structs compare equal where both sides lack the same field.
    at = F.struct(*keys, "fetched_at", "page_id").alias("_at")
    repeated = df.groupBy(at).count().where("count > 1").select("_at", F.lit(True).alias("_repeated"))
    named = first.select(at).join(repeated, "_at", "left")
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = df.where(succeeded()).select(at, "url", "html").repartition(tasks, "_at").join(
        named.hint("shuffle_hash"), "_at")
    single, several = found.where("_repeated is null"), found.where("_repeated").dropDuplicates(["_at"])
    # Taken from what rows are joined and counted by, so that a later filter on keys reaches the stored table.
    return single.unionByName(several).select(*[F.col("_at")[c].alias(c) for c in dict.fromkeys([*keys, "page_id", "fetched_at"])], "url", "html")


def first_success(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the successful attempt with the smallest (fetched_at, page_id)."""
    return pages_at(df, first_attempts(df, keys), keys)


def store_view(attempt_rows: DataFrame) -> DataFrame:
    """The page store implied by a set of attempts."""
    return first_success(attempt_rows, ["kind", "page_key"]).select(*STORE_COLUMNS)


def scan_pages(boxscore_pages: DataFrame) -> DataFrame:
    """Stored box-score pages the parse job reads: keys ending in '.html'."""
    pages = boxscore_pages.where(F.col("page_key").endswith(".html"))
    return first_success(pages, ["page_key"]).select("page_key", "page_id", "url", "html")


def append_pages(fetched: DataFrame, path: str) -> DataFrame:
    """Append successful fetches to the store at ``path``, never overwriting a key.

    The store is Parquet partitioned by ``kind``.  Only keys absent from the
    store are written, each with its first successful attempt, so a rerun
    with the same attempts adds nothing.  Returns the store after the append.
    """
    spark, keys = fetched.sparkSession, ["kind", "page_key"]
    first = first_attempts(fetched, keys)
    existing = _read_store(spark, path)
    if existing is not None:
        first = first.join(existing.select(*keys), keys, "left_anti")
    pages_at(fetched, first, keys).select(*STORE_COLUMNS).write.mode("append").partitionBy("kind").parquet(path)
    return _read_store(spark, path)


def _read_store(spark: SparkSession, path: str) -> DataFrame | None:
    from pyspark.errors import AnalysisException

    schema = "page_key string, page_id bigint, url string, fetched_at timestamp, html string, kind string"
    try:
        return spark.read.schema(schema).parquet(path).select(*STORE_COLUMNS)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None

"""Streaming jobs over the stored tables, run until every stored row is processed.

Output and checkpoint lie below ``base``; a run on the same folder resumes
there and reads only rows that are new.  Without one each run starts afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.session import scratch_path, ship_package
from tipoff.streaming import frontier, page_store, rolling_form
from tipoff.streaming.sources import read_stream
from tipoff.jobs.crawl import APPEND_PAGES_SQL


def attempt_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Fetch attempts of both page tables as one stream, box-score rows with kind 'boxscore'."""
    cols = ["page_id", "kind", "league", "url", "page_key", "status", "fetched_at", "html"]
    crawl = read_stream(spark, root, "crawl_pages", max_files).select(*cols)
    box = read_stream(spark, root, "boxscore_pages", max_files).withColumn("kind", F.lit("boxscore")).select(*cols)
    return crawl.unionByName(box)


def page_store_stream(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Page store kept from a stream of fetch attempts."""
    base = base or scratch_path(spark, "page_store_stream")
    return page_store.run_store(attempt_stream(spark, root), f"{base}/log", f"{base}/_checkpoint")


PAGE_STORE_STREAM_SQL = APPEND_PAGES_SQL


def frontier_stream(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Crawl frontier kept current while fetch attempts stream in."""
    ship_package(spark)
    base = base or scratch_path(spark, "frontier_stream")
    return frontier.run_frontier(attempt_stream(spark, root), f"{base}/tables", f"{base}/_checkpoint")


def rolling_form_stream(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Each team's current ten-game form per season, kept as game-log rows stream in."""
    ship_package(spark)
    base = base or scratch_path(spark, "rolling_form_stream")
    games = read_stream(spark, root, "game_log")
    return rolling_form.run_form(games, f"{base}/log", f"{base}/_checkpoint")


ROLLING_FORM_STREAM_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY team, season ORDER BY date DESC, row_no DESC) AS k FROM game_log
)
SELECT team, season, count(*)::BIGINT AS games, max(date) AS last_date,
       CASE WHEN count(*) >= 10 THEN avg(total) FILTER (WHERE k <= 10) END AS total_10,
       CASE WHEN count(*) >= 10 THEN avg(total_opp) FILTER (WHERE k <= 10) END AS opp_total_10
FROM r GROUP BY team, season
"""

"""Collection jobs: seeds, links, the page store and the crawl frontier.

The crawler itself (a browser fetching pages) is outside Spark.  These jobs
work out what it should fetch next from what it has stored, keep the store,
and audit the fetch log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.functions.scalars import ARCHIVE_HOST, last_segment
from tipoff.operators import extract, links, schedules
from tipoff.session import scratch_path
from tipoff.sources import pages as store
from tipoff.sources.tables import read_table
from tipoff.plans import crawl as crawl_plan


def seed_urls(spark: SparkSession, root: str) -> DataFrame:
    """One season index URL per league (or hot-league conference) and season."""
    return links.seed_urls(read_table(spark, root, "leagues"))


SEED_URLS_SQL = f"""
SELECT league_code, conference, season, url, regexp_extract(url, '[^/]*$') AS page_key FROM (
  SELECT league_code, conference, CAST(s AS INTEGER) AS season,
         '{ARCHIVE_HOST}/leagues/' || league_code || '_' || CAST(s AS VARCHAR) || '_games.html'
         || CASE WHEN conference IS NOT NULL THEN '?conf=' || conference ELSE '' END AS url
  FROM leagues, LATERAL generate_series(first_season, last_season) AS g(s)
)
"""


def extract_links(spark: SparkSession, root: str) -> DataFrame:
    """Every anchor's href in document order on each stored index and schedule page."""
    return extract.extract_links(read_table(spark, root, "crawl_pages"))


def filter_links(spark: SparkSession, root: str) -> DataFrame:
    """Box-score links found on stored schedule pages."""
    found = extract_links(spark, root).where(F.col("kind") == "schedule")
    return links.filter_links(found).select("page_id", "pos", "href")


def resolve_links(spark: SparkSession, root: str) -> DataFrame:
    """Absolute URL and store key of each box-score link on schedule pages."""
    return links.resolve_links(filter_links(spark, root)).select("page_id", "pos", "url", "page_key")


def schedule_games(spark: SparkSession, root: str) -> DataFrame:
    """Every game listed on the stored month schedules: date, teams, points if played and box-score key."""
    pages = read_table(spark, root, "crawl_pages").where("kind = 'schedule'")
    return schedules.schedule_games(store.first_success(pages, ["page_key"]))


def pending_urls(spark: SparkSession, root: str) -> DataFrame:
    """Box-score pages linked from stored schedules whose key is not stored yet."""
    return crawl_plan.pending_boxscores(read_table(spark, root, "crawl_pages"), read_table(spark, root, "boxscore_pages"))


def crawl_frontier(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Schedule and box-score URLs still to fetch, written to the frontier table at ``path``."""
    frontier = crawl_plan.crawl_frontier(read_table(spark, root, "crawl_pages"), read_table(spark, root, "boxscore_pages"))
    path = path or scratch_path(spark, "frontier")
    frontier.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def append_pages(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The page store at ``path`` after appending every fetch attempt (a new store if not given)."""
    return store.append_pages(store.read_attempts(spark, root), path or scratch_path(spark, "page_store"))


APPEND_PAGES_SQL = """
SELECT kind, page_key, page_id, url, fetched_at, html FROM (
  SELECT *, row_number() OVER (PARTITION BY kind, page_key ORDER BY fetched_at, page_id) AS k FROM (
    SELECT page_id, kind, url, page_key, status, fetched_at, html FROM crawl_pages
    UNION ALL
    SELECT page_id, 'boxscore' AS kind, url, page_key, status, fetched_at, html FROM boxscore_pages
  ) WHERE status = 200 AND html IS NOT NULL
) WHERE k = 1
"""


def failed_fetches(spark: SparkSession, root: str) -> DataFrame:
    """URLs whose every fetch attempt failed, as a retry list."""
    att = store.read_attempts(spark, root)
    grouped = att.groupBy("kind", "url").agg(
        F.max(store.succeeded().cast("int")).alias("_ok"),
        F.count_distinct("page_id").alias("attempts"),
        F.max_by(F.struct("status", "fetched_at"), F.struct("fetched_at", "page_id")).alias("_last"),
    )
    return grouped.where(F.col("_ok") == 0).select(
        "kind", "url", last_segment(F.col("url")).alias("page_key"), F.col("attempts").cast("long"),
        F.col("_last.status").alias("last_status"), F.col("_last.fetched_at").alias("last_attempt"),
    )


FAILED_FETCHES_SQL = """
WITH a AS (
  SELECT page_id, kind, url, status, fetched_at, html FROM crawl_pages
  UNION ALL
  SELECT page_id, 'boxscore', url, status, fetched_at, html FROM boxscore_pages
)
SELECT kind, url, regexp_extract(url, '[^/]*$') AS page_key, count(DISTINCT page_id)::BIGINT AS attempts,
       arg_max(status, (fetched_at, page_id)) AS last_status, max(fetched_at) AS last_attempt
FROM a GROUP BY kind, url
HAVING count_if(status = 200 AND html IS NOT NULL) = 0
"""


def page_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Store keys reached by more than one distinct URL."""
    att = store.read_attempts(spark, root).select("kind", "page_key", "url")
    linked = resolve_links(spark, root).select(F.lit("boxscore").alias("kind"), "page_key", "url")
    urls = att.unionByName(linked)
    # Most keys have one URL; only the others' lists are gathered.
    reused = urls.groupBy("kind", "page_key").agg(F.min("url").alias("lo"), F.max("url").alias("hi")).where("lo < hi")
    grouped = urls.join(reused, ["kind", "page_key"], "left_semi").groupBy("kind", "page_key").agg(
        F.array_sort(F.collect_set("url")).alias("urls"))
    return grouped.select(
        "kind", "page_key", F.size("urls").cast("long").alias("n_urls"), "urls", F.col("urls")[0].alias("kept_url")
    )


def stale_pages(spark: SparkSession, root: str) -> DataFrame:
    """Stored pages whose later successful fetches returned different HTML.

    HTML is compared through its SHA-256 digest, computed before any shuffle,
    so whole pages never cross the network for this check.
    """
    ok = store.read_attempts(spark, root).where(store.succeeded()).select(
        "kind", "page_key", "page_id", "fetched_at", F.sha2("html", 256).alias("digest")
    )
    first = ok.groupBy("kind", "page_key").agg(
        F.min_by(F.struct("page_id", "fetched_at", "digest"), F.struct("fetched_at", "page_id")).alias("_s"),
        F.count_distinct("digest").alias("n_versions"),
    )
    joined = ok.join(first, ["kind", "page_key"])
    later = joined.where(
        (F.struct("fetched_at", "page_id") > F.struct(F.col("_s.fetched_at"), F.col("_s.page_id")))
        & (F.col("digest") != F.col("_s.digest"))
    )
    latest = later.groupBy("kind", "page_key").agg(
        F.max_by(F.struct("page_id", "fetched_at"), F.struct("fetched_at", "page_id")).alias("_l"),
        F.first("_s.page_id").alias("stored_page_id"),
        F.first("n_versions").alias("n_versions"),
    )
    return latest.select(
        "kind", "page_key", "stored_page_id", F.col("_l.page_id").alias("latest_page_id"),
        F.col("_l.fetched_at").alias("latest_fetched_at"), F.col("n_versions").cast("long"),
    )


STALE_PAGES_SQL = """
WITH ok AS (
  SELECT page_id, kind, page_key, fetched_at, html FROM crawl_pages WHERE status = 200 AND html IS NOT NULL
  UNION ALL
  SELECT page_id, 'boxscore', page_key, fetched_at, html FROM boxscore_pages WHERE status = 200 AND html IS NOT NULL
), s AS (
  SELECT kind, page_key, arg_min(page_id, (fetched_at, page_id)) AS sid, min((fetched_at, page_id)) AS sk,
         arg_min(html, (fetched_at, page_id)) AS shtml, count(DISTINCT html)::BIGINT AS n_versions
  FROM ok GROUP BY kind, page_key
)
SELECT s.kind, s.page_key, any_value(s.sid) AS stored_page_id,
       arg_max(ok.page_id, (ok.fetched_at, ok.page_id)) AS latest_page_id,
       max(ok.fetched_at) AS latest_fetched_at, any_value(s.n_versions) AS n_versions
FROM ok JOIN s USING (kind, page_key)
WHERE (ok.fetched_at, ok.page_id) > s.sk AND ok.html <> s.shtml
GROUP BY s.kind, s.page_key
"""


def approx_link_counts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct box-score URLs linked per league, for sizing the crawl."""
    return crawl_plan.approx_link_counts(read_table(spark, root, "crawl_pages"))


def reachable_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages reachable from the season seeds through stored pages' links, with depth."""
    return crawl_plan.reachable_pages(
        read_table(spark, root, "leagues"), read_table(spark, root, "crawl_pages"),
        read_table(spark, root, "boxscore_pages"),
    )

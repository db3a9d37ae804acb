"""The collection plan: from stored pages to the URLs still to fetch.

The frontier is a set difference by key, so it depends only on what is
stored: rerunning after more pages arrive returns only what is still
missing.  ``reachable_pages`` walks the link graph level by level; each
level is one join, and the walk stops when a level adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.functions.scalars import ARCHIVE_HOST, last_segment, resolve
from tipoff.operators import extract, links
from tipoff.session import checkpoint_root
from tipoff.sources import pages as store


def schedule_box_links(crawl_pages: DataFrame, host: str = ARCHIVE_HOST) -> DataFrame:
    """Resolved box-score links of every stored schedule fetch, with the page's league."""
    sched = crawl_pages.where((F.col("kind") == "schedule") & store.succeeded())
    found = extract.anchors(sched, ["page_id", "kind", "page_key", "league"])
    return links.resolve_links(links.filter_links(found).drop("page_key"), host)


def pending_boxscores(crawl_pages: DataFrame, boxscore_pages: DataFrame, host: str = ARCHIVE_HOST) -> DataFrame:
    stored = boxscore_pages.where(store.succeeded()).select("page_key")
    return links.pending_urls(schedule_box_links(crawl_pages, host), stored, "boxscore")


def pending_schedules(crawl_pages: DataFrame, host: str = ARCHIVE_HOST) -> DataFrame:
    index = crawl_pages.where((F.col("kind") == "index") & store.succeeded())
    found = extract.anchors(index, ["page_id"]).where(F.col("href").isNotNull() & (F.col("href") != ""))
    resolved = found.select(resolve(F.col("href"), host).alias("url")).withColumn("page_key", last_segment(F.col("url")))
    stored = crawl_pages.where((F.col("kind") == "schedule") & store.succeeded()).select("page_key")
    return links.pending_urls(resolved, stored, "schedule")


def crawl_frontier(crawl_pages: DataFrame, boxscore_pages: DataFrame, host: str = ARCHIVE_HOST) -> DataFrame:
    """Schedule and box-score URLs still to fetch, one row per (kind, page_key)."""
    return pending_schedules(crawl_pages, host).unionByName(pending_boxscores(crawl_pages, boxscore_pages, host))


def approx_link_counts(crawl_pages: DataFrame, rsd: float = 0.01, host: str = ARCHIVE_HOST) -> DataFrame:
    """Per league: link rows, and an estimate of distinct linked URLs (HyperLogLog++)."""
    found = schedule_box_links(crawl_pages, host)
    return found.groupBy("league").agg(
        F.count(F.lit(1)).alias("n_links"),
        F.approx_count_distinct("url", rsd).cast("double").alias("approx_distinct_urls"),
    )


def link_edges(crawl_pages: DataFrame, host: str = ARCHIVE_HOST) -> DataFrame:
    """(url, next_url): index pages link every non-empty href, schedules their box scores."""
    ok = crawl_pages.where(store.succeeded() & F.col("kind").isin("index", "schedule"))
    found = extract.anchors(ok, ["kind", "url"])
    keep = F.col("href").isNotNull() & (F.col("href") != "")
    box = F.col("href").contains("boxscore") & F.col("href").contains(".html")
    edges = found.where(keep & ((F.col("kind") == "index") | box))
    return edges.select("url", resolve(F.col("href"), host).alias("next_url")).distinct()


def reachable_pages(leagues: DataFrame, crawl_pages: DataFrame, boxscore_pages: DataFrame,
                    host: str = ARCHIVE_HOST) -> DataFrame:
    """Every URL reachable from the seeds with its smallest depth and whether it is stored."""
    checkpoint_root(leagues.sparkSession)
    stored_urls = (
        crawl_pages.where(store.succeeded()).select("url")
        .unionByName(boxscore_pages.where(store.succeeded()).select("url"))
        .distinct()
    )
    edges = link_edges(crawl_pages, host).checkpoint(eager=True)
    reached = links.seed_urls(leagues, host).select("url").distinct().withColumn("depth", F.lit(0)).checkpoint(eager=True)
    level = reached
    depth = 0
    while True:
        depth += 1
        nxt = (
            level.join(edges, "url").select(F.col("next_url").alias("url")).distinct()
            .join(reached.select("url"), "url", "left_anti")
            .withColumn("depth", F.lit(depth))
            .checkpoint(eager=True)
        )
        if nxt.isEmpty():
            break
        reached = reached.unionByName(nxt).checkpoint(eager=True)
        level = nxt
    flagged = reached.join(stored_urls.withColumn("stored", F.lit(True)), "url", "left")
    return flagged.select("url", F.col("depth").cast("int"), F.coalesce("stored", F.lit(False)).alias("stored"))

"""Link discovery: what the crawler should fetch next, worked out from stored pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.functions.scalars import ARCHIVE_HOST, last_segment, resolve


def seed_urls(leagues: DataFrame, host: str = ARCHIVE_HOST) -> DataFrame:
    """One season index URL per league row (or conference) and season."""
    seasons = leagues.select(
        "league_code", "conference",
        F.explode(F.sequence(F.col("first_season"), F.col("last_season"))).alias("season"),
    )
    url = F.concat(
        F.lit(host), F.lit("/leagues/"), F.col("league_code"), F.lit("_"), F.col("season").cast("string"),
        F.lit("_games.html"),
        F.when(F.col("conference").isNotNull(), F.concat(F.lit("?conf="), F.col("conference"))).otherwise(F.lit("")),
    )
    return seasons.select(
        "league_code", "conference", F.col("season").cast("int"), url.alias("url"),
    ).withColumn("page_key", last_segment(F.col("url")))


def filter_links(links: DataFrame, contains: Sequence[str] = ("boxscore", ".html")) -> DataFrame:
    """Non-empty hrefs containing every substring, case-sensitively."""
    cond = F.col("href").isNotNull() & (F.col("href") != "")
    for s in contains:
        cond = cond & F.col("href").contains(s)
    return links.where(cond)


def resolve_links(links: DataFrame, host: str = ARCHIVE_HOST) -> DataFrame:
    """Absolute URL (host + href, no normalisation) and its store key."""
    return links.withColumn("url", resolve(F.col("href"), host)).withColumn("page_key", last_segment(F.col("url")))


def pending_urls(links: DataFrame, stored_keys: DataFrame, kind: str) -> DataFrame:
    """Distinct link keys not yet stored, each with its smallest URL.

    The grouping reduces duplicates inside each task before the shuffle; the
    anti-join against stored keys is an ordinary shuffle join, since the
    store grows with the crawl and is never assumed small.
    """
    wanted = links.groupBy("page_key").agg(F.min("url").alias("url"))
    pending = wanted.join(stored_keys.select("page_key").distinct(), "page_key", "left_anti")
    return pending.select(F.lit(kind).alias("kind"), "page_key", "url")

"""The parse plan: stored box-score pages to the team-game table.

Pages are read once into records that hold their tables.  The stat list comes
from a template page, found by parsing pages in key order until one will do;
after that every page is checked and summarised on its own.  Pages that cannot
give two complete team rows are set aside by ``quarantine_pages`` with the
first reason found, instead of aborting the run, and ``build_games`` leaves
them out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipoff.functions.scalars import date_from_key
from tipoff.operators import extract, games

# Pages parsed in the first search for a template, and how much larger each further search is.
FIRST_PAGES, GROWTH = 16, 8


def template(pages: DataFrame, keys: DataFrame | None = None) -> tuple[str, list[str]] | None:
    """Key and stat list of the template page: the smallest key whose page is complete.

    Pages are parsed in key order, in growing runs, until one is complete, so
    usually a few are; no more than the keys at both ends of a run and the
    headers of one page reach the driver.  ``keys`` can name a table that is
    quicker to read and has the key of every page, among others or repeated.
    """
    size, keys = FIRST_PAGES, pages if keys is None else keys
    while True:
        last = keys.select("page_key").orderBy("page_key").limit(size).agg(F.max("page_key")).first()[0]
        if last is None:
            return None
        records = extract.page_records(pages.where(F.col("page_key") <= last), nav_position=None)
        found = games.template_headers(records).orderBy("page_key").limit(1).collect()
        if found:
            return found[0]["page_key"], games.stat_names(found[0]["basic"], found[0]["advanced"])
        pages, keys, size = pages.where(F.col("page_key") > last), keys.where(F.col("page_key") > last), size * GROWTH


def schema_list(pages: DataFrame, keys: DataFrame | None = None) -> list[str]:
    """The stat list of the team-game table; empty if no page is complete.  ``keys`` as in ``template``."""
    found = template(pages, keys)
    return found[1] if found else []


def fault(schema: Sequence[str]) -> Column:
    """First reason why a record cannot give two complete team rows; NULL if it can."""
    sides = extract.sides()
    lacking = lambda check: F.exists(sides, lambda s: check(games.lacks_stats(s["team"], schema)))
    return (F.when((F.size(sides) != 2) | F.exists(sides, lambda s: s["total"].isNull()), "line_score")
            .when(lacking(F.isnull), "table").when(lacking(lambda lacks: lacks), "stat")
            .when(extract.record_season().isNull(), "season").when(date_from_key(F.col("page_key")).isNull(), "date"))


def quarantine_pages(records: DataFrame, schema: Sequence[str]) -> DataFrame:
    """Pages that fail a check, with the first failing reason in check order."""
    return records.select("page_key", fault(schema).alias("reason")).where("reason is not null")


def build_games(records: DataFrame, schema: Sequence[str], wanted: Sequence[str] | None = None) -> DataFrame:
    """Two rows per game: own stats, maxes, team, points and venue, the same for the
    opponent with '_opp', then season, date and result.

    With ``wanted`` only those of the listed stats are worked out; the rows are the same.
    """
    whole = records.where(fault(schema).isNull())
    if wanted is not None:
        schema = [s for s in schema if s in wanted]
    summary = games.team_summary(whole, schema).withColumnRenamed("side", "home")
    paired = games.flag_winner(games.pair_opponent(summary, cols=["stats", "team", "total", "home"]))
    side = ["team", "total", "home"]
    return paired.withColumn("date", date_from_key(F.col("page_key"))).selectExpr(
        "page_key", *games.named_stats(schema), *side, *games.named_stats(schema, "_opp"), *[f"{c}_opp" for c in side],
        "season", "date", "won")

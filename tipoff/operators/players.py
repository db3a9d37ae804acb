"""Players in the stored box scores: what each did in a season, and whether their values add up to their team's."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipoff.functions.scalars import coerce_numeric, last_segment, let
from tipoff.operators.extract import box_tables, record_season

# Counts that a team's row of the basic table gives as the sum of its players'.
SUMMED_STATS = ("fg", "fga", "3p", "3pa", "ft", "fta", "orb", "drb", "trb", "ast", "stl", "blk", "tov", "pf", "pts")
CLOCK = r"^\s*([0-9]+):([0-5][0-9])\s*$"


def _values() -> Column:
    """``stat`` and numeric ``values``, row by row, of every stat column of a box table."""
    stats = F.slice("columns", 2, F.greatest(F.size("columns") - 1, F.lit(0)))
    return F.transform(stats, lambda c: F.struct(F.lower(c["header"]).alias("stat"), F.transform(c["texts"], coerce_numeric).alias("values")))


def _of(table: Column, stat: str | Column) -> Column:
    """Values under the first header that is ``stat``; NULL without one."""
    return F.get(F.filter(table, lambda c: c["stat"] == stat), 0)["values"]


def _played(table: Column, row: Column) -> Column:
    return F.exists(table, lambda c: F.get(c["values"], row).isNotNull())


def clock_minutes(text: Column) -> Column:
    """Minutes of a clock text such as '36:12'; NULL for any other."""
    minutes, seconds = (F.regexp_extract(text, CLOCK, i).cast("double") for i in (1, 2))
    return F.when(text.rlike(CLOCK), minutes + seconds / 60)


def player_seasons(records: DataFrame) -> DataFrame:
    """Appearances, absences, minutes and output of every player per season and team.

    ``records`` are those of pages that passed the checks.  A player is known
    by the link in the row's first cell; a row without any number is an
    absence.  Players are added up in the tasks that parsed their pages first,
    so one row per player and task is shuffled.
    """
    numbers = ("pts", "trb", "ast", "fg", "fga")
    clock = F.get(F.filter("columns", lambda c: F.lower(c["header"]) == "mp"), 0)["texts"]

    def rows(table: Column) -> Column:
        return F.transform(F.slice("links", 1, F.size("links") - 1), lambda link, i: F.struct(
            last_segment(link).alias("player_id"), i.alias("row_idx"), F.get(F.get("columns", F.lit(0))["texts"], i).alias("player"),
            _played(table, i).alias("played"), F.get(clock, i).alias("mp"), *[F.get(_of(table, s), i).alias(s) for s in numbers]))

    basic = box_tables(records).where("kind = 'basic'")
    found = basic.select("page_key", record_season().alias("season"), "team", F.inline_outer(let(_values(), rows)))
    found = found.where("player_id is not null")
    total = lambda value: F.coalesce(F.sum(F.when(F.col("played"), value)), F.lit(0.0))
    summed = found.groupBy("season", "team", "player_id").agg(
        F.max_by("player", F.struct("page_key", "row_idx")).alias("player"), F.count_if("played").alias("games"),
        F.count_if(~F.col("played")).alias("absences"), total(clock_minutes(F.col("mp"))).alias("minutes"),
        *[total(F.col(s)).alias(s) for s in numbers])
    return summed.select("season", "team", "player_id", "player", "games", "absences", "minutes", F.col("pts").alias("points"),
                         F.col("trb").alias("rebounds"), F.col("ast").alias("assists"),
                         F.when(F.col("fga") != 0, F.col("fg") / F.col("fga")).alias("fg_pct"))


def stat_audit(records: DataFrame, stats: Sequence[str] = SUMMED_STATS) -> DataFrame:
    """Team totals that the players' values don't add up to, or that rest on cells which can't be read.

    ``unreadable`` counts players without a value for the stat who have some
    other one, so those who did not play don't count.
    """
    def checked(table: Column) -> Column:
        def one(stat: Column) -> Column:
            return let(_of(table, stat), lambda v: let(F.slice(v, 1, F.size(v) - 1), lambda players: F.struct(
                stat.alias("stat"), F.get(v, F.size(v) - 1).alias("team_value"),
                F.when(F.exists(players, F.isnotnull),
                       F.aggregate(players, F.lit(0.0), lambda a, x: a + F.coalesce(x, F.lit(0.0)))).alias("player_sum"),
                F.size(F.filter(F.transform(players, lambda x, i: x.isNull() & _played(table, i)), lambda bad: bad))
                .cast("long").alias("unreadable"))))

        present = F.filter(F.array(*[F.lit(s) for s in stats]), lambda s: F.exists(table, lambda c: c["stat"] == s))
        return F.transform(present, one)

    basic = box_tables(records).where("kind = 'basic'")
    cases = basic.select("page_key", "team", F.inline_outer(let(_values(), checked))).where("stat is not null")
    return cases.where("not (team_value <=> player_sum) or team_value is null or unreadable > 0")

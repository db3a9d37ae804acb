"""From page records to one row per team and game.

A record holds all tables of its page, so a team's totals, its best player
values and the checks on them are worked out where the page was parsed, and no
cell is shuffled.  ``stat_names`` fixes the column list from one template
page; the line score adds points, venue, the opponent and the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipoff.functions.scalars import coerce_numeric, let
from tipoff.operators import extract
from tipoff.operators.cleaning import ident, sql_literal

MAX_SUFFIX = "_max"


def _tail(array: Column) -> Column:
    return F.slice(array, 2, F.greatest(F.size(array) - 1, F.lit(0)))


def _names(stats: Sequence[str]) -> Column:
    return F.array(*[F.lit(s) for s in stats]).cast("array<string>")


def table_stats(columns: Column, names: Sequence[str] | None = None) -> Column:
    """Each stat of a box-score table once, or only those in ``names``: ``stat``, ``total`` and ``best``.

    The total is the value on the table's last row, in the first column so
    headed; the best value is the largest in the other rows of all such columns.
    """
    def values(stat: Column, same: Column) -> Column:
        texts = F.get(same, 0)["texts"]
        players = F.flatten(F.transform(same, lambda c: F.slice(c["texts"], 1, F.size(c["texts"]) - 1)))
        return F.struct(stat.alias("stat"), coerce_numeric(F.get(texts, F.size(texts) - 1)).alias("total"),
                        F.array_max(F.transform(players, coerce_numeric)).alias("best"))

    def of(headed: Column) -> Column:
        stats = F.array_distinct(headed["stat"])
        if names is not None:
            stats = F.array_intersect(stats, _names(names))
        return F.transform(stats, lambda s: let(F.filter(headed, lambda c: c["stat"].eqNullSafe(s)), lambda same: values(s, same)))

    return let(F.transform(_tail(columns), lambda c: F.struct(F.lower(c["header"]).alias("stat"), c["texts"].alias("texts"))), of)


def _long(records: DataFrame) -> DataFrame:
    return extract.box_tables(records).select("page_key", "team", "kind", F.inline(table_stats(F.col("columns"))))


def team_totals(records: DataFrame) -> DataFrame:
    """The value on each table's last row; a repeated header keeps its first column."""
    return _long(records).select("page_key", "team", "kind", "stat", F.col("total").alias("value"))


def player_maxes(records: DataFrame) -> DataFrame:
    """Best value over all rows but the last, ignoring NULLs; stat suffixed '_max'."""
    return _long(records).select("page_key", "team", "kind", F.concat("stat", F.lit(MAX_SUFFIX)).alias("stat"), F.col("best").alias("value"))


def _box(team: Column, kind: str) -> Column:
    return extract.table_columns(F.concat(F.lit("box-"), team, F.lit(f"-game-{kind}")))


def _headers(team: Column) -> Column:
    """Lower-case stat headers of both tables of a team; NULL if it lacks one."""
    names = lambda kind: F.transform(_tail(_box(team, kind)), lambda c: F.lower(c["header"]))
    return F.concat(names("basic"), names("advanced"))


def template_headers(records: DataFrame) -> DataFrame:
    """Stat headers of the away team, ``basic`` and ``advanced``, of pages with two line-score rows and all four tables."""
    away = F.get(extract.sides(), 0)["team"]
    whole = records.where((F.size(extract.sides()) == 2) & F.forall(extract.sides(), lambda s: F.isnotnull(_headers(s["team"]))))
    return whole.select("page_key", *[F.transform(_tail(_box(away, k)), lambda c: F.lower(c["header"])).alias(k) for k in ("basic", "advanced")])


def stat_names(basic: Sequence[str], advanced: Sequence[str], exclude: str = "bpm") -> list[str]:
    """Ordered stat list of a template team: basic, advanced, basic maxes, advanced maxes; first occurrence wins."""
    plain = [s for s in (*basic, *advanced) if s is not None]
    return [s for s in dict.fromkeys(plain + [s + MAX_SUFFIX for s in plain]) if exclude not in s]


def plain_names(schema: Sequence[str]) -> list[str]:
    """The stats a team's tables must have for the list ``schema``."""
    return list(dict.fromkeys(s.removesuffix(MAX_SUFFIX) for s in schema))


def lacks_stats(team: Column, schema: Sequence[str]) -> Column:
    """Whether a listed stat is in neither table of the record's ``team``; NULL if it lacks a table."""
    return F.array_size(F.array_except(_names(plain_names(schema)), _headers(team))) > 0


def team_summary(records: DataFrame, schema: Sequence[str]) -> DataFrame:
    """One row per line-score team that has both tables and every listed stat.

    ``stats`` holds the values of ``schema`` in order; a stat of both tables
    keeps the basic one's value.  ``side``, ``total``, ``n_sides`` (rows of the
    line score) and ``season`` come along.
    """
    pages = records.select("page_key", extract.record_season().alias("season"), "tables", extract.sides().alias("_sides"))
    teams = pages.select("page_key", "season", "tables", F.size("_sides").alias("n_sides"), F.col("_sides.team").alias("_teams"),
                         F.posexplode("_sides").alias("side", "_s"))
    teams = teams.where((F.array_position("_teams", F.col("_s.team")) == F.col("side") + 1) & ~lacks_stats(F.col("_s.team"), schema))
    stats = lambda kind: F.map_from_entries(F.transform(
        table_stats(_box(F.col("_s.team"), kind), plain_names(schema)),
        lambda s: F.struct(s["stat"], F.struct(s["total"].alias("total"), s["best"].alias("best")))))
    found = teams.select("page_key", "_s.team", "side", "_s.total", "n_sides", "season", stats("basic").alias("_b"), stats("advanced").alias("_a"))

    def value(name: str) -> str:
        stat, part = sql_literal(name.removesuffix(MAX_SUFFIX)), "best" if name.endswith(MAX_SUFFIX) else "total"
        return f"if(map_contains_key(_b, {stat}), element_at(_b, {stat}), element_at(_a, {stat})).{part}"

    return found.selectExpr("page_key", "team", "side", "total", "n_sides", "season",
                            f"cast(array({', '.join(map(value, schema))}) AS array<double>) AS stats")


def named_stats(schema: Sequence[str], suffix: str = "") -> list[str]:
    """SQL for one named column per listed stat, out of the array ``stats``."""
    return [f"stats{suffix}[{i}] AS {ident(s + suffix)}" for i, s in enumerate(schema)]


def attach_score(summary: DataFrame) -> DataFrame:
    """Team, points and venue of summarised teams from pages whose line score has exactly two rows."""
    return summary.where("n_sides = 2").select("page_key", "team", "total", F.col("side").alias("home"))


def pair_opponent(df: DataFrame, game_key: str = "page_key", side: str = "home", suffix: str = "_opp",
                  cols: Sequence[str] | None = None) -> DataFrame:
    """Copy the other side's columns onto each row of two-row games.

    A window over the game key holds exactly two rows, so it never grows with
    the data; the lead and lag of a struct pick the other row.
    """
    cols = list(cols) if cols is not None else [c for c in df.columns if c != game_key]
    spec = f"PARTITION BY {ident(game_key)}"
    ordered = f"({spec} ORDER BY {ident(side)})"
    other = "struct(" + ", ".join(f"{ident(c)} AS {ident(c)}" for c in cols) + ")"
    paired = df.selectExpr(
        "*", f"count(1) OVER ({spec}) AS _n",
        f"coalesce(lead({other}) OVER {ordered}, lag({other}) OVER {ordered}) AS _o",
    ).where("_n = 2")
    return paired.selectExpr(*[ident(c) for c in df.columns], *[f"_o.{ident(c)} AS {ident(c + suffix)}" for c in cols])


def flag_winner(df: DataFrame) -> DataFrame:
    """``won`` is true only with strictly more points than the opponent."""
    return df.withColumn("won", F.coalesce(F.col("total") > F.col("total_opp"), F.lit(False)))

"""Team strength per season, adjusted for whom a team has played."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.operators.cleaning import ident
from tipoff.session import checkpoint_root, ship_package


def distinct_games(games: DataFrame, row_number: str = "row_no") -> DataFrame:
    """Season, sides and margin of each game, from its home row; rows equal in all but ``row_number`` count once.

    Rows are compared by a hash taken in the scan, so the wide rows themselves are not shuffled.
    """
    others = [ident(c) for c in games.columns if c != row_number]
    # A NULL leaves such a hash unchanged, so where the NULLs are is hashed too.
    digest = f"xxhash64({', '.join([*others, *[f'{c} IS NULL' for c in others]])}) AS _digest"
    home = games.where("home = 1 and team <> team_opp").selectExpr("season", "date", "team", "team_opp", "total", "total_opp", digest).distinct()
    return home.select("season", "team", "team_opp", (F.col("total") - F.col("total_opp")).cast("double").alias("margin"))


def schedules(pairs: DataFrame) -> DataFrame:
    """``season``, ``team`` and ``schedule``, the smallest team that it is tied to by games of that season.

    Each round takes the smallest name among a team and its opponents, so the
    rounds are as many as the longest chain of opponents, few for a league.
    """
    checkpoint_root(pairs.sparkSession)
    ties = pairs.select("season", "team", "team_opp").union(pairs.select("season", F.col("team_opp"), F.col("team"))).distinct().checkpoint()
    known = ties.groupBy("season", "team").agg(F.least("team", F.min("team_opp")).alias("schedule")).checkpoint()
    while True:
        near = ties.join(known.withColumnRenamed("team", "team_opp"), ["season", "team_opp"]).groupBy("season", "team").agg(
            F.min("schedule").alias("_near"))
        joined = known.join(near, ["season", "team"]).select(
            "season", "team", F.least("schedule", "_near").alias("schedule"), (F.col("_near") < F.col("schedule")).alias("_moved")).checkpoint()
        known = joined.drop("_moved")
        if joined.where("_moved").isEmpty():
            return known


def _solve(home: np.ndarray, away: np.ndarray, games: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Ratings r with r + sum over games of (r - opponent's r) = ``wanted``, by conjugate gradients."""
    def applied(r: np.ndarray) -> np.ndarray:
        gap = games * (r[home] - r[away])
        return r + np.bincount(home, gap, len(r)) - np.bincount(away, gap, len(r))

    r, rest = np.zeros(len(wanted)), wanted.copy()
    step, size = rest.copy(), rest @ rest
    limit = size * 1e-28
    for _ in range(10 * len(wanted) + 100):
        if size <= limit:
            break
        moved = applied(step)
        length = size / (step @ moved)
        r, rest = r + length * step, rest - length * moved
        step, size = rest + (rest @ rest / size) * step, rest @ rest
    return r


def _league(pairs: pd.DataFrame) -> pd.DataFrame:
    """Per team of one schedule: games, margins, home games less away games, and the two parts of its rating."""
    codes, teams = pd.factorize(pd.concat([pairs["team"], pairs["team_opp"]]))
    home, away = codes[: len(pairs)], codes[len(pairs):]
    games, margin = pairs["games"].to_numpy(float), pairs["margin"].to_numpy()
    at_home, on_road = (np.bincount(side, games, len(teams)) for side in (home, away))
    own = np.bincount(home, margin, len(teams)) - np.bincount(away, margin, len(teams))
    return pd.DataFrame({"season": pairs["season"].iloc[0], "team": teams, "games": (at_home + on_road).astype("int64"), "own": own,
                         "tilt": at_home - on_road, "level": _solve(home, away, games, own),
                         "slope": _solve(home, away, games, at_home - on_road)})


def team_ratings(games: DataFrame) -> DataFrame:
    """Every team's schedule-adjusted rating per season, beside its plain mean margin.

    Ratings and one home edge per season minimise the squared error of
    ``margin = edge + rating - opponent's rating`` plus the squared ratings.
    Teams that meet, directly or through others, are solved together in one
    task, from one row per pairing; each rating depends on the edge in a
    straight line, so the season's edge follows from sums over all teams.
    """
    ship_package(games.sparkSession)
    pairs = distinct_games(games).groupBy("season", "team", "team_opp").agg(F.count("margin").alias("games"), F.sum("margin").alias("margin"))
    checkpoint_root(games.sparkSession)
    pairs = pairs.where("games > 0").checkpoint()
    tied = pairs.join(schedules(pairs), ["season", "team"])
    teams = tied.groupBy("season", "schedule").applyInPandas(
        _league, "season int, team string, games long, own double, tilt double, level double, slope double").checkpoint()
    edge = pairs.groupBy("season").agg(F.sum("margin").alias("_m"), F.sum("games").alias("_n")).join(
        teams.groupBy("season").agg(F.sum(F.expr("tilt * level")).alias("_l"), F.sum(F.expr("tilt * slope")).alias("_s")), "season")
    edge = edge.select("season", F.expr("(_m - _l) / (_n - _s)").alias("home_edge"))
    return teams.join(edge, "season").selectExpr("season", "team", "games", "own / games AS avg_margin",
                                                 "level - home_edge * slope AS rating", "home_edge")

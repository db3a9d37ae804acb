"""From the team-game table to the model tables.

``clean_games`` and ``scaled_games`` reproduce the project's cleaning order,
which matters: the label is computed before the warm-up rows are dropped,
the free-throw percentages are filled before the null-column check, and
scaling is fitted on all seasons before the rolling form is taken.
``matchup_features`` adds each side's ten-game form and the next game.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.operators.cleaning import (
    FREE_THROW_PCT_COLUMNS,
    column_stats,
    drop_null_columns,
    drop_redundant,
    feature_columns,
    fill_missing,
    flags_to_int,
    min_max_scale,
    q,
)
from tipoff.operators.joins import matchup_join
from tipoff.session import wide_plan
from tipoff.operators.windows import next_label, next_values, rolling_mean, row_in_group

GAME_ORDER = ("date", "row_no")

# Stats whose ten-game form the form report and the rolling job show.
FORM_STATS = ("total", "total_opp", "fg_pct", "fg3_pct", "trb", "ast", "tov", "ortg")


def by_team(games: DataFrame) -> DataFrame:
    """Hash-partition by team once, so every later window (by team, or by team
    and season) and both sides of the matchup join run behind this one exchange,
    whatever columns the optimizer prunes from either side."""
    return games.repartition("team")


def labelled_games(games: DataFrame, free_throws: Sequence[str] = FREE_THROW_PCT_COLUMNS) -> DataFrame:
    """Redundant columns dropped, next-result label appended, free throws filled."""
    return fill_missing(next_label(drop_redundant(games), order=GAME_ORDER), free_throws)


def clean_games(games: DataFrame) -> DataFrame:
    """``labelled_games`` without any column that holds a NULL."""
    return drop_null_columns(labelled_games(games))


def scaled_games(games: DataFrame, free_throws: Sequence[str] = FREE_THROW_PCT_COLUMNS) -> tuple[DataFrame, list[str]]:
    """The cleaned table with its feature columns min-max scaled, and those names.

    One statistics pass gives both the null check and the scaling range, so
    the table is read once before the plan is fixed.
    """
    labelled = labelled_games(games, free_throws)
    with wide_plan(games.sparkSession):
        stats = {r["column"]: r for r in column_stats(labelled).collect()}
    clean = labelled.select(*[q(c) for c in labelled.columns if stats[c]["nulls"] == 0])
    feats = feature_columns(clean)
    return min_max_scale(clean, feats, {c: (stats[c]["lo"], stats[c]["hi"]) for c in feats}), feats


def rolling_columns(features: Sequence[str], suffix: str = "_10") -> list[str]:
    """Names of the rolling columns in the order ``attach_rolling`` adds them."""
    return [f"{c}{suffix}" for c in features] + [f"season{suffix}", f"won{suffix}"]


def attach_rolling(df: DataFrame, features: Sequence[str], n: int = 10, suffix: str = "_10") -> DataFrame:
    """Ten-game means of the features and of ``season`` beside the originals.

    ``won`` is not averaged: the form table carries the current result as
    ``won_10``.  The input must be free of NULLs, so the window needs only a
    row-number guard.
    """
    rolled = rolling_mean(df, list(features) + ["season"], order=GAME_ORDER, n=n, suffix=suffix, null_free=True)
    return rolled.withColumn(f"won{suffix}", q("won"))


def complete_rows(df: DataFrame, n: int = 10, by: Sequence[str] = ("team", "season")) -> DataFrame:
    """Rows from the ``n``-th game of each team-season on.

    On a NULL-free table these are exactly the rows whose rolling form is
    complete, so a row-number filter replaces a scan of every column.
    """
    return row_in_group(df, by=by, order=GAME_ORDER, name="_game_no").where(F.col("_game_no") >= n).drop("_game_no")


def matchup_features(games: DataFrame, n: int = 10,
                     free_throws: Sequence[str] = FREE_THROW_PCT_COLUMNS) -> DataFrame:
    """The model table: cleaned, scaled rows with both sides' form before the next game."""
    scaled, feats = scaled_games(games, free_throws)
    rolled = attach_rolling(by_team(scaled), feats, n=n)
    kept = flags_to_int(complete_rows(rolled, n=n), ["won_10"])
    nxt = next_values(kept, order=GAME_ORDER)
    return matchup_join(nxt, rolling_columns(feats))


def matchup_candidates(matchups: DataFrame) -> list[str]:
    """Candidate predictors of the matchup table, in column order."""
    return feature_columns(matchups, exclude=("row_no", "season", "date", "date_next", "won", "target"))


def pregame_form(games: DataFrame, n: int = 10) -> DataFrame:
    """Before each game, both sides' ten-game scoring form, and the next result.

    The label is computed on all rows; the form needs ``n`` complete games;
    the next game and its opponent come from the rows that have a form.
    """
    labelled = next_label(by_team(games), order=GAME_ORDER)
    rolled = rolling_mean(labelled, ["total"], order=GAME_ORDER, n=n)
    survivors = rolled.where(F.col("total_10").isNotNull())
    nxt = next_values(survivors, cols=("team_opp", "date"), order=GAME_ORDER)
    pairs = matchup_join(nxt, ["total_10"])
    return pairs.select(
        F.col("team_x").alias("team"),
        "date",
        "date_next",
        F.col("team_y").alias("opponent"),
        F.col("total_10_x").alias("form_points"),
        F.col("total_10_y").alias("opp_form_points"),
        "target",
    )

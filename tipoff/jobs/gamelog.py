"""Jobs over the stored team-game log.

Each function takes a session and the folder holding the tables and returns
the job's result as a lazy DataFrame.  The ``*_SQL`` constants state the same
results in DuckDB SQL over views named after the tables; the tests compare
both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tipoff.operators import ratings
from tipoff.operators.cleaning import (
    FREE_THROW_PCT_COLUMNS,
    chronological_index as _chronological_index,
    column_survival,
    feature_columns as _feature_columns,
    fill_missing as _fill_missing,
    null_profile as _null_profile,
)
from tipoff.operators.joins import matchup_join as _matchup_join
from tipoff.operators.windows import next_label as _next_label
from tipoff.operators.windows import next_values as _next_values
from tipoff.operators.windows import rolling_mean as _rolling_mean
from tipoff.operators.ridge import time_series_folds as _time_series_folds
from tipoff.operators.ridge import walk_forward_splits as _walk_forward_splits
from tipoff.plans.features import (
    FORM_STATS,
    GAME_ORDER,
    by_team,
    clean_games,
    complete_rows,
    labelled_games,
    pregame_form as _pregame_form,
)
from tipoff.sources.tables import read_game_log


def chronological_index(spark: SparkSession, root: str) -> DataFrame:
    """Global row number of the log by date, then team, then row number."""
    return _chronological_index(read_game_log(spark, root).select("row_no", "date", "team")).select("row_no", "idx")


CHRONOLOGICAL_INDEX_SQL = """
SELECT row_no, (row_number() OVER (ORDER BY date, team, row_no) - 1)::BIGINT AS idx
FROM game_log
"""


def fill_missing(spark: SparkSession, root: str) -> DataFrame:
    """Free-throw percentages with NULL replaced by 0."""
    games = read_game_log(spark, root).select("row_no", *FREE_THROW_PCT_COLUMNS)
    return _fill_missing(games)


FILL_MISSING_SQL = """
SELECT row_no,
       coalesce(ft_pct, 0.0) AS ft_pct,
       coalesce(ft_pct_max, 0.0) AS ft_pct_max,
       coalesce(ft_pct_opp, 0.0) AS ft_pct_opp,
       coalesce(ft_pct_max_opp, 0.0) AS ft_pct_max_opp
FROM game_log
"""


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null count of every column that has any."""
    return _null_profile(read_game_log(spark, root))


NULL_PROFILE_SQL = """
SELECT "column", nulls::BIGINT AS nulls
FROM (UNPIVOT (SELECT count_if(COLUMNS(*) IS NULL) FROM game_log)
      ON COLUMNS(*) INTO NAME "column" VALUE nulls)
WHERE nulls > 0
"""


def drop_null_columns(spark: SparkSession, root: str) -> DataFrame:
    """Which columns of the labelled, filled log survive the null-column drop."""
    return column_survival(labelled_games(read_game_log(spark, root)))


def feature_columns(spark: SparkSession, root: str) -> DataFrame:
    """Ordered candidate features of the cleaned log."""
    names = _feature_columns(clean_games(read_game_log(spark, root)))
    rows = [(i, c) for i, c in enumerate(names)]
    return spark.createDataFrame(rows, "pos int, column string")


def next_label(spark: SparkSession, root: str) -> DataFrame:
    """Each row's next result for the same team: 1 win, 0 loss, 2 none."""
    games = read_game_log(spark, root).select("row_no", "team", "date", "won")
    return _next_label(games, order=GAME_ORDER).select("row_no", "team", "date", "target")


NEXT_LABEL_SQL = """
SELECT row_no, team, date,
       coalesce(CAST(lead(won) OVER (PARTITION BY team ORDER BY date, row_no) AS INTEGER), 2) AS target
FROM game_log
"""


def rolling_mean(spark: SparkSession, root: str) -> DataFrame:
    """Ten-game form of the scoring and box-score stats, per team and season."""
    games = read_game_log(spark, root).select("row_no", "team", "season", "date", *FORM_STATS)
    rolled = _rolling_mean(games, FORM_STATS, order=GAME_ORDER)
    return rolled.select("row_no", "team", "season", "date", *[f"{c}_10" for c in FORM_STATS])


ROLLING_MEAN_SQL = "SELECT row_no, team, season, date, " + ", ".join(
    f"CASE WHEN count({c}) OVER w = 10 THEN avg({c}) OVER w END AS {c}_10" for c in FORM_STATS
) + """
FROM game_log
WINDOW w AS (PARTITION BY team, season ORDER BY date, row_no ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""


def _kept_rows(spark: SparkSession, root: str) -> DataFrame:
    games = read_game_log(spark, root).select("row_no", "team", "season", "date", "home", "team_opp")
    return complete_rows(games)


def drop_incomplete_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose ten-game form is complete: each team-season from its tenth game."""
    return _kept_rows(spark, root).select("row_no", "team", "season", "date")


DROP_INCOMPLETE_ROWS_SQL = """
SELECT row_no, team, season, date FROM (
  SELECT *, row_number() OVER (PARTITION BY team, season ORDER BY date, row_no) AS k FROM game_log
) WHERE k >= 10
"""


def next_values(spark: SparkSession, root: str) -> DataFrame:
    """Venue, opponent and date of each team's next kept game."""
    kept = _next_values(_kept_rows(spark, root), order=GAME_ORDER)
    return kept.select(
        "row_no", "team", "date",
        F.col("home_next").cast("int").alias("home_next"), "team_opp_next", "date_next",
    )


_KEPT_NEXT_SQL = """
WITH kept AS (
  SELECT row_no, team, season, date, home, team_opp, total FROM (
    SELECT *, row_number() OVER (PARTITION BY team, season ORDER BY date, row_no) AS k FROM game_log
  ) WHERE k >= 10
), nxt AS (
  SELECT *,
         lead(home) OVER (PARTITION BY team ORDER BY date, row_no) AS home_next,
         lead(team_opp) OVER (PARTITION BY team ORDER BY date, row_no) AS team_opp_next,
         lead(date) OVER (PARTITION BY team ORDER BY date, row_no) AS date_next
  FROM kept
)
"""

NEXT_VALUES_SQL = _KEPT_NEXT_SQL + """
SELECT row_no, team, date, home_next, team_opp_next, date_next FROM nxt
"""


def matchup_join(spark: SparkSession, root: str) -> DataFrame:
    """Each kept row paired with its next opponent's kept row for the same game."""
    games = read_game_log(spark, root).select("row_no", "team", "season", "date", "home", "team_opp", "total")
    rolled = _rolling_mean(by_team(games), ["total"], order=GAME_ORDER)
    kept = complete_rows(rolled)
    nxt = _next_values(kept, order=GAME_ORDER)
    pairs = _matchup_join(nxt, ["total_10"], right_extra=["row_no"])
    return pairs.select(
        "row_no_x", "team_x", "date", "date_next", "row_no_y", "team_y", "total_10_x", "total_10_y"
    )


MATCHUP_JOIN_SQL = """
WITH roll AS (
  SELECT *, avg(total) OVER (PARTITION BY team, season ORDER BY date, row_no
                             ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS total_10,
         row_number() OVER (PARTITION BY team, season ORDER BY date, row_no) AS k
  FROM game_log
), nxt AS (
  SELECT *,
         lead(team_opp) OVER (PARTITION BY team ORDER BY date, row_no) AS team_opp_next,
         lead(date) OVER (PARTITION BY team ORDER BY date, row_no) AS date_next
  FROM roll WHERE k >= 10
)
SELECT l.row_no AS row_no_x, l.team AS team_x, l.date, l.date_next, r.row_no AS row_no_y, r.team AS team_y,
       l.total_10 AS total_10_x, r.total_10 AS total_10_y
FROM nxt l JOIN nxt r ON l.team = r.team_opp_next AND l.date_next = r.date_next
"""


def team_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Schedule-adjusted strength of every team per season, and the season's home edge."""
    return ratings.team_ratings(read_game_log(spark, root))


def pregame_form(spark: SparkSession, root: str) -> DataFrame:
    """Before each game: both sides' ten-game scoring form and the next result."""
    games = read_game_log(spark, root).select("row_no", "team", "season", "date", "team_opp", "total", "won")
    return _pregame_form(games)


PREGAME_FORM_SQL = """
WITH lab AS (
  SELECT *, coalesce(CAST(lead(won) OVER (PARTITION BY team ORDER BY date, row_no) AS INTEGER), 2) AS target,
         CASE WHEN count(total) OVER w = 10 THEN avg(total) OVER w END AS total_10
  FROM game_log
  WINDOW w AS (PARTITION BY team, season ORDER BY date, row_no ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
), nxt AS (
  SELECT *,
         lead(team_opp) OVER (PARTITION BY team ORDER BY date, row_no) AS team_opp_next,
         lead(date) OVER (PARTITION BY team ORDER BY date, row_no) AS date_next
  FROM lab WHERE total_10 IS NOT NULL
)
SELECT l.team, l.date, l.date_next, r.team AS opponent, l.total_10 AS form_points,
       r.total_10 AS opp_form_points, l.target
FROM nxt l JOIN nxt r ON l.team = r.team_opp_next AND l.date_next = r.date_next
"""


def form_baseline_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of 'the side with the higher ten-game scoring form wins next'."""
    form = pregame_form(spark, root).where(F.col("target") != 2)
    pred = F.when(F.col("form_points") > F.col("opp_form_points"), 1).otherwise(0)
    return form.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(pred == F.col("target")).alias("correct"),
    ).select(
        "n", "correct",
        F.when(F.col("n") > 0, F.col("correct") / F.col("n")).cast("double").alias("accuracy"),
    )


def _form_baseline_sql() -> str:
    hit = "(CASE WHEN form_points > opp_form_points THEN 1 ELSE 0 END) = target"
    return (
        "WITH f AS (" + PREGAME_FORM_SQL.strip() + ")\n"
        "SELECT count(*)::BIGINT AS n,\n"
        f"       (count(*) FILTER (WHERE {hit}))::BIGINT AS correct,\n"
        f"       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE {hit}))::DOUBLE / count(*) END AS accuracy\n"
        "FROM f WHERE target <> 2"
    )


FORM_BASELINE_ACCURACY_SQL = _form_baseline_sql()


def game_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """(team, date) pairs held by more than one row, and whether the rows are copies."""
    games = read_game_log(spark, root)
    others = [F.col(f"`{c}`") for c in games.columns if c != "row_no"]
    # Few keys repeat; whole rows are read and compared for those only.
    repeated = games.groupBy("team", "date").count().where("count > 1").select(
        F.col("team").alias("_team"), F.col("date").alias("_date"))
    same_key = F.col("team").eqNullSafe(F.col("_team")) & F.col("date").eqNullSafe(F.col("_date"))
    grouped = games.join(repeated, same_key, "left_semi").groupBy("team", "date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sort_array(F.collect_list("row_no")).alias("row_nos"),
        F.min(F.struct(*others)).alias("_lo"),
        F.max(F.struct(*others)).alias("_hi"),
    )
    return grouped.select(
        "team", "date", "n_rows", "row_nos", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")
    )


GAME_KEY_VIOLATIONS_SQL = """
SELECT team, date, count(*)::BIGINT AS n_rows, list(row_no ORDER BY row_no) AS row_nos,
       count(DISTINCT row(*COLUMNS(* EXCLUDE (row_no)))) = 1 AS identical
FROM game_log GROUP BY team, date HAVING count(*) >= 2
"""


def time_series_folds(spark: SparkSession, root: str) -> DataFrame:
    """Expanding time-ordered folds of the log by row position."""
    games = read_game_log(spark, root).select("row_no", "date", "team")
    return _time_series_folds(games, order=("date", "team", "row_no")).select("row_no", "pos", "fold")


TIME_SERIES_FOLDS_SQL = """
WITH p AS (
  SELECT row_no, (row_number() OVER (ORDER BY date, team, row_no) - 1)::BIGINT AS pos, count(*) OVER () AS n
  FROM game_log
)
SELECT row_no, pos,
       CASE WHEN n // 4 > 0 AND pos >= n - 3 * (n // 4) THEN CAST((pos - (n - 3 * (n // 4))) // (n // 4) AS INTEGER) END AS fold
FROM p
"""


def walk_forward_splits(spark: SparkSession, root: str) -> DataFrame:
    """Season-by-season splits: train on all earlier seasons, test on one."""
    return _walk_forward_splits(read_game_log(spark, root).select("season"))


WALK_FORWARD_SPLITS_SQL = """
WITH s AS (
  SELECT season, count(*) AS n FROM game_log GROUP BY season
), r AS (
  SELECT season, n, row_number() OVER (ORDER BY season) - 1 AS i,
         coalesce(sum(n) OVER (ORDER BY season ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
         min(season) OVER () AS first_season
  FROM s
)
SELECT season AS test_season, first_season AS first_train_season, before::BIGINT AS n_train, n::BIGINT AS n_test
FROM r WHERE i >= 2
"""


def games_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """The game log written as the interchange CSV and read back with its declared schema."""
    from tipoff.session import scratch_path
    from tipoff.sources.games_csv import read_games_csv, write_games_csv
    from tipoff.sources.tables import GAME_LOG_SCHEMA

    path = scratch_path(spark, "games_csv")
    write_games_csv(read_game_log(spark, root), path)
    return read_games_csv(spark, path, GAME_LOG_SCHEMA)


def matchup_features(spark: SparkSession, root: str) -> DataFrame:
    """The model table: cleaned, scaled rows with both sides' ten-game form before the next game."""
    from tipoff.plans.features import matchup_features as _matchup_features

    return _matchup_features(read_game_log(spark, root))

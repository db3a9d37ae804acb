"""Forecasts for scheduled games without a result, from both sides' form before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipoff.operators import ridge
from tipoff.operators.cleaning import min_max_scale
from tipoff.operators.joins import matchup_join
from tipoff.operators.windows import next_label, next_values, rolling_mean
from tipoff.plans.features import GAME_ORDER, by_team

# Own and opposing ten-game points and shooting, and whether the team is at home.
PREDICTORS = ("total_10_x", "total_10_y", "home_next", "shooting_10_x", "shooting_10_y")
FORM = ("total_10", "shooting_10")
_GAME = ("season", "date", "away_team", "home_team")


def open_games(schedule: DataFrame, games: DataFrame) -> DataFrame:
    """Listed games that lack points and that the home side has not played by the team-game table."""
    listed = schedule.where("away_points is null or home_points is null").select(*_GAME).na.drop().distinct()
    return listed.join(games.select("date", F.col("team").alias("home_team")).distinct(), ["date", "home_team"], "left_anti")


def form_before(open_rows: DataFrame, form: DataFrame) -> DataFrame:
    """Adds ``form``: the team's form after its latest game of the season before the date.

    Both tables are read in one order by date, so no game is paired with all earlier ones.
    """
    played = form.select("season", "team", "date", F.lit(1).alias("_played"), "row_no", F.struct(*FORM).alias("_form"))
    line = open_rows.withColumn("_played", F.lit(0)).unionByName(played, allowMissingColumns=True)
    # An open game comes before the games of its own date.
    earlier = Window.partitionBy("season", "team").orderBy("date", "_played", "row_no").rowsBetween(Window.unboundedPreceding, 0)
    found = line.withColumn("form", F.last("_form", ignorenulls=True).over(earlier))
    return found.where("_played = 0").select(*open_rows.columns, "form")


def predict_open_games(games: DataFrame, schedule: DataFrame, shooting: str = "fg%", n: int = 10,
                       alpha: float = 1.0) -> DataFrame:
    """Two rows per open game, one per side, with its score and predicted result.

    ``games`` is the team-game table with ``row_no``, ``schedule`` the listed
    games.  The model learns each team's next result from both sides' form;
    score and prediction are NULL where a side has no complete form.
    """
    base = games.select("row_no", "season", "date", "team", "team_opp", "home", "won", F.col("total").cast("double").alias("total"),
                        F.col(f"`{shooting}`").alias("shooting"))
    scaled = min_max_scale(base, ["total", "shooting"])
    form = rolling_mean(next_label(by_team(scaled), order=GAME_ORDER), ["total", "shooting"], order=GAME_ORDER, n=n)
    pairs = matchup_join(next_values(form.where("total_10 is not null"), order=GAME_ORDER), FORM)
    model = ridge.ridge_fit(pairs.withColumn("_won", (F.col("target") == 1).cast("int")), PREDICTORS, "_won", alpha)

    found = open_games(schedule, games)
    sides = found.select(*_GAME, F.explode(F.array(F.lit(0), F.lit(1))).alias("home"))
    sides = sides.withColumn("team", F.when(F.col("home") == 1, F.col("home_team")).otherwise(F.col("away_team")))
    both = form_before(sides, form).groupBy(*_GAME).agg(
        *[F.max(F.when(F.col("home") == h, F.col("form"))).alias(f"_{h}") for h in (0, 1)])
    rows = [F.struct(F.col(f"{own}_team").alias("team"), F.col(f"{other}_team").alias("opponent"), F.lit(h).alias("home"),
                     F.col(f"_{h}").alias("x"), F.col(f"_{1 - h}").alias("y"))
            for h, own, other in ((0, "away", "home"), (1, "home", "away"))]
    facing = both.select("season", "date", F.explode(F.array(*rows)).alias("r")).select(
        "season", "date", "r.team", "r.opponent", "r.home", F.col("r.home").alias("home_next"),
        *[F.col(f"r.{side}.{c}").alias(f"{c}_{side}") for side in "xy" for c in FORM])
    if model.binary:
        score = ridge.score_columns(model)[-1]
    else:  # all results alike, or none
        score = F.lit(2.0 * model.classes[0] - 1 if model.classes else None).cast("double")
    complete = F.forall(F.array(*PREDICTORS), lambda v: v.isNotNull())
    scored = facing.withColumn("score", F.when(complete, score))
    return scored.select("season", "date", "team", "opponent", "home", "score",
                         F.when(F.col("score").isNotNull(), (F.col("score") > 0).cast("int")).alias("prediction"))

"""Tuning the form window and the ridge penalty, season by season.

Every setting is judged by walking forward: fitted on the seasons before one,
it predicts that season's games.  A season's setting is then chosen from what
the earlier seasons showed, so no choice knows the games it is used on.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.operators.cleaning import drop_null_columns, drop_redundant, feature_columns, fill_missing, ident, q
from tipoff.operators.ridge import BlockGrams, packed_grams, signed_label, solve, walk_forward_splits
from tipoff.plans.features import by_team
from tipoff.session import ship_package, wide_plan

WINDOWS, ALPHAS = (5, 10, 15), (1.0, 10.0, 100.0)
#: The setting used where earlier seasons don't decide.
USUAL = (10, 1.0)


@dataclass
class Tuning:
    settings: DataFrame
    predictions: DataFrame


def forms_before(games: DataFrame, features: Sequence[str], windows: Sequence[int]) -> DataFrame:
    """Home rows with both sides' form before the game: ``form_<w>``, the means
    over the home side's latest ``w`` games of the season, then the other side's.

    Only games of earlier dates count, and only rows whose two sides both have
    the longest window's games.  Each home row asks for two forms; requests and
    played games lie in one window per team and season, where a request sees
    the last form that was complete before its date.
    """
    season = "PARTITION BY team, season ORDER BY date, row_no"
    means = [f"array({', '.join(f'avg({ident(c)}) OVER ({season} ROWS BETWEEN {w - 1} PRECEDING AND CURRENT ROW)' for c in features)}) AS form_{w}"
             for w in windows]
    played = games.selectExpr("team", "season", "date", "row_no", f"row_number() OVER ({season}) AS played", *means).selectExpr(
        "team", "season", "date", "row_no", f"struct(played, {', '.join(f'form_{w}' for w in windows)}) AS form")
    requests = games.where("home = 1").selectExpr(
        "season", "date", "row_no", "struct(team AS home_team, team_opp AS away_team, won) AS game",
        "inline(array(struct(team AS team, true AS at_home), struct(team_opp AS team, false AS at_home)))")
    line = by_team(played.unionByName(requests, allowMissingColumns=True))
    known = line.withColumn("form", F.expr(
        "last(form, true) OVER (PARTITION BY team, season ORDER BY date, game IS NULL, row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"))
    sides = known.where(F.col("game").isNotNull() & (F.col("form.played") >= max(windows)))
    both = sides.groupBy("row_no", "season", "date", "game").agg(
        F.max(F.when(F.col("at_home"), F.col("form"))).alias("home"), F.max(F.when(~F.col("at_home"), F.col("form"))).alias("away"))
    return both.where("home IS NOT NULL AND away IS NOT NULL").select(
        "row_no", "season", "date", "game.*", *[F.concat(f"home.form_{w}", f"away.form_{w}").alias(f"form_{w}") for w in windows])


def _spreads(games: DataFrame, features: Sequence[str]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Each season's smallest and largest value of every feature: one row per season."""
    ends = games.groupBy("season").agg(*[
        F.array(*[end(q(c).cast("double")) for c in features]).alias(name) for end, name in ((F.min, "lo"), (F.max, "hi"))])
    with wide_plan(games.sparkSession):
        return {r["season"]: (np.array(r["lo"]), np.array(r["hi"])) for r in ends.collect()}


def _fit_scaled(grams: BlockGrams, before: Sequence[int], spread: np.ndarray, alpha: float) -> np.ndarray:
    """Intercept and weights of a fit on features divided by their ``spread``, for features as they are.

    A feature without spread gets no weight.  Where the scale begins doesn't
    matter, as the intercept takes it up.
    """
    used = np.flatnonzero(spread > 0)
    scale = np.zeros(grams.p)
    scale[used] = 1 / spread[used]
    edges = np.concatenate([[1.0], scale, np.ones(len(grams.classes))])
    model = solve(grams.total(before) * np.outer(edges, edges), replace(grams, shift=grams.shift * scale), used, alpha)
    weights = np.zeros(1 + grams.p)
    if model.binary:
        weights[0], weights[1 + used] = model.intercept[0], model.coef[:, 0] * scale[used]
    else:
        weights[0] = 1.0 if model.classes == [1] else -1.0
    return weights


def _predict_task(models: dict[int, list[np.ndarray]]):
    """Per game the class that each setting predicts; ``models`` holds per season one weight matrix for each window."""
    def run(batches):
        for batch in batches:
            seasons = batch.column(1).to_numpy(zero_copy_only=False)
            columns = len(batch.schema.names) - len(next(iter(models.values())))
            found = np.zeros((batch.num_rows, sum(m.shape[1] for m in next(iter(models.values())))), np.int32)
            for season in np.unique(seasons):
                rows, scores = np.flatnonzero(seasons == season), []
                for column, weights in zip(batch.columns[columns:], models[int(season)]):
                    x = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
                    scores.append(x @ weights[1:] + weights[0])
                found[rows] = np.hstack(scores) > 0
            lists = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), found.shape[1]).cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:columns], lists], names=[*batch.schema.names[:columns], "predicted"])

    return run


def _choices(tests: Sequence[int], correct: dict[tuple[int, int], int], settings: Sequence[tuple[int, float]]) -> dict[int, int]:
    """Per test season the number of the setting with most correct predictions in the test seasons before it."""
    order = sorted(range(len(settings)), key=lambda i: (settings[i] != USUAL, settings[i]))
    so_far, chosen = [0] * len(settings), {}
    for season in tests:
        chosen[season] = max(order, key=lambda i: so_far[i])
        so_far = [total + correct.get((season, i), 0) for i, total in enumerate(so_far)]
    return chosen


def tune_model(games: DataFrame, out: str, windows: Sequence[int] = WINDOWS, alphas: Sequence[float] = ALPHAS) -> Tuning:
    """How each form window and penalty predicts every season from the third on, and which one to use.

    ``settings`` has a row per season and setting; ``predictions``, written
    below ``out`` with the forms they rest on, has the games of each season as
    its chosen setting predicts them.  Rows equal in all but ``row_no`` count
    once.  With fewer than three seasons both are empty.

    Scaling by earlier seasons changes with every season but is linear, so it
    is applied to summed Gram matrices: one pass over the games for each
    window serves all seasons and penalties.
    """
    spark = games.sparkSession
    ship_package(spark)
    with wide_plan(spark):
        clean = drop_null_columns(drop_redundant(fill_missing(games)))
    features = feature_columns(clean)
    others = [c for c in clean.columns if c != "row_no"]
    single = by_team(clean).groupBy(*[q(c) for c in others]).agg(F.min("row_no").alias("row_no"))
    forms = forms_before(single, features, windows)
    with wide_plan(spark):
        forms.write.mode("errorifexists").parquet(f"{out}/forms")
    forms = spark.read.schema(forms.schema).parquet(f"{out}/forms")

    tests = sorted(r["test_season"] for r in walk_forward_splits(games.select("season")).collect())
    ends = _spreads(clean, features)
    names = [f"{c}_{side}" for side in ("home", "away") for c in features]
    models: dict[int, list[np.ndarray]] = {season: [] for season in tests}
    trained = set()
    for w in windows:
        grams = packed_grams(forms.select(F.col("season").cast("long").alias("_block"), F.col(f"form_{w}").alias("_x"),
                                          signed_label("won").cast("long").alias("_y")), names, (0, 1))
        for season in tests:
            before = [s for s in ends if s < season]
            spread = np.max([ends[s][1] for s in before], 0) - np.min([ends[s][0] for s in before], 0)
            models[season].append(np.stack([_fit_scaled(grams, before, np.tile(spread, 2), a) for a in alphas], 1))
            if any(s in grams.grams for s in before):
                trained.add(season)

    settings = [(w, float(a)) for w in windows for a in alphas]
    games_of = "row_no long, season int, date date, home_team string, away_team string, won boolean"
    tested = forms.where(F.col("season").isin(sorted(trained))).select(
        "row_no", F.col("season").cast("int"), F.col("date").cast("date"), "home_team", "away_team", F.col("won").cast("boolean"),
        *[f"form_{w}" for w in windows])
    if trained:
        tested.mapInArrow(_predict_task({s: models[s] for s in trained}), f"{games_of}, predicted array<int>").write.parquet(f"{out}/all_settings")
        predicted = spark.read.parquet(f"{out}/all_settings")
    else:
        predicted = spark.createDataFrame([], f"{games_of}, predicted array<int>")
    hits = predicted.select("season", F.posexplode("predicted").alias("i", "p"), signed_label("won").alias("y")).groupBy("season", "i").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("p") == F.col("y")).alias("correct"))
    counts = {(r["season"], r["i"]): (r["n"], r["correct"]) for r in hits.collect()}
    chosen = _choices(tests, {k: c for k, (_, c) in counts.items()}, settings)

    rows = []
    for season in tests:
        for i, (w, alpha) in enumerate(settings):
            n, correct = counts.get((season, i), (0, 0))
            rows.append((season, w, alpha, n, correct, correct / n if n else None, chosen[season] == i))
    table = spark.createDataFrame(rows, "test_season int, w int, alpha double, n long, correct long, accuracy double, chosen boolean")
    used = F.broadcast(table.where("chosen").select(F.col("test_season").alias("season"), "w", "alpha"))  # one row per season
    place = F.lit(0)
    for i, (w, alpha) in enumerate(settings):
        place = F.when((F.col("w") == w) & (F.col("alpha") == alpha), i).otherwise(place)
    predicted.join(used, "season").withColumn("prediction", F.get("predicted", place)).drop("predicted").write.mode(
        "errorifexists").parquet(f"{out}/predictions")
    return Tuning(table, spark.read.parquet(f"{out}/predictions"))

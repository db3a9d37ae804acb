"""Hand-computed cases for the window, scaling, fold and model operators.

All inputs here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from tipoff.operators.cleaning import indexed, min_max_scale
from tipoff.plans.features import pregame_form


def _two_team_schedule(spark):
    """Two teams meet on 12 dates in each of two seasons; x is the game number."""
    rows = []
    row_no = 0
    for season in (2020, 2021):
        for g in range(1, 13):
            day = dt.date(season - 1, 11, 1) + dt.timedelta(days=3 * g)
            won_a = g % 3 != 0
            for team, opp, home, won in (("AAA", "BBB", 0, won_a), ("BBB", "AAA", 1, not won_a)):
                rows.append((row_no, team, opp, home, season, day, won, 100 + g, 90 + g, float(g)))
                row_no += 1
    schema = "row_no long, team string, team_opp string, home int, season int, date date, won boolean, " \
             "total int, total_opp int, x double"
    return spark.createDataFrame(rows, schema)


def test_rolling_form_needs_ten_games_and_resets_each_season(spark):
    from tipoff.operators.windows import rolling_mean

    df = rolling_mean(_two_team_schedule(spark), ["x"], order=("date", "row_no"))
    got = sorted((r["season"], r["x"], r["x_10"]) for r in df.where("team = 'AAA'").collect())
    for season in (2020, 2021):
        vals = [v for s, x, v in got if s == season]
        assert vals[:9] == [None] * 9
        assert vals[9:] == [5.5, 6.5, 7.5]


def test_pregame_form_pairs_and_labels(spark):
    out = pregame_form(_two_team_schedule(spark)).collect()
    # 3 complete rows per team-season; each team's very last row has no next game.
    assert len(out) == 10
    assert all(r["target"] != 2 for r in out)
    # The last row of the first season points at the second season's tenth game.
    crossing = [r for r in out if r["date"].year == 2019 and r["date_next"].year == 2020]
    assert len(crossing) == 2


def test_min_max_scale_constant_column_is_zero(spark):
    df = spark.createDataFrame([(2.0, 7.0), (4.0, 7.0), (6.0, 7.0)], "a double, b double")
    got = sorted(tuple(r) for r in min_max_scale(df, ["a", "b"]).collect())
    assert got == [(0.0, 0.0), (0.5, 0.0), (1.0, 0.0)]


def test_global_index_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select(((F.col("id") * 7919) % 1000).alias("k")).repartition(13)
    out, n = indexed(df, ["k"])
    assert n == 1000
    assert sorted((r["k"], r["pos"]) for r in out.collect()) == [(i, i) for i in range(1000)]


def _numpy_ridge_scores(x, y, tr, te, classes, alpha=1.0):
    present = sorted(set(y[tr]))
    xm, xt = x[tr].mean(0), x[tr] - x[tr].mean(0)
    cols = [present[1]] if len(present) == 2 else present
    ys = np.stack([np.where(y[tr] == c, 1.0, -1.0) for c in cols], axis=1)
    ym = ys.mean(0)
    w = np.linalg.solve(xt.T @ xt + alpha * np.eye(x.shape[1]), xt.T @ (ys - ym))
    s = (x[te] - xm) @ w + ym
    if len(present) == 2:
        return np.where(s[:, 0] > 0, present[1], present[0])
    return np.asarray(present)[np.argmax(s, axis=1)]

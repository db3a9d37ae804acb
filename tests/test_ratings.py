"""Team ratings against one dense least-squares fit per season."""

from __future__ import annotations

import numpy as np
import pytest

from tipoff.jobs import gamelog
from tipoff.operators import ratings


def _expected(games):
    """``games``: (season, home team, away team, margin); every season solved as a whole."""
    out = {}
    for season in {g[0] for g in games}:
        rows = [g for g in games if g[0] == season]
        teams = sorted({t for g in rows for t in g[1:3]})
        x = np.zeros((len(rows) + len(teams), len(teams) + 1))
        y = np.zeros(len(x))
        for i, (_, home, away, margin) in enumerate(rows):
            x[i, teams.index(home)], x[i, teams.index(away)], x[i, -1], y[i] = 1, -1, 1, margin
        x[len(rows):, :-1] = np.eye(len(teams))
        fit = np.linalg.lstsq(x, y, rcond=None)[0]
        for team, rating in zip(teams, fit):
            own = [m if team == h else -m for _, h, a, m in rows if team in (h, a)]
            out[season, team] = (len(own), np.mean(own), rating, fit[-1])
    return out


def _same(table, want):
    got = {(r["season"], r["team"]): tuple(r)[2:] for r in table.collect()}
    assert set(got) == set(want)
    for key, row in want.items():
        assert got[key] == pytest.approx(row, abs=1e-9)


def test_ratings_match_a_dense_fit(spark):
    # Made-up games: two leagues that never meet, a chain of opponents, a repeated row, a row against itself and an away row.
    rng = np.random.default_rng(4)
    leagues = [["A", "B", "C", "D"], [f"T{i}" for i in range(7)]]
    games = [(2020 + int(rng.integers(2)), *map(str, rng.choice(leagues[int(rng.integers(2))], 2, replace=False)), int(rng.integers(-20, 25)))
             for _ in range(80)] + [(2020, f"c{i}", f"c{i + 1}", i) for i in range(6)]
    rows = [(i, s, f"2020-01-{i % 28 + 1:02}-{i}", 1, h, a, 100 + m, 100, None) for i, (s, h, a, m) in enumerate(games)]
    rows += [(900, *rows[0][1:]), (901, 2020, "x", 1, "A", "A", 90, 80, None), (902, 2020, "x", 0, "B", "A", 90, 80, None)]
    table = spark.createDataFrame(rows, "row_no long, season int, date string, home int, team string, team_opp string, total int, total_opp int, note string")
    _same(ratings.team_ratings(table), _expected(games))
    assert ratings.team_ratings(table.limit(0)).count() == 0


def test_stored_games(spark, sf_mid):
    log = spark.read.parquet(f"{sf_mid}/game_log.parquet").drop("row_no").toPandas().drop_duplicates()
    home = log[(log["home"] == 1) & (log["team"] != log["team_opp"])]
    _same(gamelog.team_ratings(spark, sf_mid), _expected([(r.season, r.team, r.team_opp, r.total - r.total_opp) for r in home.itertuples()]))

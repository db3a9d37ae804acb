"""Schedules, the checks against them and the forecasts.  All pages and games here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tipoff.functions import html
from tipoff.operators import schedules
from tipoff.plans import forecast

LINK = '<a href="/teams/{0}/2024.html">{0}</a>'


def _game(day, away, home, points=("", ""), box=None, span=""):
    link = f'<a href="{box}">Box</a>' if box else ""
    date = f'<th{span}><a href="/boxscores/by-day?m=1">{day}</a></th>' if day else ""
    return (f"<tr>{date}<td>{LINK.format(away)}</td><td>{points[0]}</td><td>{LINK.format(home)}</td>"
            f"<td>{points[1]}</td><td>{link}</td></tr>")


HEAD = "<tr><th>Date</th><th>Away</th><th>Pts</th><th>Home</th><th>Pts</th><th></th></tr>"


def _games(spark, *texts, keys=None):
    keys = keys or [f"AAA_2024_games-{i}.html" for i in range(len(texts))]
    pages = spark.createDataFrame(list(zip(keys, texts)), "page_key string, html string")
    return schedules.schedule_games(pages)


def test_schedule_rows_without_thead_and_with_spanned_dates(spark):
    body = (_game("Wed, Jan 3, 2024", "A01", "A02", ("99", "101"), "/boxscores/202401030A02.html", ' rowspan="2"')
            + _game(None, "A03", "A04") + '<tr class="thead"><th>Date</th></tr>'
            + _game("soon", "A05", "A06", ("1,0", "x"), "https://h/boxscores/a.html"))
    rows = _games(spark, f'<table id="schedule">{HEAD}{body}</table>').orderBy("row_idx").collect()
    assert [tuple(r)[1:] for r in rows] == [
        (0, "AAA", 2024, dt.date(2024, 1, 3), "A01", "A02", 99, 101, "202401030A02.html"),
        (1, "AAA", 2024, dt.date(2024, 1, 3), "A03", "A04", None, None, None),
        (2, "AAA", 2024, None, "A05", "A06", None, None, "a.html")]


def test_odd_schedule_pages(spark):
    cut = f'<table id="schedule"><thead>{HEAD}</thead>{_game("Wed, Jan 3, 2024", "A01", "A02")}'
    bare = '<table id="schedule"><thead></thead><tr><td>x</td></tr></table>'
    rows = _games(spark, cut, "", None, bare, keys=["a", "b", "c", "d_e_f"]).collect()
    assert [tuple(r) for r in rows] == [("d_e_f", 0, "d", None, None, None, None, None, None, None)]


@pytest.mark.parametrize("selector,texts", [
    ("#content .card .pts", ["1", "2 3", "3", "4"]), (".card", ["1 2 3", "4"]), ("b.pts", ["3"]), ("#content .pts .pts", ["3"]),
    ("#other .pts", []), ("br", [""]),
])
def test_selectors(selector, texts):
    page = ('<p class="pts">0</p><!-- <i class="pts">no</i> --><div id="content"><div class="big card"><i class="pts">1</i> '
            '<i class="x pts">2 <b class="pts">3</b></i><br></div><i class="pts">9</i><div class="card"><i class="pts">4')
    assert [e.text for e in html.read_page(page, selector).selected] == texts


def test_unsupported_selector_is_an_error():
    with pytest.raises(ValueError):
        html.Selector("div > p")


def test_points_are_compared_where_known(spark):
    card = '<div id="content"><div class="score-card"><b class="pts">{}</b><b class="pts">{}</b></div>'
    line = '<table id="line_score"><tr><td>A</td><td>{}</td></tr><tr><td>B</td><td>{}</td></tr></table>'
    pages = spark.createDataFrame([("a.html", card.format(90, 80) + line.format(90, 81)), ("b.html", card.format(70, "?"))],
                                  "page_key string, html string")
    day = "Wed, Jan 3, 2024"
    games = _games(spark, f'<table id="schedule"><thead>{HEAD}</thead>'
                   + _game(day, "A", "B", (90, ""), "/boxscores/a.html") + _game(day, "A", "B", (1, 1), "/boxscores/a.html") + "</table>")
    got = sorted(tuple(r) for r in schedules.score_check(pages, games).collect())
    assert got == [("a.html", 0, 90, 90, 90, True), ("a.html", 1, 80, 81, None, False),
                   ("b.html", 0, 70, None, None, None), ("b.html", 1, None, None, None, None)]


def test_season_coverage_counts_each_game_once(spark):
    games = spark.createDataFrame(
        [("AAA", 2024, 1, "x", "y", None), ("AAA", 2024, 1, "x", "y", "k1"), ("AAA", 2024, 2, "x", "y", "k2"),
         ("AAA", 2024, 3, "x", "y", "k3"), ("AAA", 2024, 4, "x", "y", None), ("AAA", 2024, 4, "x", "y", None),
         ("BBB", None, 1, None, None, None)],
        "league string, season int, date int, away_team string, home_team string, box_key string")
    missing = spark.createDataFrame([("AAA_2024_may.html",), ("CCC_2023_may.html",), ("CCC",)], "page_key string")
    stored = spark.createDataFrame([("k1",), ("k1",), ("k2",), ("other",)], "page_key string")
    bad = spark.createDataFrame([("k2",)], "page_key string")
    got = {tuple(r) for r in schedules.season_coverage(games, missing, stored, bad).collect()}
    assert got == {("AAA", 2024, 1, 4, 3, 2, 1, 0.25), ("BBB", None, 0, 1, 0, 0, 0, 0.0),
                   ("CCC", 2023, 1, 0, 0, 0, 0, None), ("CCC", None, 1, 0, 0, 0, 0, None)}


def _log():
    """Four teams in a round robin over one season, 36 dates from the first of January."""
    random, rows = np.random.default_rng(5), []
    pairings = [(("A", "B"), ("C", "D")), (("A", "C"), ("D", "B")), (("D", "A"), ("B", "C"))]
    for day in range(36):
        for away, home in pairings[day % 3]:
            points = random.choice(np.arange(80, 130), 2, replace=False).tolist()
            for side, (team, other) in enumerate(((away, home), (home, away))):
                shooting = None if (day, team) == (30, "C") else float(random.uniform(0.3, 0.6))
                rows.append((len(rows), 2024, dt.date(2024, 1, 1) + dt.timedelta(day), team, other, side,
                             points[side] > points[1 - side], points[side], shooting))
    return rows


def test_forecasts_match_a_plain_refit(spark):
    log, day = _log(), lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    games = spark.createDataFrame(log, "row_no long, season int, date date, team string, team_opp string, home int, won boolean, "
                                       "total int, `fg%` double")
    listed = [(2024, day(20), "A", "Z", None, 3), (2024, day(25), "A", "B", None, None), (2024, day(50), "B", "D", None, None),
              (2024, day(50), "B", "D", 1, None), (2024, day(50), "A", "C", None, None), (2024, day(51), "A", "B", 5, 6),
              (2024, None, "A", "B", None, None)]
    schedule = spark.createDataFrame(listed, "season int, date date, away_team string, home_team string, away_points int, home_points int")
    got = {(r["date"], r["team"], r["opponent"], r["home"]): (r["score"], r["prediction"])
           for r in forecast.predict_open_games(games, schedule).collect()}

    # The same from plain lists: all four teams play every day, so a team's n-th row is that of day n.
    lo, hi = (np.array([f(r[c] for r in log if r[c] is not None) for c in (7, 8)], float) for f in (min, max))
    by_team = {t: [r for r in log if r[3] == t] for t in "ABCD"}

    def form(team, before):
        last = by_team[team][before - 10 : before]
        return (np.array([[r[7], np.nan if r[8] is None else r[8]] for r in last], float).mean(0) - lo) / (hi - lo)

    x, y = [], []
    for team, own in by_team.items():
        for n in range(10, 36):
            mine, theirs = form(team, n), form(own[n][4], n)
            x.append([mine[0], theirs[0], own[n][5], mine[1], theirs[1]])
            y.append(1.0 if own[n][6] else -1.0)
    x, y = np.array(x), np.array(y)
    x, y = x[~np.isnan(x).any(1)], y[~np.isnan(x).any(1)]
    weights = np.linalg.solve((x - x.mean(0)).T @ (x - x.mean(0)) + np.eye(5), (x - x.mean(0)).T @ (y - y.mean()))
    mine, theirs = form("B", 36), form("D", 36)
    want = {0: [mine[0], theirs[0], 0, mine[1], theirs[1]], 1: [theirs[0], mine[0], 1, theirs[1], mine[1]]}
    want = {k: (np.array(v) - x.mean(0)) @ weights + y.mean() for k, v in want.items()}

    blank = (None, None)
    played = {r[2] for r in log if r[3] == "B"}
    assert day(25) in played  # the home side has played that day, so the game isn't open
    scored = {(day(50), "B", "D", 0): want[0], (day(50), "D", "B", 1): want[1]}
    assert {k: v for k, v in got.items() if k not in scored} == {
        (day(20), "A", "Z", 0): blank, (day(20), "Z", "A", 1): blank, (day(50), "A", "C", 0): blank, (day(50), "C", "A", 1): blank}
    for key, score in scored.items():
        assert got[key][0] == pytest.approx(score) and got[key][1] == int(score > 0)

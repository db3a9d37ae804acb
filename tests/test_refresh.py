"""The incrementally kept team-game table, and player tables, on pages made up for the tests."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from test_pages import PAGE
from tipoff.operators import extract, players
from tipoff.plans import parse, refresh
from tipoff.sources.pages import scan_pages
from tipoff.sources.tables import BOXSCORE_PAGES_SCHEMA


def _attempts(spark, *rows):
    """Fetch attempts from (day of the fetch, page key, HTML)."""
    return spark.createDataFrame([(i, "AAA", f"https://www.hoopsarchive.example/{k}", k, 200 if text else 500,
                                   datetime.datetime(2025, 7, day), text) for i, (day, k, text) in enumerate(rows)], BOXSCORE_PAGES_SCHEMA)


def _rebuilt(attempts):
    pages = scan_pages(attempts)
    return parse.build_games(extract.page_records(pages), parse.schema_list(pages))


def _rows(table):
    return sorted(map(str, table.drop("run").collect()))


def _parsed(spark, path, run):
    return sum(spark.read.parquet(f"{path}/{r['folder']}/page_records").count()
               for r in spark.read.parquet(f"{path}/runs").collect() if r["run"] == run)


def test_only_new_pages_are_parsed(spark, tmp_path):
    path = str(tmp_path / "games")
    rows = [(1, "201803010HHH.html", PAGE), (1, "201803020HHH.html", "<p>none</p>"), (2, "201803030HHH.html", None)]
    assert _rows(refresh.refresh_games(_attempts(spark, *rows), path)) == _rows(_rebuilt(_attempts(spark, *rows)))
    # One new page, one fetched again with other numbers, and one that is fetched at last.
    rows += [(5, "201804010HHH.html", PAGE), (6, "201803010HHH.html", PAGE.replace("102", "77")), (7, "201803030HHH.html", PAGE)]
    (tmp_path / "games" / "run-2-broken-off" / refresh.GAMES).mkdir(parents=True)
    table = refresh.refresh_games(_attempts(spark, *rows), path)
    assert _rows(table) == _rows(_rebuilt(_attempts(spark, *rows))) and _parsed(spark, path, 2) == 2
    assert {(r["page_key"][4:8], r["run"]) for r in table.collect()} == {("0301", 1), ("0303", 2), ("0401", 2)}
    again = refresh.refresh_games(_attempts(spark, *rows), path)
    assert _rows(again) == _rows(table) and spark.read.parquet(f"{path}/runs").count() == 2


def test_another_stat_list_parses_all_pages_anew(spark, tmp_path):
    path = str(tmp_path / "games")
    # The second page lacks FG, so it is set aside until a page without FG becomes the template.
    fewer = PAGE.replace("<th>FG</th>", "<th>XG</th>")
    rows = [(1, "201803010HHH.html", PAGE), (1, "201803020HHH.html", fewer)]
    assert {r["page_key"][4:8] for r in refresh.refresh_games(_attempts(spark, *rows), path).collect()} == {"0301"}
    rows += [(5, "201802010HHH.html", fewer)]
    table = refresh.refresh_games(_attempts(spark, *rows), path)
    assert _rows(table) == _rows(_rebuilt(_attempts(spark, *rows))) and _parsed(spark, path, 2) == 3
    assert "xg" in refresh.listed_stats(table) and "fg" not in refresh.listed_stats(table)
    assert {(r["page_key"][4:8], r["run"]) for r in table.collect()} == {("0201", 2), ("0302", 1)}
    rows += [(9, "201805010HHH.html", fewer), (9, "201805020HHH.html", PAGE)]
    table = refresh.refresh_games(_attempts(spark, *rows), path)
    assert _rows(table) == _rows(_rebuilt(_attempts(spark, *rows))) and _parsed(spark, path, 3) == 2
    known = refresh.known_pages(spark, path, refresh._runs(spark, path))
    assert known.count() == known.select("page_key").distinct().count() == 5


def _box(team, rows, total):
    heads = "".join(f"<th>{h}</th>" for h in ("Starters", "MP", "FG", "FGA", "TRB", "AST", "PTS"))
    cells = lambda r: "".join(f"<td>{v}</td>" for v in r) if len(r) > 1 else f'<td colspan="6">{r[0]}</td>'
    body = "".join(f"<tr><th>{name}</th>{cells(r)}</tr>" for name, *r in rows)
    basic = (f'<table id="box-{team}-game-basic"><thead><tr>{heads}</tr></thead><tbody>{body}</tbody>'
             f"<tfoot><tr><th>Totals</th>{cells(total)}</tr></tfoot></table>")
    return basic + f'<table id="box-{team}-game-advanced"><thead><tr><th>S</th><th>TS%</th></tr></thead><tr><th>Totals</th><td>.5</td></tr></table>'


@pytest.fixture(scope="module")
def player_records(spark):
    link = lambda key, name: f'<a name="x"></a><a href="/players/{key[0]}/{key}">{name}</a>'
    page = lambda season, first, second: (
        '<table id="line_score"><thead><tr><th></th><th>T</th></tr></thead><tr><th>AAA</th><td>9</td></tr><tr><th>HHH</th><td>8</td></tr></table>'
        + _box("AAA", first, ["240", "4", "9", "5", "1", "9"]) + _box("HHH", second, ["240", "3", "8", "N/A", "", "8"])
        + f'<div id="bottom_nav_container"><a>s</a><a href="/teams/AAA/{season}_games.html">t</a></div>')
    pages = {
        "20180102.html": page(2018, [(link("ann1", "Ann"), "36:30", "3", "5", "2", "1", "7"), (link("bo2", "Bo"), "x", "1", "4", "3", "", "2"), ("No link", "1:00", "0", "0", "0", "0", "0")],
                              [(link("cy3", "Cy"), "Did Not Play"), (link("di4", "Di"), "10:00", "2", "8", "1d", "", "8")]),
        "20180103.html": page(2018, [(link("ann1", "Ann B."), "10:00", "1", "1", "2", "1", "3")], [(link("cy3", "Cy"), "1:30", "0", "0", "0", "0", "0")]),
        "20190103.html": page(2019, [(link("cy3", "Cy"), "2:00", "1", "4", "2", "1", "3")], [(link("ann1", "Ann"), "Inactive")])}
    return extract.page_records(spark.createDataFrame(list(pages.items()), "page_key string, html string"))


def test_player_seasons(player_records):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in players.player_seasons(player_records).collect()}
    assert got == {
        (2018, "AAA", "ann1"): ("Ann B.", 2, 0, 46.5, 10.0, 4.0, 2.0, 4 / 6), (2018, "AAA", "bo2"): ("Bo", 1, 0, 0.0, 2.0, 3.0, 0.0, 0.25),
        (2018, "HHH", "cy3"): ("Cy", 1, 1, 1.5, 0.0, 0.0, 0.0, None), (2018, "HHH", "di4"): ("Di", 1, 0, 10.0, 8.0, 0.0, 0.0, 0.25),
        (2019, "AAA", "cy3"): ("Cy", 1, 0, 2.0, 3.0, 2.0, 1.0, 0.25), (2019, "HHH", "ann1"): ("Ann", 0, 1, 0.0, 0.0, 0.0, 0.0, None)}


def test_totals_that_do_not_add_up(player_records):
    found = players.stat_audit(player_records).where(F.col("page_key") == "20180102.html").collect()
    assert {tuple(r)[1:] for r in found} == {
        ("AAA", "ast", 1.0, 1.0, 1), ("HHH", "fg", 3.0, 2.0, 0), ("HHH", "trb", None, None, 1), ("HHH", "ast", None, None, 1)}

"""Page-store, link and parse jobs: DuckDB statements where SQL can state the
answer, a hand-made page for the parse, and properties of the crawl."""

from __future__ import annotations

import datetime
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import assert_same, data_root
from tipoff.functions import html
from tipoff.jobs import boxscores, crawl, streams
from tipoff.operators import extract, games, links
from tipoff.plans import crawl as crawl_plan
from tipoff.plans import parse
from tipoff.sources import pages as store
from tipoff.sources.tables import BOXSCORE_PAGES_SCHEMA

WITH_SQL = [
    (crawl, "seed_urls"), (crawl, "append_pages"), (crawl, "failed_fetches"), (crawl, "stale_pages"),
    (boxscores, "scan_pages"), (boxscores, "page_date"),
    (streams, "page_store_stream"), (streams, "rolling_form_stream"),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", WITH_SQL)
def test_job_matches_sql(spark, module, name, scale):
    root = os.path.join(data_root(), scale)
    assert_same(getattr(module, name)(spark, root), getattr(module, f"{name.upper()}_SQL"), root)


def test_seeds_cover_every_index_page(spark, sf_mid):
    seeds = {r["url"] for r in crawl.seed_urls(spark, sf_mid).collect()}
    index = {r["url"] for r in spark.read.parquet(f"{sf_mid}/crawl_pages.parquet").where("kind = 'index'").collect()}
    assert index <= seeds


def test_frontier_has_no_stored_key_and_stream_agrees(spark, sf_mid):
    frontier = crawl.crawl_frontier(spark, sf_mid)
    box = spark.read.parquet(f"{sf_mid}/boxscore_pages.parquet").where("status = 200 AND html IS NOT NULL")
    pending = frontier.where("kind = 'boxscore'").select("page_key")
    assert pending.join(box.select("page_key"), "page_key").count() == 0
    got = sorted(tuple(r) for r in streams.frontier_stream(spark, sf_mid).collect())
    assert got == sorted(tuple(r) for r in frontier.collect())


def test_append_pages_rerun_adds_nothing(spark, sf_mid, tmp_path):
    attempts = store.read_attempts(spark, sf_mid)
    path = str(tmp_path / "store")
    first = store.append_pages(attempts, path).count()
    second = store.append_pages(attempts, path).count()
    assert first == second > 0


def test_links_keep_smallest_url_once(spark):
    # Made-up anchors: a repeated link, one already stored, a folder link and an anchor without href.
    found = spark.createDataFrame(
        [(1, 0, "/boxscores/a.html"), (1, 1, "/boxscores/a.html"), (1, 2, "/boxscores/b.html"),
         (1, 3, "/boxscores/"), (1, 4, None)],
        "page_id long, pos int, href string",
    )
    resolved = links.resolve_links(links.filter_links(found))
    stored = spark.createDataFrame([("b.html",)], "page_key string")
    out = links.pending_urls(resolved, stored, "boxscore").collect()
    assert [(r["page_key"], r["url"]) for r in out] == [("a.html", "https://www.hoopsarchive.example/boxscores/a.html")]


# A made-up box-score page in the stored layout: repeated header rows, a
# reserves separator, a player who did not play, clock minutes and a BPM column.
def _table(team, kind, heads, rows, total):
    cells = "".join(f"<th>{h}</th>" for h in heads)
    body = ""
    for i, r in enumerate(rows):
        if r is None:
            body += f'<tr><th>P{i}</th><td colspan="{len(heads) - 1}">Did Not Play</td></tr>'
            continue
        body += f"<tr><th>P{i}</th>" + "".join(f"<td>{v}</td>" for v in r) + "</tr>"
        if i == 0:
            body += '<tr class="thead"><th>Reserves</th></tr>'
    foot = "<tr><th>Totals</th>" + "".join(f"<td>{v}</td>" for v in total) + "</tr>"
    return (f'<table id="box-{team}-game-{kind}"><thead><tr class="over_header"><th colspan="3">x</th></tr>'
            f"<tr>{cells}</tr></thead><tbody>{body}</tbody><tfoot>{foot}</tfoot></table>")


PAGE = (
    '<div id="content"><table id="line_score"><thead><tr class="over_header"><th>S</th></tr>'
    "<tr><th></th><th>1</th><th>2</th><th>3</th><th>4</th><th>T</th></tr></thead><tbody>"
    "<tr><th>AAA</th><td>20</td><td>25</td><td>30</td><td>24</td><td>99</td></tr>"
    "<tr><th>HHH</th><td>26</td><td>25</td><td>25</td><td>26</td><td>102</td></tr></tbody></table>"
    + _table("AAA", "basic", ["Starters", "MP", "FG", "FT%", "PTS", "+/-"],
             [["36:12", "25", ".833", "60", "+5"], ["20:00", "18", ".750", "39", "-8"], None],
             ["240", "43", ".813", "99", ""])
    + _table("AAA", "advanced", ["Starters", "MP", "TS%", "BPM"], [["36:12", ".600", "4.1"], ["20:00", ".550", "-1.0"], None],
             ["240", ".580", ""])
    + _table("HHH", "basic", ["Starters", "MP", "FG", "FT%", "PTS", "+/-"],
             [["40:00", "30", "", "60", "+7"], ["30:30", "21", "", "42", "-4"]], ["240", "51", "", "102", ""])
    + _table("HHH", "advanced", ["Starters", "MP", "TS%", "BPM"], [["40:00", ".700", "6.0"], ["30:30", ".500", "0.5"]],
             ["240", ".610", ""])
    + '<!-- <table id="box-AAA-game-basic"><tr><td>hidden</td></tr></table> -->'
    + '<div id="bottom_nav_container"><a href="/leagues/X_2018_games.html">s</a>'
    + '<a href="/teams/AAA/2018_games.html">t</a></div></div>'
)


@pytest.fixture(scope="module")
def hand_page(spark):
    return spark.createDataFrame([("201710170HHH.html", 1, "u", PAGE)], "page_key string, page_id long, url string, html string")


def test_hand_made_page_parses(spark, hand_page):
    records = extract.page_records(hand_page)
    scores = {(r["side"], r["team"], r["total"]) for r in extract.line_scores(records).collect()}
    assert scores == {(0, "AAA", 99), (1, "HHH", 102)}
    totals = {(r["team"], r["stat"]): r["value"] for r in games.team_totals(records).collect()}
    maxes = {(r["team"], r["stat"]): r["value"] for r in games.player_maxes(records).collect()}
    assert totals[("AAA", "mp")] == 240 and totals[("AAA", "ft%")] == pytest.approx(0.813)
    assert totals[("HHH", "ft%")] is None and totals[("AAA", "+/-")] is None
    assert maxes[("AAA", "mp_max")] is None and maxes[("AAA", "fg_max")] == 25
    assert maxes[("AAA", "+/-_max")] == 5 and maxes[("HHH", "+/-_max")] == 7
    assert maxes[("AAA", "ft%_max")] == pytest.approx(0.833) and maxes[("HHH", "ts%_max")] == pytest.approx(0.7)
    season = extract.page_season(hand_page).first()["season"]
    assert season == 2018
    schema = parse.schema_list(hand_page)
    assert "bpm" not in schema and "bpm_max" not in schema and schema.count("mp") == 1


def test_hand_made_page_builds_two_rows(spark, hand_page):
    records = extract.page_records(hand_page)
    rows = {r["team"]: r for r in parse.build_games(records, parse.schema_list(hand_page)).collect()}
    assert set(rows) == {"AAA", "HHH"}
    assert (rows["AAA"]["home"], rows["AAA"]["won"], rows["HHH"]["won"]) == (0, False, True)
    assert rows["AAA"]["team_opp"] == "HHH" and rows["AAA"]["total_opp"] == 102
    assert str(rows["AAA"]["date"]) == "2017-10-17" and rows["AAA"]["season"] == 2018


def test_quarantine_reports_first_reason(spark):
    # Made-up broken pages: no line score, and a truncated box table.
    pages = spark.createDataFrame(
        [("20171018XXX.html", "<div>nothing here</div>"),
         ("2017XXXX0HHH.html", PAGE)],
        "page_key string, html string",
    )
    found = parse.quarantine_pages(extract.page_records(pages), parse.schema_list(pages))
    out = {r["page_key"]: r["reason"] for r in found.collect()}
    assert out == {"20171018XXX.html": "line_score", "2017XXXX0HHH.html": "date"}


def test_extract_links_counts_every_anchor(spark):
    html = '<a href="/a?x=1&amp;y=2">a</a><!-- <a href="/no"> --><script>"<a href=s>"</script><A HREF=\'\'>e</A><a>n</a>'
    pages = spark.createDataFrame([(1, "index", "k", 200, html)], "page_id long, kind string, page_key string, status int, html string")
    got = [(r["pos"], r["href"]) for r in extract.extract_links(pages).orderBy("pos").collect()]
    assert got == [(0, "/a?x=1&y=2"), (1, ""), (2, None)]


def test_coerce_numeric_rules(spark):
    from tipoff.functions.scalars import coerce_numeric

    texts = [".512", "+5", "-1.0", "1,204", " 12 ", "36:12", "Did Not Play", "1d", "—", "N/A", "", "NaN", "inf", "1e3"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r["text"]: r["v"] for r in df.select("text", coerce_numeric(F.col("text")).alias("v")).collect()}
    assert got[".512"] == 0.512 and got["+5"] == 5 and got["-1.0"] == -1 and got["1,204"] == 1204 and got[" 12 "] == 12
    assert all(got[t] is None for t in texts[5:])


def test_select_fragment_exact_source(spark):
    # Made-up pages: a decoy id inside a comment, nested divs, and an element never closed.
    inner = '<div class="x"><a href="/l/X_2019_games.html">s</a><div>n</div></div><a HREF="/t/A/2019_games.html">t</a>'
    pages = spark.createDataFrame(
        [(1, "a.html", 200, '<!-- <div id="bottom_nav_container">no</div> --><div id="bottom_nav_container">'
          + inner + "</div><p>after</p>"),
         (2, "b.html", 200, '<div id="bottom_nav_container"><a href="/x">x</a>'),
         (3, "c.html", 200, "<div>nothing</div>")],
        "page_id long, page_key string, status int, html string",
    )
    got = {r["page_id"]: r["fragment"] for r in extract.select_fragment(pages).collect()}
    assert got == {1: inner, 2: None, 3: None}
    season = {r["page_key"]: r["season"] for r in extract.page_season(pages).collect()}
    assert season == {"a.html": 2019, "b.html": None, "c.html": None}


def _pages_frame(spark, *texts):
    rows = [(i, "index", f"k{i}", 200, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "page_id long, kind string, page_key string, status int, html string")


def test_odd_markup_loses_nothing(spark):
    # Made-up pages: an unknown marked section, and a page cut off inside a comment.
    pages = _pages_frame(spark, '<a href="/1">a</a><![foo[x]]><a href="/2">b</a>', '<a href="/3">c</a><!-- <a href="/no">',
                         '<script>"<!--"</script><a href="/4">d</a>')
    got = [(r["page_id"], r["href"]) for r in extract.extract_links(pages).orderBy("page_id", "pos").collect()]
    assert got == [(0, "/1"), (0, "/2"), (1, "/3"), (2, "/4")]


def test_row_goes_on_after_a_nested_table(spark):
    text = '<table id="t"><tr><td>a</td><td><table><tr><td>in</td></tr></table></td><td>c</td></tr></table>'
    pages = spark.createDataFrame([("k", text)], "page_key string, html string")
    cells = extract.extract_tables(pages, "^t$").orderBy("col_idx").collect()
    assert [c["text"] for c in cells] == ["a", "", "c"]


def test_jobs_see_pages_stored_since(spark, sf_small, tmp_path):
    table = tmp_path / "boxscore_pages.parquet"
    table.mkdir()
    rows = pq.read_table(f"{sf_small}/boxscore_pages.parquet")
    keys = sorted(set(rows["page_key"].to_pylist()))
    early = [k in keys[: len(keys) // 2] for k in rows["page_key"].to_pylist()]
    pq.write_table(rows.filter(early), table / "a.parquet")
    jobs = [boxscores.stat_schema, boxscores.box_stats, boxscores.team_totals, boxscores.player_maxes,
            boxscores.attach_score, boxscores.pair_opponent, boxscores.flag_winner, boxscores.build_games]
    before = [job(spark, str(tmp_path)).count() for job in jobs]
    pq.write_table(rows.filter([not e for e in early]), table / "b.parquet")
    after = [job(spark, str(tmp_path)).count() for job in jobs]
    assert after == [job(spark, sf_small).count() for job in jobs]
    assert all(a > b for a, b in zip(after[1:], before[1:]))


def test_walk_goes_on_until_nothing_new(spark):
    # A made-up chain of twenty pages, each linking the next.
    host = "https://www.hoopsarchive.example"
    seed = links.seed_urls(spark.createDataFrame(
        [("AAA", None, 2018, 2018)], "league_code string, conference string, first_season int, last_season int")).first()["url"]
    urls = [seed] + [f"{host}/p{i}" for i in range(1, 21)]
    rows = [(i, "index", u, f"p{i}", 200, f'<a href="/p{i + 1}">n</a>') for i, u in enumerate(urls[:-1])]
    crawled = spark.createDataFrame(rows, "page_id long, kind string, url string, page_key string, status int, html string")
    leagues = spark.createDataFrame([("AAA", None, 2018, 2018)],
                                    "league_code string, conference string, first_season int, last_season int")
    found = crawl_plan.reachable_pages(leagues, crawled, crawled.limit(0)).collect()
    assert {r["url"]: r["depth"] for r in found} == {u: i for i, u in enumerate(urls)}


def test_quarantine_reasons_for_tables_stats_and_season(spark):
    # The made-up page with one table, one stat or the navigation block taken out.
    broken = {"20171018HHH.html": PAGE.replace('id="box-HHH-game-advanced"', 'id="other"'),
              "20171019HHH.html": PAGE[: PAGE.index('id="box-HHH')] + PAGE[PAGE.index('id="box-HHH'):].replace("<th>FG</th>", "<th>X</th>", 1),
              "20171020HHH.html": PAGE.replace("bottom_nav_container", "gone")}
    pages = spark.createDataFrame([("20171017HHH.html", PAGE), *broken.items()], "page_key string, html string")
    found = parse.quarantine_pages(extract.page_records(pages), parse.schema_list(pages))
    out = {r["page_key"]: r["reason"] for r in found.collect()}
    assert out == dict(zip(broken, ("table", "stat", "season")))


def test_prediction_from_pages_counts(spark, sf_mid, tmp_path):
    out = str(tmp_path / "run")
    row = boxscores.predict_from_pages(spark, sf_mid, out).first()
    assert row["n_team_games"] == 2 * (row["n_pages"] - row["n_quarantined"]) > 0
    assert spark.read.parquet(f"{out}/team_games").count() == row["n_team_games"]
    assert spark.read.parquet(f"{out}/matchups").count() == row["n_matchups"] > 0


def test_stored_page_jobs_take_a_path(spark, sf_small, tmp_path):
    path = str(tmp_path / "store")
    assert crawl.append_pages(spark, sf_small, path).count() == crawl.append_pages(spark, sf_small, path).count() > 0
    for name in ("page_store_stream", "frontier_stream", "rolling_form_stream"):
        base = str(tmp_path / name)
        first, again = (sorted(map(str, getattr(streams, name)(spark, sf_small, base).collect())) for _ in range(2))
        assert first == again


def test_cells_that_span_rows_and_columns():
    """A table made up for the test: spans over both directions, a short row and a span past the table's end."""
    text = """<table id="t"><thead><tr><th rowspan="2">A</th><th colspan="2">B</th></tr><tr><th>C</th><th>D</th></tr></thead>
      <tbody><tr><td>1</td><td rowspan="2" colspan="2">2</td></tr><tr><td>3</td></tr>
      <tr><td>4</td><td>5</td><td rowspan="9">6</td></tr><tr><td>7</td></tr></tbody>
      <tfoot><tr><td rowspan="x">8</td></tr></tfoot></table>"""
    table, = html.first_tables(html.read_page(text, tables=True), closed_only=True)
    header, rows = html.header_and_body(table, frozenset())
    assert header == ["A", "C", "D"]
    assert rows == [["1", "2", "2"], ["3", "2", "2"], ["4", "5", "6"], ["7", None, "6"], ["8", None, None]]


def _read(text):
    """All that is read of a page: anchors, tables with their cells, and what the selectors pick."""
    tables = [(t.table_id, t.closed, html.header_and_body(t, frozenset()), [c.links for r in t.rows for c in r.cells])
              for t in html.read_page(text, tables=True).tables]
    picked = [(r.fragment, [e.text for e in r.selected]) for r in (html.read_page(text, s) for s in ("td .n", "#x", "a"))]
    return html.page_anchors(text), tables, picked


# Made-up markup: plain, and of the kinds that only look plain or break off.
MARKUP = [
    PAGE, '<table id="t"><tr><td class="n">a &amp; b</td><td colSpan=2 id=x><i class=n>1</i></td><th>c</td><TD>d</TD></tr></table>',
    '<table id="t"><tr><td>a<script>if (1 < 2) "<td>"</script></td><td/><td title="a>b">c</td>', "<a href=/x/>1</a><a href='/y'/>2<a>3<br/></a>",
    '<p id="&#120;">k</p><!-- a -- b --->c<!-- <a> -->', "a < b <a href = x>1</a>", '<div id="x"><div>1</div><a href="1"class="n">2</a>', "<style>a<b</style></ a><a",
    """<table id="t"><tr><th><a href='/p?a=1&amp;b'>k &lt;</a></th> <td>1</td><td class="n">2</td><td>Span</td><td colspan=2>3</td><td>4</td></tr></table>""",
    '<table id="t"><tr class="n"><td><a>1</a></td><td><a HREF=/x>2</a></td>\n<td id="x">3</td><td>4</th><td>5</td></table>',
]


@pytest.mark.parametrize("text", MARKUP)
def test_plain_markup_reads_as_by_the_tokenizer(text):
    # The section in front is not plain, so all after it is left to the tokenizer.
    assert _read(text) == _read(f"<![x]>{text}")


def test_plain_page_needs_no_tokenizer(monkeypatch):
    left = []
    monkeypatch.setattr(html.PageReader, "feed", lambda self, rest: left.append(rest))
    assert len(html.read_page(f"<!DOCTYPE html><script>a < b</script>{PAGE}", extract.NAV_BLOCK, tables=True).tables) == 5
    assert left == [""]


def test_plain_cells_stay_markup_until_asked_for():
    cells = '<th><a href="/p/1">A B</a></th><td class="n">1</td> <td>2</td>'
    row, = html.read_page(f'<table id="t"><tr>{cells}</tr></table>', extract.NAV_BLOCK, tables=True).tables[0].rows
    assert row.content == [cells]
    assert [(c.tag, c.text, c.links) for c in row.cells] == [("th", "A B", ["/p/1"]), ("td", "1", []), ("td", "2", [])]


def test_plain_rows_are_taken_together(monkeypatch):
    seen = []
    started = html.PageReader.handle_starttag
    monkeypatch.setattr(html.PageReader, "handle_starttag", lambda self, tag, attrs: (seen.append(tag), started(self, tag, attrs)))
    rows = '<tr><th>A</th><td colspan="2">1</td></tr>\n<tr class="thead"><td>B</td></tr><tr><td><a href="/c">C</a></td></tr>'
    table, = html.read_page(f'<table id="t"><col><col><tbody>{rows}</tbody></table>', extract.NAV_BLOCK, tables=True).tables
    assert seen == ["table", "tbody"]
    assert html.header_body_and_links(table, frozenset(["thead"])) == ([None] * 3, [["A", "1", "1"], ["C", None, None]], [None, "/c"])


def test_rows_inside_an_open_element_are_taken_together(monkeypatch):
    seen = []
    started = html.PageReader.handle_starttag
    monkeypatch.setattr(html.PageReader, "handle_starttag", lambda self, tag, attrs: (seen.append(tag), started(self, tag, attrs)))
    table = '<table id="t"><tr><td class="num" data-col="pts">5</td></tr></table>'
    reader = html.read_page(f'<div id="content"><p class="score-card"><b class="pts">7</b></p>{table}</div>', extract.HEADLINE_POINTS, tables=True)
    assert ([e.text for e in reader.selected], seen) == (["7"], ["div", "p", "b", "table"])
    picked = html.read_page('<div id="content"><table class="score-card"><tr><td class="n pts">5</td></tr></table></div>', extract.HEADLINE_POINTS)
    assert [e.text for e in picked.selected] == ["5"]


def test_tasks_hold_few_pages_at_a_time():
    batch = pa.RecordBatch.from_pydict({"page_key": [str(i) for i in range(150)], "html": [PAGE] * 150})
    records = list(extract._records_task(extract.TABLE_ID_PATTERN, frozenset(), 1)([batch]))
    assert max(r.num_rows for r in records) <= extract.PAGES_AT_ONCE
    assert [k for r in records for k in r["page_key"].to_pylist()] == batch["page_key"].to_pylist()


def _stored(spark, folder, pages):
    """``pages`` (key to HTML) as the stored table of fetch attempts; returns the root of the tables."""
    rows = [(i, "AAA", f"https://www.hoopsarchive.example/boxscores/{k}", k, 200, datetime.datetime(2025, 7, 1, 0, i % 60), text)
            for i, (k, text) in enumerate(pages.items())]
    spark.createDataFrame(rows, BOXSCORE_PAGES_SCHEMA).write.parquet(f"{folder}/boxscore_pages.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def uneven_root(spark, tmp_path_factory):
    # The made-up page whole; with a team that lacks a table; with one that lacks a listed stat; and without a second line-score row.
    lost_table = PAGE.replace('id="box-HHH-game-advanced"', 'id="other"')
    lost_stat = PAGE.replace("<th>TS%</th>", "<th>X%</th>", 1)
    one_row = PAGE.replace(PAGE[PAGE.index("<tr><th>HHH</th><td>26"):PAGE.index("</tbody>")], "")
    pages = {"201710170HHH.html": PAGE, "201710180HHH.html": lost_table, "201710190HHH.html": lost_stat, "201710200HHH.html": one_row}
    return _stored(spark, tmp_path_factory.mktemp("uneven"), pages)


def test_key_filter_keeps_other_pages_out_of_the_shuffle(spark, uneven_root):
    plan = boxscores.scan_pages(spark, uneven_root).where("page_key <= '2018'")._jdf.queryExecution().optimizedPlan().toString()
    # Both where attempts are read for pages stored once and for repeated ones.
    assert sum("<= 2018" in line and "status" in line for line in plan.splitlines()) == 2


def test_scores_only_for_summarised_teams(spark, uneven_root):
    summary = {(r["page_key"][6:8], r["team"]): r["stats"] for r in boxscores.team_summary(spark, uneven_root).collect()}
    assert set(summary) == {("17", "AAA"), ("17", "HHH"), ("18", "AAA"), ("19", "HHH"), ("20", "AAA")}
    names = [r["stat"] for r in boxscores.stat_schema(spark, uneven_root).orderBy("pos").collect()]
    assert names == ["mp", "fg", "ft%", "pts", "+/-", "ts%", "mp_max", "fg_max", "ft%_max", "pts_max", "+/-_max", "ts%_max"]
    assert summary["17", "AAA"] == [240, 43, .813, 99, None, .58, None, 25, .833, 60, 5, .6]
    scored = {(r["page_key"][6:8], r["team"], r["total"], r["home"]) for r in boxscores.attach_score(spark, uneven_root).collect()}
    assert scored == {("17", "AAA", 99, 0), ("17", "HHH", 102, 1), ("18", "AAA", 99, 0), ("19", "HHH", 102, 1)}
    paired = {(r["team"], r["team_opp"], r["total_opp"], r["home_opp"]) for r in boxscores.pair_opponent(spark, uneven_root).collect()}
    assert paired == {("AAA", "HHH", 102, 1), ("HHH", "AAA", 99, 0)}
    assert {(r["team"], r["won"]) for r in boxscores.flag_winner(spark, uneven_root).collect()} == {("AAA", False), ("HHH", True)}


def test_header_rows_go(spark, uneven_root):
    rows = boxscores.drop_header_rows(spark, uneven_root).where("page_key like '20171017%'").collect()
    found = [(r["row_idx"], r["label"], r["n_cells"]) for r in sorted(rows, key=lambda r: r["row_idx"]) if r["table_id"] == "box-AAA-game-basic"]
    # Row 0 is the header above the header, row 3 the one before the reserves.
    assert found == [(1, "Starters", 6), (2, "P0", 6), (4, "P1", 6), (5, "P2", 2), (6, "Totals", 6)]


def test_template_page_may_come_late(spark):
    # Thirty made-up pages without tables before the first complete one, and another list after it.
    pages = {f"2017101{i:02}.html": "<p>none</p>" for i in range(30)} | {"20180101.html": PAGE, "20180102.html": PAGE.replace("FG", "FGA")}
    table = spark.createDataFrame(list(pages.items()), "page_key string, html string")
    key, names = parse.template(table)
    assert key == "20180101.html" and "fg" in names
    assert parse.template(table.where("page_key < '2018'")) is None
    empty = parse.build_games(extract.page_records(table.limit(0)), parse.schema_list(table.limit(0)))
    assert empty.count() == 0


def test_template_is_searched_by_keys_of_another_table(spark):
    # Made-up keys: repeated ones and some without a page come first.
    table = spark.createDataFrame([("20180101.html", PAGE), ("20180102.html", PAGE.replace("FG", "FGA"))], "page_key string, html string")
    keys = spark.createDataFrame([(f"201701{i:02}.html",) for i in range(20)] + [("20180101.html",)] * 20 + [("20180102.html",)], "page_key string")
    assert parse.template(table, keys) == parse.template(table)
    assert parse.template(table.limit(0), keys) is None


def test_headers_are_lowered_once_for_all_stats():
    expression = str(games.table_stats(F.col("columns"), ["fg"]))
    assert expression.count("lower(") == 1

"""Stored month schedules: the games they list, and checks of other tables against them."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipoff.functions import html as H
from tipoff.functions.scalars import last_segment, to_int
from tipoff.operators.extract import HEADER_ROW_CLASSES, HEADLINE_POINTS, few_pages
from tipoff.session import ship_package, spread_small

SCHEDULE_TABLE = "schedule"

_TEXTS = ("date", "away_link", "home_link", "away_points", "home_points", "box_link")


def _schedule_row(places: dict[str, list[int]], cells: list[H.Cell | None]) -> tuple[str | None, ...]:
    """``_TEXTS`` of one row; ``places`` holds the columns under each header."""

    def under(name: str, nth: int = 0) -> H.Cell | None:
        columns = places.get(name, [])
        return cells[columns[nth]] if len(columns) > nth else None

    date, away, home, *points = under("Date"), under("Away"), under("Home"), under("Pts"), under("Pts", 1)
    boxes = (link for cell in cells if cell for link in cell.links if "boxscore" in link and ".html" in link)
    return (date and date.text, *(side.links[0] if side and side.links else None for side in (away, home)),
            *(p and p.text for p in points), next(boxes, None))


def _schedule_task(table_id: str, removed: frozenset[str]):
    def run(batches):
        for batch in few_pages(batches):
            rows = []
            for key, text in zip(batch.column("page_key").to_pylist(), batch.column("html").to_pylist()):
                tables = H.first_tables(H.read_page(text, tables=True), closed_only=False)
                for table in (t for t in tables if t.table_id == table_id and t.closed):
                    header, body = H.header_and_cells(table, removed, leading_header=True)
                    places: dict[str, list[int]] = {}
                    for column, name in enumerate(header):
                        places.setdefault(name, []).append(column)
                    rows += [(key, i, *_schedule_row(places, cells)) for i, cells in enumerate(body)]
            columns = list(zip(*rows)) or [()] * (2 + len(_TEXTS))
            types = [pa.string(), pa.int32(), *[pa.string()] * len(_TEXTS)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["page_key", "row_idx", *_TEXTS])

    return run


def page_league(page_key: Column) -> Column:
    """League code of an index or schedule page such as ``AAA_2019_games-may.html``."""
    return F.get(F.split(page_key, "_"), F.lit(0))


def page_year(page_key: Column) -> Column:
    """Season of such a page."""
    return to_int(F.get(F.split(page_key, "_"), F.lit(1)))


def schedule_games(pages: DataFrame, table_id: str = SCHEDULE_TABLE,
                   classes: tuple[str, ...] = HEADER_ROW_CLASSES) -> DataFrame:
    """One row per game listed on stored schedule pages (``page_key``, ``html``); what cannot be read is NULL."""
    ship_package(pages.sparkSession)
    base = pages.select("page_key", "html")
    rows = spread_small(base, base).mapInArrow(
        _schedule_task(table_id, frozenset(classes)), "page_key string, row_idx int, " + ", ".join(f"{c} string" for c in _TEXTS))

    def team(link: str) -> Column:
        return F.nullif(F.regexp_extract(link, "/teams/([^/?#]*)", 1), F.lit(""))

    day = F.regexp_extract("date", r"^(?:\p{L}+\.?, *)?(\p{L}{3} [0-9]{1,2}, [0-9]{4})$", 1)
    return rows.select(
        "page_key", "row_idx", page_league(F.col("page_key")).alias("league"), page_year(F.col("page_key")).alias("season"),
        F.try_to_date(F.nullif(day, F.lit("")), "MMM d, yyyy").alias("date"),
        team("away_link").alias("away_team"), team("home_link").alias("home_team"),
        to_int(F.col("away_points")).alias("away_points"), to_int(F.col("home_points")).alias("home_points"),
        last_segment(F.col("box_link")).alias("box_key"))


def _points_task(selector: str, removed: frozenset[str]):
    def run(batches):
        for batch in few_pages(batches):
            keys, headline, line = [], [], []
            for key, text in zip(batch.column("page_key").to_pylist(), batch.column("html").to_pylist()):
                reader = H.read_page(text, selector, tables=True)
                scores = next((t for t in H.first_tables(reader, closed_only=True) if t.table_id == "line_score"), None)
                rows = H.header_and_body(scores, removed)[1] if scores else []
                keys.append(key)
                headline.append([e.text for e in reader.selected[:2]])
                line.append([r[-1] if r else None for r in rows[:2]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.string()), *(pa.array(c, pa.list_(pa.string())) for c in (headline, line))],
                names=["page_key", "headline", "line"])

    return run


def score_check(pages: DataFrame, games: DataFrame, selector: str = HEADLINE_POINTS,
                classes: tuple[str, ...] = HEADER_ROW_CLASSES) -> DataFrame:
    """Each side's points by headline, line score and schedule, and whether those known agree.

    ``pages`` are the stored box-score pages and ``games`` the rows of
    ``schedule_games``; of several rows for a page the first counts.
    """
    ship_package(pages.sparkSession)
    points = pages.select("page_key", "html").mapInArrow(
        _points_task(selector, frozenset(classes)), "page_key string, headline array<string>, line array<string>")
    listed = games.where("box_key is not null").groupBy("box_key").agg(
        F.min(F.struct("page_key", "row_idx", "away_points", "home_points")).alias("_g"))
    listed = listed.select(F.col("box_key").alias("page_key"), F.array("_g.away_points", "_g.home_points").alias("listed"))
    sides = points.join(listed, "page_key", "left").withColumn("side", F.explode(F.array(F.lit(0), F.lit(1))))
    totals = sides.select("page_key", "side", to_int(F.get("headline", "side")).alias("headline_total"),
                          to_int(F.get("line", "side")).alias("line_total"), F.get("listed", "side").alias("schedule_total"))
    known = F.array_compact(F.array("headline_total", "line_total", "schedule_total"))
    return totals.withColumn("agree", F.when(F.size(known) > 1, F.array_min(known) == F.array_max(known)))


def season_coverage(games: DataFrame, missing: DataFrame, stored: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Per league and season: schedules still to fetch, and how far the listed games have come.

    ``missing`` holds the ``page_key`` of schedules not stored yet, ``stored``
    those of stored box-score pages and ``quarantined`` those set aside.
    """
    state = stored.select("page_key").distinct().join(
        quarantined.select("page_key", F.lit(True).alias("_bad")), "page_key", "left")
    state = state.select(F.col("page_key").alias("box_key"), F.col("_bad").isNull().alias("_usable"))
    # A game may be listed more than once, with and without its link.
    found = games.join(state, "box_key", "left").groupBy("league", "season", "date", "away_team", "home_team").agg(
        F.max(F.col("box_key").isNotNull().cast("int")).alias("linked"),
        F.max(F.col("_usable").isNotNull().cast("int")).alias("stored"),
        F.max(F.coalesce("_usable", F.lit(False)).cast("int")).alias("usable"))
    counted = found.select("league", "season", F.lit(0).alias("missing_schedules"), F.lit(1).alias("games"),
                           "linked", "stored", "usable")
    absent = missing.select(page_league(F.col("page_key")).alias("league"), page_year(F.col("page_key")).alias("season"),
                            F.lit(1).alias("missing_schedules"), *[F.lit(0).alias(c) for c in counted.columns[3:]])
    total = counted.unionByName(absent).groupBy("league", "season").agg(*[F.sum(c).alias(c) for c in counted.columns[2:]])
    return total.withColumn("share", F.when(F.col("games") > 0, F.col("usable") / F.col("games")))

"""Parse jobs: stored box-score pages to tables and the team-game table."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.functions.scalars import coerce_numeric as _coerce
from tipoff.jobs.crawl import schedule_games
from tipoff.operators import extract, games, players, schedules
from tipoff.operators.cleaning import ident, indexed
from tipoff.plans import crawl as crawl_plan
from tipoff.plans import forecast
from tipoff.plans import parse as parse_plan
from tipoff.plans import predict as predict_plan
from tipoff.plans import refresh
from tipoff.session import scratch_path
from tipoff.sources import pages as store
from tipoff.sources.tables import read_table


def _stored(spark: SparkSession, root: str) -> DataFrame:
    return store.scan_pages(read_table(spark, root, "boxscore_pages"))


def _records(spark: SparkSession, root: str) -> DataFrame:
    return extract.page_records(_stored(spark, root))


def _schema(spark: SparkSession, root: str) -> list[str]:
    """The stat list of the stored pages, whose keys are looked up without reading pages."""
    attempts = read_table(spark, root, "boxscore_pages")
    return parse_plan.schema_list(store.scan_pages(attempts), attempts.where((F.col("status") == 200) & F.col("page_key").endswith(".html")))


def scan_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per stored box-score key: its first successful fetch."""
    return _stored(spark, root)


SCAN_PAGES_SQL = """
SELECT page_key, page_id, url, html FROM (
  SELECT *, row_number() OVER (PARTITION BY page_key ORDER BY fetched_at, page_id) AS k
  FROM boxscore_pages WHERE status = 200 AND html IS NOT NULL AND page_key LIKE '%.html'
) WHERE k = 1
"""


def select_fragment(spark: SparkSession, root: str) -> DataFrame:
    """Inner source of the navigation block of every successfully fetched page."""
    return extract.select_fragment(read_table(spark, root, "boxscore_pages"))


def drop_header_rows(spark: SparkSession, root: str) -> DataFrame:
    """Table rows that survive removal of repeated header rows."""
    return extract.drop_header_rows(_stored(spark, root))


def extract_tables(spark: SparkSession, root: str) -> DataFrame:
    """Cells of the line-score and box-score tables with their headers."""
    return extract.extract_tables(_stored(spark, root))


def line_scores(spark: SparkSession, root: str) -> DataFrame:
    """Team code and final points per line-score row."""
    return extract.line_scores(extract.page_records(_stored(spark, root), r"^line_score$", nav_position=None))


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Numeric box-score values per team, table kind, player row and stat."""
    return extract.box_stats(_records(spark, root))


def coerce_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Numeric value of every distinct stat-cell text of the box-score tables."""
    cells = extract.extract_tables(_stored(spark, root), extract.BOX_TABLE_PATTERN)
    texts = cells.where((F.col("col_idx") >= 1) & F.col("text").isNotNull()).select("text").distinct()
    return texts.select("text", _coerce(F.col("text")).alias("value"))


def page_season(spark: SparkSession, root: str) -> DataFrame:
    """Season of each stored page from its navigation block."""
    return extract.page_season(_stored(spark, root))


def page_date(spark: SparkSession, root: str) -> DataFrame:
    """Game date of each stored page from its key."""
    return extract.page_date(_stored(spark, root))


PAGE_DATE_SQL = """
SELECT page_key, CASE WHEN regexp_matches(substr(page_key, 1, 8), '^[0-9]{8}$')
                      THEN try_strptime(substr(page_key, 1, 8), '%Y%m%d')::DATE END AS date
FROM (SELECT DISTINCT page_key FROM boxscore_pages
      WHERE status = 200 AND html IS NOT NULL AND page_key LIKE '%.html')
"""


def team_totals(spark: SparkSession, root: str) -> DataFrame:
    """Team-total value of each stat, read from each table's last row."""
    return games.team_totals(_records(spark, root))


def player_maxes(spark: SparkSession, root: str) -> DataFrame:
    """Best single-player value of each stat per team, game and table kind."""
    return games.player_maxes(_records(spark, root))


def stat_schema(spark: SparkSession, root: str) -> DataFrame:
    """Ordered stat columns of the team-game table, fixed from one template page."""
    return spark.createDataFrame(list(enumerate(_schema(spark, root))), "pos int, stat string")


def _summaries(spark: SparkSession, root: str) -> DataFrame:
    return games.team_summary(_records(spark, root), _schema(spark, root))


def attach_score(spark: SparkSession, root: str) -> DataFrame:
    """Team code, points and home flag matched to each team summary."""
    return games.attach_score(_summaries(spark, root))


def pair_opponent(spark: SparkSession, root: str) -> DataFrame:
    """Each team-game row with the other side's team, points and home flag."""
    return games.pair_opponent(attach_score(spark, root), cols=["team", "total", "home"])


def flag_winner(spark: SparkSession, root: str) -> DataFrame:
    """Win flag per team-game row."""
    return games.flag_winner(pair_opponent(spark, root)).select("page_key", "team", "won")


def team_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per team and page with every listed stat: its totals and best player values."""
    return _summaries(spark, root).select("page_key", "team", "stats")


def quarantine_pages(spark: SparkSession, root: str) -> DataFrame:
    """Stored pages that cannot yield two complete team rows, with the first reason."""
    return parse_plan.quarantine_pages(_records(spark, root), _schema(spark, root))


def build_games(spark: SparkSession, root: str) -> DataFrame:
    """The team-game table parsed from the stored pages: two rows per game."""
    return parse_plan.build_games(_records(spark, root), _schema(spark, root))


def refresh_games(spark: SparkSession, root: str, path: str, until: datetime.datetime | None = None) -> DataFrame:
    """The team-game table below ``path``, after parsing the pages that are new since the last run.

    With ``until`` only attempts fetched before that moment count, as if the run had been then.
    """
    attempts = read_table(spark, root, "boxscore_pages")
    table = refresh.refresh_games(attempts if until is None else attempts.where(F.col("fetched_at") < F.lit(until)), path)
    stats = F.array(*[F.col(ident(c)) for c in refresh.listed_stats(table)]).cast("array<double>")
    return table.select("page_key", "team", "season", "date", "home", "total", "team_opp", "total_opp", "won", stats.alias("stats"), "run")


def player_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Every player's appearances, absences, minutes and output per season and team."""
    schema = _schema(spark, root)
    return players.player_seasons(_records(spark, root).where(parse_plan.fault(schema).isNull()))


def stat_audit(spark: SparkSession, root: str) -> DataFrame:
    """Team totals that the players' own values don't add up to."""
    return players.stat_audit(_records(spark, root))


def predict_from_pages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stored pages in; counts, accuracy and predictors of the season backtest out.

    The team-game table, the quarantined pages, the model table and the
    predictions are written below ``out`` (a fresh folder if not given).
    """
    out = out or scratch_path(spark, "page_predictions")
    return predict_plan.predict_from_pages(_stored(spark, root), out)


def score_check(spark: SparkSession, root: str) -> DataFrame:
    """Each side's points by page headline, line score and schedule, and whether they agree."""
    return schedules.score_check(_stored(spark, root), schedule_games(spark, root))


def season_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How much of each season's schedule has reached the team-game table, and where the rest was lost."""
    stored = read_table(spark, root, "boxscore_pages").where(store.succeeded() & F.col("page_key").endswith(".html"))
    return schedules.season_coverage(schedule_games(spark, root), crawl_plan.pending_schedules(read_table(spark, root, "crawl_pages")),
                                     stored, quarantine_pages(spark, root))


def predict_open_games(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Predicted winner of each scheduled game without a result, written to ``path`` (a fresh folder if not given)."""
    path = path or scratch_path(spark, "forecasts")
    table = parse_plan.build_games(_records(spark, root), _schema(spark, root), ["fg%"])
    played = indexed(table.select("page_key", "season", "date", "team", "team_opp", "home", "won", "total", "`fg%`"),
                     ("page_key", "home"), "row_no")[0]
    forecasts = forecast.predict_open_games(played, schedule_games(spark, root))
    forecasts.write.mode("errorifexists").parquet(path)
    return spark.read.schema(forecasts.schema).parquet(path)

"""The team-game table kept up to date, parsing only the pages that are new.

Below the table's folder every run has a folder of its own with the records it
parsed, its ``team_games`` and its ``quarantined_pages``.  The table ``runs``
names the finished runs, one row each, and only what it names counts: a run
that breaks off leaves nothing that a later one would read.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tipoff.operators.extract import page_records
from tipoff.plans import parse
from tipoff.session import wide_plan
from tipoff.sources.games_csv import union_games
from tipoff.sources.pages import first_attempts, pages_at

GAMES, QUARANTINED = "team_games", "quarantined_pages"
_RUNS = "run int, folder string, complete boolean, template string, stats array<string>"
_KEYS = ["page_key"]


def _runs(spark: SparkSession, path: str) -> list[Row]:
    """The runs whose tables make up the present one: the last that parsed all pages, and those since."""
    try:
        runs = spark.read.schema(_RUNS).parquet(f"{path}/runs").orderBy("run").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return runs[max(i for i, r in enumerate(runs) if r["complete"]):]


def _read(spark: SparkSession, path: str, runs: list[Row], name: str) -> DataFrame:
    return spark.read.parquet(*[f"{path}/{r['folder']}/{name}" for r in runs])


def known_pages(spark: SparkSession, path: str, runs: list[Row]) -> DataFrame:
    """Key of every page parsed so far, and the run that first saw it."""
    return union_games(*[_read(spark, path, runs, name).select("page_key", "run") for name in (GAMES, QUARANTINED)]).distinct()


def refresh_games(attempts: DataFrame, path: str) -> DataFrame:
    """Brings the team-game table below ``path`` up to date with the fetch ``attempts`` and returns it.

    Pages are parsed that no earlier run has seen; a later fetch of a seen page
    changes nothing, and a run without new pages writes nothing.  If a new page
    becomes the template and lists other stats, all pages are parsed anew, for
    both the table's columns and the checks depend on the list; they keep the
    number of their first run in ``run``.
    """
    spark = attempts.sparkSession
    attempts = attempts.where(F.col("page_key").endswith(".html"))
    first, runs = first_attempts(attempts, _KEYS), _runs(spark, path)
    new = first
    if runs:
        known = known_pages(spark, path, runs)
        new = first.join(known, "page_key", "left_anti")
        if new.isEmpty():
            return _read(spark, path, runs, GAMES)
    last = runs[-1] if runs else Row(run=0, template=None, stats=[])
    pages = pages_at(attempts, new, _KEYS)
    # Only a smaller key than the present template's can replace it.
    found = parse.template(pages if last["template"] is None else pages.where(F.col("page_key") < last["template"]))
    template, stats = found or (last["template"], last["stats"])
    complete = not runs or stats != last["stats"]
    number = last["run"] + 1
    folder = f"run-{number}-{uuid.uuid4().hex[:8]}"

    def written(table: DataFrame, name: str) -> DataFrame:
        with wide_plan(spark):
            table.write.mode("errorifexists").parquet(f"{path}/{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{path}/{folder}/{name}")

    def numbered(table: DataFrame) -> DataFrame:
        if not (complete and runs):
            return table.withColumn("run", F.lit(number))
        return table.join(known, "page_key", "left").withColumn("run", F.coalesce("run", F.lit(number)))

    records = written(page_records(pages_at(attempts, first, _KEYS) if complete else pages), "page_records")
    written(numbered(parse.quarantine_pages(records, stats)), QUARANTINED)
    games = written(numbered(parse.build_games(records, stats)), GAMES)
    spark.createDataFrame([(number, folder, complete, template, stats)], _RUNS).coalesce(1).write.mode("append").parquet(f"{path}/runs")
    return games if complete else union_games(_read(spark, path, runs, GAMES), games)


def listed_stats(games: DataFrame) -> list[str]:
    """The table's own stat columns, which stand between the page key and the team."""
    return games.columns[1 : games.columns.index("team")]

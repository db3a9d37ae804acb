"""Explicit schemas of the stored tables and a reader that applies them.

Reading with a declared schema keeps the plan independent of what a file
happens to contain and lets Catalyst prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Box-score stat columns of the team-game log, in table order (totals row).
GAME_STATS = [
    "mp", "mp_adv", "fg", "fga", "fg_pct", "fg3", "fg3a", "fg3_pct", "ft", "fta", "ft_pct",
    "orb", "drb", "trb", "ast", "stl", "blk", "tov", "pf", "pts", "plus_minus",
    "ts_pct", "efg_pct", "fg3ar", "ftr", "orb_pct", "drb_pct", "trb_pct", "ast_pct",
    "stl_pct", "blk_pct", "tov_pct", "usg_pct", "ortg", "drtg",
]


def _side_fields(suffix: str, with_index: bool) -> list[T.StructField]:
    fields = [T.StructField(f"{s}{suffix}", T.DoubleType()) for s in GAME_STATS]
    fields += [T.StructField(f"{s}_max{suffix}", T.DoubleType()) for s in GAME_STATS]
    fields += [
        T.StructField(f"team{suffix}", T.StringType()),
        T.StructField(f"total{suffix}", T.IntegerType()),
        T.StructField(f"home{suffix}", T.IntegerType()),
    ]
    if with_index:
        fields.append(T.StructField("index_opp", T.IntegerType()))
    return fields


GAME_LOG_SCHEMA = T.StructType(
    [T.StructField("row_no", T.LongType())]
    + _side_fields("", True)
    + _side_fields("_opp", False)
    + [
        T.StructField("season", T.IntegerType()),
        T.StructField("date", T.DateType()),
        T.StructField("won", T.BooleanType()),
    ]
)

LEAGUES_SCHEMA = T.StructType([
    T.StructField("league_id", T.LongType()),
    T.StructField("league_code", T.StringType()),
    T.StructField("conference", T.StringType()),
    T.StructField("league_name", T.StringType()),
    T.StructField("first_season", T.IntegerType()),
    T.StructField("last_season", T.IntegerType()),
    T.StructField("n_teams", T.IntegerType()),
])

CRAWL_PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("league", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("page_key", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

BOXSCORE_PAGES_SCHEMA = T.StructType([f for f in CRAWL_PAGES_SCHEMA.fields if f.name != "kind"])

SCHEMAS = {
    "game_log": GAME_LOG_SCHEMA,
    "leagues": LEAGUES_SCHEMA,
    "crawl_pages": CRAWL_PAGES_SCHEMA,
    "boxscore_pages": BOXSCORE_PAGES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table under ``root`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_game_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "game_log")

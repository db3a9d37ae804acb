"""Window operators over the panel of team games.

All windows partition by the team first, so one exchange on ``team`` serves
the label, the rolling form and the next-game columns: a window over
``(team, season)`` is satisfied by hash partitioning on ``team``.  A team's
partition holds only its own schedule, so partition size is bounded by games
per team, however large the league grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipoff.operators.cleaning import ident, q


def next_label(df: DataFrame, entity: str = "team", order: Sequence[str] = ("date", "row_no"),
               label: str = "won", sentinel: int = 2, out: str = "target") -> DataFrame:
    """The entity's next result as an integer, or ``sentinel`` on its last row.

    The window spans all seasons, so a season's last game takes the next
    season's first result.
    """
    w = Window.partitionBy(q(entity)).orderBy(*[q(c) for c in order])
    return df.withColumn(out, F.coalesce(F.lead(q(label)).over(w).cast("int"), F.lit(sentinel)))


def rolling_mean(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ("team", "season"),
                 order: Sequence[str] = ("date", "row_no"), n: int = 10, suffix: str = "_10",
                 null_free: bool = False) -> DataFrame:
    """Mean of each column over the current row and the ``n - 1`` before it.

    The result is NULL unless all ``n`` rows exist and hold a value.  For a
    table already free of NULLs one ``row_number`` guard replaces the
    per-column counts, which keeps the window node narrow.
    """
    spec = (f"PARTITION BY {', '.join(ident(c) for c in by)} ORDER BY {', '.join(ident(c) for c in order)}")
    frame = f"({spec} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    if null_free:
        exprs = {f"{c}{suffix}": F.expr(f"CASE WHEN row_number() OVER ({spec}) >= {n} THEN avg({ident(c)}) OVER {frame} END")
                 for c in cols}
    else:
        exprs = {f"{c}{suffix}": F.expr(f"CASE WHEN count({ident(c)}) OVER {frame} = {n} THEN avg({ident(c)}) OVER {frame} END")
                 for c in cols}
    return df.withColumns(exprs)


def row_in_group(df: DataFrame, by: Sequence[str] = ("team", "season"), order: Sequence[str] = ("date", "row_no"),
                 name: str = "_game_no") -> DataFrame:
    w = Window.partitionBy(*[q(c) for c in by]).orderBy(*[q(c) for c in order])
    return df.withColumn(name, F.row_number().over(w))


def next_values(df: DataFrame, cols: Sequence[str] = ("home", "team_opp", "date"), entity: str = "team",
                order: Sequence[str] = ("date", "row_no"), suffix: str = "_next") -> DataFrame:
    """Each column's value on the entity's next row; NULL on its last row."""
    w = Window.partitionBy(q(entity)).orderBy(*[q(c) for c in order])
    return df.withColumns({f"{c}{suffix}": F.lead(q(c)).over(w) for c in cols})

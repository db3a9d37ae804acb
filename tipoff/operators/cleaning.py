"""Ordering, projection and cleaning of the team-game table.

All of these are plain Catalyst plans.  The only driver round trips are the
ones whose answer decides the shape of the plan: which columns hold nulls and
each column's minimum and maximum.  Both are single aggregate rows whose size
is bounded by the number of columns, never by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tipoff.session import checkpoint_root, wide_plan

# Columns the stored game log repeats or carries only for bookkeeping: the
# advanced table's copy of minutes (both sides) and the opponent's position.
REDUNDANT_COLUMNS = ("mp_adv", "mp_adv_opp", "index_opp")

# Free-throw percentages, missing when a team took no free throws.
FREE_THROW_PCT_COLUMNS = ("ft_pct", "ft_pct_max", "ft_pct_opp", "ft_pct_max_opp")

# Largest driver-built lookup table (rows) that is broadcast rather than joined.
MAX_BROADCAST_ROWS = 1_000_000

# Columns that describe a row rather than measure it; never model features.
NON_FEATURE_COLUMNS = ("row_no", "season", "date", "won", "target", "team", "team_opp")


def q(name: str) -> Column:
    """Column by name, quoting names that carry characters such as '%' or '.'."""
    return F.col(f"`{name}`")


def ident(name: str) -> str:
    """A column name quoted for a SQL expression string."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def indexed(df: DataFrame, order: Sequence[str], name: str = "pos") -> tuple[DataFrame, int]:
    """Number rows 0..n-1 in ``order`` without a single-partition window; also return n.

    Rows are range-partitioned on the full sort key (balanced even when one
    date or team is hot), sorted within partitions and tagged with their
    position.  The tagged table is checkpointed so the positions are fixed;
    the per-partition row counts (one row per partition, so bounded by the
    partition count and not by the data) give each partition's offset.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = [q(c) for c in order]
    with wide_plan(spark):
        tagged = (
            df.repartitionByRange(*keys)
            .sortWithinPartitions(*keys)
            .withColumn("_mid", F.monotonically_increasing_id())
            .checkpoint(eager=True)
        )
    tagged = tagged.withColumn("_part", F.shiftright("_mid", 33))
    counts = sorted(
        (int(r["_part"]), int(r["_n"]))
        for r in tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).collect()
    )
    offsets, total = [], 0
    for part, cnt in counts:
        offsets.append((part, total))
        total += cnt
    off_df = spark.createDataFrame(offsets or [(0, 0)], "_part long, _off long")
    # One row per partition: broadcast while that stays small, else an ordinary join.
    if len(offsets) <= MAX_BROADCAST_ROWS:
        off_df = F.broadcast(off_df)
    out = (
        tagged.join(off_df, "_part")
        .withColumn(name, (F.col("_off") + F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))).cast("long"))
        .drop("_mid", "_part", "_off")
    )
    return out, total


def chronological_index(df: DataFrame, order: Sequence[str] = ("date", "team", "row_no"), name: str = "idx") -> DataFrame:
    """Global chronological row number: by date, then team, then row number."""
    return indexed(df, order, name)[0]


def drop_redundant(df: DataFrame, cols: Sequence[str] = REDUNDANT_COLUMNS) -> DataFrame:
    """Drop repeated or bookkeeping columns that exist in the frame."""
    names = set(df.columns)
    present = [c for c in cols if c in names]
    return df.drop(*present)


def fill_missing(df: DataFrame, cols: Sequence[str] = FREE_THROW_PCT_COLUMNS, value: float = 0.0) -> DataFrame:
    """Replace NULL by ``value`` in exactly ``cols``; other columns are untouched."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({c: F.coalesce(q(c), F.lit(value).cast(types[c])) for c in cols if c in types})


def column_stats(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Null count, minimum and maximum of every column, one row per column.

    The wide row is unpivoted into ``(position, value)`` pairs inside each
    task and aggregated by position, so the plan stays narrow however many
    columns the table has, and each task sends one partial row per column.
    Minimum and maximum are taken over numeric columns as doubles.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = list(cols) if cols is not None else list(types)
    entries = []
    for i, c in enumerate(cols):
        v = f"CAST({ident(c)} AS DOUBLE)" if isinstance(types[c], T.NumericType) else "CAST(NULL AS DOUBLE)"
        entries.append(f"struct({i} AS i, {ident(c)} IS NULL AS z, {v} AS v)")
    long = df.selectExpr(f"inline(array({', '.join(entries)}))")
    stats = long.groupBy("i").agg(
        F.count_if(F.col("z")).alias("nulls"), F.min("v").alias("lo"), F.max("v").alias("hi")
    )
    names = F.expr(f"element_at(array({', '.join(sql_literal(c) for c in cols)}), i + 1)")
    return stats.select(F.col("i").cast("int").alias("pos"), names.alias("column"),
                        F.col("nulls").cast("long").alias("nulls"), "lo", "hi")


def null_profile(df: DataFrame) -> DataFrame:
    """Null count per column, keeping only columns with at least one NULL."""
    return column_stats(df).where(F.col("nulls") > 0).select("column", "nulls")


def null_columns(df: DataFrame) -> list[str]:
    """Names of columns holding at least one NULL (one small action)."""
    return [r["column"] for r in null_profile(df).collect()]


def column_survival(df: DataFrame) -> DataFrame:
    """One row per column: position, name and whether it is free of NULLs."""
    return column_stats(df).select("pos", "column", (F.col("nulls") == 0).alias("kept"))


def drop_null_columns(df: DataFrame) -> DataFrame:
    """Drop every column with even one NULL anywhere in the table."""
    bad = set(null_columns(df))
    return df.select(*[q(c) for c in df.columns if c not in bad])


def feature_columns(df: DataFrame, exclude: Sequence[str] = NON_FEATURE_COLUMNS) -> list[str]:
    """Candidate feature columns in table order: not excluded, not string or date."""
    skip = set(exclude)
    out = []
    for field in df.schema.fields:
        if field.name in skip:
            continue
        if isinstance(field.dataType, (T.StringType, T.DateType, T.TimestampType, T.BooleanType)):
            continue
        out.append(field.name)
    return out


def min_max_scale(df: DataFrame, cols: Sequence[str], stats: dict[str, tuple] | None = None) -> DataFrame:
    """Rescale each column to [0, 1] over the whole table, in place.

    ``(x - min) / (max - min)``; a constant column becomes 0.  The minimum
    and maximum come from ``column_stats`` (one small action) unless given.
    """
    if not cols:
        return df
    if stats is None:
        stats = {r["column"]: (r["lo"], r["hi"]) for r in column_stats(df, cols).collect()}
    exprs = {}
    for c in cols:
        lo, hi = stats[c]
        x = f"CAST({ident(c)} AS DOUBLE)"
        if lo is None or hi is None:
            exprs[c] = F.expr(x)
        elif hi > lo:
            exprs[c] = F.expr(f"({x} - {float(lo)!r}D) / {float(hi) - float(lo)!r}D")
        else:
            exprs[c] = F.expr(f"{x} - {float(lo)!r}D")
    return df.withColumns(exprs)


def no_nulls(cols: Sequence[str]) -> Column:
    """True when none of ``cols`` is NULL, as one predicate.

    Written as a single array test rather than one ``IS NOT NULL`` per
    column, so the optimizer does not infer hundreds of constraints from it.
    """
    if not cols:
        return F.lit(True)
    items = ", ".join(f"{ident(c)} IS NULL" for c in cols)
    return F.expr(f"NOT array_contains(array({items}), true)")


def drop_incomplete_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows holding any NULL (in ``cols``, or in any column)."""
    return df.where(no_nulls(list(cols) if cols is not None else df.columns))


def flags_to_int(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.withColumns({c: q(c).cast("int") for c in cols})

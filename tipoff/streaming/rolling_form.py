"""Each team's current ten-game scoring form, maintained as game-log rows stream in.

State per ``(team, season)`` is bounded: the game count, the latest date and
the ten rows with the largest ``(date, row_no)``.  Rows may arrive in any
order; merging new rows into the kept ten gives the same state whatever the
order, so the final form equals the batch answer over the whole table.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tipoff.streaming.sources import run_to_end

OUTPUT_SCHEMA = "team string, season int, games bigint, last_date date, total_10 double, opp_total_10 double"
STATE_SCHEMA = "games long, last_day int, t_day array<int>, t_row array<long>, t_total array<int>, t_opp array<int>"
EPOCH = dt.date(1970, 1, 1)


def _form_update(n: int):
    def update(key, frames, state):
        team, season = key
        if state.exists:
            games, last_day, t_day, t_row, t_total, t_opp = state.get
            kept = pd.DataFrame({"day": list(t_day), "row_no": list(t_row), "total": list(t_total), "opp": list(t_opp)})
        else:
            games, last_day = 0, None
            kept = pd.DataFrame({"day": [], "row_no": [], "total": [], "opp": []})
        for pdf in frames:
            days = (pd.to_datetime(pdf["date"]) - pd.Timestamp(EPOCH)).dt.days.astype("int64")
            new = pd.DataFrame({"day": days, "row_no": pdf["row_no"].astype("int64"),
                                "total": pdf["total"], "opp": pdf["total_opp"]})
            games += len(pdf)
            # Only the latest rows are held, however many frames a group brings.
            kept = pd.concat([kept, new], ignore_index=True) if len(kept) else new
            kept = kept.sort_values(["day", "row_no"], ascending=False).head(n)
        last = int(kept["day"].max()) if len(kept) else last_day
        state.update((
            int(games), last,
            [int(x) for x in kept["day"]], [int(x) for x in kept["row_no"]],
            [None if pd.isna(x) else int(x) for x in kept["total"]],
            [None if pd.isna(x) else int(x) for x in kept["opp"]],
        ))
        full = len(kept) == n
        tot = kept["total"].astype("float64")
        opp = kept["opp"].astype("float64")
        yield pd.DataFrame({
            "team": [team], "season": [int(season)], "games": [int(games)],
            "last_date": [EPOCH + dt.timedelta(days=int(last))] if last is not None else [None],
            "total_10": [float(tot.sum() / n) if full and tot.notna().all() else np.nan],
            "opp_total_10": [float(opp.sum() / n) if full and opp.notna().all() else np.nan],
        })

    return update


def form_updates(game_stream: DataFrame, n: int = 10) -> DataFrame:
    rows = game_stream.select("team", "season", "date", "row_no", "total", "total_opp")
    return rows.groupBy("team", "season").applyInPandasWithState(
        _form_update(n), OUTPUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )


def maintain_form(game_stream: DataFrame, out_path: str, checkpoint: str, n: int = 10):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    return (
        form_updates(game_stream, n).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint).foreachBatch(write_batch)
        .trigger(availableNow=True).start()
    )


def read_form(spark, out_path: str) -> DataFrame:
    """Latest form per team and season: the update from the highest batch id."""
    log = spark.read.schema(OUTPUT_SCHEMA + ", batch long").parquet(out_path)
    latest = log.groupBy("team", "season").agg(F.max_by(F.struct(*[c for c in log.columns if c != "batch"]), "batch").alias("r"))
    return latest.select("r.*").select("team", "season", "games", "last_date",
                                       F.nanvl("total_10", F.lit(None)).alias("total_10"),
                                       F.nanvl("opp_total_10", F.lit(None)).alias("opp_total_10"))


def run_form(game_stream: DataFrame, out_path: str, checkpoint: str, n: int = 10) -> DataFrame:
    run_to_end(maintain_form(game_stream, out_path, checkpoint, n))
    return read_form(game_stream.sparkSession, out_path)

"""Game-log jobs agree with their DuckDB statements, on clean and on odd data."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same, data_root
from tipoff.jobs import gamelog

WITH_SQL = [
    "chronological_index", "fill_missing", "null_profile", "next_label", "rolling_mean",
    "drop_incomplete_rows", "next_values", "matchup_join", "pregame_form", "form_baseline_accuracy",
    "game_key_violations", "time_series_folds", "walk_forward_splits",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_sql(spark, name, scale):
    root = os.path.join(data_root(), scale)
    assert_same(getattr(gamelog, name)(spark, root), getattr(gamelog, f"{name.upper()}_SQL"), root)


def test_drop_null_columns_keeps_filled_free_throws(spark, sf_mid):
    rows = {r["column"]: r["kept"] for r in gamelog.drop_null_columns(spark, sf_mid).orderBy("pos").collect()}
    assert rows["ft_pct"] and rows["ft_pct_max_opp"]
    assert not rows["plus_minus"] and not rows["mp_max"]
    assert "mp_adv" not in rows and "index_opp" not in rows
    assert list(rows)[-1] == "target"


def test_feature_columns_exclude_descriptors(spark, sf_mid):
    cols = [r["column"] for r in gamelog.feature_columns(spark, sf_mid).orderBy("pos").collect()]
    for name in ("row_no", "season", "date", "won", "target", "team", "team_opp"):
        assert name not in cols
    for name in ("total", "home", "total_opp", "home_opp"):
        assert name in cols


def test_games_csv_round_trip_is_exact(spark, sf_mid):
    from tipoff.sources.tables import read_game_log

    back = gamelog.games_csv_round_trip(spark, sf_mid)
    orig = read_game_log(spark, sf_mid)
    assert back.columns == orig.columns
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0


def test_matchup_table_columns(spark, sf_mid):
    from tipoff.plans.features import matchup_candidates

    m = gamelog.matchup_features(spark, sf_mid)
    cols = m.columns
    assert cols[0] == "row_no" and "team_x" in cols and cols[-1] == "team_y"
    assert "date_next" in cols and cols.count("date_next") == 1
    base = [c for c in gamelog.feature_columns(spark, sf_mid).orderBy("pos").toPandas()["column"]]
    assert len(matchup_candidates(m)) == 3 * len(base) + 5
    assert m.where("target = 2").count() == 0

"""Plan checks: the flagship stays JVM-side and never funnels game rows into one partition."""

from __future__ import annotations

import os

from formline.jobs import common
from formline.plans.golden import golden_all_rulebooks, player_features, score_games
from formline.sources.landing import landed_rows
from formline.sources.schemas import GAME_LOGS


def _plan(df) -> str:
    df.count()
    return df._jdf.queryExecution().executedPlan().toString()


def test_golden_plan_has_no_python_and_no_single_partition(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    plan = _plan(common.golden(spark, tables_dir))
    assert "EvalPython" not in plan and "MapInPandas" not in plan
    assert "SinglePartition" not in plan


def test_player_windows_share_one_player_shuffle(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    feats = player_features(score_games(common.landed(spark, tables_dir), common.weights(spark, tables_dir)))
    plan = _plan(feats)
    assert "Window" in plan
    assert "EvalPython" not in plan and "SinglePartition" not in plan
    # One exchange for landing's de-duplication, one for the player windows.
    assert plan.count("Exchange hashpartitioning") == 2


def _one_game(spark):
    # A made-up delivery of one game, enough to plan with.
    values = {"season_id": 2025, "player_id": 1, "game_id": 1, "game_date": "2025-01-01", "team_abbreviation": "AAA"}
    return spark.createDataFrame([tuple(values.get(name) for name in GAME_LOGS.names)], GAME_LOGS)


def _initial_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_landing_sorts_only_after_its_shuffle(spark):
    below = _initial_plan(landed_rows(_one_game(spark))).rsplit("Exchange", 1)[1]
    assert "Scan" in below and "Sort" not in below


def test_rulebooks_multiply_rows_only_after_the_player_shuffle(spark):
    books = spark.createDataFrame([("a", {"PTS": 1.0}), ("b", {"PTS": 2.0})], "name string, weights map<string,double>")
    plan = _initial_plan(golden_all_rulebooks(landed_rows(_one_game(spark)), books))
    assert "Generate" in plan and "Generate" not in plan[plan.index("Exchange"):]

"""No feature sees the game it describes, or any later game."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from formline.jobs import common
from formline.plans.golden import FEATURES, golden_table


def test_changing_a_game_changes_no_feature_at_or_before_it(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    landed = common.landed(spark, tables_dir)
    weights = common.weights(spark, tables_dir)
    base = golden_table(landed, weights)
    # A mid-history game of a kept player gets very different stats and result.
    pick = base.orderBy("player_id", "game_date", "game_id").select("player_id", "game_id", "game_date").collect()
    target = pick[len(pick) // 2]
    hit = (F.col("player_id") == target["player_id"]) & (F.col("game_id") == target["game_id"])
    changed = landed.withColumns(
        {
            "pts": F.when(hit, F.col("pts") + 40).otherwise(F.col("pts")),
            "reb": F.when(hit, F.col("reb") + 15).otherwise(F.col("reb")),
            "wl": F.when(hit, F.when(F.col("wl") == "W", "L").otherwise("W")).otherwise(F.col("wl")),
        }
    )
    after = golden_table(changed, weights)
    key = ["player_id", "game_id"]
    before_rows = {tuple(r[k] for k in key): r for r in base.collect()}
    after_rows = {tuple(r[k] for k in key): r for r in after.collect()}
    assert before_rows.keys() == after_rows.keys()
    differs_later = False
    for k, b in before_rows.items():
        a = after_rows[k]
        same = all(a[f] == b[f] for f in FEATURES)
        if b["game_date"] <= target["game_date"]:
            assert same, f"feature of {k} on {b['game_date']} moved when a game on {target['game_date']} changed"
        elif not same:
            differs_later = True
    assert differs_later

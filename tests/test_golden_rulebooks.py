"""The golden table under every rulebook agrees with the single-rulebook table."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from formline.jobs import features

from oracle import rows_of_spark

SHARED = ["player_id", "game_id", "game_date", "fantasy_pts", "fpts_3g_avg", "fpts_10g_avg", "fpts_season_avg",
          "team_win_pct"]


def test_standard_rulebook_slice_equals_golden(spark, data_root):
    for folder in ("sf0.001", "odd"):
        tables_dir = os.path.join(data_root, folder)
        every = features.golden_table_all_rulebooks(spark, tables_dir)
        one = features.build_golden_table(spark, tables_dir)
        got = every.where(F.col("rulebook") == "standard_default").select(*SHARED)
        assert rows_of_spark(got) == rows_of_spark(one.select(*SHARED))
        assert every.select("rulebook").distinct().count() == 5

"""Projections of games to come, walk-forward folds and rosters on small tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from formline.jobs import common, features, stored
from formline.plans.audit import golden_changes
from formline.sources.roster import RosterColumnsError, read_roster, roster_report

from oracle import rows_of_spark


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def golden(spark, tables_dir):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/golden"
    common.golden(spark, tables_dir).write.parquet(path)
    return spark.read.parquet(path)


def test_stored_tables_are_replaced_and_never_doubled(spark, tables_dir):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/stored"
    first = rows_of_spark(stored.refresh_stored_tables(spark, tables_dir, path=path))
    tables = {name: rows_of_spark(spark.read.parquet(f"{path}/{name}")) for name in stored.STORED}
    assert first == rows_of_spark(stored.refresh_stored_tables(spark, tables_dir, path=path))
    assert tables == {name: rows_of_spark(spark.read.parquet(f"{path}/{name}")) for name in stored.STORED}
    assert tables["golden"] == rows_of_spark(common.golden(spark, tables_dir))


def test_changes_since_an_earlier_fetch(spark, tables_dir, golden):
    keys = lambda rows: {(r.player_id, r.game_id) for r in rows}
    assert not features.golden_changes_since(spark, tables_dir, "2100-01-01 00:00:00").collect()
    before = features.golden_changes_since(spark, tables_dir, "1990-01-01 00:00:00").collect()
    assert {r.change for r in before} == {"added"} and keys(before) == keys(golden.collect())
    row = golden.orderBy("player_id", "game_id").first()
    one = (F.col("player_id") == row.player_id) & (F.col("game_id") == row.game_id)
    later = golden.withColumns({"fantasy_pts": F.when(one, F.col("fantasy_pts") + 1).otherwise(F.col("fantasy_pts") + 1e-12), "matchup": F.when(~one, F.col("matchup"))})
    changed = golden_changes(golden, later.where("season > 2021").unionByName(later.where("season = 2021"))).collect()
    assert [(r.change, r.changed_columns, r.current_fantasy_pts - r.past_fantasy_pts) for r in changed] == [("changed", ["matchup", "fantasy_pts"], 1.0)]


def test_rosters_with_two_spellings(spark):
    rows = [("Ann", 1, "X"), ("Ann", 1, "Y"), ("Bo", None, "X"), (None, 3, "X"), ("Cy", 4, "X")]
    named = {spelling: spark.createDataFrame(rows, f"{spelling} string, {player} int, team string") for spelling, player in (("PLAYER_NAME", "PLAYER_ID"), ("Player_Name", "Player_ID"), ("Full_Name", "PLAYER_ID"))}
    found = [tuple(r) for r in roster_report(named).collect()]
    assert found == [("PLAYER_NAME", True, 2, None), ("Player_Name", True, 2, None), ("Full_Name", False, None, ["Full_Name"])]
    with pytest.raises(RosterColumnsError, match="Full_Name"):
        read_roster(named["Full_Name"])

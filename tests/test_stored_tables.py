"""Jobs that store their table at a given path, and jobs that read it there."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from formline.jobs import features
from formline.sources import tables
from formline.sources.landing import compact_landed, read_landed, stored_rows, upsert_landed

from oracle import rows_of_spark


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def golden_path(spark, tables_dir):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/golden"
    features.build_golden_table(spark, tables_dir, path=path)
    return path


def test_landing_twice_skips_or_replaces_stored_seasons(spark, tables_dir):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/landed"
    first, second = sorted(r[0] for r in tables.game_logs(spark, tables_dir).select("season_id").distinct().collect())[:2]
    features.land_season_logs(spark, tables_dir, seasons=[first], path=path)
    stored_first = set(os.listdir(f"{path}/season_id={first}"))
    both = features.land_season_logs(spark, tables_dir, seasons=[first, second], overwrite=False, path=path)
    assert {r[0] for r in both.select("season_id").distinct().collect()} == {first, second}
    assert set(os.listdir(f"{path}/season_id={first}")) == stored_first
    again = features.land_season_logs(spark, tables_dir, seasons=[first], path=path)
    assert not set(os.listdir(f"{path}/season_id={first}")) & stored_first
    keys = again.groupBy("player_id", "game_id").count()
    assert keys.where(F.col("count") > 1).isEmpty()
    assert {r[0] for r in again.select("season_id").distinct().collect()} == {first, second}


def test_compacting_drops_superseded_rows(spark, tables_dir):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/landed"
    logs = tables.game_logs(spark, tables_dir)
    features.land_season_logs(spark, tables_dir, path=path)
    later = logs.where("season_id = 2023").withColumns({"pts": F.col("pts") + 1, "scraped_at": F.lit("2030-01-01").cast("timestamp_ntz")})
    upsert_landed(path, later)
    want = rows_of_spark(read_landed(spark, path))
    assert stored_rows(spark, path).count() > sum(want.values())
    compact_landed(spark, path)
    assert rows_of_spark(stored_rows(spark, path).select(read_landed(spark, path).columns)) == want


def test_last_game_reads_only_its_columns_of_the_stored_table(spark, tables_dir):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/landed"
    features.land_season_logs(spark, tables_dir, path=path)
    stored = features.last_game(spark, tables_dir, landed_path=path)
    assert rows_of_spark(stored) == rows_of_spark(features.last_game(spark, tables_dir))
    plan = stored._jdf.queryExecution().executedPlan().toString()
    read = plan[plan.index("ReadSchema") :].split(">")[0]
    assert "pts" in read and "plus_minus" not in read and "player_name" not in read

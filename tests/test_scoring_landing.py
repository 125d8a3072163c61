"""Scoring semantics, latest-fetch landing and season-partition overwrites."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from formline.functions.scoring import (
    UnknownRulebookError, check_rulebooks, fantasy_points, fantasy_points_from_map, rulebook_weights,
)
from formline.operators.dedup import latest_fetch
from formline.sources.landing import land_seasons, landed_rows, read_landed, upsert_landed

STATS = "pts long, reb long, ast long, stl long, blk long, tov long, fg3m long"
STANDARD = {"PTS": 1.0, "REB": 1.0, "AST": 1.0, "STL": 2.0, "BLK": 2.0, "TOV": 0.0, "FG3M": 1.0}


def test_fixed_and_map_scoring_agree_with_nulls(spark):
    rows = [(0, 10, 5, 3, 1, 2, 4, 2), (1, 10, 5, 3, 1, 2, None, 2), (2, 10, 5, 3, 1, 2, 4, None)]
    df = spark.createDataFrame(rows, "i int, " + STATS)
    no3 = {k: v for k, v in STANDARD.items() if k != "FG3M"}
    # 10 + 5 + 3 + 2*1 + 2*2 + 0*4 = 24, plus 2 three-pointers under the standard book.
    # A null stat gives null even at weight 0 (TOV); a book without FG3M ignores it.
    want = {"std": {0: 26.0, 1: None, 2: None}, "no3": {0: 24.0, 1: None, 2: 24.0}}
    for name, weights in (("std", STANDARD), ("no3", no3)):
        got = {r["i"]: r["fp"] for r in df.select("i", fantasy_points(weights).alias("fp")).collect()}
        assert got == want[name]
    books = spark.createDataFrame([("std", STANDARD), ("no3", no3)], "name string, weights map<string,double>")
    crossed = df.crossJoin(F.broadcast(books)).select(
        "name", "i", fantasy_points_from_map(F.col("weights")).alias("fp")
    )
    got = {}
    for r in crossed.collect():
        got.setdefault(r["name"], {})[r["i"]] = r["fp"]
    assert got == want


def test_unknown_rulebook_fails(spark):
    books = spark.createDataFrame([("std", STANDARD)], "name string, weights map<string,double>")
    assert rulebook_weights(books, "std")["STL"] == 2.0
    with pytest.raises(UnknownRulebookError):
        rulebook_weights(books, "nope")
    with pytest.raises(UnknownRulebookError):
        check_rulebooks(books, ["std", "nope"])


def test_latest_fetch_then_higher_points(spark):
    t1, t2 = dt.datetime(2024, 6, 1, 8), dt.datetime(2024, 6, 2, 8)
    rows = [
        (1, 100, t1, 10, "a"),
        (1, 100, t2, 7, "b"),   # later fetch wins despite fewer points
        (1, 100, t2, 7, "b"),   # exact repeat counts once
        (2, 100, t1, None, "c"),
        (2, 100, t1, 3, "d"),   # same fetch time: higher points, null lowest
    ]
    df = spark.createDataFrame(rows, "player_id long, game_id long, scraped_at timestamp_ntz, pts long, tag string")
    got = {r["player_id"]: r["tag"] for r in latest_fetch(df).collect()}
    assert got == {1: "b", 2: "d"}


def test_land_seasons_replaces_only_delivered_seasons(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/landed"
    schema = "season_id int, player_id long, game_id long, pts long"
    land_seasons(spark.createDataFrame([(2021, 1, 1, 5), (2022, 1, 2, 6)], schema), path)
    land_seasons(spark.createDataFrame([(2022, 1, 3, 9)], schema), path)
    got = sorted(tuple(r) for r in read_landed(spark, path).collect())
    assert got == [(2021, 1, 1, 5), (2022, 1, 3, 9)]
    # Without overwrite, stored seasons are skipped and new ones added.
    land_seasons(spark.createDataFrame([(2022, 1, 4, 1), (2023, 1, 5, 2)], schema), path, overwrite=False)
    got = sorted(tuple(r) for r in read_landed(spark, path).collect())
    assert got == [(2021, 1, 1, 5), (2022, 1, 3, 9), (2023, 1, 5, 2)]


def test_merge_follows_a_game_to_another_season_and_survives_a_repeat(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/landed"
    schema = "season_id int, player_id long, game_id long, game_date string, scraped_at timestamp_ntz, pts long"
    t1, t2 = dt.datetime(2024, 6, 1, 8), dt.datetime(2024, 6, 2, 8)
    land_seasons(landed_rows(spark.createDataFrame([(2021, 1, 1, "2022-01-01", t1, 5), (2022, 1, 2, "2022-05-01", t1, 6)], schema)), path)
    # The only row of season 2021 is delivered again under season 2022; an older fetch changes nothing.
    late = spark.createDataFrame([(2022, 1, 1, "2022-01-01", t2, 7), (2022, 1, 2, "2022-05-01", dt.datetime(2024, 5, 1), 9)], schema)
    for _ in range(2):
        upsert_landed(path, late)
        got = sorted(tuple(r) for r in read_landed(spark, path, ["season_id", "game_id", "pts"]).collect())
        assert got == [(2022, 1, 7), (2022, 2, 6)]


def test_landing_keeps_the_tasks_of_its_rows(spark, tmp_path):
    rows = spark.range(0, 300, 1, 3).selectExpr("2021 AS season_id", "id AS player_id", "id AS game_id")
    land_seasons(rows, str(tmp_path / "landed"))
    assert len(list((tmp_path / "landed" / "season_id=2021").glob("part-*"))) == 3

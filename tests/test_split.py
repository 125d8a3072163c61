"""The exact chronological split: a fixed training count, never later than a test row."""

from __future__ import annotations

import datetime as dt
import random

from formline.operators.split import chronological_split, split_point


def test_split_point_is_exact():
    assert split_point(5006, 0.8) == 4004
    assert split_point(10, 0.8) == 8
    assert split_point(1, 0.8) == 0


def test_split_counts_and_order(spark):
    rnd = random.Random(5)
    rows = []
    for g in range(997):
        # many rows share a date, and one player has several games on one date
        d = dt.date(2024, 5, 1) + dt.timedelta(days=rnd.randint(0, 9))
        rows.append((d, rnd.choice([1, 2, 3, 3, 3]), g))
    df = spark.createDataFrame(rows, "game_date date, player_id long, game_id long")
    out = chronological_split(df).collect()
    train = sorted((r["game_date"], r["player_id"], r["game_id"]) for r in out if r["part"] == "train")
    test = sorted((r["game_date"], r["player_id"], r["game_id"]) for r in out if r["part"] == "test")
    assert len(train) == split_point(997, 0.8)
    assert len(train) + len(test) == 997
    assert train[-1] < test[0]
    # Same rows as a full sort.
    everything = sorted((r[0], r[1], r[2]) for r in rows)
    assert train == everything[: len(train)]


def test_split_survives_repartitioning(spark):
    rows = [(dt.date(2024, 6, 1 + i % 5), i % 7, i) for i in range(200)]
    df = spark.createDataFrame(rows, "game_date date, player_id long, game_id long")
    a = {r["game_id"]: r["part"] for r in chronological_split(df).collect()}
    b = {r["game_id"]: r["part"] for r in chronological_split(df.repartition(13)).collect()}
    assert a == b

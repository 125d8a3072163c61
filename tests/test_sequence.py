"""Prior-row features: the chunked (skew-safe) plan must equal the window plan."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from formline import session
from formline.jobs import common
from formline.operators.dedup import latest_fetch
from formline.operators.sequence import PriorSpec, add_prior_features
from formline.plans.golden import golden_table

from oracle import rows_of_spark

SPEC = PriorSpec(
    entity="p",
    order=("d", "g"),
    value="v",
    time="d",
    season="s",
    rest_col="rest",
    last_col="last",
    rolling={3: "r3", 10: "r10"},
    history_col="hist",
    season_col="savg",
    count_col="cnt",
    index_col="idx",
)


def _rows(seed: int):
    rnd = random.Random(seed)
    rows = []
    g = 0
    for p in range(6):
        # entity 0 is hot: most rows, many on the same dates
        n = 400 if p == 0 else rnd.randint(1, 30)
        for _ in range(n):
            g += 1
            d = dt.date(2021 + rnd.randint(0, 2), 5, 1) + dt.timedelta(days=rnd.randint(0, 20))
            v = None if rnd.random() < 0.15 else float(rnd.randint(0, 50))
            rows.append((p, d, g, v))
    return rows


def _result(df, strategy, chunks=None):
    out = add_prior_features(df, SPEC, strategy=strategy, chunks=chunks)
    cols = ["p", "g", "rest", "last", "r3", "r10", "hist", "savg", "cnt", "idx"]
    return sorted(
        tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in out.select(*cols).collect()
    )


def test_chunked_equals_window(spark):
    df = spark.createDataFrame(_rows(7), "p int, d date, g int, v double").withColumn("s", F.year("d"))
    expected = _result(df, "window")
    assert _result(df, "chunked", chunks=37) == expected
    assert _result(df, "chunked", chunks=3) == expected


def test_window_semantics_small(spark):
    rows = [
        (1, dt.date(2024, 6, 1), 1, 10.0),
        (1, dt.date(2024, 6, 2), 2, 20.0),
        (1, dt.date(2024, 6, 5), 3, None),
        (1, dt.date(2025, 6, 1), 4, 40.0),
    ]
    df = spark.createDataFrame(rows, "p int, d date, g int, v double").withColumn("s", F.year("d"))
    got = {r["g"]: r for r in add_prior_features(df, SPEC, strategy="window").collect()}
    assert got[1]["rest"] == 7 and got[1]["last"] is None and got[1]["r3"] is None
    assert got[2]["rest"] == 1 and got[2]["r3"] == 10.0
    assert got[3]["r3"] == 15.0 and got[3]["savg"] == 15.0
    assert got[4]["last"] is None and got[4]["r3"] == 15.0 and got[4]["savg"] is None
    assert got[4]["hist"] == 15.0 and got[4]["cnt"] == 4


def test_chunked_golden_equals_window_golden_on_stored_tables(spark, data_root):
    for folder in ("sf0.001", "odd"):
        tables_dir = os.path.join(data_root, folder)
        landed = common.landed(spark, tables_dir)
        weights = common.weights(spark, tables_dir)
        window = golden_table(landed, weights, strategy="window")
        chunked = golden_table(landed, weights, strategy="chunked")
        assert rows_of_spark(chunked) == rows_of_spark(window)


def test_more_rows_make_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 50)
    games = spark.range(2000).selectExpr("id % 200 AS player_id", "id AS game_id", "id AS pts", "timestamp_ntz '2024-01-01' AS scraped_at")
    landed = latest_fetch(games)
    assert landed.count() == 2000 and landed.rdd.getNumPartitions() == 40
    featured = add_prior_features(landed, PriorSpec(order=("game_id",), value="pts", time=None, season=None, count_col="games"))
    assert featured.rdd.getNumPartitions() == 40
    assert {r["games"] for r in featured.collect()} == {10}

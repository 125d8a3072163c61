"""CSV scans and sinks: name-aligned season files, no-match errors, round trips."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import types as T
from formline.sources.seasons import union_seasons

SCHEMA = T.StructType(
    [
        T.StructField("season_id", T.IntegerType()),
        T.StructField("player_name", T.StringType()),
        T.StructField("pts", T.LongType()),
        T.StructField("fg3m", T.LongType()),
    ]
)


def test_union_seasons_by_name(spark):
    a = spark.createDataFrame([(1, 2)], "x long, y long")
    b = spark.createDataFrame([(3,), (3,)], "x long")
    got = sorted(tuple(r) for r in union_seasons(a, b).collect())
    assert got == [(1, 2), (3, None), (3, None)]

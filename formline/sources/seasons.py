"""Stacking per-season sets of game logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_seasons(*sets: DataFrame) -> DataFrame:
    """Union all by column name; repeats stay and columns a set lacks come out null."""
    if not sets:
        raise ValueError("no sets to stack")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sets)

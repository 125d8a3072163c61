"""Differences between two states of the golden table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY = ("player_id", "game_id")
#: Doubles closer than this are equal.
TOLERANCE = 1e-9


def _differs(past: Column, current: Column, kind: T.DataType) -> Column:
    """Whether two values differ; two nulls are equal, a null and a value are not."""
    if isinstance(kind, T.DoubleType):
        return F.coalesce(F.abs(past - current) > TOLERANCE, past.isNull() != current.isNull())
    return ~past.eqNullSafe(current)


def golden_changes(past: DataFrame, current: DataFrame) -> DataFrame:
    """Every player-game that was added, removed or changed, with the names of its changed columns.

    Both tables have the same columns and hold each player-game once.
    """
    sides = [table.select(*KEY, F.struct(*table.columns).alias(side)) for table, side in ((past, "past"), (current, "current"))]
    both = sides[0].join(sides[1], list(KEY), "full")
    named = [F.when(_differs(F.col(f"past.{f.name}"), F.col(f"current.{f.name}"), f.dataType), F.lit(f.name)) for f in current.schema.fields]
    columns = F.array_compact(F.array(*named))
    change = F.when(F.col("past").isNull(), "added").when(F.col("current").isNull(), "removed").when(F.size(columns) > 0, "changed")
    return both.withColumn("change", change).where("change is not null").select(
        *KEY,
        "change",
        F.when(F.col("change") == "changed", columns).alias("changed_columns"),
        F.col("past.fantasy_pts").alias("past_fantasy_pts"),
        F.col("current.fantasy_pts").alias("current_fantasy_pts"),
    )

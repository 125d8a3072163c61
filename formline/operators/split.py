"""Exact chronological train/test split without a global sort into one task."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formline.session import stored

SPLIT_ORDER = ("game_date", "player_id", "game_id")


def split_point(n: int, train: float) -> int:
    """``floor(train * n)`` computed exactly (0.8 * 5006 is 4004, not 4004.8 rounded)."""
    return int(Fraction(str(train)) * n)


def chronological_split(
    df: DataFrame,
    order: Sequence[str] = SPLIT_ORDER,
    train: float = 0.8,
    part_col: str = "part",
    materialize: bool = True,
) -> DataFrame:
    """Label the first ``floor(train * n)`` rows by ``order`` 'train' and the rest 'test'.

    ``order`` must be a unique, non-null key. Instead of numbering all rows
    in one task, the boundary row is located level by level: the per-date
    counts (one row per calendar day) find the date holding the boundary, the
    per-player counts on that date find the player, and that player's games
    on that date find the game. Rows are then labelled by comparing their
    key with the boundary key, a plain filter expression.

    Locating the boundary takes a few small jobs over ``df``; with
    ``materialize`` the input is stored first so they read only the columns
    they use, instead of recomputing its plan.
    """
    order = list(order)
    if materialize:
        df = stored(df, "split_rows")
    n = df.count()
    cut = split_point(n, train)
    if cut >= n:
        return df.withColumn(part_col, F.lit("train"))
    if cut <= 0:
        return df.withColumn(part_col, F.lit("test"))
    boundary: list = []
    rows = df
    remaining = cut  # 0-based rank of the first test row among ``rows``
    for level, key in enumerate(order):
        if level == len(order) - 1:
            picked = rows.select(key).orderBy(key).limit(remaining + 1).collect()
            boundary.append(picked[-1][key])
            break
        counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
        w = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
        located = (
            counts.select(key, "_c", F.coalesce(F.sum("_c").over(w), F.lit(0)).alias("_before"))
            .where((F.col("_before") <= remaining) & (F.lit(remaining) < F.col("_before") + F.col("_c")))
            .first()
        )
        boundary.append(located[key])
        remaining -= int(located["_before"])
        rows = rows.where(F.col(key) == F.lit(located[key]))
    key_struct = F.struct(*[F.col(c) for c in order])
    bound_struct = F.struct(*[F.lit(v).alias(c) for v, c in zip(boundary, order)])
    return df.withColumn(part_col, F.when(key_struct < bound_struct, F.lit("train")).otherwise(F.lit("test")))

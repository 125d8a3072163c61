"""Latest-fetch de-duplication of delivered rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.session import dealt

PLAYER_GAME = ("player_id", "game_id")
#: Which fetch of a player-game wins: the latest scrape, then the higher points.
FETCH_ORDER = ("scraped_at", "pts")


def latest_fetch(
    df: DataFrame,
    keys: Sequence[str] = PLAYER_GAME,
    order: Sequence[str] = FETCH_ORDER,
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple (nulls lowest).

    Expressed as ``max(struct(order..., rest...))`` per key. Rows are dealt by the
    full key first, which spreads a player with very many games over all
    reducers. Spark aggregates structs by sorting, and sorting before the shuffle
    would hold a whole input split in memory to drop the few repeats in it.
    Remaining columns break exact ties, which makes the result deterministic;
    exact repeats count once.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    return dealt(df, *keys, rows=df.count()).groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest]).select(
        *df.columns
    )

"""Players' form over a season, and corrections of their scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Slopes closer to 0 than this are 0.
FLAT = 1e-9


def form_trend(scored: DataFrame) -> DataFrame:
    """Per player and season: scored games, the least-squares slope of the score over them, and its direction.

    Games are numbered in order, so days between them do not matter. A single game has
    no slope.
    """
    order = Window.partitionBy("player_id", "season").orderBy("game_date", "game_id")
    games = scored.where("fantasy_pts is not null").select("player_id", "season", "fantasy_pts", F.row_number().over(order).alias("game"))
    slope = F.when(F.count("*") > 1, F.regr_slope("fantasy_pts", "game"))
    fitted = games.groupBy("player_id", "season").agg(F.count("*").alias("scored_games"), slope.alias("slope"))
    flat = fitted.withColumn("slope", F.when(F.abs("slope") < FLAT, 0.0).otherwise(F.col("slope")))
    trend = F.when(F.col("slope") > 0, "rising").when(F.col("slope") < 0, "falling").when(F.col("slope") == 0, "flat")
    return flat.withColumn("trend", trend)


def score_corrections(scored: DataFrame) -> DataFrame:
    """Player-games whose score differs between the first and the latest fetch.

    ``scored`` has every delivered row. Both versions come from one aggregate with
    partial results before the shuffle. Of rows fetched at the same time the one with
    more points counts, then the one with the higher score; versions in between do not.
    """
    rows = scored.where("player_id is not null")
    # Lower is better in the first fetch's order, so points and score are negated there and nulls come last.
    lower = lambda column: F.coalesce(-F.col(column).cast("double"), F.lit(float("inf")))
    first = F.min(F.struct("scraped_at", lower("pts").alias("_pts"), lower("fantasy_pts").alias("_score"), "fantasy_pts"))
    last = F.max(F.struct("scraped_at", "pts", "fantasy_pts"))
    versions = rows.groupBy("player_id", "game_id").agg(first.alias("first"), last.alias("last"))
    changed = versions.where(~F.col("first.fantasy_pts").eqNullSafe(F.col("last.fantasy_pts")))
    return changed.select(
        "player_id",
        "game_id",
        F.col("first.scraped_at").alias("first_scraped_at"),
        F.col("last.scraped_at").alias("last_scraped_at"),
        F.col("first.fantasy_pts").alias("first_score"),
        F.col("last.fantasy_pts").alias("last_score"),
        (F.col("last.fantasy_pts") - F.col("first.fantasy_pts")).alias("change"),
    )

"""Second-league scoring of first-league players: before each game, and as a history over seasons."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formline.functions.scoring import STAT_COLUMNS, fantasy_points
from formline.plans.league import PER_GAME_STATS, TOTALS_THRESHOLD, with_per_game
from formline.plans.pages import extract_page_stats, latest_pages, typed_rows
from formline.sources.html import html_tables

PER_GAME_COLUMNS = [f"{stat}_per_game" for stat in PER_GAME_STATS]


def league_scores(normalized: DataFrame, crosswalk: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """``player_id`` and ``fetches``: an array of (season_id, scraped_at, total, rows) per linked player.

    Scores are summed per player, season and fetch first, so an array is as long as
    the number of times the league's table was fetched, however many rows it has.
    Exact repeats count once; rows lacking a scored stat are left out.
    """
    score = fantasy_points(weights, {stat: f"{column}_per_game" for stat, column in STAT_COLUMNS.items()})
    rows = normalized.distinct().withColumn("league_fpts", score).where("league_fpts is not null")
    linked = rows.join(crosswalk.select(F.col("source_name").alias("player_name"), F.col("target_id").alias("player_id")), "player_name")
    fetches = linked.groupBy("player_id", "season_id", "scraped_at").agg(F.sum("league_fpts").alias("total"), F.count("*").alias("rows"))
    return fetches.groupBy("player_id").agg(F.collect_list(F.struct("season_id", "scraped_at", "total", "rows")).alias("fetches"))


def with_second_league(golden: DataFrame, scores: DataFrame) -> DataFrame:
    """Golden rows with the season and mean score of the latest second-league season known before the game.

    Only fetches before the start of the game's date count. Both columns are null
    for players without such a fetch.
    """
    start = F.col("game_date").cast("timestamp_ntz")
    rows = golden.select("player_id", "game_id", "game_date").join(scores, "player_id", "left")
    known = rows.withColumn("_known", F.filter("fetches", lambda fetch: fetch["scraped_at"] < start))
    latest = known.withColumn("second_league_season", F.array_max(F.col("_known.season_id")))
    chosen = F.filter("_known", lambda fetch: fetch["season_id"] == F.col("second_league_season"))
    total = F.aggregate(chosen, F.lit(0.0), lambda sum_, fetch: sum_ + fetch["total"])
    count = F.aggregate(chosen, F.lit(0).cast("long"), lambda sum_, fetch: sum_ + fetch["rows"])
    return latest.select("player_id", "game_id", "game_date", "second_league_season", F.try_divide(total, count).alias("second_league_fpts"))


def archived_rows(pages: DataFrame) -> DataFrame:
    """Player rows of the latest fetch of every archived page, with per-game values and ``known_at``.

    Pages of one season may hold totals or averages, so each page is judged by itself.
    """
    latest = latest_pages(pages).select("page_id", F.col("fetched_at").alias("known_at"))
    kept = pages.join(latest, "page_id", "left_semi")
    typed = typed_rows(extract_page_stats(html_tables(kept), kept))
    mean = F.avg("pts").over(Window.partitionBy("page_id"))
    flagged = typed.withColumn("is_totals", F.coalesce(mean > TOTALS_THRESHOLD, F.lit(False)))
    rows = with_per_game(flagged, {stat: stat for stat in PER_GAME_STATS}, "games_played")
    return rows.join(latest, "page_id").select("player_name", "season_id", "pts", *PER_GAME_COLUMNS, "known_at")


def season_rows(normalized: DataFrame, pages: DataFrame) -> DataFrame:
    """Landed and archived player rows with points; landed rows that repeat exactly count once."""
    landed = normalized.distinct().withColumn("known_at", F.col("scraped_at"))
    archived = archived_rows(pages)
    return archived.unionByName(landed.select(archived.columns)).where("pts is not null").drop("pts")


def second_league_history(rows: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """One row per linked player and season: number of rows, mean per-game values, and the latest fetch.

    Rows are summed per name before names are linked, so a name with many rows
    reaches the join as one row per season.
    """
    sums = [F.sum(column).alias(column) for column in PER_GAME_COLUMNS]
    sizes = [F.count(column).alias(f"{column}_rows") for column in PER_GAME_COLUMNS]
    named = rows.groupBy("player_name", "season_id").agg(F.count("*").alias("stat_rows"), *sums, *sizes, F.max("known_at").alias("known_at"))
    linked = named.join(crosswalk.select(F.col("source_name").alias("player_name"), F.col("target_id").alias("player_id")), "player_name")
    means = [F.try_divide(F.sum(column), F.sum(f"{column}_rows")).alias(column) for column in PER_GAME_COLUMNS]
    return linked.groupBy("player_id", "season_id").agg(F.sum("stat_rows").alias("stat_rows"), *means, F.max("known_at").alias("known_at"))

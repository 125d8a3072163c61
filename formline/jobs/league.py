"""Jobs over the second league's stats, stored pages and the name crosswalk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.functions.text import (
    lcs_bitparallel, lcs_long, char_masks, similarity_ratio, similarity_score, token_sort_key,
)
from formline.functions.text import trim_names as trim
from formline.jobs import common
from formline.operators.matching import best_matches
from formline.plans import league as league_plan
from formline.plans import linking, pages, second_league
from formline.session import checkpointed, fresh_path
from formline.sources import tables
from formline.sources.html import html_tables as tables_of
from formline.sources.html import table_cells


def _write_read(spark: SparkSession, df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Store ``df`` at ``path``, or in a new folder, and read it back."""
    path = path or fresh_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def normalize_league_stats(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Landed league stats in the standard layout, written to ``path`` and read back."""
    out = league_plan.normalize_league_stats(tables.league_stats(spark, tables_dir))
    return _write_read(spark, out, "league_stats_normalized", path)


def rename_league_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League stats under the standard column names."""
    out = league_plan.rename_league_columns(tables.league_stats(spark, tables_dir))
    return out.select("rk", "player_name", "games_played", "pts", "fg3m", "tov", "season_id")


def per_game_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals flag per season and per-game values of the seven scoring stats."""
    raw = tables.league_stats(spark, tables_dir)
    stats = {"pts": "pts", "reb": "reb", "ast": "ast", "stl": "stl", "blk": "blk", "tov": "turnovers", "fg3m": "three_pm"}
    out = league_plan.per_game_values(raw, stats, "gp", null_without_games=False)
    return out.select("rk", "player", "season_id", "is_totals", *[f"{s}_per_game" for s in stats])


def trim_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League player names with outer white space removed."""
    raw = tables.league_stats(spark, tables_dir)
    return raw.select("rk", "season_id", "player", trim("player").alias("player_name"))


def validate_league_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League rows that cannot be normalised or linked, with the first failed rule, as a written table."""
    checked = league_plan.league_failures(tables.league_stats(spark, tables_dir))
    bad = checked.where(F.col("reason").isNotNull()).select("rk", "player", "season_id", "reason")
    return _write_read(spark, bad, "league_stats_quarantine")


def html_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every HTML table of every stored page, with header and body rows as text."""
    return tables_of(tables.stat_pages(spark, tables_dir)).select("page_id", "table_index", "header", "rows", "n_rows")


def page_table_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every table of every stored page as a full grid, with cells that span rows or columns repeated."""
    return table_cells(tables.stat_pages(spark, tables_dir))


def select_stats_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's player stats table."""
    return pages.select_stats_table(tables_of(tables.stat_pages(spark, tables_dir)))


def flatten_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flattened column name per column of every stored table."""
    return pages.flatten_headers(tables_of(tables.stat_pages(spark, tables_dir)))


def extract_page_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of each page's stats table under flattened header names, written and read back."""
    raw = tables.stat_pages(spark, tables_dir)
    out = pages.extract_page_stats(tables_of(raw), raw)
    return _write_read(spark, out, "page_cells")


def latest_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest fetch of each page address."""
    return pages.latest_pages(tables.stat_pages(spark, tables_dir))


def league_stats_from_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, normalised league stats rows from the stored archive pages."""
    raw = tables.stat_pages(spark, tables_dir)
    return pages.league_stats_from_cells(pages.extract_page_stats(tables_of(raw), raw))


def token_sort_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching keys of every distinct roster and source name."""
    logs = tables.game_logs(spark, tables_dir)
    league = tables.league_stats(spark, tables_dir)
    names = (
        logs.select(F.lit("roster").alias("origin"), F.col("player_name").alias("name"))
        .unionByName(league.select(F.lit("source").alias("origin"), F.col("player").alias("name")))
        .where(F.col("name").isNotNull())
        .distinct()
    )
    return names.withColumn("key", token_sort_key("name"))


def name_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similarity of each override pair's names."""
    pairs = tables.name_overrides(spark, tables_dir).select("source_name", "target_name").distinct()
    keyed = (
        pairs.withColumn("_a", token_sort_key("source_name"))
        .withColumn("_b", token_sort_key("target_name"))
        .withColumn("_la", F.length("_a"))
        .withColumn("_lb", F.length("_b"))
        .withColumn("_ma", char_masks("_a"))
        .withColumn("_mb", char_masks("_b"))
    )
    short = (F.col("_la") <= 62) | (F.col("_lb") <= 62)
    fast = keyed.where(short).withColumn(
        "_lcs", F.when(F.col("_la") <= 62, lcs_bitparallel("_ma", "_la", "_b")).otherwise(lcs_bitparallel("_mb", "_lb", "_a"))
    )
    slow = keyed.where(~short).withColumn("_lcs", lcs_long(F.col("_a"), F.col("_b")))
    scored = fast.unionByName(slow).withColumn("ratio", similarity_ratio("_lcs", "_la", "_lb"))
    return scored.select("source_name", "target_name", "ratio", similarity_score("ratio").alias("score"))


def roster_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct name and id pairs of the roster season."""
    return linking.roster(tables.game_logs(spark, tables_dir))


def manual_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source names that take a hand-made target."""
    src = linking.source_names(tables.league_stats(spark, tables_dir))
    return linking.manual_overrides(src, tables.name_overrides(spark, tables_dir))


def resolve_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Override targets resolved to the smallest roster id carrying the name."""
    matches = tables.name_overrides(spark, tables_dir).select("source_name", "target_name").distinct()
    r = linking.roster(tables.game_logs(spark, tables_dir))
    return linking.resolve_ids(matches, r).select("source_name", "target_name", "target_id")


def fuzzy_best_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most similar name among all first-league names for each source name (ties: name)."""
    logs = tables.game_logs(spark, tables_dir)
    # Stored before trimming, which would otherwise be done for every game.
    names = checkpointed(logs.where(F.col("player_name").isNotNull()).select("player_name").distinct())
    roster = names.select(trim("player_name").alias("best_name")).distinct()
    src = linking.source_names(tables.league_stats(spark, tables_dir))
    best = best_matches(src, roster, "source_name", ["best_name"], ["best_name"], "best_name")
    return best.select("source_name", "best_name", "similarity", "match_score")


def confidence_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best roster candidate of each source name, accepted at score 85 or more."""
    src = linking.source_names(tables.league_stats(spark, tables_dir))
    r = linking.roster(tables.game_logs(spark, tables_dir))
    best = linking.confidence_gate(linking.best_candidates(src, r))
    return best.select("source_name", F.col("player_name").alias("best_name"), "match_score", "accepted")


def link_player_names(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The crosswalk from second-league names to first-league ids, written to ``path`` and read back.

    ``unmatched_names`` lists the names it leaves unlinked, with their best candidate.
    """
    league = tables.league_stats(spark, tables_dir)
    logs = tables.game_logs(spark, tables_dir)
    overrides = tables.name_overrides(spark, tables_dir)
    return _write_read(spark, linking.player_map(league, logs, overrides), "player_map", path)


def match_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster size, distinct source names, links made and manual links."""
    league = tables.league_stats(spark, tables_dir)
    logs = tables.game_logs(spark, tables_dir)
    links = linking.player_map(league, logs, tables.name_overrides(spark, tables_dir))
    a = linking.roster(logs).agg(F.count(F.lit(1)).alias("roster_size"))
    b = linking.source_names(league).agg(F.count(F.lit(1)).alias("source_names"))
    c = links.agg(F.count(F.lit(1)).alias("matched"), F.count_if(F.col("method") == "Manual").alias("manual"))
    return a.crossJoin(b).crossJoin(c)


def name_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching keys shared by two or more player ids."""
    r = linking.roster(tables.game_logs(spark, tables_dir), season=None).withColumn("key", token_sort_key("player_name"))
    agg = r.groupBy("key").agg(
        F.countDistinct("player_id").alias("ids"), F.countDistinct("player_name").alias("names"),
        F.min("player_id").alias("min_id"), F.max("player_id").alias("max_id"),
    )
    return agg.where(F.col("ids") >= 2)


def cross_league_comparison(spark: SparkSession, tables_dir: str, season: int = 2025) -> DataFrame:
    """Linked players' second-league points per game against their first-league points per game."""
    league = tables.league_stats(spark, tables_dir)
    logs = tables.game_logs(spark, tables_dir)
    links = linking.player_map(league, logs, tables.name_overrides(spark, tables_dir)).select("source_name", "target_id")
    norm = league_plan.normalize_league_stats(league).where(F.col("season_id") == F.lit(season))
    second = (
        norm.join(links, norm["player_name"] == links["source_name"])
        .groupBy("source_name", "target_id")
        .agg(F.avg("pts_per_game").alias("league_pts_per_game"))
    )
    first = (
        common.landed(spark, tables_dir)
        .where(F.col("season_id") == F.lit(season))
        .groupBy(F.col("player_id").alias("target_id"))
        .agg(F.count(F.lit(1)).alias("first_league_games"), F.avg("pts").alias("first_league_pts_mean"))
    )
    out = second.join(first, "target_id", "left")
    return out.select(
        "source_name", "target_id", "league_pts_per_game",
        F.coalesce("first_league_games", F.lit(0)).alias("first_league_games"),
        "first_league_pts_mean",
        (F.col("league_pts_per_game") - F.col("first_league_pts_mean")).alias("diff"),
    )


def golden_with_second_league(
    spark: SparkSession, tables_dir: str, golden_path: str | None = None, crosswalk_path: str | None = None
) -> DataFrame:
    """Every golden row with the player's second-league scoring as it was known before that game."""
    crosswalk = spark.read.parquet(crosswalk_path) if crosswalk_path else link_player_names(spark, tables_dir)
    normalized = league_plan.normalize_league_stats(tables.league_stats(spark, tables_dir))
    scores = second_league.league_scores(normalized, crosswalk, common.weights(spark, tables_dir))
    return second_league.with_second_league(common.golden(spark, tables_dir, path=golden_path), scores)


def second_league_history(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Archived and landed second-league seasons of every linked player, written to ``path`` and read back."""
    normalized = league_plan.normalize_league_stats(tables.league_stats(spark, tables_dir))
    # Names and statistics both come from these rows; storing them spares a second parse of the pages.
    rows = checkpointed(second_league.season_rows(normalized, tables.stat_pages(spark, tables_dir)))
    names = rows.select(F.col("player_name").alias("player"))
    crosswalk = linking.player_map(names, tables.game_logs(spark, tables_dir), tables.name_overrides(spark, tables_dir))
    return _write_read(spark, second_league.second_league_history(rows, crosswalk), "second_league_history", path)


def unmatched_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second-league names the crosswalk leaves unlinked, each with its best roster candidate and score."""
    league = tables.league_stats(spark, tables_dir)
    logs = tables.game_logs(spark, tables_dir)
    overrides = tables.name_overrides(spark, tables_dir)
    _, report = linking.player_map_with_report(league, logs, overrides)
    return _write_read(spark, report, "player_map_unmatched")

"""Jobs that profile scores, players, teams and deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formline.functions.games import is_home, season_of
from formline.functions.scoring import STAT_COLUMNS, fantasy_points, fantasy_points_from_map, rulebook_array
from formline.jobs import common
from formline.operators import stats
from formline.operators.team import distinct_team_games
from formline.plans import form, games
from formline.session import fresh_path
from formline.sources import tables

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def score_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean and exact median of scores over all landed games."""
    return stats.summary(common.scored(spark, tables_dir), "fantasy_pts").select("n", "mean", "median")


def score_histogram(spark: SparkSession, tables_dir: str, bins: int = 40) -> DataFrame:
    """Score counts in equal-width bins from the minimum to the maximum score."""
    return stats.histogram(common.scored(spark, tables_dir), "fantasy_pts", bins)


def score_density(spark: SparkSession, tables_dir: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of scores on an evenly spaced grid."""
    return stats.kernel_density(common.scored(spark, tables_dir), "fantasy_pts", points)


def _player_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return common.landed(spark, tables_dir).groupBy("player_id").agg(F.count(F.lit(1)).alias("_rows"))


def _eligibility(counts: DataFrame, n: int) -> DataFrame:
    r = F.col("_rows")
    return counts.agg(
        F.sum(r).cast("long").alias("rows_before"),
        F.coalesce(F.sum(F.when(r >= n, r)), F.lit(0)).cast("long").alias("rows_after"),
        F.count(F.lit(1)).alias("players_total"),
        F.count_if(r < n).alias("players_removed"),
    )


def eligibility_summary(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Rows before and after the games threshold, and the players it removes."""
    return _eligibility(_player_counts(spark, tables_dir), n)


def profile_fantasy_scores(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Score distribution of all landed games and how the games threshold thins them."""
    scored = common.scored(spark, tables_dir)
    v = F.col("fantasy_pts")
    dist = scored.agg(
        F.count(v).alias("n_games"), F.avg(v).alias("mean_score"), F.min(v).alias("min_score"),
        F.max(v).alias("max_score"),
    )
    med = stats.exact_median(scored, "fantasy_pts", name="median_score")
    elig = _eligibility(scored.groupBy("player_id").agg(F.count(F.lit(1)).alias("_rows")), n)
    return dist.crossJoin(med).crossJoin(elig).select(
        "n_games", "mean_score", "median_score", "min_score", "max_score", "rows_before", "rows_after",
        "players_removed",
    )


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate score percentiles per calendar season, with exact counts."""
    return stats.approx_quantiles(common.scored(spark, tables_dir), "fantasy_pts", QUANTILES, by=["season"])


def approx_distinct_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct players and teams per delivered season (HyperLogLog++)."""
    logs = tables.game_logs(spark, tables_dir)
    return logs.groupBy("season_id").agg(
        F.approx_count_distinct("player_id", rsd=0.005).cast("long").alias("players"),
        F.approx_count_distinct("team_abbreviation", rsd=0.005).cast("long").alias("teams"),
        F.count(F.lit(1)).alias("rows"),
    )


def player_season_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player and season: games, score mean, exact median and best, and home share."""
    rows = common.scored(spark, tables_dir).withColumn("is_home", is_home("matchup"))
    keys = ["player_id", "season"]
    v = F.col("fantasy_pts")
    base = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("games"),
        F.count(v).alias("scored_games"),
        F.avg(v).alias("mean_score"),
        F.max(v).alias("max_score"),
        F.avg(F.col("is_home").cast("double")).alias("home_share"),
    )
    names = (
        rows.where(F.col("player_name").isNotNull())
        .groupBy(*keys, "player_name")
        .agg(F.count(F.lit(1)).alias("_c"))
        .groupBy(*keys)
        .agg(F.min_by("player_name", F.struct(-F.col("_c"), F.col("player_name"))).alias("player_name"))
    )
    med = stats.exact_median(rows, "fantasy_pts", by=keys, name="median_score")
    return (
        base.join(names, keys, "left")
        .join(med, keys, "left")
        .select(*keys, "player_name", "games", "scored_games", "mean_score", "median_score", "max_score", "home_share")
    )


def team_season_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win-loss record per team and season from distinct team results."""
    games = distinct_team_games(common.landed(spark, tables_dir))
    agg = games.groupBy("team_abbreviation", "season").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("win_flag").cast("long").alias("wins"),
        F.count_if(F.col("wl") == "L").alias("losses"),
    )
    return agg.select(
        "team_abbreviation", "season", "games", "wins", "losses",
        (F.col("games") - F.col("wins") - F.col("losses")).alias("other"),
        (F.col("wins") / F.col("games")).alias("win_pct"),
    )


def rulebook_leaders(spark: SparkSession, tables_dir: str, k: int = 10, min_games: int = 10) -> DataFrame:
    """Top ``k`` players per season and rulebook by mean score, among regular players.

    The top-k filter over a ``row_number`` window is planned as a group limit,
    so each task keeps only its local top rows before the shuffle.
    """
    books = rulebook_array(tables.rulebooks(spark, tables_dir))
    scored = (
        common.landed(spark, tables_dir)
        .select("player_id", "game_date", *[c for c in STAT_COLUMNS.values()], F.explode(books).alias("_book"))
        .select(F.col("_book.rulebook").alias("rulebook"), "player_id", season_of("game_date").alias("season"),
                fantasy_points_from_map(F.col("_book.weights")).alias("score"))
    )
    per_player = scored.groupBy("rulebook", "season", "player_id").agg(
        F.count("score").alias("games"), F.avg("score").alias("mean_score")
    ).where(F.col("games") >= min_games)
    w = Window.partitionBy("rulebook", "season").orderBy(F.col("mean_score").desc(), F.col("player_id").asc())
    ranked = per_player.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("rulebook", "season", F.col("rank").cast("int"), "player_id", "mean_score", "games")


def home_away_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player: mean score at home and away, and the difference."""
    rows = common.scored(spark, tables_dir).withColumn("is_home", is_home("matchup")).where(
        F.col("fantasy_pts").isNotNull()
    )
    home = F.col("is_home") == 1
    agg = rows.groupBy("player_id").agg(
        F.count_if(home).alias("home_games"),
        F.count_if(~home).alias("away_games"),
        F.avg(F.when(home, F.col("fantasy_pts"))).alias("home_mean"),
        F.avg(F.when(~home, F.col("fantasy_pts"))).alias("away_mean"),
    )
    return agg.withColumn("diff", F.col("home_mean") - F.col("away_mean"))


def delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered season: rows, null ids, exact repeats, player-games and re-fetches."""
    logs = tables.game_logs(spark, tables_dir)
    rows = logs.groupBy("season_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("player_id").isNull()).alias("null_ids")
    )
    distinct_rows = logs.distinct().groupBy("season_id").agg(F.count(F.lit(1)).alias("_distinct"))
    pairs = (
        logs.where(F.col("player_id").isNotNull())
        .groupBy("season_id", "player_id", "game_id")
        .agg(F.countDistinct("scraped_at").alias("_fetches"))
        .groupBy("season_id")
        .agg(F.count(F.lit(1)).alias("player_games"), F.count_if(F.col("_fetches") > 1).alias("refetched"))
    )
    out = rows.join(distinct_rows, "season_id", "left").join(pairs, "season_id", "left")
    return out.select(
        "season_id", "rows", "null_ids", (F.col("rows") - F.col("_distinct")).alias("exact_repeats"),
        F.coalesce("player_games", F.lit(0)).alias("player_games"),
        F.coalesce("refetched", F.lit(0)).alias("refetched"),
        F.coalesce("player_games", F.lit(0)).alias("landed"),
    )


def game_log_failures(logs: DataFrame) -> DataFrame:
    """Every delivered row with ``reason``: the first failed check, or null when it passes."""
    team = F.col("team_abbreviation")
    m = F.col("matchup")
    home_prefix = F.concat(team, F.lit(" vs. "))
    away_prefix = F.concat(team, F.lit(" @ "))
    good_matchup = (m.startswith(home_prefix) & (F.length(m) > F.length(home_prefix))) | (
        m.startswith(away_prefix) & (F.length(m) > F.length(away_prefix))
    )
    date = F.try_to_date(F.col("game_date"), "yyyy-MM-dd")
    stats_missing = F.lit(False)
    for c in ("pts", "reb", "ast", "stl", "blk", "tov"):
        stats_missing = stats_missing | F.col(c).isNull()
    reason = (
        F.when(F.col("player_id").isNull(), "null_player_id")
        .when(date.isNull(), "bad_date")
        .when(stats_missing, "missing_stats")
        .when(~F.coalesce(F.col("wl").isin("W", "L"), F.lit(False)), "bad_result")
        .when(~F.coalesce(good_matchup, F.lit(False)), "bad_matchup")
        .when(F.year(date) != F.col("season_id"), "season_mismatch")
    )
    return logs.withColumn("reason", reason)


def validate_game_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine delivered rows unfit for scoring, with the first failed rule.

    Failing rows are written to their own table under the shared folder and
    read back. Passing rows are written, unchanged, to a table beside it.
    Both are narrow filters over the same scan.
    """
    checked = game_log_failures(tables.game_logs(spark, tables_dir))
    path = fresh_path(spark, "game_log_quarantine")
    checked.where(F.col("reason").isNotNull()).select("player_id", "game_id", "scraped_at", "reason").write.mode(
        "overwrite"
    ).parquet(path)
    checked.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(f"{path}-passed")
    return spark.read.parquet(path)


def player_form_trend(spark: SparkSession, tables_dir: str, landed_path: str | None = None) -> DataFrame:
    """Per player and season, the slope of the score over games, rising, falling or flat."""
    return form.form_trend(common.scored(spark, tables_dir, path=landed_path))


def score_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player-games whose score changed between the first and the latest fetch."""
    weights = common.weights(spark, tables_dir)
    return form.score_corrections(tables.game_logs(spark, tables_dir).withColumn("fantasy_pts", fantasy_points(weights)))


def game_results(spark: SparkSession, tables_dir: str, landed_path: str | None = None, path: str | None = None) -> DataFrame:
    """One settled result per game, written to ``path`` and read back."""
    path = path or fresh_path(spark, "games")
    games.game_results(common.landed(spark, tables_dir, landed_path)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def player_availability(spark: SparkSession, tables_dir: str, landed_path: str | None = None) -> DataFrame:
    """How many of their team's games each player missed between first and last appearance."""
    return games.player_availability(common.landed(spark, tables_dir, landed_path))

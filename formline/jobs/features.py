"""Jobs that land, score and build prior-games features from the stored game logs.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formline.functions.games import is_back_to_back, is_home, parse_game_date, season_of, win_flag
from formline.functions.scoring import check_rulebooks, fantasy_points, fantasy_points_from_map, rulebook_array
from formline.jobs import common
from formline.operators.columns import drop_incomplete as drop_incomplete_rows
from formline.operators.columns import drop_leaky_columns as drop_leaky
from formline.operators.sequence import PriorSpec, add_prior_features
from formline.operators.team import attach_team_form as attach_form
from formline.operators.team import distinct_team_games as team_games
from formline.operators.team import team_win_pct as win_pct
from formline.plans.audit import golden_changes
from formline.plans.golden import golden_all_rulebooks, golden_from_scored, golden_table
from formline.plans.opponents import opponent_strength
from formline.session import checkpointed, fresh_path
from formline.sources import tables
from formline.sources.csv import NULL_MARK, csv_scan, csv_sink
from formline.sources.landing import land_seasons, landed_rows, read_landed


def build_golden_table(
    spark: SparkSession, tables_dir: str, path: str | None = None, landed_path: str | None = None
) -> DataFrame:
    """Golden table under the default rulebook, written to ``path`` and read back.

    Scores, prior-games features and team form. Jobs that rate, train or predict
    read the stored table when they are given its path as ``golden_path``. Without
    a path, a new folder under the shared one is used.
    """
    path = path or fresh_path(spark, "golden_table")
    common.golden(spark, tables_dir, landed_path=landed_path).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def golden_changes_since(
    spark: SparkSession, tables_dir: str, as_of: str = "2025-10-15 00:00:00", golden_path: str | None = None, past_path: str | None = None
) -> DataFrame:
    """Every golden row that differs from the table as it stood at ``as_of``.

    The past table is built from the rows fetched until then and written to
    ``past_path``. The default time is the end of the 2025 season.
    """
    logs = tables.game_logs(spark, tables_dir).where(F.col("scraped_at") <= F.lit(as_of).cast("timestamp_ntz"))
    past_path = past_path or fresh_path(spark, "past_golden_table")
    golden_table(landed_rows(logs), common.weights(spark, tables_dir)).write.mode("overwrite").parquet(past_path)
    return golden_changes(spark.read.parquet(past_path), common.golden(spark, tables_dir, path=golden_path))


def golden_table_all_rulebooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The golden table under every stored rulebook, one row per rulebook and player-game."""
    return golden_all_rulebooks(
        common.landed(spark, tables_dir),
        tables.rulebooks(spark, tables_dir),
        size_probe=common.size_probe(spark, tables_dir),
        team_bound=common.team_date_bound(spark, tables_dir),
    )


def fantasy_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered row (repeats included) scored under the default rulebook."""
    w = common.weights(spark, tables_dir)
    logs = tables.game_logs(spark, tables_dir)
    return logs.select("player_id", "game_id", "scraped_at", fantasy_points(w).alias("fantasy_pts"))


def score_by_rulebook(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> DataFrame:
    """Landed games scored under each named rulebook (all by default)."""
    books = rulebook_array(check_rulebooks(tables.rulebooks(spark, tables_dir), names))
    return (
        common.landed(spark, tables_dir)
        .select("*", F.explode(books).alias("_book"))
        .select(
            "player_id", "game_id", F.col("_book.rulebook").alias("rulebook"),
            fantasy_points_from_map(F.col("_book.weights")).alias("fantasy_pts"),
        )
    )


def land_season_logs(
    spark: SparkSession,
    tables_dir: str,
    seasons: list[int] | None = None,
    overwrite: bool = True,
    path: str | None = None,
) -> DataFrame:
    """Land the delivered logs into the season-partitioned table at ``path`` and read it back.

    Delivered seasons replace stored ones, or are skipped without ``overwrite``;
    other stored seasons stay. Without a path, a new folder is used.
    """
    path = path or fresh_path(spark, "landed_logs")
    rows = landed_rows(tables.game_logs(spark, tables_dir), seasons)
    land_seasons(rows, path, overwrite=overwrite)
    cols = [f.name for f in tables.game_logs(spark, tables_dir).schema.fields]
    return read_landed(spark, path, cols)


def min_games_filter(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Landed rows of players with at least ``n`` landed rows over all seasons."""
    rows = common.landed(spark, tables_dir).select("player_id", "game_id", "season_id")
    counts = rows.groupBy("player_id").count().where(F.col("count") >= n).select("player_id")
    return rows.join(counts, "player_id", "left_semi")


def days_rest(spark: SparkSession, tables_dir: str, landed_path: str | None = None) -> DataFrame:
    """Days since each player's previous landed game (7 for the first), and the back-to-back flag."""
    spec = PriorSpec(value=None, season=None, rest_col="days_rest")
    out = add_prior_features(common.landed(spark, tables_dir, landed_path), spec, size_probe=common.size_probe(spark, tables_dir))
    return out.select("player_id", "game_id", "days_rest", is_back_to_back("days_rest").alias("is_back_to_back"))


def _scored_features(spark: SparkSession, tables_dir: str, spec: PriorSpec, landed_path: str | None) -> DataFrame:
    return add_prior_features(common.scored(spark, tables_dir, path=landed_path), spec, size_probe=common.size_probe(spark, tables_dir))


def rolling_mean_prior(spark: SparkSession, tables_dir: str, landed_path: str | None = None) -> DataFrame:
    """Mean score of up to 3 and up to 10 earlier games per player, crossing seasons."""
    spec = PriorSpec(season=None, rolling={3: "fpts_3g_avg", 10: "fpts_10g_avg"})
    return _scored_features(spark, tables_dir, spec, landed_path).select("player_id", "game_id", "fpts_3g_avg", "fpts_10g_avg")


def season_mean_prior(spark: SparkSession, tables_dir: str, landed_path: str | None = None) -> DataFrame:
    """Mean score of the player's earlier games in the same calendar season."""
    spec = PriorSpec(season_col="fpts_season_avg")
    return _scored_features(spark, tables_dir, spec, landed_path).select("player_id", "game_id", "season", "fpts_season_avg")


def history_mean_prior(spark: SparkSession, tables_dir: str, landed_path: str | None = None) -> DataFrame:
    """Mean score of all the player's earlier games, with no season reset."""
    spec = PriorSpec(season=None, history_col="history_avg")
    return _scored_features(spark, tables_dir, spec, landed_path).select("player_id", "game_id", "history_avg")


def last_game(spark: SparkSession, tables_dir: str, landed_path: str | None = None) -> DataFrame:
    """The player's previous score, crossing seasons."""
    spec = PriorSpec(season=None, last_col="last_score")
    return _scored_features(spark, tables_dir, spec, landed_path).select("player_id", "game_id", "last_score")


def distinct_team_games(spark: SparkSession, tables_dir: str, landed_path: str | None = None) -> DataFrame:
    """Distinct team results per date and season from landed rows."""
    return team_games(common.landed(spark, tables_dir, landed_path))


def team_win_pct(spark: SparkSession, tables_dir: str, landed_path: str | None = None) -> DataFrame:
    """Each team's share of earlier same-season games won, per team and date."""
    return win_pct(team_games(common.landed(spark, tables_dir, landed_path)))


def attach_team_form(spark: SparkSession, tables_dir: str, landed_path: str | None = None) -> DataFrame:
    """Every landed row with its team's prior same-season win rate."""
    rows = common.landed(spark, tables_dir, landed_path)
    form = win_pct(team_games(rows))
    out = attach_form(rows, form, bound=common.team_date_bound(spark, tables_dir))
    return out.select("player_id", "game_id", "team_abbreviation", "game_date", "team_win_pct")


def games_per_player(spark: SparkSession, tables_dir: str, landed_path: str | None = None) -> DataFrame:
    """Landed games per player over all seasons."""
    return common.landed(spark, tables_dir, landed_path).groupBy("player_id").agg(F.count(F.lit(1)).alias("games"))


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered rows with all six scoring stats present (three-pointers may be missing)."""
    rows = drop_incomplete_rows(tables.game_logs(spark, tables_dir))
    return rows.select("player_id", "game_id", "scraped_at", "pts")


def drop_leaky_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows without in-game statistics and outcome metadata."""
    return drop_leaky(common.landed(spark, tables_dir))


def chronological_order(spark: SparkSession, tables_dir: str, limit: int | None = 5) -> DataFrame:
    """Landed games sorted by player, date and game (nulls last); a preview of ``limit`` rows."""
    rows = common.landed(spark, tables_dir).select("player_id", "game_date", "game_id", "matchup", "pts")
    ordered = rows.orderBy(
        F.col("player_id").asc_nulls_last(), F.col("game_date").asc_nulls_last(), F.col("game_id").asc_nulls_last()
    )
    return ordered.limit(limit) if limit is not None else ordered


def opponent_strength_features(spark: SparkSession, tables_dir: str, landed_path: str | None = None) -> DataFrame:
    """Every golden row's opponent: points it allowed and games it won before that game."""
    columns = ["player_id", "player_name", "team_abbreviation", "game_id", "game_date", "season_id", "season", "matchup", "wl", "fantasy_pts"]
    # Stored once: the golden table, the points allowed and the team records all read these rows.
    scored = checkpointed(common.scored(spark, tables_dir, path=landed_path).select(*columns))
    return opponent_strength(golden_from_scored(scored), scored)


def top_performances(spark: SparkSession, tables_dir: str, k: int = 10, landed_path: str | None = None) -> DataFrame:
    """The ``k`` highest single-game scores with name, date and matchup, ranked 1..k."""
    rows = common.scored(spark, tables_dir, path=landed_path).where(F.col("fantasy_pts").isNotNull())
    top = rows.orderBy(
        F.col("fantasy_pts").desc(), F.col("game_date").asc(), F.col("player_id").asc(), F.col("game_id").asc()
    ).limit(k)
    # ``top`` holds at most k rows, so a global window over it is a k-row sort.
    w = Window.orderBy(F.col("fantasy_pts").desc(), "game_date", "player_id", "game_id")
    return top.select(
        F.row_number().over(w).alias("rank"), "player_id", "player_name", "game_date", "matchup", "fantasy_pts"
    )


def parse_game_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered row's date text as a date, with the calendar season."""
    logs = tables.game_logs(spark, tables_dir)
    d = parse_game_date("game_date")
    return logs.select("player_id", "game_id", d.alias("game_date"), season_of(d).alias("season"), "season_id")


def season_of_job(spark: SparkSession, tables_dir: str, landed_path: str | None = None) -> DataFrame:
    """Calendar season of each landed game beside its landing season id."""
    rows = common.landed(spark, tables_dir, landed_path)
    season = season_of("game_date")
    return rows.select(
        "player_id", "game_id", "season_id", season.alias("season"), (season != F.col("season_id")).alias("mismatch")
    )


def is_home_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home flag of every delivered row from its matchup text."""
    logs = tables.game_logs(spark, tables_dir)
    return logs.select("player_id", "game_id", "matchup", is_home("matchup").alias("is_home"))


def win_flag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0/1 win flag of every delivered row."""
    logs = tables.game_logs(spark, tables_dir)
    return logs.select("player_id", "game_id", "wl", win_flag("wl").alias("win_flag"))


def export_golden_csv(
    spark: SparkSession, tables_dir: str, path: str | None = None, golden_path: str | None = None
) -> DataFrame:
    """Write the golden table as headed CSV to ``path`` (replacing earlier output) and read it back."""
    golden = common.golden(spark, tables_dir, path=golden_path)
    path = path or fresh_path(spark, "golden_csv")
    csv_sink(golden, path, null_value=NULL_MARK)
    back = csv_scan(spark, path, schema=golden.schema, multiline=True, null_value=NULL_MARK)
    return back.select(
        "player_id", "player_name", "game_id", "game_date", "fantasy_pts", "fpts_3g_avg", "team_win_pct"
    )

"""Shared inputs of the jobs: landed logs, scored logs and the golden table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formline.functions.games import season_of
from formline.functions.scoring import DEFAULT_RULEBOOK, fantasy_points, rulebook_weights
from formline.plans.golden import golden_table
from formline.sources import tables
from formline.sources.landing import landed_rows, stored_rows


def landed(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Game logs as landed: one row per player-game, latest fetch, ``game_date`` a date.

    Reads the landed table stored at ``path``, and of it only the columns that the
    caller uses; without a path, the delivered logs are landed on the way. There
    every column takes part in the choice between exactly tied fetches, so all
    jobs agree on which fetch of a player-game was landed.
    """
    if path is not None:
        return stored_rows(spark, path)
    return landed_rows(tables.game_logs(spark, tables_dir))


def weights(spark: SparkSession, tables_dir: str, name: str = DEFAULT_RULEBOOK) -> dict[str, float]:
    return rulebook_weights(tables.rulebooks(spark, tables_dir), name)


def scored(spark: SparkSession, tables_dir: str, rulebook: str = DEFAULT_RULEBOOK, path: str | None = None) -> DataFrame:
    """Landed rows with ``fantasy_pts`` and calendar ``season``."""
    w = weights(spark, tables_dir, rulebook)
    return (
        landed(spark, tables_dir, path)
        .withColumn("fantasy_pts", fantasy_points(w))
        .withColumn("season", season_of("game_date"))
    )


def size_probe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw player ids: an upper bound of landed rows per player, cheap to count."""
    return tables.game_logs(spark, tables_dir).select("player_id")


def team_date_bound(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw team-dates: at least as many rows as any team-form table."""
    return tables.game_logs(spark, tables_dir).select("team_abbreviation", "game_date").distinct()


def golden(
    spark: SparkSession,
    tables_dir: str,
    rulebook: str = DEFAULT_RULEBOOK,
    path: str | None = None,
    landed_path: str | None = None,
) -> DataFrame:
    """The golden table stored at ``path``; without a path, built anew under ``rulebook`` from landed rows."""
    if path is not None:
        return spark.read.parquet(path)
    return golden_table(
        landed(spark, tables_dir, landed_path),
        weights(spark, tables_dir, rulebook),
        size_probe=size_probe(spark, tables_dir),
        team_bound=team_date_bound(spark, tables_dir),
    )

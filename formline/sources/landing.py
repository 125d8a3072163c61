"""Landing delivered game logs into a season-partitioned table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.functions.games import parse_game_date
from formline.operators.dedup import FETCH_ORDER, latest_fetch
from formline.session import checkpointed

SEASON_COLUMN = "season_id"


def landed_rows(logs: DataFrame, seasons: Iterable[int] | None = None) -> DataFrame:
    """Delivered rows as they are landed: one per player-game, latest fetch winning.

    Rows without a player id are not landed; ``game_date`` becomes a date. The
    season filter is applied before the aggregation, so it reaches the scan.
    """
    rows = logs.where(F.col("player_id").isNotNull())
    if seasons is not None:
        rows = rows.where(F.col(SEASON_COLUMN).isin([int(s) for s in seasons]))
    landed = latest_fetch(rows)
    return landed.withColumn("game_date", parse_game_date("game_date"))


def _stored_seasons(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path).select(SEASON_COLUMN).distinct()
    except Exception as exc:  # no table stored yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def land_seasons(
    rows: DataFrame,
    path: str,
    overwrite: bool = True,
) -> None:
    """Write landed rows to ``path``, partitioned by ``season_id``.

    Only the delivered seasons' partitions are touched (dynamic partition
    overwrite), so other stored seasons stay and a season with no delivered
    rows is left alone. With ``overwrite=False`` delivered seasons already
    stored are skipped (a left-anti join on the stored season ids) and only
    new seasons are added. Re-running on the same input rewrites the same
    partitions with the same rows, so a run that stopped part-way is repaired
    by running it again. Each task writes its own rows, which are not shuffled again.
    """
    spark = rows.sparkSession
    to_write = rows
    if not overwrite:
        stored = _stored_seasons(spark, path)
        if stored is not None:
            to_write = rows.join(F.broadcast(stored), SEASON_COLUMN, "left_anti")
    to_write.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(SEASON_COLUMN).parquet(path)


def read_landed(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """The landed table, one row per player-game, with the partition column first.

    Merged deliveries lie beside the rows they supersede, possibly in another
    season, so the latest fetch of each player-game is chosen here.
    """
    df = spark.read.parquet(path)
    rows = df.select(SEASON_COLUMN, *[c for c in df.columns if c != SEASON_COLUMN])
    latest = latest_fetch(rows, order=[c for c in FETCH_ORDER if c in df.columns])
    return latest.select(*columns) if columns else latest


def stored_rows(spark: SparkSession, path: str) -> DataFrame:
    """The landed table at ``path`` as it is stored, without choosing among fetches.

    That is one row per player-game after :func:`land_seasons` and :func:`compact_landed`,
    and lets a scan read only the columns in use. After merges, compact the table
    first or use :func:`read_landed`.
    """
    return spark.read.parquet(path)


def compact_landed(spark: SparkSession, path: str) -> None:
    """Rewrite the seasons of the landed table that hold superseded rows.

    Rows are chosen over all seasons, since a merged fetch may lie in another season
    than the row it supersedes, and stored before their old files are replaced. A run that
    stopped part-way leaves rows that :func:`read_landed` still tells apart.
    """
    stored = spark.read.parquet(path)
    latest = read_landed(spark, path)
    kept = latest.groupBy(SEASON_COLUMN).agg(F.count("*").alias("kept"))
    held = stored.groupBy(SEASON_COLUMN).agg(F.count("*").alias("held"))
    # A season whose rows were all superseded keeps its files, and readers choose among them.
    crowded = held.join(kept, SEASON_COLUMN).where("held > kept").select(SEASON_COLUMN)
    rewritten = checkpointed(latest.join(F.broadcast(crowded), SEASON_COLUMN, "left_semi"))
    land_seasons(rewritten, path)


def stamp_provenance(df: DataFrame, season: int, at, season_col: str = "batch_season", at_col: str = "batch_at") -> DataFrame:
    """Add a fetch time and a season id, the same on every row of the batch.

    The time is kept as given, whatever the session's time zone.
    """
    return df.withColumns(
        {season_col: F.lit(int(season)).cast("int"), at_col: F.lit(str(at)).cast("timestamp_ntz")}
    )


def upsert_landed(path: str, batch: DataFrame) -> None:
    """Merge delivered rows into the landed table at ``path``, the latest fetch winning.

    The rows are appended, and :func:`read_landed` chooses among the fetches of a
    player-game. So a merge costs as much as its batch, a player-game may change
    its season, and nothing stored is ever removed: a merge that was stopped
    part-way is repaired by running it again, and a repeated one changes no
    result. ``land_seasons(read_landed(spark, path), new_path)`` writes the table
    without superseded rows.
    """
    landed_rows(batch).write.mode("append").partitionBy(SEASON_COLUMN).parquet(path)

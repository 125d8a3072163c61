"""Link second-league player names to first-league player ids.

Hand-made overrides come first: a listed source name takes its given target
with score 100. Every other source name takes the roster name with the highest
token-sort similarity, accepted at a rounded score of 85 or more. The target
id is the smallest player id carrying the target name; targets not on the
roster are dropped. Equal ratios go to the smallest player id, then name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.functions.text import trim_names
from formline.operators.matching import ACCEPT_RATIO, ACCEPT_SCORE, best_matches
from formline.session import checkpointed

ROSTER_SEASON = 2025


def roster(logs: DataFrame, season: int | None = ROSTER_SEASON) -> DataFrame:
    """Distinct ``(player_name, player_id)`` of the roster season, both present, names as stored."""
    rows = logs if season is None else logs.where(F.col("season_id") == F.lit(season))
    return rows.where(F.col("player_name").isNotNull() & F.col("player_id").isNotNull()).select(
        "player_name", "player_id"
    ).distinct()


def source_names(league: DataFrame, col: str = "player") -> DataFrame:
    """Distinct trimmed, non-empty second-league names as ``source_name``."""
    names = league.select(trim_names(col).alias("source_name")).distinct()
    return names.where(F.col("source_name").isNotNull() & (F.col("source_name") != ""))


def manual_overrides(sources: DataFrame, overrides: DataFrame) -> DataFrame:
    """Overridden sources: their given target (the smallest, if several), score 100, method 'Manual'."""
    o = overrides.groupBy("source_name").agg(F.min("target_name").alias("target_name"))
    return sources.join(o, "source_name").select(
        "source_name", "target_name", F.lit(100).alias("match_score"), F.lit("Manual").alias("method")
    )


def resolve_ids(matches: DataFrame, roster_df: DataFrame) -> DataFrame:
    """Add ``target_id``: the smallest roster id whose name equals ``target_name`` exactly.

    Matches whose target is on no roster row are dropped.
    """
    ids = roster_df.groupBy("player_name").agg(F.min("player_id").alias("target_id"))
    return matches.join(ids.withColumnRenamed("player_name", "target_name"), "target_name")


def best_candidates(sources: DataFrame, roster_df: DataFrame, floor: float | None = None) -> DataFrame:
    """Per source name, the roster name and id with the highest similarity (ties: id, then name)."""
    return best_matches(
        sources, roster_df, "source_name", ["player_name", "player_id"], ["player_id", "player_name"],
        "player_name", floor=floor,
    )


def confidence_gate(best: DataFrame, accept: int = ACCEPT_SCORE) -> DataFrame:
    """Add ``accepted``: true when the rounded score is at least ``accept``."""
    return best.withColumn("accepted", F.coalesce(F.col("match_score") >= F.lit(accept), F.lit(False)))


def player_map(league: DataFrame, logs: DataFrame, overrides: DataFrame, season: int = ROSTER_SEASON) -> DataFrame:
    """The crosswalk ``(source_name, target_name, target_id, match_score, method)``.

    Fuzzy candidates are searched only at the acceptance threshold, which the
    pruned join answers exactly; rejected names are reported by
    :func:`unmatched_report`.
    """
    r = checkpointed(roster(logs, season))
    src = source_names(league)
    manual = manual_overrides(src, overrides)
    rest = src.join(manual.select("source_name"), "source_name", "left_anti")
    fuzzy = best_candidates(rest, r, floor=ACCEPT_RATIO).where(F.col("match_score") >= F.lit(ACCEPT_SCORE))
    fuzzy = fuzzy.select(
        "source_name", F.col("player_name").alias("target_name"), "match_score", F.lit("Fuzzy").alias("method")
    )
    matches = manual.unionByName(fuzzy)
    return resolve_ids(matches, r).select("source_name", "target_name", "target_id", "match_score", "method")


def unmatched_report(
    league: DataFrame,
    logs: DataFrame,
    overrides: DataFrame,
    season: int = ROSTER_SEASON,
    crosswalk: DataFrame | None = None,
) -> DataFrame:
    """Source names left unlinked, with their best roster candidate and its score.

    ``crosswalk`` is the already computed :func:`player_map` (for example read
    back from where it was written); without it the map is derived again.
    """
    r = checkpointed(roster(logs, season))
    src = source_names(league)
    if crosswalk is None:
        crosswalk = player_map(league, logs, overrides, season)
    linked = crosswalk.select("source_name")
    rest = src.join(linked, "source_name", "left_anti")
    return best_candidates(rest, r).select(
        "source_name", F.col("player_name").alias("best_name"), F.col("player_id").alias("best_id"), "match_score"
    )


def player_map_with_report(
    league: DataFrame, logs: DataFrame, overrides: DataFrame, season: int = ROSTER_SEASON
) -> tuple[DataFrame, DataFrame]:
    """The crosswalk of :func:`player_map` and the report of :func:`unmatched_report`, from one search.

    Every source name not linked by an override is searched once without a
    score floor; accepted names go to the crosswalk and the rest, with their
    best candidate, to the report. When both are wanted this is less work than
    the pruned crosswalk followed by a search for the names it left out.
    """
    r = checkpointed(roster(logs, season))
    src = source_names(league)
    manual = manual_overrides(src, overrides)
    linked_manual = resolve_ids(manual, r)
    searched = src.join(linked_manual.select("source_name"), "source_name", "left_anti")
    best = checkpointed(best_candidates(searched, r))
    overridden = manual.select("source_name")
    fuzzy = (
        best.join(overridden, "source_name", "left_anti")
        .where(F.col("match_score") >= F.lit(ACCEPT_SCORE))
        .select("source_name", F.col("player_name").alias("target_name"), "match_score", F.lit("Fuzzy").alias("method"))
    )
    crosswalk = linked_manual.unionByName(resolve_ids(fuzzy, r)).select(
        "source_name", "target_name", "target_id", "match_score", "method"
    )
    report = best.join(crosswalk.select("source_name"), "source_name", "left_anti").select(
        "source_name", F.col("player_name").alias("best_name"), F.col("player_id").alias("best_id"), "match_score"
    )
    return crosswalk, report

"""Second-league stats: standard names, trimmed player names, per-game values.

A season's table holds either per-game averages or season totals. A season
is read as totals when the mean of its non-null points exceeds 40; its
scoring stats are then divided by games played.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.functions.text import trim_names
from formline.operators.columns import rename_columns

#: Source header to standard name.
LEAGUE_RENAMES = {"player": "player_name", "gp": "games_played", "turnovers": "tov", "three_pm": "fg3m"}
#: Scoring stats that get a per-game value, by standard name.
PER_GAME_STATS = ("pts", "reb", "ast", "stl", "blk", "tov", "fg3m")
#: Mean points above which a season's table holds totals.
TOTALS_THRESHOLD = 40.0

NORMALIZED_COLUMNS = [
    "rk", "player_name", "games_played", "min", "pts", "fgm", "fga", "fg_pct", "fg3m", "three_pa", "three_pct",
    "ftm", "fta", "ft_pct", "off_reb", "def_reb", "reb", "ast", "stl", "blk", "tov", "pf", "scraped_at",
    "season_id", "is_totals",
] + [f"{s}_per_game" for s in PER_GAME_STATS]


def rename_league_columns(df: DataFrame) -> DataFrame:
    """Standard names for the source headers; absent ones are ignored, case is not significant."""
    return rename_columns(df, LEAGUE_RENAMES, ignore_case=True)


def season_totals_flags(df: DataFrame, season: str = "season_id", points: str = "pts") -> DataFrame:
    """``(season, is_totals)``: one row per season, from a partial aggregate."""
    return df.groupBy(season).agg(
        F.coalesce(F.avg(points) > F.lit(TOTALS_THRESHOLD), F.lit(False)).alias("is_totals")
    )


def per_game_values(
    df: DataFrame,
    stats: dict[str, str],
    games: str,
    season: str = "season_id",
    points: str = "pts",
    null_without_games: bool = True,
) -> DataFrame:
    """Add ``is_totals`` and a ``<name>_per_game`` column for each ``{name: source column}``.

    The per-season flags are a handful of rows, joined back by broadcast;
    :func:`with_per_game` tells how values follow from them.
    """
    flags = F.broadcast(season_totals_flags(df, season, points))
    out = df.join(flags, season, "left").withColumn("is_totals", F.coalesce("is_totals", F.lit(False)))
    return with_per_game(out, stats, games, null_without_games)


def with_per_game(df: DataFrame, stats: dict[str, str], games: str, null_without_games: bool = True) -> DataFrame:
    """Add a ``<name>_per_game`` column for each ``{name: source column}`` to rows that have ``is_totals``.

    A stat is divided by ``games`` where ``is_totals`` holds and copied otherwise;
    null stays null. Zero or missing games give null when dividing, and with
    ``null_without_games`` also when copying.
    """
    g = F.col(games)
    no_games = g.isNull() | (g == 0)
    cols = {}
    for name, src in stats.items():
        v = F.col(src).cast("double")
        divided = F.when(~no_games, v / g)
        copied = F.when(~no_games, v) if null_without_games else v
        cols[f"{name}_per_game"] = F.when(F.col("is_totals"), divided).otherwise(copied)
    return df.withColumns(cols)


def normalize_league_stats(raw: DataFrame) -> DataFrame:
    """Renamed columns, trimmed names, totals flag and per-game values; one row per input row."""
    renamed = rename_league_columns(raw).withColumn("player_name", trim_names("player_name"))
    out = per_game_values(renamed, {s: s for s in PER_GAME_STATS}, "games_played")
    return out.select(*[c for c in NORMALIZED_COLUMNS if c in out.columns])


def league_failures(raw: DataFrame, stats: Sequence[str] = ("pts", "reb", "ast", "stl", "blk", "turnovers", "three_pm")) -> DataFrame:
    """Every landed league row with ``reason``: the first failed check, or null."""
    name = trim_names("player")
    negative = F.lit(False)
    for c in stats:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    bad_pct = F.lit(False)
    for c in ("fg_pct", "three_pct", "ft_pct"):
        bad_pct = bad_pct | F.coalesce((F.col(c) < 0) | (F.col(c) > 100), F.lit(False))
    reason = (
        F.when(name.isNull() | (name == ""), "empty_name")
        .when(F.col("gp").isNull() | (F.col("gp") <= 0), "bad_games")
        .when(F.col("pts").isNull(), "missing_points")
        .when(negative, "negative_stat")
        .when(bad_pct, "bad_percent")
    )
    return raw.withColumn("reason", reason)

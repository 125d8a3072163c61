"""Declared schemas of the stored tables.

Reads use these instead of inference, so a file with a missing or reordered
column is aligned by name and never silently mis-typed.
"""

from __future__ import annotations

from pyspark.sql import types as T

_LONG = T.LongType()
_INT = T.IntegerType()
_DOUBLE = T.DoubleType()
_STRING = T.StringType()
_TS = T.TimestampNTZType()

#: Game logs as delivered by the stats feed: one row per player and game.
GAME_LOGS = T.StructType(
    [
        T.StructField("season_id", _INT),
        T.StructField("player_id", _LONG),
        T.StructField("player_name", _STRING),
        T.StructField("team_id", _LONG),
        T.StructField("team_abbreviation", _STRING),
        T.StructField("team_name", _STRING),
        T.StructField("game_id", _LONG),
        T.StructField("game_date", _STRING),
        T.StructField("matchup", _STRING),
        T.StructField("wl", _STRING),
        T.StructField("min", _DOUBLE),
        T.StructField("fgm", _LONG),
        T.StructField("fga", _LONG),
        T.StructField("fg_pct", _DOUBLE),
        T.StructField("fg3m", _LONG),
        T.StructField("fg3a", _LONG),
        T.StructField("fg3_pct", _DOUBLE),
        T.StructField("ftm", _LONG),
        T.StructField("fta", _LONG),
        T.StructField("ft_pct", _DOUBLE),
        T.StructField("oreb", _LONG),
        T.StructField("dreb", _LONG),
        T.StructField("reb", _LONG),
        T.StructField("ast", _LONG),
        T.StructField("stl", _LONG),
        T.StructField("blk", _LONG),
        T.StructField("tov", _LONG),
        T.StructField("pf", _LONG),
        T.StructField("pts", _LONG),
        T.StructField("plus_minus", _LONG),
        T.StructField("video_available", _INT),
        T.StructField("scraped_at", _TS),
    ]
)

#: Second league's per-player season table as scraped.
LEAGUE_STATS = T.StructType(
    [T.StructField("rk", _LONG), T.StructField("player", _STRING), T.StructField("gp", _LONG)]
    + [
        T.StructField(name, _DOUBLE)
        for name in (
            "min", "pts", "fgm", "fga", "fg_pct", "three_pm", "three_pa", "three_pct",
            "ftm", "fta", "ft_pct", "off_reb", "def_reb", "reb", "ast", "stl", "blk",
            "turnovers", "pf",
        )
    ]
    + [T.StructField("scraped_at", _TS), T.StructField("season_id", _INT)]
)

#: Raw stored web pages of the second league's archive.
STAT_PAGES = T.StructType(
    [
        T.StructField("page_id", _LONG),
        T.StructField("url", _STRING),
        T.StructField("season_id", _INT),
        T.StructField("fetched_at", _TS),
        T.StructField("html", _STRING),
    ]
)

#: Hand-made links from second-league names to first-league names.
NAME_OVERRIDES = T.StructType(
    [T.StructField("source_name", _STRING), T.StructField("target_name", _STRING)]
)

#: Scoring systems: upper-case stat name to points per unit.
RULEBOOKS = T.StructType(
    [
        T.StructField("name", _STRING),
        T.StructField("description", _STRING),
        T.StructField("weights", T.MapType(_STRING, _DOUBLE)),
    ]
)

TABLES = {
    "game_logs": GAME_LOGS,
    "league_stats": LEAGUE_STATS,
    "stat_pages": STAT_PAGES,
    "name_overrides": NAME_OVERRIDES,
    "rulebooks": RULEBOOKS,
}

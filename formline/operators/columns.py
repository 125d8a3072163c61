"""Column-set operators: leaky-column removal, incomplete-row drops, renames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: In-game statistics and metadata that would leak a game's outcome into its features.
LEAKY_COLUMNS = (
    "min", "fgm", "fga", "fg_pct", "fg3m", "fg3a", "fg3_pct", "ftm", "fta", "ft_pct",
    "oreb", "dreb", "reb", "ast", "stl", "blk", "tov", "pf", "pts", "plus_minus",
    "wl", "video_available", "team_id", "team_name", "scraped_at",
)

#: The counting stats a score needs; three-pointers made may be missing.
SCORING_COLUMNS = ("pts", "reb", "ast", "stl", "blk", "tov")


def drop_leaky_columns(df: DataFrame, columns: Sequence[str] = LEAKY_COLUMNS) -> DataFrame:
    """Remove the listed columns where present; absent names are ignored."""
    present = [c for c in columns if c in df.columns]
    return df.drop(*present)


def drop_incomplete(df: DataFrame, subset: Sequence[str] = SCORING_COLUMNS) -> DataFrame:
    """Drop rows where any of ``subset`` is null."""
    return df.dropna(how="any", subset=list(subset))


def rename_columns(df: DataFrame, mapping: Mapping[str, str], ignore_case: bool = False) -> DataFrame:
    """Rename columns by ``mapping``; names not present are ignored, order is kept."""
    lookup = {k.lower(): v for k, v in mapping.items()} if ignore_case else dict(mapping)
    out = []
    for c in df.columns:
        new = lookup.get(c.lower() if ignore_case else c)
        out.append(F.col(f"`{c}`").alias(new) if new else F.col(f"`{c}`"))
    return df.select(*out)

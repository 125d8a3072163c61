"""Team results and each team's record going into a date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formline.functions.games import season_of, win_flag
from formline.session import DEFAULT_BROADCAST_ROWS


def distinct_team_games(
    rows: DataFrame, team: str = "team_abbreviation", date: str = "game_date", result: str = "wl"
) -> DataFrame:
    """Distinct ``(team, date, result, season)`` of player rows, with a 0/1 ``win_flag``.

    ``result`` is kept as stored (case kept, null a value of its own). The
    distinct is a partial aggregate, so player rows collapse map-side.
    """
    return (
        rows.select(team, date, result)
        .distinct()
        .withColumn("season", season_of(date))
        .withColumn("win_flag", win_flag(result))
        .select(team, date, result, "season", "win_flag")
    )


def team_win_pct(
    team_games: DataFrame, team: str = "team_abbreviation", date: str = "game_date"
) -> DataFrame:
    """Per ``(team, date)``: the share of that team's same-season games on earlier dates won.

    0.0 when the team has no earlier game that season. The window runs over one
    row per team and date, a table bounded by teams times calendar days.
    """
    per_date = team_games.groupBy(team, "season", date).agg(
        F.count(F.lit(1)).alias("_games"), F.sum("win_flag").alias("_wins")
    )
    before = Window.partitionBy(team, "season").orderBy(date).rowsBetween(Window.unboundedPreceding, -1)
    pct = F.sum("_wins").over(before) / F.sum("_games").over(before)
    return per_date.select(team, date, "season", F.coalesce(pct, F.lit(0.0)).alias("team_win_pct"))


def attach_team_form(
    rows: DataFrame,
    form: DataFrame,
    team: str = "team_abbreviation",
    date: str = "game_date",
    bound: DataFrame | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join ``team_win_pct`` onto player rows by team and date (null-safe on team).

    ``form`` has one row per team and date. It is broadcast only when
    ``bound``, a frame with at least as many rows (for example the distinct
    team-dates of the raw input), is counted and found small; otherwise the
    join is a shuffle join, which adaptive execution can still convert or
    split for skew.
    """
    right = form.select(F.col(team).alias("_team"), F.col(date).alias("_date"), "team_win_pct")
    if bound is not None and bound.count() <= max_broadcast_rows:
        right = F.broadcast(right)
    cond = F.col(team).eqNullSafe(F.col("_team")) & (F.col(date) == F.col("_date"))
    return rows.join(right, cond, "left").drop("_team", "_date")

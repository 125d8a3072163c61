"""One result per game from its player rows, and who missed which games."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Two teams without white space in them, the home team first or last.
HOME_FIRST, HOME_LAST = r"^(\S+) vs\.? (\S+)$", r"^(\S+) @ (\S+)$"
#: Box-score columns of which one must be filled for a player to have appeared.
APPEARANCE = ("min", "pts", "reb", "ast", "stl", "blk", "tov")


def claims(matchup: str = "matchup", result: str = "wl") -> dict[str, Column]:
    """What a player row says about its game: ``home_team``, ``away_team`` and ``winner``, null where it says nothing."""
    text, won = F.col(matchup), F.upper(result)

    def part(pattern: str, group: int) -> Column:
        return F.when(F.rlike(text, F.lit(pattern)), F.regexp_extract(text, pattern, group))

    own = F.coalesce(part(HOME_FIRST, 1), part(HOME_LAST, 1))
    other = F.coalesce(part(HOME_FIRST, 2), part(HOME_LAST, 2))
    return {
        "home_team": F.coalesce(part(HOME_FIRST, 1), part(HOME_LAST, 2)),
        "away_team": F.coalesce(part(HOME_FIRST, 2), part(HOME_LAST, 1)),
        "winner": F.when(won == "W", own).when(won == "L", other),
    }


def game_results(landed: DataFrame) -> DataFrame:
    """Per game: date, home team, away team and winner as most of its rows have them, and the rows that disagree.

    Ties go to the smallest value. Rows that say the same are counted together before
    the shuffle, so a game with very many rows costs no more than others.
    """
    settled = ("game_date", "home_team", "away_team", "winner")
    said = landed.withColumns(claims()).groupBy("game_id", *settled).agg(F.count("*").alias("rows"))
    votes = said.select("game_id", "rows", F.explode(F.array(*(F.struct(F.lit(c).alias("what"), F.col(c).cast("string").alias("value")) for c in settled))).alias("vote"))
    counted = votes.where("vote.value is not null").groupBy("game_id", "vote.what", "vote.value").agg(F.sum("rows").alias("rows"))
    first = {c: F.min(F.when(F.col("what") == c, F.struct(-F.col("rows"), "value")))["value"].alias(f"_{c}") for c in settled}
    chosen = counted.groupBy("game_id").agg(*first.values()).withColumnRenamed("game_id", "_game")
    differs = F.lit(False)
    for c in settled:
        differs = differs | F.coalesce(F.col(c).cast("string") != F.col(f"_{c}"), F.lit(False))
    joined = said.join(chosen, F.col("game_id").eqNullSafe(F.col("_game")), "left")
    totals = joined.groupBy("game_id", *(f"_{c}" for c in settled)).agg(
        F.sum("rows").alias("player_rows"), F.sum(F.when(differs, F.col("rows")).otherwise(0)).alias("conflicting_rows")
    )
    return totals.select("game_id", F.col("_game_date").cast("date").alias("game_date"), *(F.col(f"_{c}").alias(c) for c in settled[1:]), "player_rows", "conflicting_rows")


def player_availability(landed: DataFrame) -> DataFrame:
    """Per player, season and team: the team's games from first to last appearance, those missed, and the longest absence.

    A team's games of a season are numbered once, and absences are gaps between the
    numbers of a player's games, so no row is made for a missed game.
    """
    rows = landed.withColumn("season", F.year("game_date"))
    team = ["team_abbreviation", "season"]
    games = rows.select(*team, "game_date", "game_id").distinct()
    numbered = games.withColumn("number", F.row_number().over(Window.partitionBy(*team).orderBy("game_date", "game_id")))
    appeared = rows.where(F.coalesce(*(F.col(c).cast("double") for c in APPEARANCE)).isNotNull())
    played = appeared.select("player_id", *team, "game_date", "game_id").distinct().join(numbered, [*team, "game_date", "game_id"])
    before = F.lag("number").over(Window.partitionBy("player_id", *team).orderBy("number"))
    gaps = played.withColumn("gap", F.coalesce(F.col("number") - before - 1, F.lit(0)))
    counted = gaps.groupBy("player_id", "season", "team_abbreviation").agg(
        (F.max("number") - F.min("number") + 1).cast("long").alias("team_games"),
        F.count("*").alias("played"),
        F.max("gap").cast("long").alias("longest_absence"),
    )
    return counted.select(
        "player_id", "season", "team_abbreviation", "team_games", "played", (F.col("team_games") - F.col("played")).alias("missed"), "longest_absence"
    )

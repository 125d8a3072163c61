"""Column functions over game-log fields: dates, seasons and 0/1 flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GAME_DATE_FORMAT = "yyyy-MM-dd"
#: Text that marks a home game in the matchup column (matched literally).
HOME_MARKER = " vs. "


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_game_date(c: str | Column, fmt: str = GAME_DATE_FORMAT) -> Column:
    """Date text to ``DATE``; null stays null and malformed text fails the job.

    The failure does not depend on the session's ANSI setting.
    """
    text = _col(c)
    parsed = F.try_to_date(text, fmt)
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("invalid game date: "), text)),
    ).otherwise(parsed)


def season_of(date: str | Column) -> Column:
    """Calendar season of a game date, independent of the landing season id."""
    return F.year(_col(date))


def is_home(matchup: str | Column) -> Column:
    """1 when the matchup text contains the literal home marker, else 0 (null included)."""
    return F.when(F.coalesce(F.contains(_col(matchup), F.lit(HOME_MARKER)), F.lit(False)), 1).otherwise(0)


def win_flag(wl: str | Column) -> Column:
    """1 for exactly ``W``; lower case, losses, null and anything else give 0."""
    return F.when(F.coalesce(_col(wl) == F.lit("W"), F.lit(False)), 1).otherwise(0)


def is_back_to_back(days_rest: str | Column, max_days: int = 1) -> Column:
    """1 when the rest before a game is at most ``max_days`` (same-day games included)."""
    return F.when(F.coalesce(_col(days_rest) <= F.lit(max_days), F.lit(False)), 1).otherwise(0)

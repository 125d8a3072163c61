"""Rosters whose columns may be spelt in more than one way."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Accepted spellings of the name and the id column, in the order in which they are tried.
SPELLINGS = (("PLAYER_NAME", "PLAYER_ID"), ("Player_Name", "Player_ID"))


class RosterColumnsError(ValueError):
    """Raised when a roster has neither spelling; ``candidates`` are its columns that hold some name."""

    def __init__(self, candidates: Sequence[str]) -> None:
        self.candidates = list(candidates)
        super().__init__(f"no accepted name and id columns; columns with a name: {', '.join(self.candidates) or 'none'}")


def roster_columns(columns: Sequence[str]) -> tuple[str, str]:
    """The name and id column among ``columns``, whose case matters."""
    for spelling in SPELLINGS:
        if set(spelling) <= set(columns):
            return spelling
    raise RosterColumnsError([c for c in columns if "name" in c.lower()])


def read_roster(delivery: DataFrame) -> DataFrame:
    """Distinct ``player_name`` and ``player_id`` of a delivered roster, both present, names as stored."""
    name, player = roster_columns(delivery.columns)
    rows = delivery.select(F.col(name).alias("player_name"), F.col(player).alias("player_id"))
    return rows.dropna().distinct()


def roster_report(deliveries: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named delivery: whether its columns are accepted, and its roster size or candidate columns."""

    def row(name: str, delivery: DataFrame) -> DataFrame:
        try:
            found, candidates = read_roster(delivery).agg(F.count("*").alias("roster_size")), None
        except RosterColumnsError as error:
            found, candidates = delivery.sparkSession.range(1).select(F.lit(None).cast("long").alias("roster_size")), error.candidates
        listed = F.lit(None) if candidates is None else F.array(*map(F.lit, candidates))
        return found.select(F.lit(name).alias("delivery"), F.lit(candidates is None).alias("accepted"), "roster_size", listed.cast("array<string>").alias("candidates"))

    return reduce(DataFrame.unionByName, [row(name, delivery) for name, delivery in deliveries.items()])

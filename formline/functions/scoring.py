"""Fantasy scoring: a weighted sum of box-score counts under a rulebook."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stats every rulebook scores, in summation order; an absent weight counts 0.
CORE_STATS = ("PTS", "REB", "AST", "STL", "BLK", "TOV")
#: Stats scored only when the rulebook names them.
OPTIONAL_STATS = ("FG3M",)
#: Rulebook stat name to game-log column.
STAT_COLUMNS = {
    "PTS": "pts",
    "REB": "reb",
    "AST": "ast",
    "STL": "stl",
    "BLK": "blk",
    "TOV": "tov",
    "FG3M": "fg3m",
}

DEFAULT_RULEBOOK = "standard_default"


class UnknownRulebookError(ValueError):
    """Raised when a job names a rulebook the rulebook table does not hold."""


def rulebook_weights(rulebooks: DataFrame, name: str = DEFAULT_RULEBOOK) -> dict[str, float]:
    """The weights of one rulebook, looked up in the (small, keyed) rulebook table.

    Only the single matching row reaches the driver; its weights become
    literals, so Catalyst folds the scoring into one expression.
    """
    rows = rulebooks.where(F.col("name") == F.lit(name)).select("weights").limit(2).collect()
    if not rows:
        raise UnknownRulebookError(f"unknown rulebook: {name!r}")
    return dict(rows[0]["weights"] or {})


def check_rulebooks(rulebooks: DataFrame, names: list[str] | None) -> DataFrame:
    """Rulebook rows restricted to ``names`` (all when None); unknown names fail."""
    if names is None:
        return rulebooks
    found = {r["name"] for r in rulebooks.where(F.col("name").isin(list(names))).select("name").collect()}
    missing = sorted(set(names) - found)
    if missing:
        raise UnknownRulebookError(f"unknown rulebook(s): {missing}")
    return rulebooks.where(F.col("name").isin(list(names)))


def fantasy_points(weights: Mapping[str, float], stat_columns: Mapping[str, str] = STAT_COLUMNS) -> Column:
    """Score expression for fixed weights.

    Sums weight * stat over the core stats (absent weight 0), then the optional
    stats the rulebook names. Zero-weight terms stay in the sum, so a null stat
    makes the whole score null, as a missing box score should.
    """
    expr: Column | None = None
    for stat in CORE_STATS:
        term = F.col(stat_columns[stat]) * F.lit(float(weights.get(stat, 0.0)))
        expr = term if expr is None else expr + term
    for stat in OPTIONAL_STATS:
        if stat in weights:
            expr = expr + F.col(stat_columns[stat]) * F.lit(float(weights[stat]))
    return expr


def fantasy_points_from_map(weights: Column, stat_columns: Mapping[str, str] = STAT_COLUMNS) -> Column:
    """Score expression for a per-row ``map<string,double>`` of weights.

    Used when games are scored under many rulebooks at once; semantics match
    :func:`fantasy_points`. Keys outside the scored stats are ignored.
    """
    expr: Column | None = None
    for stat in CORE_STATS:
        w = F.coalesce(F.try_element_at(weights, F.lit(stat)), F.lit(0.0))
        term = F.col(stat_columns[stat]) * w
        expr = term if expr is None else expr + term
    for stat in OPTIONAL_STATS:
        term = F.when(
            F.map_contains_key(weights, F.lit(stat)),
            F.col(stat_columns[stat]) * F.try_element_at(weights, F.lit(stat)),
        ).otherwise(F.lit(0.0))
        expr = expr + term
    return expr


#: Most rulebooks scored side by side; the rulebook table is configuration, not data.
MAX_RULEBOOKS = 10_000


def rulebook_array(rulebooks: DataFrame, max_books: int = MAX_RULEBOOKS) -> Column:
    """The rulebook table as a literal ``array<struct<rulebook, weights>>``, after a size check.

    Exploding it gives one row per game and rulebook as a narrow step inside
    the scan's stage, with no join.
    """
    rows = rulebooks.select("name", "weights").limit(max_books + 1).collect()
    if len(rows) > max_books:
        raise ValueError(f"too many rulebooks to score at once: more than {max_books}")
    books = []
    for r in sorted(rows, key=lambda r: r["name"]):
        pairs = [x for k, v in sorted((r["weights"] or {}).items()) for x in (F.lit(k), F.lit(float(v)))]
        weights = F.create_map(*pairs).cast("map<string,double>")
        books.append(F.struct(F.lit(r["name"]).alias("rulebook"), weights.alias("weights")))
    return F.array(*books)

"""The golden table: each scored game with form, rest and team record known before it.

Plan, all in one lazy DataFrame:

1. land: one row per player-game, latest fetch winning (hash aggregate);
2. score under a rulebook (one column expression);
3. per-player prior-games features and the player's row count, sharing one
   shuffle by player (or the chunked plan for hot players);
4. keep players with at least ``min_games`` rows;
5. team records from the distinct team results of the kept rows, joined back
   by team and date (broadcast behind a size check);
6. drop rows without a short-window or a season mean, and leaky columns.

The games threshold counts every landed season, later games included, so new
games can change which earlier rows qualify; the table is rebuilt in full.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.functions.games import is_back_to_back, is_home, season_of
from formline.functions.scoring import STAT_COLUMNS, fantasy_points, fantasy_points_from_map, rulebook_array
from formline.operators.columns import drop_leaky_columns
from formline.operators.sequence import DEFAULT_MAX_GROUP_ROWS, PriorSpec, add_prior_features, max_rows_per_key
from formline.operators.team import attach_team_form, distinct_team_games, team_win_pct
from formline.session import stored

MIN_GAMES = 10
ROLLING_SIZES = (3, 10)
#: Rulebooks whose features are computed in one pass over the games.
BOOKS_AT_ONCE = 16

GOLDEN_COLUMNS = [
    "player_id", "player_name", "team_abbreviation", "game_id", "game_date", "season_id", "season",
    "matchup", "fantasy_pts", "is_home", "days_rest", "is_back_to_back", "fpts_3g_avg",
    "fpts_10g_avg", "fpts_season_avg", "team_win_pct",
]

#: The seven engineered features, in model order.
FEATURES = [
    "is_home", "days_rest", "is_back_to_back", "fpts_3g_avg", "fpts_10g_avg", "fpts_season_avg",
    "team_win_pct",
]


def score_games(landed: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Add ``fantasy_pts`` under fixed rulebook weights."""
    return landed.withColumn("fantasy_pts", fantasy_points(weights))


def golden_spec(sizes: Sequence[int] = ROLLING_SIZES, partition_extra: Sequence[str] = ()) -> PriorSpec:
    names = {3: "fpts_3g_avg", 10: "fpts_10g_avg"}
    return PriorSpec(
        entity="player_id",
        order=("game_date", "game_id"),
        value="fantasy_pts",
        time="game_date",
        season="season",
        rest_col="days_rest",
        rolling={int(n): names.get(int(n), f"fpts_{int(n)}g_avg") for n in sizes},
        season_col="fpts_season_avg",
        count_col="_games",
    )


def player_features(
    scored: DataFrame,
    sizes: Sequence[int] = ROLLING_SIZES,
    size_probe: DataFrame | None = None,
    strategy: str = "auto",
) -> DataFrame:
    """Per-player prior-games features of scored rows, with each player's row count ``_games``.

    A player's features depend only on that player's own landed rows, so they
    can be recomputed for some players without touching the others.
    """
    rows = scored.withColumn("season", season_of("game_date")).withColumn("is_home", is_home("matchup"))
    return add_prior_features(rows, golden_spec(sizes), strategy=strategy, size_probe=size_probe)


def golden_from_features(
    feats: DataFrame,
    min_games: int = MIN_GAMES,
    team_bound: DataFrame | None = None,
) -> DataFrame:
    """Golden rows from :func:`player_features` output: games filter, team records, row drops."""
    # Both the player rows and the team records read the kept rows; storing
    # them once keeps the team branch from re-running the landing and the
    # per-player windows.
    needed = [c for c in feats.columns if c in (*GOLDEN_COLUMNS, "wl") or c.startswith("fpts_")]
    kept = stored(feats.where(F.col("_games") >= F.lit(int(min_games))).select(*needed), "eligible_games")
    form = team_win_pct(distinct_team_games(kept))
    joined = attach_team_form(kept, form, bound=team_bound)
    out = joined.withColumn("is_back_to_back", is_back_to_back("days_rest")).where(
        F.col("fpts_3g_avg").isNotNull() & F.col("fpts_season_avg").isNotNull()
    )
    out = drop_leaky_columns(out)
    extra = [c for c in out.columns if c.startswith("fpts_") and c not in GOLDEN_COLUMNS]
    return out.select(*[c for c in GOLDEN_COLUMNS if c in out.columns], *extra)


def golden_from_scored(
    scored: DataFrame,
    min_games: int = MIN_GAMES,
    sizes: Sequence[int] = ROLLING_SIZES,
    size_probe: DataFrame | None = None,
    team_bound: DataFrame | None = None,
    strategy: str = "auto",
) -> DataFrame:
    """Golden rows from landed rows that already carry ``fantasy_pts``."""
    feats = player_features(scored, sizes, size_probe, strategy)
    return golden_from_features(feats, min_games, team_bound)


def golden_table(
    landed: DataFrame,
    weights: dict[str, float],
    min_games: int = MIN_GAMES,
    sizes: Sequence[int] = ROLLING_SIZES,
    size_probe: DataFrame | None = None,
    team_bound: DataFrame | None = None,
    strategy: str = "auto",
) -> DataFrame:
    """The golden table from landed rows under one rulebook's weights."""
    return golden_from_scored(
        score_games(landed, weights), min_games, sizes, size_probe, team_bound, strategy
    )


def golden_all_rulebooks(
    landed: DataFrame,
    rulebooks: DataFrame,
    min_games: int = MIN_GAMES,
    size_probe: DataFrame | None = None,
    team_bound: DataFrame | None = None,
) -> DataFrame:
    """The golden table under every rulebook at once, keyed by ``rulebook``.

    Every rulebook's score is a column of the game while the prior-games
    features are computed, so all rulebooks share one shuffle by player. Games
    become one row per rulebook only in the last step, which neither shuffles
    nor stores them. The games filter counts rows, so it keeps the same players
    under every rulebook, and the team records are the same too.
    """
    strategy = "chunked" if max_rows_per_key(landed if size_probe is None else size_probe, "player_id") > DEFAULT_MAX_GROUP_ROWS else "window"
    rows = landed.select("player_id", "game_id", "game_date", "team_abbreviation", "wl", *STAT_COLUMNS.values())
    counted = add_prior_features(rows, PriorSpec(value=None, season=None, count_col="_games"), strategy)
    kept = stored(counted.where(F.col("_games") >= F.lit(int(min_games))).drop("_games"), "eligible_games")
    form = team_win_pct(distinct_team_games(kept))
    books, n = rulebook_array(rulebooks), rulebooks.count()

    def under(numbers: Sequence[int]) -> DataFrame:
        feats = kept.withColumn("season", season_of("game_date"))
        for i in numbers:
            feats = feats.withColumn(f"_pts{i}", fantasy_points_from_map(books[i]["weights"]))
        # Windows of one order follow each other, so a player's games are sorted twice and not twice per rulebook.
        specs = [PriorSpec(value=f"_pts{i}", season=None, rolling={3: f"_short{i}", 10: f"_long{i}"}) for i in numbers]
        for spec in [*specs, *[PriorSpec(value=f"_pts{i}", season_col=f"_season{i}") for i in numbers]]:
            feats = add_prior_features(feats, spec, strategy)
        by_book = F.array(*[
            F.struct(
                books[i]["rulebook"].alias("rulebook"), F.col(f"_pts{i}").alias("fantasy_pts"), F.col(f"_short{i}").alias("fpts_3g_avg"),
                F.col(f"_long{i}").alias("fpts_10g_avg"), F.col(f"_season{i}").alias("fpts_season_avg"),
            )
            for i in numbers
        ])
        joined = attach_team_form(feats, form, bound=team_bound)
        return joined.select("player_id", "game_id", "game_date", "team_win_pct", F.inline(by_book))

    out = reduce(DataFrame.unionByName, [under(range(i, min(i + BOOKS_AT_ONCE, n))) for i in range(0, n, BOOKS_AT_ONCE)])
    return out.where(F.col("fpts_3g_avg").isNotNull() & F.col("fpts_season_avg").isNotNull()).select(
        "rulebook", "player_id", "game_id", "game_date", "fantasy_pts", "fpts_3g_avg", "fpts_10g_avg",
        "fpts_season_avg", "team_win_pct",
    )

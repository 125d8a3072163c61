"""A floor and a ceiling for each predicted score.

The model learns from the earlier training games and is tried on the later ones. How
far those games fell below and above their prediction gives the limits, separately for
low and high predictions, since high scores vary more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.plans.golden import FEATURES
from formline.plans.models import LABEL, GbtParams, gbt_pipeline, model_split

#: Share of games that should fall between floor and ceiling.
INSIDE = 0.8
#: Groups of equal size, from low to high predictions, that get their own limits.
LEVELS = 8


def _limits(inside: float) -> Column:
    tail = (1 - inside) / 2
    # Rounded errors have few distinct values, which keeps exact percentiles small at any number of games.
    return F.percentile(F.round(F.col(LABEL) - F.col("prediction"), 1), F.array(F.lit(tail), F.lit(1 - tail)))


def projection_ranges(golden: DataFrame, params: GbtParams, features: Sequence[str] = FEATURES, inside: float = INSIDE, levels: int = LEVELS) -> DataFrame:
    """Every holdout game with its score, ``floor``, ``ceiling`` and whether the score lies ``inside``.

    Limits come from training games and the game's own features alone.
    """
    train, test = model_split(golden)
    learnt, tried = model_split(train)
    model = gbt_pipeline(features, params).fit(learnt)
    errors = model.transform(tried)
    steps = [step / levels for step in range(1, levels)]
    edges, overall = errors.agg(F.percentile(F.round("prediction", 1), F.array(*map(F.lit, steps))), _limits(inside)).first()
    level = F.size(F.filter(F.array(*map(F.lit, edges)), lambda edge: edge < F.col("prediction"))).alias("level")
    # One row per level; a level that no tried game reached takes the limits of all games.
    by_level = {row[0]: row[1] for row in errors.groupBy(level).agg(_limits(inside)).collect()}
    below, above = (F.array(*(F.lit(by_level.get(number, overall)[side]) for number in range(levels))) for side in (0, 1))
    rated = model.transform(test).select("player_id", "game_id", F.col(LABEL), "prediction", level)
    limits = {"floor": F.col("prediction") + F.get(below, F.col("level")), "ceiling": F.col("prediction") + F.get(above, F.col("level"))}
    return rated.withColumns(limits).select(
        "player_id", "game_id", LABEL, "floor", "ceiling", F.col(LABEL).between(F.col("floor"), F.col("ceiling")).alias("inside")
    )

"""Models rated beside the naive predictors, on exactly the same games."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.operators.sequence import PriorSpec, add_prior_features
from formline.plans.golden import FEATURES
from formline.plans.models import LABEL, GbtParams, gbt_pipeline, model_split
from formline.session import stored

#: Naive predictor column to the name of its error.
NAIVE = {"last_game": "last_game_mae", "fpts_3g_avg": "rolling_3_mae", "fpts_season_avg": "season_avg_mae"}
#: Folds that are fitted at the same time.
PARALLEL_FOLDS = 2


def with_last_game(golden: DataFrame) -> DataFrame:
    """Golden rows with the score of the player's previous golden row, crossing seasons."""
    return add_prior_features(golden, PriorSpec(season=None, last_col="last_game"))


def mean_errors(predictors: dict[str, str]) -> list[Column]:
    """Mean absolute error of each ``{column: name}`` as one aggregate."""
    return [F.avg(F.abs(F.col(LABEL) - F.col(column))).alias(name) for column, name in predictors.items()]


def model_versus_baselines(golden: DataFrame, params: GbtParams, features: Sequence[str] = FEATURES) -> DataFrame:
    """One row: the errors of a newly trained model and of the naive predictors on the same holdout games.

    Rated are the latest 20 % of scored rows, as far as the player has an earlier game.
    """
    train, test = model_split(with_last_game(golden))
    rated = gbt_pipeline(features, params).fit(train).transform(test.where("last_game is not null"))
    errors = rated.agg(F.count("*").alias("n"), *mean_errors({"prediction": "model_mae", **NAIVE}))
    best = F.least(*NAIVE.values())
    return errors.withColumn("beats_all", F.coalesce(F.col("model_mae") < best, F.lit(False)))


def season_walk_forward(golden: DataFrame, params: GbtParams, features: Sequence[str] = FEATURES, parallelism: int = PARALLEL_FOLDS) -> DataFrame:
    """Per season but the first: a model trained on all earlier seasons, rated on that season's games.

    The naive predictors are rated on the same games: scored ones whose player has an
    earlier game. Errors are null for a season without such games, and the model's
    also if no earlier game was scored.
    """
    rows = stored(with_last_game(golden), "rated_games")
    seasons = sorted(row[0] for row in rows.select("season").distinct().collect())

    def fold(season: int) -> tuple:
        train = rows.where((F.col("season") < season) & F.col(LABEL).isNotNull())
        test = rows.where((F.col("season") == season) & F.col(LABEL).isNotNull() & F.col("last_game").isNotNull())
        size = train.count()
        rated = gbt_pipeline(features, params).fit(train).transform(test) if size else test.withColumn("prediction", F.lit(None).cast("double"))
        errors = rated.agg(F.count("*").alias("n"), *mean_errors({"prediction": "model_mae", **NAIVE})).first()
        return (season, size, *errors)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        folds = list(pool.map(fold, seasons[1:]))
    schema = "season int, train_size long, test_size long, model_mae double, last_game_mae double, rolling_3_mae double, season_avg_mae double"
    return rows.sparkSession.createDataFrame(folds, schema)

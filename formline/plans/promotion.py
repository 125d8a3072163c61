"""A store of trained models in which a new one takes over only by predicting better.

Every kept model has a folder of its own, and a small table of promotions says which
one is in use: the row with the highest version. A model is saved completely before
its row is appended, so a run that stops halfway leaves the earlier model in use.
Earlier models stay in the store.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from formline.plans.golden import FEATURES
from formline.plans.models import GbtParams, batch_predict, gbt_pipeline, holdout_errors, model_split, save_model


def current_promotion(spark: SparkSession, store: str) -> Row | None:
    """``version``, ``model`` (its folder's name) and ``train_size`` of the model in use; None for a new store."""
    try:
        promotions = spark.read.parquet(f"{store}/promotions")
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
    return promotions.orderBy(F.desc("version"), "model").first()


def predict_with_current(spark: SparkSession, store: str, rows: DataFrame) -> DataFrame:
    """``rows`` with the ``prediction`` of the model in use."""
    return batch_predict(spark, f"{store}/{current_promotion(spark, store)['model']}", rows)


def retrain_and_promote(golden: DataFrame, store: str, params: GbtParams, features: Sequence[str] = FEATURES, train: float = 0.8) -> DataFrame:
    """Train a candidate on the earliest share of scored rows and keep it if it beats the stored model.

    Both are rated on the rows after that share. The stored model is loaded, never
    trained again, and is replaced only if the candidate's error is strictly lower.
    It must come from an earlier run on no more games, or it has seen rows that it is
    rated on. In a new store the candidate is kept. Returns one row per rated model.
    """
    spark = golden.sparkSession
    earlier, later = model_split(golden, train)
    candidate = gbt_pipeline(features, params).fit(earlier)
    train_size, test_size = earlier.count(), later.count()
    error, _ = holdout_errors(candidate.transform(later))
    stored = current_promotion(spark, store)
    stored_error = None if stored is None else holdout_errors(predict_with_current(spark, store, later))[0]
    better = stored is None or error < stored_error
    if better:
        name = f"model-{uuid.uuid4().hex}"
        save_model(candidate, f"{store}/{name}", golden.select(*features).schema, features)
        version = 1 if stored is None else stored["version"] + 1
        promotion = spark.createDataFrame([(version, name, train_size)], "version long, model string, train_size long")
        promotion.coalesce(1).write.mode("append").parquet(f"{store}/promotions")
    rated = [("candidate", train_size, test_size, error, better)]
    if stored is not None:
        rated.append(("stored", stored["train_size"], test_size, stored_error, not better))
    return spark.createDataFrame(rated, "role string, train_size long, test_size long, test_mae double, kept boolean")

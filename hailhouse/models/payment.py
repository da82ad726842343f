"""Binary classification of trips as paid by card or in cash.

Amounts are excluded from the features: only card tips are recorded, so they would leak the label.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from hailhouse.frames import create_local_df, union_by_name
from hailhouse.operators.quality import HAS_VALID_DISTANCE
from hailhouse.sources.scratch import checkpoint

log = logging.getLogger(__name__)

CARD, CASH = 1, 2

_CATEGORICAL_FEATURES = (
    "taxi_type",
    "hour",
    "is_weekend",
    "pickup_location_id",
    "distance_band",
)
_FEATURE_COLUMNS = ("length", *_CATEGORICAL_FEATURES)
_NUM_HASH_FEATURES = 4096
_RIDGE = 2e-4
_TOLERANCE = 1e-5


def card_or_cash_trips(trips: DataFrame) -> DataFrame:
    """Keep trips with a card, cash or null payment type and add ``is_card`` (null if unknown)."""
    return trips.where(
        f"payment_type IS NULL OR payment_type IN ({CARD}, {CASH})"
    ).withColumn("is_card", col("payment_type") == CARD)


def train_payment_model(trips: DataFrame, path: str, max_iterations: int = 200) -> None:
    """Fit a logistic regression to trips with a non-null ``is_card`` and save it to a new directory.

    Trips with the same features and label are aggregated into one weighted example, so the input
    is scanned once and the cost per iteration does not depend on the trip count. One example per
    class is added as a prior, so a model trained on no data predicts 0.5. Feature hashing avoids
    a pass to index the categories and handles null and unseen values. Logs a warning if the
    solver reaches ``max_iterations`` before converging.
    """
    weighted_examples = (
        _with_features(trips.where("is_card IS NOT NULL"))
        .groupBy(*_FEATURE_COLUMNS, col("is_card").cast("double").alias("label"))
        .agg(count("*").alias("weight"))
    )
    prior = create_local_df(
        trips.sparkSession, [(0.0, 1), (1.0, 1)], "label double, weight bigint"
    )
    hasher = FeatureHasher(
        inputCols=_FEATURE_COLUMNS,
        categoricalCols=_CATEGORICAL_FEATURES,
        numFeatures=_NUM_HASH_FEATURES,
        outputCol="features",
    )
    training_df = hasher.transform(union_by_name([weighted_examples, prior])).select(
        "features", "label", "weight"
    )
    lr_model = LogisticRegression(
        regParam=_RIDGE,
        standardization=False,
        maxIter=max_iterations,
        tol=_TOLERANCE,
        weightCol="weight",
    ).fit(checkpoint(training_df))
    if lr_model.summary.totalIterations >= max_iterations:
        log.warning(
            "the payment model has not converged in %d iterations", max_iterations
        )
    PipelineModel([hasher, lr_model]).save(path)


def predict_card_probability(trips: DataFrame, path: str) -> DataFrame:
    """Add ``card_probability`` from a saved model. It is never null, even with missing features."""
    predictions = PipelineModel.load(path).transform(_with_features(trips))
    card_probability = vector_to_array("probability")[1]
    return predictions.select(
        *trips.columns, card_probability.alias("card_probability")
    )


def _with_features(trips: DataFrame) -> DataFrame:
    """Add the derived feature columns.

    ``distance_band`` is -1 for an invalid distance. ``length`` is its numeric counterpart, which
    lets bands with few trips follow the linear trend.
    """
    return trips.selectExpr(
        "*",
        "hour(pickup_datetime) AS hour",
        "weekday(pickup_datetime) >= 5 AS is_weekend",
        f"if({HAS_VALID_DISTANCE}, INT(log1p(trip_distance) * 3), -1) AS distance_band",
    ).selectExpr("*", "if(distance_band < 0, 0D, distance_band / 3 - 1) AS length")

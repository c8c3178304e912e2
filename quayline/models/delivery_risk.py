"""Predict the probability of late delivery at dispatch time.

Features available at dispatch are hashed into a fixed number of buckets for a logistic regression. The model
therefore does not grow with the shipping network, needs no join for scoring, and accepts null and unseen values.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.execution import materialize
from quayline.functions.columns import alias_columns, all_not_null
from quayline.session import scratch_path
from quayline.sources.incremental import rows_before, rows_since

# Categorical features available at dispatch time.
DISPATCH_FEATURES = {
    "carrier": "carrier_id",
    "origin": "origin_warehouse",
    "weekday": "string(weekday(date(shipped_at)))",
    "promised_days": "string(datediff(expected_delivery, date(shipped_at)))",
    "weight_class": "string(floor(log2(1 + abs(weight_kg))))",
}

HASH_BUCKETS = 2**15

# Ridge penalty, in units of shipments: a category's coefficient is shrunk heavily until it has a few dozen samples.
REGULARIZATION_STRENGTH = 10.0

# Training stops when an iteration's relative loss improvement falls below this value.
TOLERANCE = 1e-4
MAX_ITERATIONS = 20


def score_late_delivery_risk(shipments: DataFrame, score_from: date) -> DataFrame:
    """Score shipments dispatched on or after ``score_from``, training on those delivered before it.

    Unless the training data has both late and on-time deliveries, every shipment gets the same smoothed late rate.
    """
    label_and_features = alias_columns(
        is_late="actual_delivery > expected_delivery", **DISPATCH_FEATURES
    )
    eligible_df = shipments.filter(all_not_null("shipped_at", "expected_delivery"))
    features_df = materialize(
        eligible_df.select(
            "shipment_id", "shipped_at", "actual_delivery", *label_and_features
        )
    )
    train_df = rows_before(
        rows_before(features_df, "shipped_at", score_from),
        "actual_delivery",
        score_from,
    )
    score_df = rows_since(features_df, "shipped_at", score_from)
    train_count, late_count = train_df.agg(F.count("*"), F.count_if("is_late")).first()
    if 0 < late_count < train_count:
        score_df = _fit(train_df, train_count).transform(_hashed(score_df))
        probability = vector_to_array(F.col("probability"))[1]
    else:
        probability = F.lit((late_count + 1) / (train_count + 2))
    return score_df.select(
        "shipment_id", "is_late", probability.alias("late_probability")
    )


def _hashed(shipments: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=list(DISPATCH_FEATURES),
        outputCol="features",
        numFeatures=HASH_BUCKETS,
    )
    return hasher.transform(shipments)


def _fit(train_df: DataFrame, train_count: int) -> LogisticRegressionModel:
    """Fit the model, then save and reload it.

    A freshly fitted model references its SparkSession, which Spark cannot always serialize to executors.
    """
    regression = LogisticRegression(
        regParam=REGULARIZATION_STRENGTH / train_count,
        standardization=False,
        tol=TOLERANCE,
        maxIter=MAX_ITERATIONS,
    )
    path = scratch_path(train_df.sparkSession, "risk-model")
    regression.fit(
        _hashed(train_df).select("features", *alias_columns(label="double(is_late)"))
    ).save(path)
    return LogisticRegressionModel.load(path)

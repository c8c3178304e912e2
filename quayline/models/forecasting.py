"""One-step-ahead demand forecasts: per-product exponential smoothing and a regression pooled across products."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.functions.columns import alias_columns
from quayline.operators.demand import LAG_COLUMNS, ROLLING_COLUMNS

SMOOTHING_WEIGHTS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)

# Fits whose errors are within this relative tolerance are treated as tied.
TIE_TOLERANCE = 1e-9

RIDGE_PENALTY = 0.001


def fit_exponential_smoothing(demand: DataFrame) -> DataFrame:
    """Fit simple exponential smoothing to each product and forecast the quantity on its next demand day.

    ``alpha`` is the smallest weight that minimizes the squared one-step error. The recurrence needs each product's
    series in order, so it is collected into an array, which has at most one value per calendar day.
    """
    fits = F.transform(
        F.lit(list(SMOOTHING_WEIGHTS)), lambda alpha: _smooth(F.col("series"), alpha)
    )
    best_fit = F.filter(
        "fits",
        lambda fit: fit["squares"] <= F.array_min("fits.squares") * (1 + TIE_TOLERANCE),
    )[0]
    return (
        demand.groupBy("product_id")
        .agg(
            *alias_columns(
                series="sort_array(collect_list(struct(demand_date, double(quantity) AS quantity))).quantity"
            )
        )
        .select(
            "product_id", *alias_columns(demand_days="bigint(size(series))", fits=fits)
        )
        .withColumn("best", best_fit)
        .select(
            "product_id",
            "demand_days",
            *alias_columns(
                alpha="best.alpha",
                forecast="best.level",
                rmse="sqrt(try_divide(best.squares, demand_days - 1))",
            ),
        )
    )


def _smooth(series: Column, alpha: Column) -> Column:
    """Return the final level and the sum of squared errors. The level starts at the first value, whose error is 0."""

    def update(acc: Column, actual: Column) -> Column:
        error = actual - acc["level"]
        return F.struct(
            *alias_columns(
                alpha=alpha,
                level=acc["level"] + alpha * error,
                squares=acc["squares"] + error * error,
            )
        )

    return F.aggregate(
        series,
        F.struct(*alias_columns(alpha=alpha, level=series[0], squares="0D")),
        update,
    )


def forecast_one_step(features: DataFrame, test_from: date) -> DataFrame:
    """Train on the complete feature rows before ``test_from`` and add ``predicted`` to those on or after it.

    A single ridge regression is fitted across all products. Quantities are normalized by each product's recent
    scale so that high- and low-volume products share coefficients; interaction terms let the weekday effect vary
    with scale. The normal equation solver needs only one pass. With no training rows, the forecast falls back to
    the 30-row rolling mean.
    """
    scale = F.greatest(F.hypot("qty_rolling_mean_30", "qty_rolling_std_30"), F.lit(1.0))
    weekday_flags = [(F.col("dow") == day).cast("double") for day in range(7)]
    feature_array = F.array(
        *[F.try_divide(column, "scale") for column in (*LAG_COLUMNS, *ROLLING_COLUMNS)],
        *weekday_flags,
        *[flag * F.ln("scale") for flag in (*weekday_flags, F.col("is_holiday"))],
    )
    complete_df = features.filter("qty_lag_30 IS NOT NULL").withColumn("scale", scale)
    train_df = complete_df.filter(F.col("demand_date") < test_from).select(
        "scale",
        *alias_columns(
            label="quantity / scale", features=array_to_vector(feature_array)
        ),
    )
    predicted = F.col("qty_rolling_mean_30")
    if not train_df.isEmpty():
        model = LinearRegression(
            weightCol="scale", solver="normal", regParam=RIDGE_PENALTY
        ).fit(train_df)
        terms = F.zip_with(
            feature_array,
            F.lit(model.coefficients.toArray().tolist()),
            lambda value, weight: value * weight,
        )
        predicted = F.col("scale") * F.aggregate(
            terms, F.lit(model.intercept), lambda acc, term: acc + term
        )
    test_df = complete_df.filter(F.col("demand_date") >= test_from)
    return test_df.withColumn("predicted", F.greatest(predicted, F.lit(0.0))).drop(
        "scale"
    )

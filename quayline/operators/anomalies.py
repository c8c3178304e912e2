"""Z-score anomaly detection for sensor readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.functions.columns import (
    Expression,
    as_column,
    alias_columns,
    explode_records,
)
from quayline.functions.numbers import is_finite, nan_to_null
from quayline.operators.joins import lookup_join
from quayline.schemas import READING_KEY

Z_THRESHOLD = 2.5

# Minimum sample size for a meaningful baseline.
MIN_VALUES = 5

# Small groups often score exactly at the threshold; this tolerance keeps rounding error from deciding those cases.
SCORE_TOLERANCE = 1e-9

# Digits beyond this precision depend on summation order, which must not affect how a tie is rounded.
RELIABLE_DECIMALS = 10

# Squaring a larger value could overflow. Groups that contain one are scaled down, which leaves z-scores unchanged.
MAX_UNSCALED_VALUE = 1e140
OVERFLOW_SCALE_FACTOR = 2.0**-600


def z_score(value: Expression, mean: Expression, stddev: Expression) -> Column:
    """Return the absolute z-score, or null if the standard deviation is zero or null."""
    return nan_to_null(
        F.try_divide(F.abs(as_column(value) - as_column(mean)), as_column(stddev))
    )


def zscore_anomalies(
    readings: DataFrame,
    metrics: Sequence[str] = ("temperature_c",),
    threshold: float = Z_THRESHOLD,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the values at least ``threshold`` population standard deviations from their group mean.

    If ``by`` is empty, all readings form one group. Non-finite values are ignored, and a group with fewer than
    five finite values, or with zero variance, has no anomalies. ``z_score`` is rounded to two decimals after the
    comparison. One aggregation computes the statistics for all metrics, and a second pass scores the rows.
    """
    key_cols = list(dict.fromkeys([*by, *READING_KEY]))
    finite_metrics = {
        name: F.when(is_finite(name), F.col(name).cast("double")) for name in metrics
    }
    values = readings.select(*key_cols, *alias_columns(**finite_metrics))
    stats = values.groupBy(*by).agg(
        F.struct(*[_metric_stats(name).alias(name) for name in metrics]).alias("norms")
    )
    values_with_stats = (
        lookup_join(values, stats, by, key_source=values)
        if by
        else values.withColumn("norms", stats.scalar())
    )
    scores = explode_records(
        {"metric": F.lit(name), "value": name, "z_score": _metric_z_score(name)}
        for name in metrics
    )
    return (
        values_with_stats.select(*key_cols, scores)
        .filter(F.col("z_score") >= threshold)
        .withColumn("z_score", F.bround(F.round("z_score", RELIABLE_DECIMALS), 2))
    )


def _metric_stats(metric: str) -> Column:
    def compute_stats(scale: float) -> Column:
        scaled = F.col(metric) * scale
        return F.struct(
            *alias_columns(
                scale=F.lit(scale), mean=F.avg(scaled), std=F.stddev_pop(scaled)
            )
        )

    can_score = (F.count(metric) >= MIN_VALUES) & (F.min(metric) < F.max(metric))
    needs_scaling = F.greatest(F.max(metric), -F.min(metric)) > MAX_UNSCALED_VALUE
    return F.when(
        can_score,
        F.when(needs_scaling, compute_stats(OVERFLOW_SCALE_FACTOR)).otherwise(
            compute_stats(1.0)
        ),
    )


def _metric_z_score(metric: str) -> Column:
    return z_score(
        f"{metric} * norms.{metric}.scale",
        f"norms.{metric}.mean",
        f"norms.{metric}.std",
    )

"""Per-device temperature baselines, computed by iterative outlier removal (sigma clipping).

A spike inflates the standard deviation and masks smaller faults; clipping until no outliers remain
exposes them. Probes have a fixed resolution, so nearly every device's values fit in a small
histogram, which is clipped to convergence within one row. Devices with too many distinct values are
clipped by iterative distributed aggregation instead. Both paths give the same result.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.execution import materialize, successive_states
from quayline.functions.columns import any_of, alias_columns
from quayline.functions.numbers import is_finite
from quayline.operators.anomalies import (
    MIN_VALUES,
    SCORE_TOLERANCE,
    Z_THRESHOLD,
    z_score,
)
from quayline.operators.joins import lookup_join

MAX_HISTOGRAM_BINS = 20_000


def compute_sigma_clipped_baselines(
    readings: DataFrame,
    metric: str = "temperature_c",
    threshold: float = Z_THRESHOLD,
    max_bins: int = MAX_HISTOGRAM_BINS,
) -> DataFrame:
    """Compute each device's mean and standard deviation after sigma clipping.

    ``readings`` counts the finite values, ``kept`` the retained values, and ``rounds`` the passes that removed any.
    A pass removes all values at least ``threshold`` population standard deviations from the mean. Clipping stops
    when a pass removes nothing, fewer than five values remain, or all are equal.
    """
    values = readings.filter(is_finite(metric)).select(
        "device_id", *alias_columns(value=metric)
    )
    bins = materialize(
        values.groupBy("device_id", "value").agg(*alias_columns(weight="count(*)"))
    )
    large_devices = (
        bins.groupBy("device_id")
        .count()
        .filter(F.col("count") > max_bins)
        .select("device_id")
    )
    if large_devices.isEmpty():
        clipped = _clip_in_array(bins, threshold)
    else:
        small_bins = lookup_join(
            bins, large_devices, ["device_id"], "left_anti", key_source=bins
        )
        large_bins = lookup_join(
            bins, large_devices, ["device_id"], "left_semi", key_source=bins
        )
        clipped = _clip_in_array(small_bins, threshold).union(
            _clip_distributed(materialize(large_bins), threshold)
        )
    return clipped.withColumnsRenamed(
        {"passes": "rounds", "mean": "baseline_mean", "deviation": "baseline_std"}
    )


def _is_outlier(value: Column, state: Column, threshold: float) -> Column:
    score = z_score(value, state["mean"], state["deviation"])
    return F.coalesce(score >= threshold - SCORE_TOLERANCE, F.lit(False))


def _has_outliers(state: Column, threshold: float) -> Column:
    """Return whether another pass would remove any values."""
    outlier_checks = [
        _is_outlier(state[bound], state, threshold) for bound in ("lowest", "highest")
    ]
    return (state["kept"] >= MIN_VALUES) & any_of(outlier_checks)


def _is_retained(value: Column, state: Column, threshold: float) -> Column:
    """Return whether the next pass retains a value. Retained values form an interval, so its bounds identify them."""
    return value.between(state["lowest"], state["highest"]) & ~_is_outlier(
        value, state, threshold
    )


def _clip_in_array(bins: DataFrame, threshold: float) -> DataFrame:
    def clip_once(state: Column, _: Column) -> Column:
        retained_bins = F.filter(
            "histogram", lambda entry: _is_retained(entry["value"], state, threshold)
        )
        return F.when(
            _has_outliers(state, threshold),
            _summarize_histogram(retained_bins, state["passes"] + 1),
        ).otherwise(state)

    # Each pass removes at least one bin, so one step per bin is enough. After convergence, a step only checks the bounds.
    clipped = F.aggregate(
        "histogram", _summarize_histogram(F.col("histogram"), F.lit(0)), clip_once
    )
    return (
        bins.groupBy("device_id")
        .agg(
            *alias_columns(
                readings="sum(weight)",
                histogram="sort_array(collect_list(struct(value, weight)))",
            )
        )
        .select("device_id", "readings", F.inline(F.array(clipped)))
        .select("device_id", "readings", "kept", "passes", "mean", "deviation")
    )


def _summarize_histogram(histogram: Column, passes: Column) -> Column:
    """Compute a sorted histogram's clipping state (count, bounds, mean, standard deviation) with Welford's algorithm."""

    def merge(acc: Column, entry: Column) -> Column:
        count = acc["kept"] + entry["weight"]
        delta = entry["value"] - acc["mean"]
        mean_shift = delta * (entry["weight"] / count)
        bounds = alias_columns(
            lowest=F.coalesce(acc["lowest"], entry["value"]), highest=entry["value"]
        )
        sum_squares = acc["squares"] + acc["kept"] * delta * mean_shift
        return F.struct(
            *bounds,
            *alias_columns(
                kept=count, mean=acc["mean"] + mean_shift, squares=sum_squares
            ),
        )

    def finish(acc: Column) -> Column:
        stddev = F.sqrt(F.try_divide(acc["squares"], acc["kept"]))
        return acc.withField("deviation", stddev).withField("passes", passes)

    initial = F.struct(
        *alias_columns(
            lowest="double(NULL)",
            highest="double(NULL)",
            kept="0L",
            mean="0D",
            squares="0D",
        )
    )
    return F.aggregate(histogram, initial, merge, finish)


def _clip_distributed(bins: DataFrame, threshold: float) -> DataFrame:
    """Clip by distributed aggregation. Each pass scans the bins once and keeps one state row per device."""
    prev_stats = F.struct("kept", "lowest", "highest", "mean", "deviation")
    has_outliers = _has_outliers(prev_stats, threshold)
    is_retained = _is_retained(F.col("value"), prev_stats, threshold)
    means = bins.groupBy("device_id").agg(
        *alias_columns(readings="sum(weight)", mean="sum(weight * value) / sum(weight)")
    )
    next_state = _compute_shifted_stats(
        lookup_join(bins, means, ["device_id"], key_source=bins), 0
    )
    with successive_states() as advance:
        for passes in itertools.count(1):
            state = advance(next_state)
            if state.filter(has_outliers).isEmpty():
                return materialize(
                    state.select(
                        "device_id", "readings", "kept", "passes", "mean", "deviation"
                    )
                )
            retained_bins = lookup_join(
                bins,
                state.filter(has_outliers),
                ["device_id"],
                "inner",
                is_retained,
                key_source=bins,
            )
            next_state = state.filter(~has_outliers).unionByName(
                _compute_shifted_stats(retained_bins, passes)
            )


def _compute_shifted_stats(bins: DataFrame, passes: int) -> DataFrame:
    """Recompute each device's mean and standard deviation.

    Values are shifted by the previous ``mean`` to avoid catastrophic cancellation.
    """
    return (
        bins.groupBy("device_id", "readings", "mean")
        .agg(
            *alias_columns(
                passes=F.lit(passes),
                kept="sum(weight)",
                lowest="min(value)",
                highest="max(value)",
                shift="sum(weight * (value - mean)) / sum(weight)",
                mean_square="sum(weight * (value - mean) * (value - mean)) / sum(weight)",
            )
        )
        .withColumn("mean", F.expr("IF(lowest < highest, mean + shift, lowest)"))
        .withColumn(
            "deviation",
            F.expr(
                "IF(lowest < highest, sqrt(greatest(mean_square - shift * shift, 0)), 0)"
            ),
        )
    )

"""Windowed aggregations and fleet statistics over sensor readings.

Tumbling windows are aligned to midnight UTC, with an inclusive start and an exclusive end.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.execution import estimate_size_bytes, estimate_task_count
from quayline.functions.columns import alias_columns, all_not_null, explode_records
from quayline.functions.numbers import is_finite, nan_to_null
from quayline.functions.times import (
    SECONDS_PER_DAY,
    Duration,
    day_of,
    duration_seconds,
    interval,
    month_of,
    time_bucket_index,
)
from quayline.operators.joins import compute_salt_bucket_counts, union_all
from quayline.operators.series import repeat_rows
from quayline.schemas import MEASURES, READING_KEY
from quayline.session import shuffle_partitions

WINDOW_STATISTICS = {
    "temperature_c_mean": "avg(temperature_c)",
    "temperature_c_min": "min(temperature_c)",
    "temperature_c_max": "max(temperature_c)",
    "humidity_pct_mean": "avg(humidity_pct)",
    "humidity_pct_min": "min(humidity_pct)",
    "humidity_pct_max": "max(humidity_pct)",
    "shock_g_max": "max(shock_g)",
}

# Target compressed input size per task. Its window aggregates can be up to 100 times larger in memory.
WINDOW_TASK_BYTES = 2 * 2**20

# HyperLogLog sketches with 2**14 buckets have a standard error of 0.8 percent.
SKETCH_BITS = 14

# At this accuracy, quantile summaries have a rank error of at most 0.05 percent of the group size.
QUANTILE_ACCURACY = 2000


def prepare_readings(readings: DataFrame) -> DataFrame:
    """Drop readings with a null device ID or timestamp, and replace NaN measures with null."""
    measures = {
        name: nan_to_null(name) for name in readings.columns if name in MEASURES
    }
    return readings.filter(all_not_null(*READING_KEY)).withColumns(measures)


def tumbling_window(time: str, width: Duration) -> Column:
    """Return the tumbling window containing ``time``. ``width`` must divide a day evenly so windows align to midnight."""
    seconds = duration_seconds(width)
    if SECONDS_PER_DAY % seconds:
        raise ValueError(f"windows of {width!r} do not divide a day")
    return F.window(time, f"{seconds} seconds")


def window_start(width: Duration) -> Column:
    """Return the start of the tumbling window containing ``reading_timestamp``."""
    return tumbling_window("reading_timestamp", width)["start"]


def windows(readings: DataFrame, widths_minutes: Sequence[int] = (5,)) -> DataFrame:
    """Compute per-device statistics for non-empty windows of each width in a single pass."""
    window_stats = _compute_window_statistics(
        readings, [f"{width} minutes" for width in widths_minutes]
    )
    return window_stats.select(
        *alias_columns(width_minutes="int(width_seconds div 60)"), "*"
    ).drop("width_seconds")


def _compute_window_statistics(
    readings: DataFrame, widths: Sequence[Duration]
) -> DataFrame:
    """Compute reading counts and statistics for non-empty windows by ``width_seconds``, device and ``window_start``.

    Short windows produce almost one group per reading, so map-side aggregation would only use up memory in the scan
    tasks. Large inputs are therefore repartitioned first, by device and by a period that no window crosses.
    Only hot keys (e.g. from a stuck clock) are aggregated map-side, since they have many readings but few windows.
    """
    widths_seconds = [duration_seconds(width) for width in widths]
    partition_keys = ["device_id", "_period"]
    bucketed = prepare_readings(readings).withColumn(
        "_period",
        time_bucket_index("reading_timestamp", f"{math.lcm(*widths_seconds)} s"),
    )

    def aggregate_windows(df: DataFrame) -> DataFrame:
        for seconds, width in zip(widths_seconds, widths, strict=True):
            df = df.withColumn(f"start_{seconds}", window_start(width))
        starts = explode_records(
            {"width_seconds": F.lit(seconds), "window_start": f"start_{seconds}"}
            for seconds in widths_seconds
        )
        return (
            df.select("*", starts)
            .groupBy("width_seconds", *partition_keys, "window_start")
            .agg(*alias_columns(readings="count(*)", **WINDOW_STATISTICS))
            .drop("_period")
        )

    if readings.isStreaming or estimate_size_bytes(readings) <= WINDOW_TASK_BYTES:
        return aggregate_windows(bucketed)
    hot_key_hashes = list(compute_salt_bucket_counts(bucketed, partition_keys))
    is_hot_key = F.xxhash64(*partition_keys).isin(hot_key_hashes)
    repartitioned = bucketed.filter(~is_hot_key).repartition(
        estimate_task_count(readings, WINDOW_TASK_BYTES), *partition_keys
    )
    return union_all(
        map(
            aggregate_windows,
            (
                [repartitioned, bucketed.filter(is_hot_key)]
                if hot_key_hashes
                else [repartitioned]
            ),
        )
    )


def build_dense_windows(
    readings: DataFrame, width: Duration = "5 minutes"
) -> DataFrame:
    """Build a gap-filled series per device, from its first to its last reading. Empty windows have null statistics.

    Each non-empty window generates the empty windows that follow it, so those are never shuffled
    and long gaps are filled in parallel. The partition count is fixed because the output can be
    far larger than the shuffled input.
    """
    non_empty_windows = (
        _compute_window_statistics(readings, [width])
        .select("device_id", *alias_columns(start="window_start"), *WINDOW_STATISTICS)
        .repartition(shuffle_partitions(readings.sparkSession), "device_id")
    )
    next_start = F.lead("start").over(Window.partitionBy("device_id").orderBy("start"))
    repeat_count = F.coalesce(
        time_bucket_index(next_start, width) - time_bucket_index("start", width),
        F.lit(1),
    )
    return repeat_rows(
        non_empty_windows, repeat_count, spread_by=["device_id", "start"]
    ).select(
        "device_id",
        *alias_columns(window_start=F.col("start") + F.col("step") * interval(width)),
        *alias_columns(
            **{name: f"IF(step = 0, {name}, NULL)" for name in WINDOW_STATISTICS}
        ),
    )


def estimate_active_devices(readings: DataFrame, days: int = 30) -> DataFrame:
    """Estimate distinct devices per day, and distinct devices and shipments over a trailing window of ``days`` days.

    Readings are scanned once to build small daily HyperLogLog sketches, which are merged for the trailing counts.
    """
    trailing_counts = {
        f"{name}_{days}d": F.hll_sketch_estimate(F.hll_union_agg(name))
        for name in ("devices", "shipments")
    }
    return (
        prepare_readings(readings)
        .groupBy(day_of("reading_timestamp").alias("day"), "device_id", "shipment_id")
        .count()
        .groupBy("day")
        .agg(
            *alias_columns(
                readings="sum(count)",
                devices=_hll_sketch("device_id"),
                shipments=_hll_sketch("shipment_id"),
            )
        )
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy(F.date_add("day", "age").alias("reading_date"))
        .agg(
            *alias_columns(
                readings="max(readings) FILTER (WHERE age = 0)",
                devices_day="max(hll_sketch_estimate(devices)) FILTER (WHERE age = 0)",
                **trailing_counts,
            )
        )
        .filter("readings IS NOT NULL")
    )


def _hll_sketch(id_col: str) -> Column:
    """Build a HyperLogLog sketch of non-null IDs, hashed first because sketches ignore the empty string, a valid ID."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(id_col), F.xxhash64(id_col)), SKETCH_BITS
    )


def estimate_monthly_temperature_percentiles(
    readings: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Estimate p1, p50 and p99 temperatures per group and month using mergeable quantile summaries."""
    quantiles = F.percentile_approx(
        "temperature_c", [0.01, 0.5, 0.99], QUANTILE_ACCURACY
    )
    return (
        readings.filter(all_not_null("reading_timestamp") & is_finite("temperature_c"))
        .groupBy(*by, month_of("reading_timestamp").alias("reading_month"))
        .agg(*alias_columns(readings="count(*)", quantiles=quantiles))
        .select(
            "*",
            *alias_columns(
                temp_p01="quantiles[0]",
                temp_p50="quantiles[1]",
                temp_p99="quantiles[2]",
            ),
        )
        .drop("quantiles")
    )

"""Streaming anomaly detection that scores each temperature against all earlier readings from its device.

A device's history is stored as a few running aggregates. Within a batch they are prefix sums over message id
ranges, so even a heavily skewed device is scored in parallel. Values are shifted by the device's first
temperature, its ``pivot``, which keeps the sums small and the variance numerically stable.
"""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayline.execution import cached
from quayline.functions.columns import alias_columns
from quayline.functions.numbers import is_finite
from quayline.operators.anomalies import (
    MIN_VALUES,
    SCORE_TOLERANCE,
    Z_THRESHOLD,
    z_score,
)
from quayline.operators.joins import SALT_BUCKETS_PER_TASK, lookup_join
from quayline.operators.series import aggregate_columns, with_preceding_aggregates
from quayline.session import shuffle_partitions
from quayline.storage.merge import read_matching_rows
from quayline.storage.table import BatchId, TableLayout
from quayline.storage.warehouse import Warehouse
from quayline.streaming.runner import merge_aggregates, for_each_batch

LIVE_ANOMALIES = "live_anomalies"

_HISTORY_AGGREGATES = {
    "seen": F.sum,
    "distance": F.sum,
    "squared": F.sum,
    "lowest": F.min,
    "highest": F.max,
}
_STORED_HISTORY_AGGREGATES = {"pivot": F.min, **_HISTORY_AGGREGATES}
_HISTORY_SCHEMA = """
    device_id string, pivot double, seen bigint, distance double, squared double, lowest double, highest double"""
_SCORED_COLUMNS = ("message_id", "device_id", "reading_timestamp", "value")


def start_live_anomalies(
    readings: DataFrame,
    warehouse: Warehouse,
    threshold: float = Z_THRESHOLD,
    interval: str | None = None,
) -> StreamingQuery:
    """Append temperature outliers to ``live_anomalies``. Assumes that batches arrive in message id order."""
    history_table = warehouse.table(
        "temperature_histories", TableLayout(("device_id",), by_key=True)
    ).create(_HISTORY_SCHEMA)
    anomalies_table = warehouse.table(LIVE_ANOMALIES)

    def process_batch(batch: DataFrame, batch_id: BatchId) -> None:
        if history_table.has_merged(batch_id):
            return
        with cached(batch):
            increments_df = _with_history_and_increments(
                _with_block(batch), read_matching_rows(history_table, batch)
            )
            anomalies_df = _compute_zscores(increments_df).filter(
                F.col("z_score") >= threshold - SCORE_TOLERANCE
            )
            anomalies_table.append(anomalies_df, str(batch_id))
            batch_stats = increments_df.groupBy("device_id").agg(
                *aggregate_columns(_STORED_HISTORY_AGGREGATES)
            )
            merge_aggregates(
                history_table, batch_stats, _STORED_HISTORY_AGGREGATES, batch_id
            )

    temperatures = (
        readings.filter(is_finite("temperature_c"))
        .withColumnRenamed("temperature_c", "value")
        .select(*_SCORED_COLUMNS)
    )
    return for_each_batch(
        temperatures, warehouse, LIVE_ANOMALIES, process_batch, interval
    )


def _with_block(batch: DataFrame) -> DataFrame:
    """Add a ``block`` column of message id quantile buckets, which are similar in size even if the ids are skewed."""
    num_blocks = SALT_BUCKETS_PER_TASK * shuffle_partitions(batch.sparkSession)
    quantiles = batch.approxQuantile(
        "message_id", [i / num_blocks for i in range(1, num_blocks)], 0.25 / num_blocks
    )
    splits = sorted({-math.inf, 0.0, *quantiles, math.inf})
    return Bucketizer(
        splits=splits, inputCol="message_id", outputCol="block"
    ).transform(batch)


def _with_history_and_increments(batch: DataFrame, histories: DataFrame) -> DataFrame:
    """Add to each reading its device's history from ``earlier`` batches and its own increments to that history."""
    devices = (
        batch.groupBy("device_id")
        .agg(*alias_columns(first_value="min_by(value, message_id)"))
        .join(
            histories.select("device_id", *alias_columns(earlier="struct(*)")),
            "device_id",
            "left",
        )
        .select(
            "device_id",
            "earlier",
            *alias_columns(pivot="coalesce(earlier.pivot, first_value)")
        )
    )
    increment_columns = alias_columns(
        seen="1L",
        distance="value - pivot",
        squared="distance * distance",
        lowest="value",
        highest="value",
    )
    return lookup_join(batch, devices, ["device_id"], key_source=batch).select(
        "*", *increment_columns
    )


def _compute_zscores(increments_df: DataFrame) -> DataFrame:
    history_columns = alias_columns(
        history_count="zeroifnull(earlier.seen) + zeroifnull(preceding_seen)",
        mean="try_divide(zeroifnull(earlier.distance) + zeroifnull(preceding_distance), history_count)",
        mean_square="try_divide(zeroifnull(earlier.squared) + zeroifnull(preceding_squared), history_count)",
        varies="least(earlier.lowest, preceding_lowest) < greatest(earlier.highest, preceding_highest)",
    )
    score = z_score("distance", "mean", "sqrt(mean_square - mean * mean)")
    return (
        with_preceding_aggregates(
            increments_df, ["device_id"], "message_id", "block", _HISTORY_AGGREGATES
        )
        .select("*", *history_columns)
        .filter(F.col("varies") & (F.col("history_count") >= MIN_VALUES))
        .select(*_SCORED_COLUMNS, "history_count", score.alias("z_score"))
    )

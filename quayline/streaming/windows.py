"""Device statistics per time window, updated incrementally as readings arrive."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayline.execution import run_concurrently, staged
from quayline.functions import times
from quayline.functions.columns import alias_columns
from quayline.functions.numbers import COLD_CHAIN, TemperatureRange
from quayline.operators.cold_chain import FIRST_RECEIVED
from quayline.operators.precedence import deduplicate_by_key
from quayline.operators.series import aggregate_columns
from quayline.operators.telemetry import window_start
from quayline.schemas import READING_KEY
from quayline.storage.merge import merge
from quayline.storage.table import BatchId, TableLayout
from quayline.storage.warehouse import Warehouse
from quayline.streaming.runner import merge_aggregates, for_each_batch

LIVE_WINDOWS = "live_windows"
CLOSING_WINDOWS = "closing_windows"
FIRST_ARRIVALS = "first_arrivals"
LATE_READINGS = "late_readings"

WINDOW_KEY = ("device_id", "window_start")

_WINDOW_LAYOUT = TableLayout(
    WINDOW_KEY, time="window_start", key_fixes_time=True, small_files=True
)

# Maps each live window column to its per-reading input expression and aggregate function.
_RUNNING_AGGREGATES = {
    "readings": ("1L", F.sum),
    "temperature_c_sum": ("temperature_c", F.sum),
    "temperature_c_count": ("int(temperature_c IS NOT NULL)", F.sum),
    "temperature_c_min": ("temperature_c", F.min),
    "temperature_c_max": ("temperature_c", F.max),
    "humidity_pct_sum": ("humidity_pct", F.sum),
    "humidity_pct_count": ("int(humidity_pct IS NOT NULL)", F.sum),
    "humidity_pct_min": ("humidity_pct", F.min),
    "humidity_pct_max": ("humidity_pct", F.max),
    "shock_g_max": ("shock_g", F.max),
}
_MEANS = {
    "temperature_c_mean": "try_divide(temperature_c_sum, temperature_c_count)",
    "humidity_pct_mean": "try_divide(humidity_pct_sum, humidity_pct_count)",
}
_CLOSING_STATISTICS = {
    "timely_readings": "count_if(NOT is_late)",
    "late_readings": "count_if(is_late)",
    "breaches": "count_if(is_breach AND NOT is_late)",
    "temperature_c_mean": "avg(temperature_c) FILTER (WHERE NOT is_late)",
}


def start_live_windows(
    readings: DataFrame,
    warehouse: Warehouse,
    window_size: times.Duration = "5 minutes",
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``live_windows``. Late readings are always included, and empty windows are omitted.

    The table stores sums and counts alongside the means, so a batch is merged without rescanning earlier readings.
    """
    table = warehouse.table(LIVE_WINDOWS, _WINDOW_LAYOUT)
    input_exprs = {name: expr for name, (expr, _) in _RUNNING_AGGREGATES.items()}
    aggregations = {
        name: agg_func for name, (_, agg_func) in _RUNNING_AGGREGATES.items()
    }

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        partial_agg_df = batch_df.groupBy(*WINDOW_KEY).agg(
            *aggregate_columns(aggregations)
        )
        merge_aggregates(
            table,
            partial_agg_df,
            aggregations,
            batch_id,
            lambda df: df.select("*", *alias_columns(**_MEANS)),
        )

    windowed_df = readings.select(
        "device_id",
        *alias_columns(window_start=window_start(window_size), **input_exprs)
    )
    return for_each_batch(windowed_df, warehouse, LIVE_WINDOWS, process_batch, interval)


def start_closing_windows(
    readings: DataFrame,
    warehouse: Warehouse,
    window_size: times.Duration = "1 hour",
    grace_period: times.Duration = timedelta(minutes=15),
    allowed: TemperatureRange = COLD_CHAIN,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``closing_windows``, excluding readings received more than ``grace_period`` after their window ends.

    Late readings are counted separately and written to ``late_readings``. Lateness is based on a reading's earliest
    ``received_at`` rather than a watermark, so the result does not depend on batch boundaries.
    """
    arrivals_layout = TableLayout(
        READING_KEY,
        FIRST_RECEIVED,
        time="reading_timestamp",
        key_fixes_time=True,
        slot=window_size,
    )
    arrivals_table, late_table = (
        warehouse.table(name, arrivals_layout)
        for name in (FIRST_ARRIVALS, LATE_READINGS)
    )
    windows_table = warehouse.table(CLOSING_WINDOWS, _WINDOW_LAYOUT)

    def process_batch(batch_df: DataFrame, _: BatchId) -> None:
        with staged(
            deduplicate_by_key(batch_df, READING_KEY, FIRST_RECEIVED)
        ) as deduped_df:
            merge(arrivals_table, deduped_df, is_staged=True)
            candidates_df = arrivals_table.scan_near(
                arrivals_table.manifest(), deduped_df
            ).drop("_file")
            with staged(
                candidates_df.join(
                    deduped_df.select(*WINDOW_KEY).distinct(),
                    list(WINDOW_KEY),
                    "left_semi",
                )
            ) as affected_df:
                run_concurrently(
                    warehouse.spark,
                    lambda: merge(
                        windows_table,
                        affected_df.groupBy(*WINDOW_KEY).agg(
                            *alias_columns(**_CLOSING_STATISTICS)
                        ),
                    ),
                    lambda: merge(
                        late_table,
                        affected_df.filter("is_late"),
                        deduped_df.filter("NOT is_late"),
                        is_staged=True,
                    ),
                )

    cutoff = (
        F.col("window_start")
        + times.interval(window_size)
        + times.interval(grace_period)
    )
    flagged_df = (
        readings.select(
            *READING_KEY, "message_id", "received_at", "shipment_id", "temperature_c"
        )
        .withColumn("window_start", window_start(window_size))
        .withColumns(
            {"is_breach": allowed.breached(), "is_late": F.col("received_at") > cutoff}
        )
    )
    return for_each_batch(
        flagged_df, warehouse, CLOSING_WINDOWS, process_batch, interval
    )

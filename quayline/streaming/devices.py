"""Streaming jobs that monitor each tracker's latest status and alert on inactivity."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayline.execution import staged
from quayline.functions import times
from quayline.functions.columns import alias_columns, all_not_null
from quayline.functions.numbers import COLD_CHAIN, TemperatureRange
from quayline.operators.cold_chain import MAX_GAP
from quayline.operators.shipments import with_order_and_carrier
from quayline.operators.telemetry import tumbling_window
from quayline.storage.merge import merge, read_matching_rows
from quayline.storage.table import BatchId, TableLayout, StoredTable
from quayline.storage.warehouse import Warehouse
from quayline.streaming.contacts import RecordLookup
from quayline.streaming.runner import merge_aggregates, for_each_batch

DEVICE_STATUS = "device_status"
SILENT_DEVICES = "silent_devices"

_TRIP_KEY = ("device_id", "shipment_id")
_SPAN_KEY = [*_TRIP_KEY, "slot_start"]
_SPAN_AGGREGATES = {"first_heard_at": F.min, "last_heard_at": F.max}


def start_device_status(
    readings: DataFrame,
    warehouse: Warehouse,
    allowed: TemperatureRange = COLD_CHAIN,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``device_status`` with each tracker's latest reading and last arrival time.

    State is bounded to one row per device, so it uses Spark's state store and needs no watermark.
    """
    reading = F.struct(
        "reading_timestamp",
        "shipment_id",
        "temperature_c",
        "latitude",
        "longitude",
        "battery_pct",
    )
    latest_then_lowest_id = F.struct("reading_timestamp", F.bitwise_not("message_id"))
    status_df = (
        readings.groupBy("device_id")
        .agg(
            *alias_columns(
                newest=F.max_by(reading, latest_then_lowest_id),
                last_received_at="max(received_at)",
            )
        )
        .withColumn("in_breach", allowed.breached("newest.temperature_c"))
        .select("device_id", "newest.*", "in_breach", "last_received_at")
    )
    table = warehouse.table(DEVICE_STATUS, TableLayout(("device_id",), by_key=True))

    def process_batch(batch_df: DataFrame, _: BatchId) -> None:
        merge(table, batch_df)

    return for_each_batch(
        status_df,
        warehouse,
        DEVICE_STATUS,
        process_batch,
        interval,
        output_mode="update",
    )


def start_silence_alerts(
    messages: DataFrame,
    warehouse: Warehouse,
    lookup_shipments: RecordLookup,
    max_silence: times.Duration = MAX_GAP,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``silent_devices`` with an alert for each tracker gap over ``max_silence`` on an undelivered shipment.

    The first and last arrival times are stored per tracker, shipment and time slot of width ``max_silence``. A gap
    starts at a slot's last arrival if the next slot has no arrival within the timeout, so a batch only affects its own
    slots and the preceding ones. A late message retracts or splits the gap it falls into, however late it is read.

    Gaps are measured against the latest arrival across all ``messages``, which are decoded and may have a rejection
    ``reason``. A continuously running stream also uses wall-clock time, so it alerts even when the whole fleet is
    down and no messages arrive. A shipment counts as undelivered until its delivery date.
    """
    layout = TableLayout(
        tuple(_SPAN_KEY),
        time="slot_start",
        key_fixes_time=True,
        slot=max_silence,
        small_files=True,
    )
    spans_table, alerts_table = (
        warehouse.table(name, layout) for name in ("heard_spans", SILENT_DEVICES)
    )
    bookmark = warehouse.bookmark(SILENT_DEVICES)
    slot_width = timedelta(seconds=times.duration_seconds(max_silence))

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        last_checked = bookmark.get()
        wall_time = times.utc_now() if interval else None
        arrival_bounds = alias_columns(
            first_heard_at="min(received_at)", last_heard_at="max(received_at)"
        )
        with staged(batch_df.groupBy(*_SPAN_KEY).agg(*arrival_bounds)) as spans_df:
            now = max(
                filter(
                    None,
                    [
                        last_checked,
                        wall_time,
                        *spans_df.agg(F.max("last_heard_at")).first(),
                    ],
                ),
                default=None,
            )
            trip_spans_df = spans_df.filter(all_not_null(*_TRIP_KEY))
            merge_aggregates(spans_table, trip_spans_df, _SPAN_AGGREGATES, batch_id)
            candidates_df = _expand_to_adjacent_slots(trip_spans_df, max_silence, -1)
            if last_checked:
                candidates_df = candidates_df.union(
                    spans_table.read_slots(
                        last_checked - slot_width, last_checked
                    ).select(*_SPAN_KEY)
                )
            with staged(
                _flag_silent_spans(
                    spans_table,
                    candidates_df.distinct(),
                    max_silence,
                    now or datetime.min,
                )
            ) as flagged_df:
                _update_alerts(alerts_table, flagged_df, lookup_shipments)
        bookmark.advance(now)

    arrivals_df = messages.select(
        *alias_columns(
            **{name: f"IF(reason IS NULL, {name}, NULL)" for name in _TRIP_KEY}
        ),
        *alias_columns(
            slot_start=tumbling_window("received_at", max_silence)["start"],
            received_at="received_at",
        ),
    )
    # Emit one heartbeat row per trigger so that a batch runs even when no messages arrive.
    heartbeat_df = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return for_each_batch(
        arrivals_df.unionByName(heartbeat_df, True),
        warehouse,
        SILENT_DEVICES,
        process_batch,
        interval,
    )


def _expand_to_adjacent_slots(
    spans_df: DataFrame, slot_width: times.Duration, direction: int
) -> DataFrame:
    """Return each span's key plus the key of the previous or next slot, depending on ``direction``."""
    slot_starts = F.array(
        "slot_start", F.col("slot_start") + direction * times.interval(slot_width)
    )
    return spans_df.select(*_TRIP_KEY, F.explode(slot_starts).alias("slot_start"))


def _flag_silent_spans(
    spans_table: StoredTable,
    keys_df: DataFrame,
    max_silence: times.Duration,
    now: datetime,
) -> DataFrame:
    """Return the spans matching ``keys_df``, each with its alert deadline and whether it passed without a message."""
    next_arrival = F.lead("first_heard_at").over(
        Window.partitionBy(*_TRIP_KEY).orderBy("slot_start")
    )
    return (
        read_matching_rows(
            spans_table, _expand_to_adjacent_slots(keys_df, max_silence, 1)
        )
        .withColumn("alert_at", F.col("last_heard_at") + times.interval(max_silence))
        .withColumn(
            "is_silent",
            F.coalesce(next_arrival, times.utc_literal(now)) > F.col("alert_at"),
        )
        .join(keys_df, _SPAN_KEY, "left_semi")
    )


def _update_alerts(
    alerts_table: StoredTable, flagged_df: DataFrame, lookup_shipments: RecordLookup
) -> None:
    silent_df = flagged_df.filter("is_silent")
    enriched_df = with_order_and_carrier(
        silent_df, lookup_shipments(silent_df), also=["last_updated", "actual_delivery"]
    )
    in_transit_df = enriched_df.filter(
        "last_updated IS NOT NULL AND (actual_delivery <= date(alert_at)) IS NOT TRUE"
    )
    alerts_df = in_transit_df.select(
        *_SPAN_KEY, "order_id", "carrier_id", "last_heard_at", "alert_at"
    )
    merge(
        alerts_table,
        alerts_df,
        deletes=flagged_df.join(alerts_df, _SPAN_KEY, "left_anti"),
    )

"""Cold-chain alerts on live readings: one per reading, one per shipment, or one per incident."""

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayline.execution import cached, staged
from quayline.functions.columns import alias_columns, all_not_null
from quayline.functions.numbers import COLD_CHAIN, TemperatureRange
from quayline.functions.times import Duration, time_bucket_index
from quayline.operators import cold_chain
from quayline.operators.joins import union_all
from quayline.operators.series import aggregate_columns, sessionize
from quayline.operators.shipments import with_customer, with_order_and_carrier
from quayline.schemas import READING_KEY
from quayline.storage.merge import merge, pending_merge
from quayline.storage.table import (
    MAX_RANGES,
    RANGES_PER_SCAN,
    BatchId,
    TableLayout,
    StoredTable,
)
from quayline.storage.warehouse import Warehouse
from quayline.streaming.contacts import RecordLookup
from quayline.streaming.ingest import deduplication_layout
from quayline.streaming.runner import merge_aggregates, append_to_log, for_each_batch

ALERT_LOG = "cold_chain_alerts"
SHIPMENT_ALERTS = "shipment_alerts"
INCIDENTS = "breach_incidents"

_SHIPMENT_AGGREGATES = {
    "breach_readings": F.sum,
    "first_breach_at": F.min,
    "last_breach_at": F.max,
}
_INCIDENT_AGGREGATES = {
    "started_at": F.min,
    "ended_at": F.max,
    "breach_times": F.sum,
    "min_temperature_c": F.min,
    "max_temperature_c": F.max,
    "first_slot": F.min,
    "last_slot": F.max,
}
_INCIDENT_LAYOUT = TableLayout(
    ("device_id", "started_at"),
    time="started_at",
    key_fixes_time=True,
    small_files=True,
)


def start_alerts(
    readings: DataFrame,
    warehouse: Warehouse,
    allowed_range: TemperatureRange = COLD_CHAIN,
    interval: str | None = None,
) -> StreamingQuery:
    """Append an alert to the log for each out-of-range reading. The query is stateless and emits immediately."""
    return append_to_log(
        cold_chain.alerts(readings, allowed_range), warehouse, ALERT_LOG, interval
    )


def start_shipment_alerts(
    readings: DataFrame,
    warehouse: Warehouse,
    shipment_lookup: RecordLookup,
    order_lookup: RecordLookup,
    allowed_range: TemperatureRange = COLD_CHAIN,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``shipment_alerts``: one row per breached shipment, with its order, carrier and customer to notify."""
    breach_key = ("shipment_id", *READING_KEY)
    dedup_table = warehouse.table("shipment_breaches", deduplication_layout(breach_key))
    alerts_table = warehouse.table(
        SHIPMENT_ALERTS, TableLayout(("shipment_id",), by_key=True)
    )
    breach_aggregates = alias_columns(
        breach_readings="count(*)",
        first_breach_at="min(reading_timestamp)",
        last_breach_at="max(reading_timestamp)",
    )

    def upsert_alerts(breaches: DataFrame, batch_id: BatchId) -> None:
        batch_stats = breaches.groupBy("shipment_id").agg(*breach_aggregates)
        with staged(
            with_order_and_carrier(
                batch_stats.select("shipment_id"), shipment_lookup(breaches)
            )
        ) as shipments:
            contacts = with_customer(shipments, order_lookup(shipments))
            merge_aggregates(
                alerts_table,
                batch_stats,
                _SHIPMENT_AGGREGATES,
                batch_id,
                lambda totals: contacts.join(totals, "shipment_id"),
            )

    def process_batch(batch: DataFrame, batch_id: BatchId) -> None:
        with pending_merge(dedup_table, batch.distinct()) as pending:
            upsert_alerts(pending.changes, batch_id)
            pending.commit()

    breaches = readings.filter(
        allowed_range.breached() & all_not_null("shipment_id")
    ).select(*breach_key)
    return for_each_batch(breaches, warehouse, SHIPMENT_ALERTS, process_batch, interval)


def start_incidents(
    readings: DataFrame,
    warehouse: Warehouse,
    allowed_range: TemperatureRange = COLD_CHAIN,
    max_gap: Duration = cold_chain.MAX_GAP,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``breach_incidents`` by sessionizing each device's breaches with a session gap of ``max_gap``.

    Each batch is aggregated into short spans, which are sessionized together with adjacent stored incidents.
    A late reading can therefore extend an incident or merge two. ``first_slot`` and ``last_slot`` store an
    incident's time range as integers, so that files with no adjacent incident can be skipped.
    """
    dedup_table = warehouse.table("device_breaches", deduplication_layout())
    incidents_table = warehouse.table(INCIDENTS, _INCIDENT_LAYOUT)

    def process_batch(batch: DataFrame, batch_id: BatchId) -> None:
        with cached(batch), pending_merge(
            dedup_table, batch.select(*READING_KEY).distinct()
        ) as pending:
            if not incidents_table.has_merged(batch_id):
                with staged(
                    _aggregate_breach_spans(batch, pending.changes, max_gap)
                ) as spans:
                    _merge_spans_into_incidents(
                        incidents_table.create(spans.schema), spans, max_gap, batch_id
                    )
            pending.commit()

    breaches = readings.filter(allowed_range.breached()).select(
        *READING_KEY, "temperature_c"
    )
    return for_each_batch(breaches, warehouse, INCIDENTS, process_batch, interval)


def _aggregate_breach_spans(
    breaches: DataFrame, new_keys: DataFrame, slot_width: Duration
) -> DataFrame:
    """Return one span per device and time slot. Duplicate readings affect the temperature range but not the count."""
    flagged_keys = new_keys.select(*READING_KEY, F.lit(1).alias("is_new"))
    return (
        breaches.unionByName(flagged_keys, allowMissingColumns=True)
        .groupBy(
            "device_id",
            time_bucket_index("reading_timestamp", slot_width).alias("slot"),
        )
        .agg(
            *alias_columns(
                started_at="min(reading_timestamp)",
                ended_at="max(reading_timestamp)",
                breach_times="count(is_new)",
                min_temperature_c="min(temperature_c)",
                max_temperature_c="max(temperature_c)",
            )
        )
        .withColumns({"first_slot": F.col("slot"), "last_slot": F.col("slot")})
        .drop("slot")
    )


def _merge_spans_into_incidents(
    incidents_table: StoredTable, spans: DataFrame, max_gap: Duration, batch_id: BatchId
) -> None:
    stored = _read_adjacent_incidents(incidents_table.read(), spans).join(
        spans.select("device_id").distinct(), "device_id", "left_semi"
    )
    sessionized_df = sessionize(spans.unionByName(stored), ["device_id"], max_gap)
    merged_df = (
        sessionized_df.groupBy("device_id", "episode")
        .agg(*aggregate_columns(_INCIDENT_AGGREGATES))
        .drop("episode")
    )
    superseded_keys = (
        sessionized_df.filter("started_at <> episode")
        .select("device_id", "started_at")
        .distinct()
    )
    merge(incidents_table, merged_df, superseded_keys, batch_id=batch_id)


def _read_adjacent_incidents(incidents: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the incidents within one slot of any span, or all of them if the spans exceed ``MAX_RANGES`` slots."""
    slots = sorted(
        slot for (slot,) in spans.select("first_slot").distinct().take(MAX_RANGES + 1)
    )
    if len(slots) > MAX_RANGES:
        return incidents
    overlap_conditions = [
        f"(first_slot <= {slot + 1} AND last_slot >= {slot - 1})" for slot in slots
    ] or ["false"]
    return union_all(
        incidents.filter(" OR ".join(chunk))
        for chunk in batched(overlap_conditions, RANGES_PER_SCAN)
    ).distinct()

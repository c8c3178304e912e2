"""Enrich shipments with carrier tracking events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.execution import run_concurrently, staging_area
from quayline.operators import tracking
from quayline.operators.joins import union_all
from quayline.operators.merge import ConflictPolicy
from quayline.operators.validation import (
    filter_valid_records,
    rejected,
    validate_records,
)
from quayline.operators.versions import with_dimension_attributes
from quayline.storage.merge import merge, rows_with
from quayline.storage.table import TableLayout, StoredTable
from quayline.storage.warehouse import Warehouse

TRACKING_EVENTS = "tracking_events"
TRACKED_SHIPMENTS = "tracked_shipments"


def load_tracking_events(
    warehouse: Warehouse,
    events: DataFrame,
    shipment_records: DataFrame,
    dim_carrier: DataFrame,
    run_id: str,
) -> int:
    """Merge new events and shipment records into ``tracked_shipments`` and return the number of shipments changed.

    Both inputs may contain duplicates and arrive out of order. Valid events are stored in ``tracking_events`` and
    malformed ones are quarantined. Only shipments whose tracking number is referenced by the batch are recomputed.
    """
    events_table = warehouse.table(
        TRACKING_EVENTS,
        TableLayout(tracking.EVENT_KEY, ConflictPolicy.STORED, by_key=True),
    )
    target = warehouse.table(
        TRACKED_SHIPMENTS, TableLayout(("shipment_id",), by_key=True)
    )
    validated = validate_records(events, tracking.TRACKING_RULES)
    new_events = filter_valid_records(validated).select(*tracking.EVENT_KEY)
    with staging_area() as stage:
        shipments, *_ = run_concurrently(
            warehouse.spark,
            lambda: stage(
                tracking.deduplicate_shipments(
                    tracking.get_valid_shipment_records(shipment_records)
                )
            ),
            lambda: merge(events_table, new_events.distinct()),
            lambda: warehouse.table(TRACKING_EVENTS, zone="quarantine").append(
                rejected(validated), run_id
            ),
        )
        if target.is_empty():
            shipment_events = events_table.read()
        else:
            matched_by_id = stage(rows_with(target, "shipment_id", shipments))
            tracking_numbers = union_all(
                df.select("tracking_number")
                for df in (shipments, matched_by_id, new_events)
            )
            matched_by_number = rows_with(
                target, "tracking_number", stage(tracking_numbers.distinct().dropna())
            )
            shipments = stage(
                _get_latest_shipments(
                    shipments, matched_by_id.unionByName(matched_by_number)
                )
            )
            shipment_events = stage(
                rows_with(events_table, "tracking_number", shipments)
            )
        enriched = tracking.with_tracking(shipments, shipment_events)
        return merge(
            target,
            with_dimension_attributes(
                enriched, dim_carrier, "carrier", ["carrier_sk"], key_source=shipments
            ),
        )


def _get_latest_shipments(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the latest record per shipment across ``incoming`` and ``existing``, excluding carrier enrichment."""
    source_delivery = F.expr("IF(delivery_source = 'carrier', NULL, actual_delivery)")
    source_records = existing.withColumn("actual_delivery", source_delivery).select(
        *incoming.columns
    )
    return tracking.deduplicate_shipments(incoming.unionByName(source_records))

"""Accumulating snapshot that tracks each order from placement to delivery across four source systems.

New rows are first merged into one table per source, and the affected orders are then recomputed from those tables.
Links and daily counts are never deleted, so a retry finds the same orders wherever the previous attempt failed.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.execution import run_concurrently, staging_area
from quayline.functions.columns import alias_columns, all_not_null
from quayline.functions.text import strip
from quayline.functions.times import day_of
from quayline.jobs.carrier_tracking import TRACKED_SHIPMENTS, load_tracking_events
from quayline.jobs.fact_loads import load_logger_readings
from quayline.jobs.zones import Extract
from quayline.operators.joins import union_all
from quayline.operators.merge import ConflictPolicy
from quayline.operators.precedence import prefer_greatest, prefer_least
from quayline.operators.series import aggregate_columns
from quayline.operators.tracking import get_valid_shipment_records
from quayline.operators.validation import (
    ORDER_RULES,
    filter_valid_records,
    validate_records,
)
from quayline.storage.merge import merge, rows_with, upsert
from quayline.storage.table import TableLayout, StoredTable, distinct_days
from quayline.storage.warehouse import Warehouse

FULFILLMENT = "order_fulfillment"

_SHIPMENT_LINK_COLUMNS = ("order_id", "shipment_id", "tracking_number")
_READING_COUNTS = {"readings": F.sum, "breach_readings": F.sum}
_STAGE_SQL = """
    CASE WHEN status = 'CANCELLED' THEN 'cancelled' WHEN delivered_on IS NOT NULL THEN 'delivered'
    WHEN shipments > 0 THEN 'shipped' ELSE 'ordered' END"""


class SourceRows(NamedTuple):
    """The incremental batch from each source. May include rows replayed from earlier runs."""

    order_records: DataFrame
    wms_shipments: DataFrame
    carrier_events: DataFrame
    sensor_readings: DataFrame


def load_fulfillment(warehouse: Warehouse, batch: SourceRows, run_id: str) -> int:
    """Incrementally update ``order_fulfillment`` from ``batch`` and return the number of orders changed."""
    latest_export_rule = prefer_greatest("extracted_at") + prefer_least("source_id")
    orders_table = warehouse.table(
        "fulfillment_orders",
        TableLayout(("order_id",), latest_export_rule, by_key=True),
    )
    links_table = warehouse.table(
        "fulfillment_links",
        TableLayout(_SHIPMENT_LINK_COLUMNS, ConflictPolicy.STORED, by_key=True),
    )
    counts_table = warehouse.table(
        "fulfillment_readings",
        TableLayout(("shipment_id", "day"), time="day", key_fixes_time=True),
    )
    exports_df = filter_valid_records(
        validate_records(
            batch.order_records.withColumn("source_id", F.col("order_id")), ORDER_RULES
        )
    )
    exports_df = exports_df.select(
        "order_id",
        "order_date",
        "status",
        "actual_delivery",
        "extracted_at",
        "source_id",
    )
    new_links_df = get_valid_shipment_records(batch.wms_shipments).select(
        *_SHIPMENT_LINK_COLUMNS
    )
    carriers_df = warehouse.read("dim_carrier")
    tracking_table = warehouse.table(TRACKED_SHIPMENTS)
    spark = warehouse.spark
    fulfillment_table = warehouse.table(
        FULFILLMENT, TableLayout(("order_id",), by_key=True)
    )
    load_tracking = partial(
        load_tracking_events,
        warehouse,
        batch.carrier_events,
        batch.wms_shipments,
        carriers_df,
        run_id,
    )
    merge_tasks = [
        lambda: upsert(orders_table, exports_df),
        lambda: merge(links_table, new_links_df.distinct()),
        lambda: _refresh_reading_counts(
            warehouse, counts_table, batch.sensor_readings, run_id
        ),
    ]
    if fulfillment_table.is_empty():
        run_concurrently(spark, load_tracking, *merge_tasks)
        return merge(
            fulfillment_table,
            compute_order_progress(
                orders_table.read(), tracking_table.read(), counts_table.read()
            ),
        )

    def merge_and_find_affected_orders() -> tuple[DataFrame, DataFrame]:
        """Merge the batch and return the affected orders and their shipment IDs.

        Each key set is staged because it is derived from the previous one and read several times.
        """
        *_, telemetry_shipments_df = run_concurrently(spark, *merge_tasks)
        shipment_ids_df = stage(
            new_links_df.select("shipment_id").union(telemetry_shipments_df).distinct()
        )
        shipment_links_df = stage(
            rows_with(links_table, "shipment_id", shipment_ids_df)
        )
        tracking_numbers_df = shipment_links_df.select("tracking_number").union(
            batch.carrier_events.select(strip("tracking_number"))
        )
        affected_dfs = [
            exports_df,
            shipment_links_df,
            rows_with(
                links_table,
                "tracking_number",
                stage(tracking_numbers_df.distinct().dropna()),
            ),
        ]
        order_ids_df = stage(
            union_all(df.select("order_id") for df in affected_dfs).distinct()
        )
        order_shipments_df = stage(
            rows_with(links_table, "order_id", order_ids_df).select("shipment_id")
        )
        return rows_with(orders_table, "order_id", order_ids_df), order_shipments_df

    with staging_area() as stage:
        _, (affected_orders_df, linked_shipments_df) = run_concurrently(
            spark, load_tracking, merge_and_find_affected_orders
        )
        lookup_tasks = [
            partial(rows_with, table, "shipment_id", linked_shipments_df)
            for table in (tracking_table, counts_table)
        ]
        return merge(
            fulfillment_table,
            compute_order_progress(
                affected_orders_df, *run_concurrently(spark, *lookup_tasks)
            ),
        )


def compute_order_progress(
    orders_df: DataFrame, shipments_df: DataFrame, reading_counts_df: DataFrame
) -> DataFrame:
    """Return each order with its ``stage``, shipment milestones and sensor reading counts.

    An order without its own delivery date counts as delivered once all its shipments are delivered.
    """
    shipment_counts_df = reading_counts_df.groupBy("shipment_id").agg(
        *aggregate_columns(_READING_COUNTS)
    )
    order_metrics_df = (
        shipments_df.join(shipment_counts_df, "shipment_id", "left")
        .groupBy("order_id")
        .agg(
            *alias_columns(
                shipments="count(*)",
                open_shipments="count_if(actual_delivery IS NULL)",
                first_shipped_at="min(shipped_at)",
                last_delivery="max(actual_delivery)",
            ),
            *aggregate_columns(_READING_COUNTS),
        )
    )
    duration_columns = alias_columns(
        days_to_ship="datediff(date(first_shipped_at), order_date)",
        days_in_transit="datediff(delivered_on, date(first_shipped_at))",
    )
    milestone_columns = [
        "shipments",
        "open_shipments",
        "first_shipped_at",
        "delivered_on",
    ]
    return (
        orders_df.join(order_metrics_df, "order_id", "left")
        .fillna(0, ["shipments", "open_shipments", *_READING_COUNTS])
        .withColumn(
            "delivered_on",
            F.expr(
                "coalesce(actual_delivery, IF(open_shipments = 0, last_delivery, NULL))"
            ),
        )
        .select(
            "order_id",
            "order_date",
            *alias_columns(stage=_STAGE_SQL),
            *milestone_columns,
            *duration_columns,
            *_READING_COUNTS,
        )
    )


def _refresh_reading_counts(
    warehouse: Warehouse, counts_table: StoredTable, readings_df: DataFrame, run_id: str
) -> DataFrame:
    """Load ``readings_df`` and recompute the per-shipment counts for the affected days.

    Returns the IDs of shipments that have, or previously had, readings on those days.
    """
    load_logger_readings(warehouse, Extract("logger_readings", run_id, readings_df))
    days = distinct_days(readings_df, "reading_timestamp")
    telemetry_df = (
        warehouse.table("fact_telemetry").read(days).filter(all_not_null("shipment_id"))
    )
    count_columns = alias_columns(
        day=day_of("reading_timestamp"),
        readings="1L",
        breach_readings="bigint(is_cold_chain_breach)",
    )
    counts_df = telemetry_df.select("shipment_id", *count_columns)
    zero_counts_df = (
        counts_table.create(counts_df.schema)
        .read(days)
        .withColumns(dict.fromkeys(_READING_COUNTS, F.lit(0)))
    )
    merge(
        counts_table,
        counts_df.unionByName(zero_counts_df)
        .groupBy("shipment_id", "day")
        .agg(*aggregate_columns(_READING_COUNTS)),
    )
    return counts_table.read(days).select("shipment_id")

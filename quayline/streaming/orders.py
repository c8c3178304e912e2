"""Warehouse KPIs maintained incrementally from a stream of order updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayline.operators import kpis
from quayline.operators.precedence import get_latest_orders, prefer_greatest
from quayline.storage.merge import pending_merge
from quayline.storage.table import BatchId, TableLayout
from quayline.storage.warehouse import Warehouse
from quayline.streaming.runner import merge_aggregates, for_each_batch

LIVE_KPIS = "live_warehouse_kpis"


def start_live_kpis(
    order_records: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``live_warehouse_kpis`` from the latest state of each order.

    An update retracts the order's previous contribution and adds the new one, so each batch aggregates
    only the orders it changes. A warehouse with no remaining orders is deleted from the table.
    Order state is clustered by extraction time, so batches do not rewrite the files that hold settled orders.
    """
    state_table = warehouse.table(
        "order_contributions",
        TableLayout(("order_id",), prefer_greatest("extracted_at"), "extracted_at"),
    )
    kpi_table = warehouse.table(LIVE_KPIS, TableLayout(("warehouse_id",)))
    aggregations = dict.fromkeys(kpis.TOTAL_EXPRESSIONS, F.sum)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        contributions_df = kpis.compute_order_contributions(
            get_latest_orders(batch_df), ["order_id", "warehouse_id", "extracted_at"]
        )
        with pending_merge(
            state_table,
            contributions_df,
            stored_columns=["warehouse_id", *aggregations],
        ) as pending:
            merge_aggregates(
                kpi_table,
                _net_changes(pending.changes),
                aggregations,
                batch_id,
                _with_kpis,
                F.col("order_count") == 0,
            )
            pending.commit()

    required_columns = [
        "order_id",
        "warehouse_id",
        "extracted_at",
        "quantity_ordered",
        "quantity_shipped",
        *kpis.ORDER_DATES,
    ]
    return for_each_batch(
        order_records.select(*required_columns),
        warehouse,
        LIVE_KPIS,
        process_batch,
        interval,
    )


def _net_changes(changes_df: DataFrame) -> DataFrame:
    """Return the net change in totals per warehouse: new contributions minus the ones they replace."""
    updated_df = changes_df.filter("merge_action = 'updated'")
    retractions_df = updated_df.select(
        "stored_warehouse_id",
        *[F.negative(f"stored_{name}") for name in kpis.TOTAL_EXPRESSIONS],
    )
    deltas_df = changes_df.select("warehouse_id", *kpis.TOTAL_EXPRESSIONS).union(
        retractions_df
    )
    return deltas_df.groupBy("warehouse_id").agg(*kpis.sum_totals())


def _with_kpis(totals: DataFrame) -> DataFrame:
    return totals.select("*", *kpis.kpi_columns())

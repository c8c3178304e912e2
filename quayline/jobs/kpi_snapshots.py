"""Publish order KPI snapshots for dashboards."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from quayline.operators import kpis
from quayline.operators.precedence import get_latest_orders
from quayline.sources.incremental import rows_before
from quayline.storage.table import TableLayout
from quayline.storage.warehouse import Warehouse

METRICS = "kpi_metrics"


def publish_snapshot(
    warehouse: Warehouse, order_records_df: DataFrame, as_of: date
) -> None:
    """Write KPIs for the order records extracted by the end of ``as_of``, overwriting that day's snapshot."""
    records_as_of_df = rows_before(
        order_records_df, "extracted_at", as_of + timedelta(days=1)
    )
    snapshot_df = kpis.unpivot_kpis(
        kpis.kpi_summary(get_latest_orders(records_as_of_df), as_of)
    )
    warehouse.table(METRICS, TableLayout(time="as_of", daily=True)).replace_days(
        snapshot_df, [as_of]
    )

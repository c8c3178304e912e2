"""Order KPIs and reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.execution import materialize
from quayline.functions.columns import all_not_null
from quayline.functions.times import month_of
from quayline.jobs.kpi_snapshots import METRICS, publish_snapshot
from quayline.models.segments import with_segment
from quayline.operators import kpis, orders
from quayline.operators.precedence import get_latest_orders
from quayline.operators.versions import with_versions
from quayline.plans import inputs
from quayline.plans.inputs import AS_OF, LAST_DAY
from quayline.sources.landing import read_table
from quayline.storage.warehouse import Warehouse


def kpi_summary(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return overall on-time in-full (OTIF) rate, fill rate, lead time and backorder rate, with order counts."""
    return kpis.kpi_summary(inputs.orders(spark, data_dir), as_of)


def kpi_otif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of delivered orders that arrived on time and in full."""
    return kpi_summary(spark, data_dir).select("otif_pct")


def kpi_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units shipped as a percentage of units ordered."""
    return kpi_summary(spark, data_dir).select("fill_rate_pct")


def kpi_avg_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean number of days from order to delivery."""
    return kpi_summary(spark, data_dir).select("avg_lead_time_days")


def kpi_backorder_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of all orders with fewer units shipped than ordered."""
    return kpi_summary(spark, data_dir).select("backorder_rate_pct")


def kpi_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a KPI cube over month, supplier tier, warehouse country and product category.

    Dimension attributes are looked up as of each order's order date.
    """
    records = read_table(spark, data_dir, "order_records")
    attributes = {
        "supplier": "quality_tier",
        "warehouse": "country",
        "product": "category",
    }
    lookups = {
        entity: (read_table(spark, data_dir, f"dim_{entity}"), [name])
        for entity, name in attributes.items()
    }
    enriched_df = with_versions(
        get_latest_orders(records), lookups, "order_date", key_source=records
    )
    orders_with_month = enriched_df.withColumn("order_month", month_of("order_date"))
    return kpis.build_kpi_cube(orders_with_month, ["order_month", *attributes.values()])


def kpi_rolling_trend(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """Compute rolling KPIs per warehouse and order date, for trend charts."""
    return kpis.compute_trailing_kpis(
        inputs.orders(spark, data_dir), ["warehouse_id"], days
    )


def kpi_snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily KPI snapshots, using only the records extracted by each snapshot date."""
    return kpis.build_kpi_history(read_table(spark, data_dir, "order_records"))


def publish_kpis(
    spark: SparkSession, data_dir: str, days: Sequence[date] = (LAST_DAY, AS_OF, AS_OF)
) -> DataFrame:
    """Publish a KPI snapshot for each of ``days`` in order and return the metrics table."""
    warehouse = Warehouse.scratch(spark)
    records = read_table(spark, data_dir, "order_records")
    for day in days:
        publish_snapshot(warehouse, records, day)
    return warehouse.read(METRICS)


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's KPIs, current name and tier, and OTIF rank within that tier."""
    supplier_kpis = kpis.compute_kpis_by(
        inputs.orders(spark, data_dir).filter(all_not_null("supplier_id")),
        ["supplier_id"],
    )
    return orders.build_supplier_scorecard(
        materialize(supplier_kpis), read_table(spark, data_dir, "dim_supplier")
    )


def supplier_segments(
    spark: SparkSession, data_dir: str, segments: int = 4, min_deliveries: int = 5
) -> DataFrame:
    """Cluster suppliers with at least ``min_deliveries`` deliveries by their KPIs; segment 0 is the most punctual."""
    totals = kpis.aggregate_order_totals(
        inputs.orders(spark, data_dir).filter(all_not_null("supplier_id")),
        ["supplier_id"],
    )
    eligible_df = totals.filter(F.col("delivered_count") >= min_deliveries).select(
        "supplier_id", *kpis.kpi_columns()
    )
    return with_segment(materialize(eligible_df), list(kpis.KPI_EXPRESSIONS), segments)


def otif_miss_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries per warehouse and month by outcome: OTIF, late, short, or both late and short."""
    return orders.count_otif_outcomes(inputs.orders(spark, data_dir))


def open_order_backlog(
    spark: SparkSession, data_dir: str, through: date = LAST_DAY
) -> DataFrame:
    """Count open and overdue orders per warehouse and day."""
    return orders.compute_open_backlog(inputs.orders(spark, data_dir), through)


def approx_lead_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate lead time percentiles per warehouse and overall, for setting promised delivery dates."""
    return orders.compute_lead_time_percentiles(inputs.orders(spark, data_dir))


def perfect_order_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of deliveries per warehouse that were OTIF with no temperature breaches."""
    readings = read_table(spark, data_dir, "sensor_readings")
    return orders.compute_perfect_order_rate(
        inputs.orders(spark, data_dir), inputs.shipments(spark, data_dir), readings
    )

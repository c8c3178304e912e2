"""Order reports that supplement the headline KPIs. Order inputs must have one row per order."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayline.execution import create_small_dataframe
from quayline.functions.columns import alias_columns, all_not_null, explode_records
from quayline.functions.numbers import COLD_CHAIN, TemperatureRange, percentage
from quayline.functions.times import month_of
from quayline.operators.cold_chain import flag_breached_shipments
from quayline.operators.dimensions import get_current_versions
from quayline.operators.joins import lookup_join
from quayline.operators.kpis import IS_OTIF, KPI_EXPRESSIONS, with_lead_time
from quayline.operators.percentiles import percentile, with_cumulative_counts
from quayline.operators.series import repeat_daily, with_preceding_aggregates
from quayline.operators.versions import with_dimension_attributes

_BACKLOG_LEVELS = ("open_orders", "open_units", "overdue_orders")


def build_supplier_scorecard(
    supplier_kpis: DataFrame, dim_supplier: DataFrame
) -> DataFrame:
    """Enrich supplier KPIs with the current name, quality tier and OTIF rank within the tier.

    One tier may contain most suppliers, which would skew a window partitioned by tier. Instead, suppliers
    are counted per score, and the rank is the cumulative count of suppliers with better scores plus one.
    """
    # Wrap the tier in a struct to make the join null-safe.
    rank_keys = {"tier": "struct(quality_tier)", "shortfall": "-otif_pct"}
    enriched = with_dimension_attributes(
        supplier_kpis,
        get_current_versions(dim_supplier),
        "supplier",
        ["name", "quality_tier"],
    )
    scored = enriched.select("*", *alias_columns(**rank_keys))
    counts = scored.groupBy(*rank_keys).agg(*alias_columns(suppliers="count(*)"))
    ranks = with_preceding_aggregates(
        counts, ["tier"], "shortfall", "floor(shortfall * 10)", {"suppliers": F.sum}
    ).select(
        *rank_keys, *alias_columns(otif_rank="coalesce(preceding_suppliers, 0) + 1")
    )
    ranked = lookup_join(scored, ranks, list(rank_keys))
    return ranked.select(
        "supplier_id",
        "name",
        "quality_tier",
        "order_count",
        *KPI_EXPRESSIONS,
        "otif_rank",
    )


def count_otif_outcomes(orders: DataFrame) -> DataFrame:
    """Count delivered orders by warehouse, month and on-time-in-full (OTIF) outcome."""
    is_late = F.expr("actual_delivery > requested_delivery")
    is_short = F.expr("quantity_shipped < quantity_ordered")
    outcome = (
        F.when(F.isnull(is_late) | F.isnull(is_short), "unknown")
        .when(is_late & is_short, "late_and_short")
        .when(is_late, "late")
        .when(is_short, "short")
        .otherwise("otif")
    )
    monthly_orders = F.sum("order_count").over(
        Window.partitionBy("warehouse_id", "delivery_month")
    )
    return (
        orders.filter(all_not_null("actual_delivery"))
        .groupBy(
            "warehouse_id",
            *alias_columns(delivery_month=month_of("actual_delivery"), outcome=outcome),
        )
        .agg(*alias_columns(order_count="count(*)"))
        .withColumn("share_pct", percentage("order_count", monthly_orders))
    )


def compute_open_backlog(orders: DataFrame, through: date) -> DataFrame:
    """Compute daily open orders, open units and overdue orders per warehouse, starting at its first order.

    Uses a running sum of backlog deltas to avoid exploding each order into one row per open day.
    """
    running_window = Window.partitionBy("warehouse_id").orderBy("backlog_date")
    running_totals = (
        _compute_backlog_deltas(orders)
        .filter(F.col("backlog_date") <= through)
        .groupBy("warehouse_id", "backlog_date")
        .agg(
            *[
                F.sum(F.sum(metric))
                .over(running_window)
                .try_cast("bigint")
                .alias(metric)
                for metric in _BACKLOG_LEVELS
            ]
        )
    )
    next_change_date = F.lead("backlog_date", 1, through + timedelta(days=1)).over(
        running_window
    )
    return repeat_daily(running_totals, "backlog_date", next_change_date).drop("step")


def _compute_backlog_deltas(orders: DataFrame) -> DataFrame:
    """Emit backlog deltas for the dates each order is placed, becomes overdue and is delivered."""
    eligible_orders = orders.filter(all_not_null("warehouse_id", "order_date")).filter(
        "status IS DISTINCT FROM 'CANCELLED'"
    )
    lifecycle_columns = alias_columns(
        opens="IF(actual_delivery <= order_date, 0, 1)",
        units="opens * CAST(coalesce(quantity_ordered, 0) AS DECIMAL(19, 0))",
        overdue_from="greatest(order_date, date_add(requested_delivery, 1))",
        overdue="IF(requested_delivery IS NULL OR actual_delivery <= overdue_from, 0, 1)",
    )
    deltas = [
        ("order_date", "opens", "units", "0"),
        ("IF(overdue = 1, overdue_from, NULL)", "0", "0", "1"),
        ("IF(opens = 1, actual_delivery, NULL)", "-1", "-units", "-overdue"),
    ]
    records = [
        dict(zip(["backlog_date", *_BACKLOG_LEVELS], delta, strict=True))
        for delta in deltas
    ]
    return eligible_orders.select("*", *lifecycle_columns).select(
        "warehouse_id", explode_records(records)
    )


def compute_lead_time_percentiles(orders: DataFrame) -> DataFrame:
    """Compute p50, p90 and p99 lead times per warehouse and overall (scope ``all``)."""
    group_keys = ["scope", "warehouse_id"]
    histogram = (
        with_lead_time(orders)
        .filter(all_not_null("warehouse_id", "lead_time_days"))
        .groupingSets(
            [["warehouse_id", "lead_time_days"], ["lead_time_days"]],
            "warehouse_id",
            "lead_time_days",
        )
        .agg(
            *alias_columns(
                scope="IF(grouping(warehouse_id) = 1, 'all', 'warehouse')",
                orders="count(*)",
            )
        )
    )
    default_overall_row = create_small_dataframe(
        orders.sparkSession, [("all", 0)], "scope string, orders bigint"
    )
    histogram = histogram.unionByName(default_overall_row, allowMissingColumns=True)
    percentiles = {
        f"lead_p{percent}": percentile("lead_time_days", percent)
        for percent in (50, 90, 99)
    }
    return (
        with_cumulative_counts(histogram, group_keys, "lead_time_days", "orders")
        .groupBy(*group_keys)
        .agg(*alias_columns(order_count="sum(orders)", **percentiles))
    )


def compute_perfect_order_rate(
    orders: DataFrame,
    shipments: DataFrame,
    readings: DataFrame,
    allowed_range: TemperatureRange = COLD_CHAIN,
) -> DataFrame:
    """Compute the percentage of delivered orders per warehouse that were OTIF with no temperature breach.

    Readings are aggregated to one flag per shipment and then per order, so every join is one-to-one.
    """
    order_breach_flags = (
        shipments.join(flag_breached_shipments(readings, allowed_range), "shipment_id")
        .groupBy("order_id")
        .agg(*alias_columns(breached="bool_or(breached)"))
    )
    return (
        orders.filter(all_not_null("actual_delivery"))
        .select("order_id", "warehouse_id", *alias_columns(is_otif=IS_OTIF))
        .join(order_breach_flags, "order_id", "left")
        .groupBy("warehouse_id")
        .agg(
            *alias_columns(
                delivered="count(*)",
                otif_orders="count_if(is_otif)",
                monitored_orders="count(breached)",
                breached_orders="count_if(breached)",
                perfect_pct=percentage(
                    "count_if(is_otif AND breached IS NOT TRUE)", "count(*)"
                ),
            )
        )
    )

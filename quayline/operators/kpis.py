"""The four order KPIs: on time in full (OTIF), fill rate, lead time and backorder rate.

Every KPI is a ratio of additive totals. Orders are aggregated to those totals once; cubes,
trailing windows, history and streams then operate on the totals and compute the ratios last.

An order is delivered when it has an ``actual_delivery``, regardless of status. Comparisons with null count as
false, sums ignore nulls, and a KPI with a zero or null denominator is 0.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quayline.functions.columns import alias_columns, all_not_null
from quayline.functions.times import SECONDS_PER_DAY, day_of, seconds_between
from quayline.operators.precedence import deduplicate_by_key, prefer_greatest
from quayline.operators.series import repeat_daily

ORDER_DATES = ("order_date", "requested_delivery", "actual_delivery")

IS_OTIF = (
    "actual_delivery <= requested_delivery AND quantity_shipped >= quantity_ordered"
)

# Per-order contribution to each total. Units are cast to decimal so that sums cannot overflow.
TOTAL_EXPRESSIONS = {
    "order_count": "1L",
    "delivered_count": "IF(actual_delivery IS NOT NULL, 1L, 0L)",
    "otif_count": f"IF({IS_OTIF}, 1L, 0L)",
    "backorder_count": "IF(quantity_shipped < quantity_ordered, 1L, 0L)",
    "units_ordered": "CAST(coalesce(quantity_ordered, 0) AS DECIMAL(38, 0))",
    "units_shipped": "CAST(coalesce(quantity_shipped, 0) AS DECIMAL(38, 0))",
    "lead_time_total": "coalesce(lead_time_days, 0L)",
    "lead_time_count": "IF(lead_time_days IS NOT NULL, 1L, 0L)",
}

KPI_EXPRESSIONS = {
    "otif_pct": "try_divide(100D * otif_count, delivered_count)",
    "fill_rate_pct": "try_divide(100D * units_shipped, units_ordered)",
    "avg_lead_time_days": "try_divide(lead_time_total, lead_time_count)",
    "backorder_rate_pct": "try_divide(100D * backorder_count, order_count)",
}


def with_lead_time(orders: DataFrame) -> DataFrame:
    """Add ``lead_time_days``, in whole days. The three date columns may also be timestamps or ISO strings."""
    dtypes = dict(orders.dtypes)
    if all(dtypes[column] == "date" for column in ORDER_DATES):
        return orders.withColumn(
            "lead_time_days", F.datediff("actual_delivery", "order_date")
        )
    with_timestamps = orders.withColumns(
        {column: F.col(column).cast("timestamp_ntz") for column in ORDER_DATES}
    )
    elapsed_seconds = seconds_between("order_date", "actual_delivery")
    return with_timestamps.withColumn(
        "lead_time_days", F.floor(elapsed_seconds / SECONDS_PER_DAY).cast("int")
    )


def compute_order_contributions(
    orders: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Return each order's ``passthrough_columns`` and its contribution to every total."""
    return with_lead_time(orders).select(
        *passthrough_columns, *alias_columns(**TOTAL_EXPRESSIONS)
    )


def sum_totals(window: WindowSpec | None = None) -> list[Column]:
    """Return a sum expression for each total, as a group aggregate or over ``window``."""
    return [
        (F.sum(total).over(window) if window else F.sum(total)).alias(total)
        for total in TOTAL_EXPRESSIONS
    ]


def kpi_columns() -> list[Column]:
    """Return expressions that compute the four unrounded KPIs from a row of totals."""
    return [
        F.zeroifnull(F.expr(ratio)).alias(name)
        for name, ratio in KPI_EXPRESSIONS.items()
    ]


def aggregate_order_totals(orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate the totals used by the KPIs for each group, or into a single row if ``by`` is empty."""
    return compute_order_contributions(orders, by).groupBy(*by).agg(*sum_totals())


def compute_kpis_by(orders: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the order count and the four KPIs for each group."""
    return aggregate_order_totals(orders, by).select(*by, "order_count", *kpi_columns())


def kpi_summary(orders: DataFrame, as_of: date) -> DataFrame:
    """Return a single row of KPIs across all ``orders``. ``as_of`` is only a label, not a filter."""
    counts = {name: F.zeroifnull(name) for name in ("order_count", "delivered_count")}
    return aggregate_order_totals(orders).select(
        *alias_columns(as_of=F.lit(as_of), **counts), *kpi_columns()
    )


def build_kpi_cube(orders: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Compute the KPIs for every subset of ``attributes``.

    ``rolled_up`` is a bitmask of the omitted attributes, with the first attribute as the most significant bit.
    The cube is built from totals pre-aggregated at the finest grain, so orders are not replicated per grouping set.
    """
    return (
        aggregate_order_totals(orders, attributes)
        .cube(*attributes)
        .agg(F.grouping_id().cast("int").alias("rolled_up"), *sum_totals())
        .select("rolled_up", *attributes, "order_count", *kpi_columns())
    )


def compute_trailing_kpis(orders: DataFrame, by: Sequence[str], days: int) -> DataFrame:
    """Compute the KPIs for each group and order date over a trailing window of ``days`` days, including that date."""
    keys = [*by, "order_date"]
    trailing_window = (
        Window.partitionBy(*by)
        .orderBy("day_number")
        .rangeBetween(1 - days, Window.currentRow)
    )
    return (
        aggregate_order_totals(orders.filter(all_not_null(*keys)), keys)
        .withColumn("day_number", F.unix_date("order_date"))
        .select(*keys, *sum_totals(trailing_window))
        .select(*keys, "order_count", *kpi_columns())
    )


def build_kpi_history(order_records: DataFrame) -> DataFrame:
    """Compute point-in-time KPIs for each calendar day from the order states extracted by the end of that day.

    Each new order state contributes its delta from the previous state to its extraction date. The deltas are
    aggregated to one row per day and then cumulatively summed, which avoids rescanning the orders for each day.
    """
    keys = ["order_id", "as_of"]
    dated_records = order_records.withColumn("as_of", day_of("extracted_at"))
    contributions = compute_order_contributions(
        deduplicate_by_key(dated_records, keys, prefer_greatest("extracted_at")), keys
    )
    order_window = Window.partitionBy("order_id").orderBy("as_of")
    date_window = Window.orderBy("as_of")
    running_totals = (
        contributions.withColumns(
            {
                total: F.col(total) - F.lag(total, 1, 0).over(order_window)
                for total in TOTAL_EXPRESSIONS
            }
        )
        .groupBy("as_of")
        .agg(*sum_totals())
        .select("as_of", *sum_totals(date_window))
    )
    return repeat_daily(
        running_totals, "as_of", F.lead("as_of").over(date_window)
    ).select("as_of", "order_count", *kpi_columns())


def unpivot_kpis(summary: DataFrame) -> DataFrame:
    """Unpivot the output of :func:`kpi_summary` into ``(as_of, metric, value)`` rows for dashboards."""
    return summary.unpivot("as_of", list(KPI_EXPRESSIONS), "metric", "value")

"""Delivery flags and lane and carrier performance metrics. ``shipments`` must have one row per shipment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.functions.columns import alias_columns, all_not_null
from quayline.functions.numbers import percentage
from quayline.functions.times import day_of, month_of
from quayline.operators.joins import KeySource, lookup_join, prefilter_by_keys
from quayline.operators.percentiles import percentile, with_cumulative_counts
from quayline.operators.precedence import get_latest_orders, get_latest_shipments
from quayline.operators.versions import with_dimension_attributes

LANE_KEY = ("origin_warehouse", "destination_zip")


def with_on_time_flag(shipments: DataFrame) -> DataFrame:
    """Fill null ``is_on_time`` values when both delivery dates are known. Manually entered flags take precedence."""
    return shipments.withColumn(
        "is_on_time",
        F.expr("coalesce(is_on_time, actual_delivery <= expected_delivery)"),
    )


def with_transit_days(shipments: DataFrame) -> DataFrame:
    """Add ``transit_days``, the number of days from the ship date to the delivery date."""
    return shipments.withColumn(
        "transit_days", F.datediff("actual_delivery", day_of("shipped_at"))
    )


def with_delivery_flags(
    shipments: DataFrame, orders: DataFrame, key_source: KeySource = None
) -> DataFrame:
    """Fill ``is_on_time`` from delivery dates and ``is_in_full`` from order quantities. Unknown flags remain null."""
    fulfilment = orders.select(
        "order_id",
        *alias_columns(_order_in_full="quantity_shipped >= quantity_ordered")
    )
    return (
        lookup_join(
            with_on_time_flag(shipments),
            fulfilment,
            ["order_id"],
            key_source=key_source,
        )
        .withColumn("is_in_full", F.coalesce("is_in_full", "_order_in_full"))
        .drop("_order_in_full")
    )


def with_shipment(readings: DataFrame, shipments: DataFrame) -> DataFrame:
    """Add the order, carrier and lane to each reading. These are null for readings with no matching shipment."""
    shipment_lookup = shipments.select(
        "shipment_id", "order_id", "carrier_id", *LANE_KEY
    )
    return lookup_join(readings, shipment_lookup, ["shipment_id"], key_source=readings)


def with_order_and_carrier(
    df: DataFrame, shipment_records: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """Add ``order_id``, ``carrier_id`` and any columns in ``also`` from the latest record of each row's shipment."""
    latest_shipments = get_latest_shipments(
        prefilter_by_keys(shipment_records, df, ["shipment_id"])
    )
    return lookup_join(
        df,
        latest_shipments.select("shipment_id", "order_id", "carrier_id", *also),
        ["shipment_id"],
    )


def with_customer(df: DataFrame, order_records: DataFrame) -> DataFrame:
    """Add ``customer_id`` from the latest record of each row's order."""
    customers = get_latest_orders(
        prefilter_by_keys(order_records, df, ["order_id"])
    ).select("order_id", "customer_id")
    return lookup_join(df, customers, ["order_id"], key_source=df)


def lane_performance(shipments: DataFrame) -> DataFrame:
    """Compute volume, on-time rate and mean transit time per origin warehouse and destination ZIP code."""
    return (
        with_transit_days(with_on_time_flag(shipments))
        .groupBy(*LANE_KEY)
        .agg(
            *alias_columns(
                shipments="count(*)",
                delivered="count(actual_delivery)",
                on_time_pct=percentage("count_if(is_on_time)", "count(is_on_time)"),
                avg_transit_days="avg(transit_days)",
            )
        )
    )


def build_carrier_scorecard(shipments: DataFrame, dim_carrier: DataFrame) -> DataFrame:
    """Compute volume, weight, on-time rate and p50/p90 transit times per carrier and month."""
    group_keys = ["carrier_id", "ship_month"]
    histogram = (
        with_transit_days(with_on_time_flag(shipments))
        .filter(all_not_null("carrier_id", "shipped_at"))
        .groupBy(
            "carrier_id", month_of("shipped_at").alias("ship_month"), "transit_days"
        )
        .agg(
            *alias_columns(
                shipments="count(*)",
                weight_kg="sum(weight_kg)",
                on_time="count_if(is_on_time)",
                judged="count(is_on_time)",
            )
        )
    )
    measures = {
        "shipments": "sum(shipments)",
        "total_weight_kg": "CAST(coalesce(sum(weight_kg), 0) AS DECIMAL(28, 4))",
        "on_time_pct": percentage("sum(on_time)", "sum(judged)"),
        "transit_p50": percentile("transit_days", 50),
        "transit_p90": percentile("transit_days", 90),
    }
    monthly_metrics = (
        with_cumulative_counts(histogram, group_keys, "transit_days", "shipments")
        .groupBy(*group_keys)
        .agg(*alias_columns(**measures))
    )
    return with_dimension_attributes(
        monthly_metrics, dim_carrier, "carrier", ["sla_tier"]
    ).select(*group_keys, "sla_tier", *measures)

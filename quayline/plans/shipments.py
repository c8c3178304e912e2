"""Shipment reports on lane performance, carrier performance and weather impact."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayline.execution import materialize
from quayline.functions.numbers import COLD_CHAIN, TemperatureRange
from quayline.models import delivery_risk, transit_effects
from quayline.operators import shipments, tracking, weather
from quayline.operators.precedence import get_latest_shipments
from quayline.operators.validation import filter_valid_records, validate_records
from quayline.plans import inputs
from quayline.sources.landing import read_table

_WEATHER_COLUMNS = ("temp_c", "precip_mm", "wind_kmh")


def shipment_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on-time and in-full flags for each shipment; a flag is null when unknown."""
    records = read_table(spark, data_dir, "wms_shipments")
    flagged_df = shipments.with_delivery_flags(
        get_latest_shipments(records), inputs.orders(spark, data_dir), records
    )
    return flagged_df.select("shipment_id", "order_id", "is_on_time", "is_in_full")


def shipment_legs(
    spark: SparkSession, data_dir: str, allowed: TemperatureRange = COLD_CHAIN
) -> DataFrame:
    """Split each tracked shipment's journey into legs by carrier state and count temperature breaches per leg."""
    records = tracking.get_valid_shipment_records(
        read_table(spark, data_dir, "wms_shipments")
    )
    shipments_df = materialize(
        tracking.deduplicate_shipments(records).select(
            "shipment_id", *tracking.TRACKING_KEY, "shipped_at"
        )
    )
    events = filter_valid_records(
        validate_records(
            read_table(spark, data_dir, "carrier_events"), tracking.TRACKING_RULES
        )
    )
    return tracking.build_journey_legs(
        shipments_df, events, read_table(spark, data_dir, "sensor_readings"), allowed
    )


def lane_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shipment volume, on-time rate and transit time per lane."""
    return shipments.lane_performance(inputs.shipments(spark, data_dir))


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shipment volume, weight, on-time rate and transit time percentiles per carrier and month."""
    return shipments.build_carrier_scorecard(
        inputs.shipments(spark, data_dir), read_table(spark, data_dir, "dim_carrier")
    )


def carrier_adjusted_transit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transit times adjusted for lane effects, so that carriers can be compared fairly."""
    return transit_effects.compute_adjusted_transit(inputs.shipments(spark, data_dir))


def late_delivery_risk(
    spark: SparkSession, data_dir: str, score_from: date = inputs.LAST_TWO_MONTHS_START
) -> DataFrame:
    """Predict each recent shipment's probability of late delivery with a model trained on earlier deliveries."""
    return delivery_risk.score_late_delivery_risk(
        inputs.shipments(spark, data_dir), score_from
    )


def weather_with_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join weather snapshots to warehouses on postal code, as of the snapshot time."""
    warehouses, responses = (
        read_table(spark, data_dir, name)
        for name in ("dim_warehouse", "weather_responses")
    )
    joined_df = weather.with_warehouses(
        inputs.load_weather_snapshots(spark, data_dir), warehouses, key_source=responses
    )
    return joined_df.select(
        "location_id",
        "snapshot_timestamp",
        "warehouse_id",
        "warehouse_sk",
        *_WEATHER_COLUMNS,
        "condition"
    )


def shipment_weather_at_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each shipment with the latest weather snapshot at its origin in the 24 hours before dispatch."""
    return weather.with_dispatch_weather(
        _read_shipments_with_postal_code(spark, data_dir),
        inputs.load_weather_snapshots(spark, data_dir),
    ).select(
        "shipment_id",
        "shipped_at",
        "postal_code",
        "snapshot_timestamp",
        "condition",
        *_WEATHER_COLUMNS
    )


def weather_delay_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's delivery delays for shipments dispatched on rainy and dry days."""
    return weather.compute_delay_by_weather(
        _read_shipments_with_postal_code(spark, data_dir),
        inputs.load_weather_snapshots(spark, data_dir),
    )


def _read_shipments_with_postal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    records, warehouses = (
        read_table(spark, data_dir, name) for name in ("wms_shipments", "dim_warehouse")
    )
    return weather.with_origin_postal_code(
        get_latest_shipments(records), warehouses, key_source=records
    )

"""Transformations that build the four fact tables from cleaned records.

Each builder expects one row per primary key and adds or converts the columns of its fact table. Other
columns pass through, so that a load can retain those it needs to merge later batches. ``key_source`` is
scanned to detect hot dimension keys; see :func:`~quayline.operators.joins.lookup_join`.
"""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline import schemas
from quayline.functions.numbers import COLD_CHAIN, TemperatureRange
from quayline.functions.times import utc_literal
from quayline.operators.joins import HotKeyDetector, KeySource
from quayline.operators.precedence import deduplicate_by_key, prefer_greatest
from quayline.operators.shipments import with_delivery_flags
from quayline.operators.versions import (
    with_dimension_attributes,
    with_version,
    with_versions,
)

MAX_ID_LENGTH = 64

# Maps each surrogate key of a fact table to the natural key used to look it up.
ORDER_KEYS = {
    "supplier_sk": "supplier_id",
    "warehouse_sk": "warehouse_id",
    "product_sk": "product_id",
}
SHIPMENT_KEYS = {"origin_warehouse_sk": "origin_warehouse", "carrier_sk": "carrier_id"}

# For readings with the same device and timestamp, keep the highest temperature; the other columns break ties.
WARMEST_READING_PRECEDENCE = prefer_greatest(*schemas.MEASURES, "shipment_id")


@dataclass(frozen=True)
class Dimensions:
    """The dimension tables used for surrogate key lookups when building facts."""

    supplier: DataFrame
    warehouse: DataFrame
    product: DataFrame
    carrier: DataFrame


def with_order_keys(
    orders: DataFrame, dimensions: Dimensions, key_source: DataFrame | None = None
) -> DataFrame:
    """Add the supplier, warehouse and product surrogate keys as of the order date."""
    lookups = {
        name: (getattr(dimensions, name), [f"{name}_sk"])
        for name in ("supplier", "warehouse", "product")
    }
    return with_versions(orders, lookups, "order_date", key_source)


def with_shipment_keys(
    shipments: DataFrame, dimensions: Dimensions, key_source: KeySource = None
) -> DataFrame:
    """Add the surrogate keys of the carrier and of the origin warehouse version valid at ``shipped_at``."""
    with_carrier = with_dimension_attributes(
        shipments, dimensions.carrier, "carrier", ["carrier_sk"], key_source
    )
    with_warehouse = with_version(
        with_carrier,
        dimensions.warehouse,
        "warehouse",
        "shipped_at",
        ["warehouse_sk"],
        "origin_warehouse",
        key_source,
    )
    return with_warehouse.withColumnRenamed("warehouse_sk", "origin_warehouse_sk")


def build_order_facts(
    orders: DataFrame,
    dimensions: Dimensions,
    loaded_at: date | datetime,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Add dimension keys, date keys and the load timestamp to orders. Unmatched dimension keys are null."""
    enriched = with_order_keys(orders, dimensions, key_source).withColumn(
        "loaded_at", utc_literal(loaded_at)
    )
    return _with_date_keys(
        enriched, "order_date", "requested_delivery", "actual_delivery"
    )


def build_shipment_facts(
    shipments: DataFrame,
    orders: DataFrame,
    dimensions: Dimensions,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Add delivery flags, dimension keys and date keys to shipments."""
    detector = key_source and HotKeyDetector(
        key_source, ["order_id"], ["carrier_id"], ["origin_warehouse"]
    )
    enriched = with_shipment_keys(
        with_delivery_flags(shipments, orders, detector), dimensions, detector
    )
    return _with_date_keys(enriched, "expected_delivery", "actual_delivery")


def deduplicate_logger_readings(readings: DataFrame) -> DataFrame:
    """Keep the reading with the highest temperature for each device and timestamp."""
    return deduplicate_by_key(readings, schemas.READING_KEY, WARMEST_READING_PRECEDENCE)


def telemetry_facts(
    readings: DataFrame, allowed_range: TemperatureRange = COLD_CHAIN
) -> DataFrame:
    """Add a reading ID and a breach flag, and cast measures to decimals. The flag uses unrounded values."""
    return readings.withColumns(
        {
            "reading_id": _observation_id("device_id", "reading_timestamp"),
            "is_cold_chain_breach": allowed_range.breached(),
            **_to_fixed_point(schemas.FACT_TELEMETRY),
        }
    )


def weather_facts(snapshots: DataFrame) -> DataFrame:
    """Add an ID to each weather snapshot and cast its measures to decimals."""
    return snapshots.withColumns(
        {
            "weather_id": _observation_id("location_id", "snapshot_timestamp"),
            **_to_fixed_point(schemas.FACT_WEATHER),
        }
    )


def _with_date_keys(rows: DataFrame, *date_columns: str) -> DataFrame:
    return rows.withColumnsRenamed({name: f"{name}_key" for name in date_columns})


def _observation_id(id_column: str, time_column: str) -> Column:
    """Build ``<id>@<time>``, hashing it only if it is too long, since the plain form compresses far better."""
    plain_id = F.concat(id_column, F.lit("@"), F.col(time_column).cast("string"))
    return F.when(F.length(plain_id) <= MAX_ID_LENGTH, plain_id).otherwise(
        F.sha2(plain_id, 256)
    )


def _to_fixed_point(schema: schemas.Columns) -> dict[str, Column]:
    """Cast measures to their declared decimal types, rounding half away from zero. Overflow gives null."""
    return {
        name: F.col(name).try_cast(dtype)
        for name, dtype in schema.items()
        if dtype.startswith("decimal")
    }

"""Weather enrichment for warehouses, demand and shipments.

A snapshot's ``location_id`` is a postal code. Warehouses can relocate, so joins use the point-in-time postal code.
``key_source`` is the DataFrame scanned for hot join keys; see :func:`~quayline.operators.joins.lookup_join`.
"""

from datetime import timedelta

from pyspark.sql import DataFrame

from quayline.functions.columns import alias_columns, all_not_null
from quayline.functions.numbers import percentage
from quayline.functions.times import Duration, day_of
from quayline.operators.joins import as_of_join, lookup_join
from quayline.operators.versions import is_valid_at, build_timeline, with_version

# Snapshots older than this are too stale to represent the conditions at dispatch.
MAX_WEATHER_AGE = timedelta(hours=24)


def aggregate_daily_weather(snapshots: DataFrame) -> DataFrame:
    """Compute mean temperature, total precipitation and mean wind speed per ``location_id`` and ``weather_date``."""
    return snapshots.groupBy(
        "location_id", day_of("snapshot_timestamp").alias("weather_date")
    ).agg(
        *alias_columns(
            temp_c="avg(temp_c)", precip_mm="sum(precip_mm)", wind_kmh="avg(wind_kmh)"
        )
    )


def with_warehouse_postal_code(
    demand: DataFrame, dim_warehouse: DataFrame, key_source: DataFrame | None = None
) -> DataFrame:
    """Add ``warehouse_postal_code`` as of the demand date."""
    enriched = with_version(
        demand,
        dim_warehouse,
        "warehouse",
        "demand_date",
        ["postal_code"],
        key_source=key_source,
    )
    return enriched.withColumnRenamed("postal_code", "warehouse_postal_code")


def with_origin_postal_code(
    shipments: DataFrame, dim_warehouse: DataFrame, key_source: DataFrame | None = None
) -> DataFrame:
    """Add the origin warehouse's ``postal_code`` as of dispatch time."""
    return with_version(
        shipments,
        dim_warehouse,
        "warehouse",
        "shipped_at",
        ["postal_code"],
        "origin_warehouse",
        key_source,
    )


def enrich_with_weather(
    demand: DataFrame, snapshots: DataFrame, daily: bool = False
) -> DataFrame:
    """Add temperature, precipitation and wind speed by ``warehouse_postal_code`` and demand date; null if unmatched.

    Each demand row fans out to one row per matching snapshot. With ``daily``, snapshots are first aggregated
    by day, so the row count is preserved.
    """
    if daily:
        weather = aggregate_daily_weather(snapshots)
    else:
        weather = snapshots.select(
            "location_id", "snapshot_timestamp", "temp_c", "precip_mm", "wind_kmh"
        )
        weather = weather.withColumn("weather_date", day_of("snapshot_timestamp"))
    weather = weather.withColumn(
        "weather_date",
        weather["weather_date"].cast(demand.schema["demand_date"].dataType),
    )
    join_key_mapping = {
        "location_id": "warehouse_postal_code",
        "weather_date": "demand_date",
    }
    return lookup_join(
        demand,
        weather.withColumnsRenamed(join_key_mapping),
        list(join_key_mapping.values()),
    )


def with_warehouses(
    snapshots: DataFrame, dim_warehouse: DataFrame, key_source: DataFrame | None = None
) -> DataFrame:
    """Join each snapshot to every warehouse in its postal code at snapshot time; keep unmatched snapshots with nulls."""
    addresses = build_timeline(
        dim_warehouse, "warehouse", ["warehouse_sk", "postal_code"]
    )
    addresses = addresses.withColumnRenamed("postal_code", "location_id")
    valid_at_snapshot = is_valid_at("snapshot_timestamp")
    joined = lookup_join(
        snapshots,
        addresses,
        ["location_id"],
        condition=valid_at_snapshot,
        key_source=key_source,
    )
    return joined.drop("valid_from", "valid_to")


def with_dispatch_weather(
    shipments: DataFrame, snapshots: DataFrame, max_age: Duration = MAX_WEATHER_AGE
) -> DataFrame:
    """Add the latest snapshot for each shipment's ``postal_code`` as of dispatch time, within ``max_age``."""
    history = snapshots.withColumnRenamed("location_id", "postal_code")
    return as_of_join(
        shipments, history, "postal_code", "shipped_at", "snapshot_timestamp", max_age
    )


def compute_delay_by_weather(shipments: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute each carrier's delivery delay metrics by the weather at ``postal_code`` on the dispatch date.

    Weather is ``rain``, ``dry`` or ``unknown``. Shipments are aggregated by carrier, postal code and day before the join.
    """
    daily_weather = snapshots.groupBy(
        *alias_columns(postal_code="location_id", day=day_of("snapshot_timestamp"))
    ).agg(*alias_columns(weather="IF(bool_or(precip_mm > 0), 'rain', 'dry')"))
    return (
        shipments.filter(
            all_not_null(
                "carrier_id", "shipped_at", "expected_delivery", "actual_delivery"
            )
        )
        .groupBy("carrier_id", "postal_code", day_of("shipped_at").alias("day"))
        .agg(
            *alias_columns(
                sent="count(*)",
                late="count_if(actual_delivery > expected_delivery)",
                days_late="sum(greatest(datediff(actual_delivery, expected_delivery), 0))",
            )
        )
        .join(daily_weather, ["postal_code", "day"], "left")
        .groupBy("carrier_id", *alias_columns(weather="coalesce(weather, 'unknown')"))
        .agg(
            *alias_columns(
                shipments="sum(sent)",
                late_pct=percentage("sum(late)", "sum(sent)"),
                avg_days_late="sum(days_late) / sum(sent)",
            )
        )
    )

"""Trip summaries derived from data logger positions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.functions.columns import alias_columns, all_not_null
from quayline.functions.times import seconds_between, time_bucket_index

EARTH_RADIUS_KM = 6371.0

# A device is considered stationary when its speed between consecutive positions is below this threshold.
STATIONARY_THRESHOLD_KMH = 1.0

TRIP_KEY = ("shipment_id", "device_id")


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance in km between two structs of ``latitude`` and ``longitude``."""

    def haversine(coordinate: str) -> Column:
        return F.pow(F.sin(F.radians(end[coordinate] - start[coordinate]) / 2), 2)

    cos_lat_product = F.cos(F.radians(start["latitude"])) * F.cos(
        F.radians(end["latitude"])
    )
    half_chord_squared = haversine("latitude") + cos_lat_product * haversine(
        "longitude"
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half_chord_squared, F.lit(1.0))))


def summarize_trips(readings: DataFrame) -> DataFrame:
    """Compute total distance, direct distance and stationary time per shipment and device to reveal detours and stops.

    Positions that share a timestamp are deduplicated to the minimum (latitude, longitude). They are merged within
    30-minute buckets and then across buckets, so a high-volume device is never sorted in a single task.
    """
    points = (
        readings.filter(all_not_null(*TRIP_KEY, "reading_timestamp"))
        .filter("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
        .groupBy(*TRIP_KEY, *alias_columns(started_at="reading_timestamp"))
        .agg(*alias_columns(origin="min(struct(latitude, longitude))"))
        .select(
            "*",
            *alias_columns(
                ended_at="started_at",
                destination="origin",
                slot=time_bucket_index("started_at", "30 minutes"),
            ),
        )
        .select(
            "*",
            *alias_columns(positions="1L", distance_km="0D", standing_seconds="0BD"),
        )
    )
    return _merge_segments(
        _merge_segments(points, [*TRIP_KEY, "slot"]), TRIP_KEY
    ).select(
        *TRIP_KEY,
        "positions",
        "started_at",
        "ended_at",
        "distance_km",
        *alias_columns(
            direct_km=great_circle_km(F.col("origin"), F.col("destination")),
            standing_seconds="double(standing_seconds)",
        ),
    )


def _merge_segments(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's segments into one, including the distance and stationary time between consecutive segments."""
    previous_end = F.lag(F.struct("ended_at", "destination")).over(
        Window.partitionBy(*keys).orderBy("started_at")
    )
    hop_start = F.coalesce(
        previous_end,
        F.struct(*alias_columns(ended_at="started_at", destination="origin")),
    )
    is_stationary = f"hop_km * 3600 < {STATIONARY_THRESHOLD_KMH}D * hop_seconds"
    hop_columns = alias_columns(
        hop_km=great_circle_km(F.col("last.destination"), F.col("origin")),
        hop_seconds=seconds_between("last.ended_at", "started_at"),
    )
    return (
        segments.withColumn("last", hop_start)
        .select("*", *hop_columns)
        .groupBy(*keys)
        .agg(
            *alias_columns(
                positions="sum(positions)",
                started_at="min(started_at)",
                ended_at="max(ended_at)",
                origin="min_by(origin, started_at)",
                destination="max_by(destination, started_at)",
                distance_km="sum(distance_km + hop_km)",
                standing_seconds=f"sum(standing_seconds + IF({is_stationary}, hop_seconds, 0))",
            )
        )
    )

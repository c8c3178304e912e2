"""Shipment journeys reconstructed from carrier tracking events."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.execution import materialize
from quayline.functions.columns import alias_columns, all_not_null
from quayline.functions.numbers import COLD_CHAIN, TemperatureRange, is_finite
from quayline.functions.text import strip
from quayline.functions.times import interval, time_bucket_index
from quayline.operators.joins import HotKeyDetector, lookup_join, union_all
from quayline.operators.precedence import (
    deduplicate_by_key,
    prefer_greatest,
    prefer_least,
)
from quayline.operators.series import with_preceding_aggregates
from quayline.operators.validation import (
    SHIPMENT_RULES,
    RecordRules,
    filter_valid_records,
    validate_records,
)
from quayline.schemas import TRACKING_EVENT

TRACKING_KEY = ["tracking_number", "carrier_id"]
EVENT_KEY = (*TRACKING_KEY, "event_at", "state")

TRACKING_RULES = RecordRules(
    columns={name: TRACKING_EVENT[name] for name in EVENT_KEY},
    required=EVENT_KEY,
    limits=dict.fromkeys([*TRACKING_KEY, "state"], lambda text: text != ""),
)

LATEST_SHIPMENT_PRECEDENCE = prefer_greatest("last_updated") + prefer_least("source_id")

# Standard states in lifecycle order, used to break timestamp ties. Unlisted states sort first.
TRACKING_STATES = [
    "PICKED_UP",
    "AT_HUB",
    "IN_TRANSIT",
    "EXCEPTION",
    "OUT_FOR_DELIVERY",
    "DELIVERED",
]

# Carriers reuse tracking numbers. A pickup more than MAX_PICKUP_DELAY after dispatch, or any event
# more than MAX_JOURNEY_DURATION after dispatch, belongs to a different parcel.
MAX_PICKUP_DELAY = timedelta(days=7)
MAX_JOURNEY_DURATION = timedelta(days=90)

# Placeholders entered when no tracking number is available, matched case-insensitively. They do not identify a parcel.
PLACEHOLDER_NUMBER_PATTERN = "UNKNOWN|N/?A|NONE|NULL|TBA|TBD|PENDING|0+|X+|[-?.]+"


def get_valid_shipment_records(shipment_records: DataFrame) -> DataFrame:
    """Return the cleaned records that are valid for ``fact_shipment``, preserving the raw ID in ``source_id``."""
    return filter_valid_records(
        validate_records(
            shipment_records.withColumn("source_id", F.col("shipment_id")),
            SHIPMENT_RULES,
        )
    )


def deduplicate_shipments(valid_records: DataFrame) -> DataFrame:
    """Deduplicate the output of :func:`get_valid_shipment_records`, keeping the latest record per shipment."""
    return deduplicate_by_key(
        valid_records, ["shipment_id"], LATEST_SHIPMENT_PRECEDENCE
    )


def has_placeholder_number() -> Column:
    """Return whether ``tracking_number`` is a placeholder, in which case the shipment cannot be tracked."""
    return F.coalesce(
        F.upper("tracking_number").rlike(rf"\A({PLACEHOLDER_NUMBER_PATTERN})\z"),
        F.lit(False),
    )


def get_journey_events(shipments: DataFrame, events: DataFrame) -> DataFrame:
    """Return ``shipment_id`` and a chronologically sortable ``event`` struct for each journey event.

    A journey consists of the cleaned ``events`` matching the shipment's carrier and tracking number, from dispatch
    through the first delivery. It ends before the number is reused for another parcel. Multiple shipments may share
    a tracking number. Shipments matching :func:`has_placeholder_number` are excluded.
    """
    return _match_events_to_shipments(shipments, events).select("shipment_id", "event")


def _match_events_to_shipments(shipments: DataFrame, events: DataFrame) -> DataFrame:
    """Return the :func:`get_journey_events` rows with the first ``delivered_at`` and ``reused_at`` after dispatch.

    Uses a bucketed range join, so events only join to shipments that may be in transit during their time bucket.
    The bucket width is the maximum journey duration, so each shipment enters a join at most twice.
    """
    trackable = shipments.filter(
        all_not_null(*TRACKING_KEY, "shipped_at") & ~has_placeholder_number()
    )
    trackable = trackable.select("shipment_id", *TRACKING_KEY, "shipped_at")
    hot_keys = HotKeyDetector(events, TRACKING_KEY)

    def to_bucket(time_col: str) -> Column:
        return time_bucket_index(time_col, MAX_JOURNEY_DURATION)

    def join_events(df: DataFrame, condition: Column, *end_cols: str) -> DataFrame:
        last_bucket = F.array_min(
            F.array(to_bucket("shipped_at") + 1, *map(to_bucket, end_cols))
        )
        bucketed_shipments = df.withColumn(
            "slot", F.explode(F.sequence(to_bucket("shipped_at"), last_bucket))
        )
        bucketed_events = events.withColumn("slot", to_bucket("event_at"))
        return lookup_join(
            bucketed_events,
            bucketed_shipments,
            [*TRACKING_KEY, "slot"],
            "inner",
            condition,
            hot_keys,
            skewed=TRACKING_KEY,
        )

    time_since_dispatch = F.expr("event_at - shipped_at")
    in_time_range = F.expr("event_at >= shipped_at") & (
        time_since_dispatch <= interval(MAX_JOURNEY_DURATION)
    )
    is_reuse = (F.col("state") == "PICKED_UP") & (
        time_since_dispatch > interval(MAX_PICKUP_DELAY)
    )
    end_time_aggs = alias_columns(
        delivered_at="min(event_at) FILTER (WHERE state = 'DELIVERED')",
        reused_at=F.min(F.when(is_reuse, F.col("event_at"))),
    )
    journeys = (
        join_events(trackable, in_time_range)
        .groupBy(*trackable.columns)
        .agg(*end_time_aggs)
    )
    in_journey = in_time_range & F.expr(
        "(event_at > delivered_at OR event_at >= reused_at) IS NOT TRUE"
    )
    event = F.struct(
        "event_at",
        F.array_position(F.lit(TRACKING_STATES), F.col("state")).alias("progress"),
        "state",
    )
    return join_events(journeys, in_journey, "delivered_at", "reused_at").withColumn(
        "event", event
    )


def with_tracking(shipments: DataFrame, events: DataFrame) -> DataFrame:
    """Add each shipment's latest journey event and, if it is a delivery, use it to fill a null ``actual_delivery``.

    The warehouse system's date always takes precedence; ``delivery_source`` records which source was used.
    """
    precedes_own_delivery = (
        "event_at < delivered_at AND (reused_at <= delivered_at) IS NOT TRUE"
    )
    candidates = _match_events_to_shipments(shipments, events).filter(
        f"({precedes_own_delivery}) IS NOT TRUE"
    )
    latest_events = candidates.groupBy("shipment_id").agg(F.max("event").alias("event"))
    source = F.when(F.isnotnull("actual_delivery"), "warehouse").when(
        F.col("event.state") == "DELIVERED", "carrier"
    )
    return (
        shipments.join(latest_events, "shipment_id", "left")
        .select(
            "*",
            *alias_columns(
                tracking_state="event.state",
                tracked_at="event.event_at",
                delivery_source=source,
            ),
        )
        .withColumn(
            "actual_delivery",
            F.expr(
                "IF(delivery_source = 'carrier', date(tracked_at), actual_delivery)"
            ),
        )
        .drop("event")
    )


def build_journey_legs(
    shipments: DataFrame,
    events: DataFrame,
    readings: DataFrame,
    allowed_range: TemperatureRange = COLD_CHAIN,
) -> DataFrame:
    """Split journeys into legs of consecutive same-state events, counting distinct reading and breach timestamps per leg.

    State changes and reading timestamps are unioned into one timeline per shipment, and each row is matched to the latest
    preceding change. This runs in hourly buckets, so a high-volume shipment is never sorted in a single task.
    """

    def with_running_aggregates(df: DataFrame, aggregations: dict) -> DataFrame:
        hour_bucket = time_bucket_index("event.event_at", "1 hour")
        return with_preceding_aggregates(
            materialize(df), ["shipment_id"], "event", hour_bucket, aggregations
        )

    distinct_events = (
        get_journey_events(shipments, events)
        .distinct()
        .withColumn("change", F.col("event"))
    )
    changes = with_running_aggregates(distinct_events, {"change": F.max}).filter(
        "event.state IS DISTINCT FROM preceding_change.state"
    )
    changes = materialize(
        changes.select("shipment_id", "event", "change", *alias_columns(opens="1"))
    )
    valid_readings = readings.filter(
        all_not_null("shipment_id", "reading_timestamp") & is_finite("temperature_c")
    ).select(
        *alias_columns(
            shipment_id=strip("shipment_id"),
            time="reading_timestamp",
            breach=allowed_range.breached(),
        )
    )
    # Add a placeholder reading at each state change so the last leg has a row even without readings.
    placeholders = changes.select(
        "shipment_id", *alias_columns(time="event.event_at", breach="boolean(NULL)")
    )
    breach_flags = (
        union_all([valid_readings, placeholders])
        .groupBy("shipment_id", "time")
        .agg(*alias_columns(breach="bool_or(breach)"))
    )
    timeline = changes.unionByName(
        breach_flags.select("shipment_id", _sort_key_after_events("time"), "breach"),
        True,
    )
    legs = (
        with_running_aggregates(timeline, {"change": F.max, "opens": F.sum})
        .filter("preceding_change.state <> 'DELIVERED'")
        .groupBy(
            "shipment_id",
            *alias_columns(
                leg_number="int(preceding_opens)",
                state="preceding_change.state",
                started_at="preceding_change.event_at",
            ),
        )
        .agg(
            *alias_columns(
                next_state="max(change.state)",
                ended_at="max(change.event_at)",
                moments="count(breach)",
                breach_moments="count_if(breach)",
            )
        )
    )
    leg_columns = [
        "state",
        "next_state",
        "started_at",
        "ended_at",
        "moments",
        "breach_moments",
    ]
    legs_with_carrier = lookup_join(
        legs,
        shipments.select("shipment_id", "carrier_id"),
        ["shipment_id"],
        key_source=changes,
    )
    return legs_with_carrier.select(
        "shipment_id", "leg_number", "carrier_id", *leg_columns
    )


def _sort_key_after_events(time_col: str) -> Column:
    return F.struct(
        *alias_columns(
            event_at=time_col, progress=f"{len(TRACKING_STATES) + 1}L", state="''"
        )
    ).alias("event")

"""Tests for carrier events, journey legs, routes and order fulfillment."""

import math

import pytest
from pyspark.sql import functions as F

from quayline import schemas
from quayline.jobs.carrier_tracking import (
    TRACKED_SHIPMENTS,
    TRACKING_EVENTS,
    load_tracking_events,
)
from quayline.jobs.fulfillment import FULFILLMENT, SourceRows, load_fulfillment
from quayline.operators import routes, tracking
from tests.support.event_log import EventLog
from tests.support.outages import FailureInjector
from tests.support.records import at, may_date, values

EVENT_SCHEMA = (
    "carrier_id string, tracking_number string, state string, event_at timestamp_ntz"
)
MINUTES_PER_DAY = 1440


@pytest.mark.parametrize("in_order", [True, False])
def test_carrier_events_fill_only_missing_dates_for_valid_deliveries(
    make, warehouse, in_order
):
    shipments = make.shipments(
        {},
        {"shipment_id": "S2", "tracking_number": "T2", "actual_delivery": may_date(9)},
        {"shipment_id": "S3", "tracking_number": "reused"},
        {"shipment_id": "lost", "tracking_number": "T4"},
    )
    batches = [
        [
            ("C1", "T1", "IN_TRANSIT", at(60)),
            ("C1", "reused", "DELIVERED", at(-60)),
            ("C9", "T1", "DELIVERED", at(0)),
        ],
        [
            ("C1", " T1", "DELIVERED", at(3000)),
            ("C1", "T2", "DELIVERED", at(3000)),
            ("C1", "T1", " ", at(9000)),
        ],
        [
            ("C1", "T1", "DELIVERED", at(9000)),
            ("C1", "T4", "DELIVERED", at(22 * MINUTES_PER_DAY)),
            ("C1", "T4", "AT_HUB", at(9)),
        ],
        [("C1", "T4", "PICKED_UP", at(20 * MINUTES_PER_DAY))],
    ]
    carriers = make.rows(schemas.DIM_CARRIER, {"carrier_sk": 1, "carrier_id": "C1"})
    for batch_index, batch in enumerate(batches if in_order else reversed(batches)):
        new_shipments = shipments if batch_index == 1 else make.shipments()
        load_tracking_events(
            warehouse,
            make.table(EVENT_SCHEMA, batch),
            new_shipments,
            carriers,
            f"batch-{batch_index}",
        )
    assert values(
        warehouse.read(TRACKED_SHIPMENTS),
        "shipment_id",
        "actual_delivery",
        "delivery_source",
    ) == [
        ("S1", may_date(3), "carrier"),
        ("S2", may_date(9), "warehouse"),
        ("S3", None, None),
        ("lost", None, None),
    ]
    assert values(
        warehouse.table(TRACKING_EVENTS, zone="quarantine").read(), "reason"
    ) == ["state"]


@pytest.mark.parametrize("days_apart", [0, 10])
def test_tracks_all_shipments_with_heavily_reused_tracking_number(
    make, warehouse, days_apart
):
    start_minutes = [i * days_apart * MINUTES_PER_DAY for i in range(51)]
    shipment_rows = [
        {"shipment_id": f"S{i:02}", "shipped_at": at(start)}
        for i, start in enumerate(start_minutes)
    ]
    states = [("PICKED_UP", 60), ("DELIVERED", 2 * MINUTES_PER_DAY)]
    events = make.table(
        EVENT_SCHEMA,
        [
            ("C1", "T1", state, at(start + offset))
            for start in set(start_minutes)
            for state, offset in states
        ],
    )
    carriers = make.rows(schemas.DIM_CARRIER, {"carrier_sk": 1, "carrier_id": "C1"})
    load_tracking_events(
        warehouse, events, make.shipments(*shipment_rows[:50]), carriers, "first"
    )
    load_tracking_events(
        warehouse,
        make.table(EVENT_SCHEMA, []),
        make.shipments(shipment_rows[50]),
        carriers,
        "second",
    )
    assert values(
        warehouse.read(TRACKED_SHIPMENTS), "shipment_id", "actual_delivery"
    ) == [
        (f"S{i:02}", at(start + 2 * MINUTES_PER_DAY).date())
        for i, start in enumerate(start_minutes)
    ]
    assert (
        tracking.build_journey_legs(
            make.shipments(*shipment_rows), events, make.readings()
        ).count()
        == 51
    )


def test_journey_includes_events_within_90_days_for_any_ship_date(make):
    shipment_rows = [
        {
            "shipment_id": f"S{n}",
            "tracking_number": f"T{n}",
            "shipped_at": at(n * MINUTES_PER_DAY),
        }
        for n in range(20)
    ]
    offsets = [
        -1,
        0,
        45 * MINUTES_PER_DAY,
        90 * MINUTES_PER_DAY,
        90 * MINUTES_PER_DAY + 1,
    ]
    events = make.table(
        EVENT_SCHEMA,
        [
            ("C1", f"T{n}", "AT_HUB", at(n * MINUTES_PER_DAY + offset))
            for n in range(20)
            for offset in offsets
        ],
    )
    journey_events = tracking.get_journey_events(
        make.shipments(*shipment_rows), events
    ).select("shipment_id", "event.event_at")
    assert set(values(journey_events)) == {
        (f"S{n}", at(n * MINUTES_PER_DAY + offset))
        for n in range(20)
        for offset in offsets[1:-1]
    }


def test_detects_placeholder_tracking_numbers_by_value(make):
    placeholder_flags = {
        "UNKNOWN": True,
        "n/a": True,
        "0000": True,
        "--": True,
        "TK0000": False,
        "NA17": False,
    }
    shipments = make.shipments(
        *[
            {"shipment_id": number, "tracking_number": number}
            for number in placeholder_flags
        ]
    )
    events = make.table(
        EVENT_SCHEMA,
        [
            ("C1", number, "DELIVERED", at(MINUTES_PER_DAY))
            for number in placeholder_flags
        ],
    )
    tracked_shipments = tracking.with_tracking(shipments, events).withColumn(
        "flag", tracking.has_placeholder_number()
    )
    assert set(
        values(tracked_shipments, "tracking_number", "flag", "tracking_state")
    ) == {
        (number, is_placeholder, None if is_placeholder else "DELIVERED")
        for number, is_placeholder in placeholder_flags.items()
    }


def test_legs_group_consecutive_states_without_double_counting_readings(make):
    states = [
        ("PICKED_UP", 0),
        ("AT_HUB", 100),
        ("IN_TRANSIT", 100),
        ("IN_TRANSIT", 200),
        ("AT_HUB", 300),
    ]
    events = make.table(
        EVENT_SCHEMA, [("C1", "T1", state, at(minute)) for state, minute in states * 2]
    )
    readings = make.temperatures(
        [(-1, 9.0), (0, 5.0), (100, 9.0), (100, 5.0), (299, 5.0), (250, math.nan)]
    )
    legs = tracking.build_journey_legs(make.shipments({}), events, readings).drop(
        "shipment_id", "carrier_id"
    )
    assert values(legs) == [
        (1, "PICKED_UP", "AT_HUB", at(0), at(100), 1, 0),
        (2, "AT_HUB", "IN_TRANSIT", at(100), at(100), 0, 0),
        (3, "IN_TRANSIT", "AT_HUB", at(100), at(300), 2, 1),
        (4, "AT_HUB", None, at(300), None, 0, 0),
    ]


def test_summarizes_round_trip_across_antimeridian_with_stop(make):
    longitudes = [
        (0, 179.5),
        (20, -179.5),
        (20, 0.0),
        (140.5, -179.5),
        (150, math.nan),
        (200, 179.5),
    ]
    rows = [
        {"reading_timestamp": at(minute), "latitude": 0.0, "longitude": value}
        for minute, value in longitudes
    ]
    trip = values(
        routes.summarize_trips(make.readings(*rows)),
        "positions",
        "distance_km",
        "direct_km",
        "standing_seconds",
    )
    assert trip == [(4, pytest.approx(2 * math.radians(6371)), 0.0, 7230.0)]


def test_change_in_any_source_updates_affected_orders_despite_failures(
    make, warehouse, monkeypatch
):
    empty_batch = SourceRows(
        make.orders(), make.shipments(), make.table(EVENT_SCHEMA, []), make.readings()
    )

    def read_fulfillment() -> list[tuple]:
        return values(
            warehouse.read(FULFILLMENT),
            "stage",
            "shipments",
            "delivered_on",
            "breach_readings",
        )

    orders = make.orders(
        *[
            {"order_id": order_id, "actual_delivery": None, "status": None}
            for order_id in ("O1", "O2", "O3")
        ]
    )
    shipments = make.shipments(
        {}, {"shipment_id": "S3", "order_id": "O3", "tracking_number": "T3"}
    )
    initial_batch = SourceRows(
        orders, shipments, empty_batch.carrier_events, make.temperatures([(0, 9.0)])
    )
    load_fulfillment(warehouse, initial_batch, "1")
    assert read_fulfillment() == [
        ("ordered", 0, None, 0),
        ("shipped", 1, None, 0),
        ("shipped", 1, None, 1),
    ]

    # S1 moves to another order, S3 is delivered, and a warmer S3 reading with the same timestamp supersedes S1's reading.
    changes = empty_batch._replace(
        wms_shipments=make.shipments({"order_id": "O2", "last_updated": at(5)}),
        carrier_events=make.table(
            EVENT_SCHEMA, [("C1", "T3", "DELIVERED", at(MINUTES_PER_DAY))]
        ),
        sensor_readings=make.readings({"shipment_id": "S3", "temperature_c": 10.0}),
    )
    assert FailureInjector(monkeypatch).retry(
        warehouse, lambda: load_fulfillment(warehouse, changes, "2")
    )
    assert read_fulfillment() == [
        ("delivered", 1, may_date(2), 1),
        ("ordered", 0, None, 0),
        ("shipped", 1, None, 0),
    ]
    assert values(
        warehouse.read(FULFILLMENT).filter("stage = 'ordered'"), "order_id"
    ) == ["O1"]


def test_initial_fulfillment_load_avoids_excessive_shipment_scans(
    spark, make, warehouse, tmp_path
):
    shipment_count = 3000
    shipments_path = str(tmp_path / "shipments")
    shipments = make.shipments({}).withColumn(
        "number", F.explode(F.sequence(F.lit(1), F.lit(shipment_count)))
    )
    id_columns = dict.fromkeys(
        ["shipment_id", "tracking_number"], F.format_string("S%04d", "number")
    )
    shipments.withColumns(id_columns).drop("number").write.parquet(shipments_path)
    events = make.table(
        EVENT_SCHEMA, [("C1", "S0007", "DELIVERED", at(MINUTES_PER_DAY))]
    )
    initial_batch = SourceRows(
        make.orders({}), spark.read.parquet(shipments_path), events, make.readings()
    )
    event_log = EventLog(spark, tmp_path)
    load_fulfillment(warehouse, initial_batch, "first")
    assert event_log.rows_scanned() < 10 * shipment_count
    assert values(warehouse.read(FULFILLMENT), "shipments", "open_shipments") == [
        (shipment_count, shipment_count - 1)
    ]

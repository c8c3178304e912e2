"""Tests for order and shipment reports."""

from quayline import schemas
from quayline.operators import kpis, orders, shipments
from tests.support.records import may_date, values


def test_suppliers_with_equal_otif_share_rank_within_tier(make):
    on_time_by_supplier = {
        "V1": [True],
        "V2": [True, False],
        "V3": [True, True, False, False],
        "V4": [False],
        "V5": [False],
    }
    orders_df = make.orders(
        *[
            {"supplier_id": supplier, "actual_delivery": may_date(5 if on_time else 9)}
            for supplier, deliveries in on_time_by_supplier.items()
            for on_time in deliveries
        ]
    )
    suppliers_df = make.supplier_versions(
        *[{"supplier_id": supplier} for supplier in ("V1", "V2", "V3", "V4")]
    )
    scorecard = orders.build_supplier_scorecard(
        kpis.compute_kpis_by(orders_df, ["supplier_id"]), suppliers_df
    )
    assert dict(values(scorecard, "supplier_id", "otif_rank")) == {
        "V1": 1,
        "V2": 2,
        "V3": 2,
        "V4": 4,
        "V5": 1,
    }


def test_backlog_tracks_orders_from_placement_to_delivery(make):
    orders_df = make.orders(
        {"requested_delivery": may_date(1), "actual_delivery": may_date(3)},
        {
            "order_date": may_date(2),
            "requested_delivery": may_date(3),
            "actual_delivery": None,
            "quantity_ordered": 5,
        },
        {"actual_delivery": may_date(1)},
        {"status": "CANCELLED", "actual_delivery": None},
    )
    backlog = orders.compute_open_backlog(orders_df, through=may_date(5)).drop(
        "warehouse_id"
    )
    expected = [
        (may_date(1), 1, 10, 0),
        (may_date(2), 2, 15, 1),
        (may_date(3), 1, 5, 0),
        (may_date(4), 1, 5, 1),
        (may_date(5), 1, 5, 1),
    ]
    assert values(backlog) == expected


def test_spoiled_order_counts_once_across_multiple_shipments_and_readings(make):
    rate = orders.compute_perfect_order_rate(
        make.orders({}, {"order_id": "O2"}),
        make.shipments({}, {"shipment_id": "S2"}),
        make.readings(
            {"temperature_c": 9.0}, {"temperature_c": 10.0}, {"shipment_id": "S2"}
        ),
    )
    assert values(rate) == [("W1", 2, 2, 1, 1, 50.0)]


def test_delivery_flags_preserve_existing_values_and_stay_null_when_unknown(make):
    shipments_df = make.shipments(
        {"is_on_time": True, "is_in_full": False, "actual_delivery": may_date(9)},
        {"shipment_id": "S2", "actual_delivery": may_date(9)},
        {"shipment_id": "S3", "order_id": "unknown"},
    )
    flagged_df = shipments.with_delivery_flags(shipments_df, make.orders({}))
    expected = [("S1", True, False), ("S2", False, True), ("S3", None, None)]
    assert values(flagged_df, "shipment_id", "is_on_time", "is_in_full") == expected


def test_transit_percentiles_are_not_interpolated(make):
    shipments_df = make.shipments(
        {}, *[{"actual_delivery": may_date(1 + days)} for days in range(1, 11)]
    )
    scorecard = shipments.build_carrier_scorecard(
        shipments_df, make.rows(schemas.DIM_CARRIER)
    )
    assert values(
        scorecard, "shipments", "on_time_pct", "transit_p50", "transit_p90"
    ) == [(11, 40.0, 5, 9)]

"""Tests for the order KPIs: on-time in-full (OTIF), fill rate, average lead time and backorder rate."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from quayline.operators import kpis
from quayline.operators.precedence import get_latest_orders
from tests.support.records import may_date, values


def collect_kpis(orders):
    return (
        kpis.kpi_summary(orders, may_date(1))
        .select(*kpis.KPI_EXPRESSIONS)
        .first()
        .asDict()
    )


@pytest.mark.parametrize("date_type", ["date", "string", "timestamp_ntz"])
def test_kpis_for_on_time_late_short_shipped_and_open_orders(make, date_type):
    orders = make.orders(
        {"actual_delivery": may_date(4)},
        {"actual_delivery": may_date(6)},
        {"order_date": may_date(2), "quantity_shipped": 5},
        {"order_date": may_date(2), "actual_delivery": None},
    ).withColumns(
        {column: F.col(column).cast(date_type) for column in kpis.ORDER_DATES}
    )
    expected = {
        "otif_pct": 100 / 3,
        "fill_rate_pct": 87.5,
        "avg_lead_time_days": 11 / 3,
        "backorder_rate_pct": 25,
    }
    assert collect_kpis(orders) == pytest.approx(expected)


def test_undefined_kpis_default_to_zero(make):
    nothing_ordered_or_delivered = make.orders(
        {"quantity_ordered": 0, "actual_delivery": None}
    )
    assert (
        collect_kpis(make.orders())
        == collect_kpis(nothing_ordered_or_delivered)
        == dict.fromkeys(kpis.KPI_EXPRESSIONS, 0.0)
    )


def test_otif_denominator_includes_orders_with_null_requested_delivery(make):
    assert collect_kpis(make.orders({}, {"requested_delivery": None}))["otif_pct"] == 50


def test_fill_rate_includes_over_shipments_and_cancelled_orders(make):
    assert (
        collect_kpis(make.orders({"quantity_shipped": 12, "status": "CANCELLED"}))[
            "fill_rate_pct"
        ]
        == 120
    )


def test_lead_time_from_timestamps_is_floored_to_whole_days(make):
    orders = make.table(
        "order_date string, requested_delivery string, actual_delivery string",
        [
            ("2026-05-01 23:00:00", None, "2026-05-02 01:00:00"),
            ("2026-05-02 01:00:00", None, "2026-05-01 23:00:00"),
        ],
    )
    assert values(kpis.with_lead_time(orders), "lead_time_days") == [-1, 0]


def test_orders_are_deduplicated_to_latest_record(make):
    newer = {"extracted_at": datetime(2026, 5, 9), "quantity_shipped": 7}
    assert values(
        get_latest_orders(make.orders(newer, {}, newer)), "quantity_shipped"
    ) == [7]


def test_cube_distinguishes_null_values_from_subtotals(make):
    cube = kpis.build_kpi_cube(make.orders({}, {"supplier_id": None}), ["supplier_id"])
    assert values(cube, "rolled_up", "supplier_id", "order_count") == [
        (0, None, 1),
        (0, "V1", 1),
        (1, None, 2),
    ]


def test_trailing_kpis_aggregate_over_calendar_day_window(make):
    orders = make.orders(
        {"quantity_shipped": 0},
        {},
        {"order_date": may_date(3)},
        {"order_date": may_date(4)},
    )
    trend = kpis.compute_trailing_kpis(orders, ["warehouse_id"], days=3)
    expected = [
        (may_date(1), 2, 50.0),
        (may_date(3), 3, pytest.approx(200 / 3)),
        (may_date(4), 2, 100.0),
    ]
    assert values(trend, "order_date", "order_count", "fill_rate_pct") == expected


def test_kpi_history_reports_daily_point_in_time_values(make):
    records = make.orders(
        {"quantity_shipped": 4}, {"extracted_at": datetime(2026, 5, 8, 23, 59)}
    )
    expected = [(may_date(6), 1, 40.0), (may_date(7), 1, 40.0), (may_date(8), 1, 100.0)]
    assert (
        values(kpis.build_kpi_history(records), "as_of", "order_count", "fill_rate_pct")
        == expected
    )

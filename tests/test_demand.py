"""Tests for demand forecasting features and the feature store."""

import statistics
from datetime import datetime, timedelta

import pytest

from quayline.jobs.feature_store import FEATURES, refresh_features
from quayline.operators import demand, weather
from quayline.operators.precedence import get_latest_orders
from tests.support.comparison import assert_same_table
from tests.support.records import at, may_date, values

DEMAND_SCHEMA = "product_id string, demand_date date, quantity bigint"


def test_lags_are_row_based_unless_missing_days_are_filled(make):
    daily = make.table(
        DEMAND_SCHEMA,
        [("M1", may_date(1), 3), ("M1", may_date(4), 8), ("M2", may_date(5), 1)],
    )
    assert values(demand.with_history_features(daily), "demand_date", "qty_lag_1") == [
        (may_date(1), None),
        (may_date(4), 3),
        (may_date(5), None),
    ]
    filled = demand.with_history_features(demand.fill_missing_days(daily)).filter(
        "product_id = 'M1'"
    )
    assert [lag for _, lag in values(filled, "demand_date", "qty_lag_1")] == [
        None,
        3,
        0,
        0,
        8,
    ]


def test_rolling_statistics_require_full_window_per_product(make):
    daily = make.table(
        DEMAND_SCHEMA,
        [
            *[("M1", may_date(day), day) for day in range(1, 9)],
            ("M2", may_date(9), 100),
        ],
    )
    rolling = demand.with_history_features(daily).filter(
        "qty_rolling_mean_7 IS NOT NULL"
    )
    expected = [(may_date(8), 4.0, pytest.approx(statistics.stdev(range(1, 8))))]
    assert (
        values(rolling, "demand_date", "qty_rolling_mean_7", "qty_rolling_std_7")
        == expected
    )


def test_rolling_mean_is_null_when_window_contains_null_quantity(make):
    daily = make.table(
        DEMAND_SCHEMA,
        [
            ("M1", may_date(day), quantity)
            for day, quantity in enumerate([1, None, 3, 5, 7], 1)
        ],
    )
    rolling = demand.with_history_features(daily, widths=[2])
    assert [
        mean for _, mean in values(rolling, "demand_date", "qty_rolling_mean_2")
    ] == [None, None, None, None, 4.0]


def test_rolling_statistics_are_exact_after_large_quantity_leaves_window(make):
    daily = make.table(
        DEMAND_SCHEMA,
        [
            ("M1", may_date(day), quantity)
            for day, quantity in enumerate([10**16, 3, 3, 3, 0], 1)
        ],
    )
    last_day = demand.with_history_features(daily, widths=[3]).filter("quantity = 0")
    assert values(last_day, "qty_rolling_mean_3", "qty_rolling_std_3") == [(3.0, 0.0)]


def test_fractional_quantities_are_not_truncated(make):
    daily = make.table(
        DEMAND_SCHEMA.replace("bigint", "double"),
        [("M1", may_date(day), day / 4) for day in (1, 2, 3)],
    )
    assert values(
        demand.with_history_features(daily, widths=[2]), "qty_rolling_mean_2"
    ) == [None, None, 0.375]


def test_classifies_demand_patterns(make):
    sales = {
        "smooth": (1, 6),
        "erratic": (1, 90),
        "intermittent": (9, 6),
        "lumpy": (9, 90),
        "once": (1, 0),
    }
    rows = [
        row
        for name, (gap_days, quantity) in sales.items()
        for row in [(name, may_date(31 - gap_days), 5), (name, may_date(31), quantity)]
    ]
    rows += [("stopped", may_date(1), 5), ("stopped", may_date(2), 5)]
    patterns = dict(
        values(
            demand.classify_demand_patterns(make.table(DEMAND_SCHEMA, rows)),
            "product_id",
            "pattern",
        )
    )
    assert patterns == {
        **{name: name for name in sales},
        "once": None,
        "stopped": "intermittent",
    }


def test_rolling_statistics_are_accurate_across_bigint_range(make):
    quantities = [
        1,
        4 * 10**18,
        2,
        3,
        5,
        10**15 - 1,
        10**15,
        10**15 + 2,
        *[2**63 - 1] * 3,
        2**63 - 2,
        -(2**63),
        7,
        0,
    ]
    daily = make.table(
        DEMAND_SCHEMA,
        [
            ("M1", may_date(day), quantity)
            for day, quantity in enumerate(quantities, start=1)
        ],
    )
    features = values(demand.with_history_features(daily, lags=[], widths=[3]))[3:]
    for start, (*_, mean, stddev) in enumerate(features):
        frame = quantities[start : start + 3]
        assert (mean, stddev) == pytest.approx(
            (statistics.mean(frame), statistics.stdev(frame)), rel=1e-12
        )


def test_calendar_features_use_custom_holiday_table(make):
    daily = make.table(
        DEMAND_SCHEMA,
        [("M1", may_date(1), 1), ("M1", may_date(3), 1), ("M1", may_date(25), 1)],
    )
    features = demand.demand_features(
        daily,
        holidays=make.table("holiday_date date", [(may_date(1),), (may_date(1),)]),
    )
    expected = [
        (may_date(1), 4, 0, 2, 1),
        (may_date(3), 6, 1, 2, 0),
        (may_date(25), 0, 0, 2, 0),
    ]
    assert (
        values(features, "demand_date", "dow", "is_weekend", "quarter", "is_holiday")
        == expected
    )
    assert len(features.columns) == 18


@pytest.mark.parametrize("date_type", ["date", "timestamp_ntz"])
def test_weather_join_fans_out_unless_aggregated_daily(make, date_type):
    demand_df = make.table(
        "warehouse_postal_code string, demand_date date",
        [("10001", may_date(1)), (None, may_date(1))],
    )
    demand_df = demand_df.withColumn(
        "demand_date", demand_df["demand_date"].cast(date_type)
    )
    snapshots = make.table(
        "location_id string, snapshot_timestamp timestamp_ntz, temp_c double, precip_mm double, wind_kmh double",
        [
            ("10001", at(0), 10.0, 1.0, 0.0),
            ("10001", at(60), 20.0, 2.0, 0.0),
            ("10001", at(1000), 0.0, 9.0, 0.0),
        ],
    )
    per_snapshot, per_day = (
        weather.enrich_with_weather(demand_df, snapshots, daily)
        for daily in (False, True)
    )
    assert values(per_snapshot, "temp_c", "precip_mm") == [
        (None, None),
        (10.0, 1.0),
        (20.0, 2.0),
    ]
    assert values(per_day, "temp_c", "precip_mm") == [(None, None), (15.0, 3.0)]


def test_feature_refresh_matches_full_rebuild_and_returns_only_changes(make, warehouse):
    initial_orders = [
        {
            "order_id": f"O{index}",
            "order_date": may_date(1) + timedelta(days=index),
            "quantity_ordered": index**2,
        }
        for index in range(40)
    ]
    initial_orders.append({"order_id": "other", "product_id": "M2"})
    updated_order = {
        **initial_orders[37],
        "product_id": "M3",
        "extracted_at": datetime(2026, 7, 1),
    }
    records = make.orders(*initial_orders, updated_order)
    assert refresh_features(warehouse, make.orders(*initial_orders)).count() == 41

    changes = values(
        refresh_features(warehouse, records), "product_id", "change_type", "quantity"
    )

    expected_updates = [("M1", "updated", 38**2), ("M1", "updated", 39**2)]
    assert changes == [
        ("M1", "deleted", None),
        *expected_updates,
        ("M3", "inserted", 37**2),
    ]
    rebuilt = demand.demand_features(
        demand.aggregate_daily_demand(get_latest_orders(records))
    )
    assert_same_table(warehouse.read(FEATURES).toArrow(), rebuilt.toArrow())
    assert refresh_features(warehouse, records).isEmpty()

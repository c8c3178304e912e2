"""Tests for Parquet predicate pushdown, column pruning and shuffle counts."""

import re

import pytest

from quayline.plans import demand, ingest, orders, telemetry
from tests.support.physical_plans import final_plan


def get_scan_property(df, name):
    return re.search(rf"{name}: (.*)", final_plan(df, "formatted"))[1]


def test_extract_filter_is_pushed_down(spark, tiny_dir):
    extract = ingest.extract_orders_since(spark, tiny_dir)
    assert "GreaterThanOrEqual(erdat,2022-06-01)" in get_scan_property(
        extract, "PushedFilters"
    )


def test_alerts_push_down_filter_and_prune_columns(spark, tiny_dir):
    alerts = telemetry.cold_chain_alerts(spark, tiny_dir)
    assert (
        "Or(LessThan(temperature_c,2.0),GreaterThan(temperature_c,8.0))"
        in get_scan_property(alerts, "PushedFilters")
    )
    assert get_scan_property(alerts, "ReadSchema").count(":") == 4


def test_single_kpi_reads_only_required_columns(spark, tiny_dir):
    columns = re.findall(
        r"(\w+):",
        get_scan_property(orders.kpi_fill_rate(spark, tiny_dir), "ReadSchema"),
    )
    assert columns == [
        "order_id",
        "quantity_ordered",
        "quantity_shipped",
        "extracted_at",
    ]


@pytest.mark.parametrize(
    ("plan", "shuffles"),
    [
        (telemetry.cold_chain_alerts, 0),
        (ingest.decode_telemetry, 0),
        (telemetry.telemetry_windows, 1),
        (orders.kpi_summary, 2),
        (demand.demand_features, 3),
    ],
)
def test_number_of_shuffles(spark, tiny_dir, plan, shuffles):
    assert final_plan(plan(spark, tiny_dir)).count("Exchange") == shuffles


@pytest.mark.parametrize(
    "plan",
    [ingest.decode_telemetry, ingest.flatten_weather, telemetry.alert_latency_sla],
)
def test_filters_do_not_reparse_json_payloads(spark, tiny_dir, plan):
    assert final_plan(plan(spark, tiny_dir), "formatted").count("from_json") == 1

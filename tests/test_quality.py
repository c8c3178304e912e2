"""Tests for record validation, quality gates and reconciliation."""

import math
from decimal import Decimal

import pytest

from quayline.jobs.gates import record_gates
from quayline.operators import quality
from quayline.operators.joins import union_all
from quayline.operators.validation import ORDER_RULES, SUPPLIER_RULES, validate_records
from tests.support.records import may_date, values


def test_order_validation_lists_invalid_columns_in_schema_order(make):
    cases = [
        (
            {
                "customer_id": "",
                "quantity_shipped": 99,
                "actual_delivery": None,
                "unit_price": Decimal(0),
            },
            None,
        ),
        ({"product_id": f" {'📦' * 64}\n", "currency": None, "status": None}, None),
        ({"product_id": "x" * 65}, "product_id"),
        (
            {"status": "delivered", "quantity_ordered": 0, "supplier_id": None},
            "supplier_id,quantity_ordered,status",
        ),
        (
            {"quantity_shipped": -1, "unit_price": Decimal(-1)},
            "quantity_shipped,unit_price",
        ),
        ({"currency": "EURO"}, "currency"),
        (
            {"quantity_ordered": None, "order_date": None, "status": " "},
            "quantity_ordered,order_date,status",
        ),
    ]
    orders = make.orders(
        *[{**row, "order_id": str(i)} for i, (row, _) in enumerate(cases)]
    )
    assert [
        reason
        for _, reason in values(
            validate_records(orders, ORDER_RULES), "order_id", "reason"
        )
    ] == [r for _, r in cases]


def test_validation_defaults_null_and_missing_columns_and_casts_strings(make):
    suppliers = make.table(
        "supplier_id string, name string, country string, changed_at string, quality_tier string",
        [(" V1 ", "", "DE", "2026-05-01", None), ("V2", "Birch", "DE", "soon", "GOLD")],
    )
    validated_df = validate_records(suppliers, SUPPLIER_RULES)
    expected = [(" V1 ", "STANDARD", 30, None), ("V2", "GOLD", 30, "changed_at")]
    assert (
        values(
            validated_df, "supplier_id", "quality_tier", "contract_terms_days", "reason"
        )
        == expected
    )


def test_row_count_gate_bounds_are_inclusive(spark):
    expected = {
        (100, 94): False,
        (100, 95): True,
        (100, 105): True,
        (100, 106): False,
        (0, 0): True,
        (0, 1): False,
    }
    gates = union_all(
        quality.check_row_counts("stage", *map(spark.range, counts))
        for counts in expected
    )
    assert {
        (gate.rows_in, gate.rows_out): gate.passed for gate in gates.collect()
    } == expected


@pytest.mark.parametrize(("good_rows", "passed"), [(99, False), (100, True)])
def test_null_rate_must_be_below_one_percent(make, good_rows, passed):
    df = make.table(
        "text string, value double", [(None, math.nan)] + [("", 0.0)] * good_rows
    )
    gate = quality.check_null_rates("t", df, ["text", "value"])
    assert values(gate, "subject", "null_rows", "passed") == [
        ("t.text", 1, passed),
        ("t.value", 1, passed),
    ]


def test_orphan_records_fail_gate_log_alert_and_are_reported(make, warehouse, caplog):
    facts = make.table(
        "id string, day date, a_sk bigint, a_id string, b_sk bigint, b_id string",
        [
            ("1", may_date(1), 7, "known", 8, "known"),
            ("2", may_date(1), None, "unknown", 8, "known"),
        ],
    )
    gate = quality.check_key_resolution(facts, ["a_sk", "b_sk"])
    assert record_gates(warehouse, "orders", "night-1", [gate]) == ["a_sk"]
    assert "gate key_resolution failed for a_sk, observed 0.5" in caplog.text
    gate_results = warehouse.table("orders", zone="gates").read()
    assert values(gate_results, "subject", "passed", "run_id") == [
        ("a_sk", False, "night-1"),
        ("b_sk", True, "night-1"),
    ]
    orphans = quality.find_orphans(facts, "id", "day", {"a_sk": "a_id", "b_sk": "b_id"})
    assert values(orphans, "subject", "record_id", "unresolved_id") == [
        ("a_sk", "2", "unknown")
    ]


def test_reconciliation_detects_each_mismatch_type(make):
    orders = make.orders(
        {}, {"order_id": "unshipped"}, {"order_id": "vague", "warehouse_id": None}
    )
    shipments = make.shipments(
        {"actual_delivery": may_date(5)},
        {"origin_warehouse": "W2", "actual_delivery": may_date(6)},
        *[{"order_id": order_id} for order_id in ("vague", "stray", None)],
    )
    assert values(quality.reconcile(orders, shipments)) == [
        ("O1", "delivery_differs", 2),
        ("O1", "origin_differs", 2),
        ("stray", "no_order", 1),
        ("unshipped", "no_shipment", 0),
    ]

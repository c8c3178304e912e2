"""Data-quality gates and reconciliation.

A gate result is a small DataFrame with the columns ``gate``, ``subject``, the underlying counts,
``observed`` and ``passed``.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.functions.columns import (
    Expression,
    alias_columns,
    all_not_null,
    explode_records,
)
from quayline.functions.numbers import nan_to_null
from quayline.functions.times import day_of
from quayline.operators.validation import ORDER_RULES, validate_records

# A stage's row count may change by up to 5%; a critical column's null rate must stay below 1%.
MIN_ROW_RATIO = 0.95
MAX_ROW_RATIO = 1.05
NULL_RATE_LIMIT = 0.01

CRITICAL_ORDER_COLUMNS = (
    "supplier_id",
    "warehouse_id",
    "product_id",
    "quantity_ordered",
    "quantity_shipped",
    "order_date",
    "requested_delivery",
)
CRITICAL_SHIPMENT_COLUMNS = (
    "order_id",
    "carrier_id",
    "origin_warehouse",
    "shipped_at",
    "expected_delivery",
)
CRITICAL_READING_COLUMNS = ("device_id", "reading_timestamp", "temperature_c")
CRITICAL_NIGHTLY_COLUMNS = (
    "supplier_id",
    "warehouse_id",
    "product_id",
    "quantity_ordered",
    "order_date",
)

# Conditions that identify a mismatch between an order and its aggregated shipments.
RECONCILIATION_RULES = {
    "no_shipment": "quantity_shipped > 0 AND shipments IS NULL",
    "no_order": "is_order IS NULL",
    "origin_differs": "least_origin <> warehouse_id OR greatest_origin <> warehouse_id",
    "delivery_differs": "last_delivery <> actual_delivery",
}


def check_row_counts(
    subject: str, input_df: DataFrame, output_df: DataFrame
) -> DataFrame:
    """Check that a stage's output row count is within tolerance of its input row count."""
    tagged_rows = input_df.select(F.lit(True).alias("is_input")).union(
        output_df.select(F.lit(False))
    )
    counts = alias_columns(
        subject=F.lit(subject),
        rows_in="count_if(is_input)",
        rows_out="count_if(NOT is_input)",
    )
    return evaluate_row_counts(tagged_rows.agg(*counts))


def check_null_rates(table: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Check in a single pass that each column's null rate is below the limit, treating NaN as null."""
    return evaluate_null_rates(
        _count_matching_rows(
            df, missing_value_conditions(table, df, columns), "null_rows"
        )
    )


def check_key_resolution(facts: DataFrame, surrogate_keys: Iterable[str]) -> DataFrame:
    """Check in a single pass that every fact's surrogate keys resolved to dimension rows."""
    return evaluate_key_resolution(
        _count_matching_rows(
            facts, unresolved_key_conditions(surrogate_keys), "orphan_rows"
        )
    )


def missing_value_conditions(
    table: str, df: DataFrame, columns: Sequence[str]
) -> dict[str, Column]:
    """Map each subject ``<table>.<column>`` to a condition that matches null or NaN values."""
    float_columns = {
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    }
    return {
        f"{table}.{name}": F.isnull(
            nan_to_null(name) if name in float_columns else name
        )
        for name in columns
    }


def unresolved_key_conditions(surrogate_keys: Iterable[str]) -> dict[str, Column]:
    """Map each surrogate key to a condition that matches facts where it is null."""
    return {key: F.isnull(key) for key in surrogate_keys}


def evaluate_row_counts(counts: DataFrame) -> DataFrame:
    """Evaluate the row count gate from ``subject``, ``rows_in`` and ``rows_out``. Passes if both counts are zero."""
    ratio = F.try_divide("rows_out", "rows_in")
    passed = F.coalesce(
        ratio.between(MIN_ROW_RATIO, MAX_ROW_RATIO), F.expr("rows_out = 0")
    )
    return _build_gate_result("row_count_ratio", counts, ratio, passed)


def evaluate_null_rates(counts: DataFrame) -> DataFrame:
    """Evaluate the null rate gate from ``subject``, ``total_rows`` and ``null_rows``."""
    rate = F.expr("null_rows / greatest(total_rows, 1)")
    return _build_gate_result("null_rate", counts, rate, rate < NULL_RATE_LIMIT)


def evaluate_key_resolution(counts: DataFrame) -> DataFrame:
    """Evaluate the key resolution gate from ``subject``, ``total_rows`` and ``orphan_rows``."""
    resolution_rate = "coalesce(try_divide(total_rows - orphan_rows, total_rows), 1)"
    return _build_gate_result(
        "key_resolution", counts, resolution_rate, "orphan_rows = 0"
    )


def find_orphans(
    facts: DataFrame, record_id: str, time_col: str, natural_keys: Mapping[str, str]
) -> DataFrame:
    """Return one row per fact and unresolved key. ``natural_keys`` maps each surrogate key to its natural key."""
    lookups = explode_records(
        {
            "subject": F.lit(surrogate_key),
            "unresolved_id": natural_key,
            "found": surrogate_key,
        }
        for surrogate_key, natural_key in natural_keys.items()
    )
    return (
        facts.select(
            *alias_columns(
                record_id=record_id, looked_up_at=F.col(time_col).cast("timestamp_ntz")
            ),
            lookups,
        )
        .filter("found IS NULL")
        .select("subject", "record_id", "unresolved_id", "looked_up_at")
    )


def check_nightly_orders(order_records: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Evaluate the row count, null rate and key resolution gates for each nightly order extract.

    Rows are pre-aggregated by load date and product before the product lookup, so high-volume
    products do not skew the join.
    """
    raw_orders = order_records.withColumns(
        {"load_date": day_of("extracted_at"), "given_product": F.col("product_id")}
    )
    null_counts = {
        f"without_{name}": F.count_if(F.isnull(name))
        for name in CRITICAL_NIGHTLY_COLUMNS
    }
    known_products = dim_product.select(
        *alias_columns(given_product="product_id", known=F.lit(True))
    ).distinct()
    valid_ratio = F.sum("valid") / F.sum("records")
    worst_null_rate = F.greatest(*map(F.sum, null_counts)) / F.sum("records")
    orphan_rows = F.expr("sum(IF(known, 0, records))")
    return (
        validate_records(raw_orders, ORDER_RULES)
        .groupBy("load_date", "given_product")
        .agg(
            *alias_columns(
                records="count(*)", valid="count_if(reason IS NULL)", **null_counts
            )
        )
        .join(known_products, "given_product", "left")
        .groupBy("load_date")
        .agg(
            *alias_columns(
                total_rows="sum(records)",
                valid_ratio=valid_ratio,
                row_count_passed=valid_ratio >= MIN_ROW_RATIO,
                worst_null_rate=worst_null_rate,
                null_rate_passed=worst_null_rate < NULL_RATE_LIMIT,
                orphan_rows=orphan_rows,
                keys_passed=orphan_rows == 0,
            )
        )
        .withColumn(
            "passed", F.expr("row_count_passed AND null_rate_passed AND keys_passed")
        )
    )


def reconcile(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return mismatches between the order and warehouse systems, one row per order and finding."""
    shipment_summary = (
        shipments.filter(all_not_null("order_id"))
        .groupBy("order_id")
        .agg(
            *alias_columns(
                shipments="count(*)",
                least_origin="min(origin_warehouse)",
                greatest_origin="max(origin_warehouse)",
                last_delivery="max(actual_delivery)",
            )
        )
    )
    findings = explode_records(
        {"finding": F.lit(finding), "applies": condition}
        for finding, condition in RECONCILIATION_RULES.items()
    )
    return (
        orders.withColumn("is_order", F.lit(True))
        .join(shipment_summary, "order_id", "full")
        .select(
            "order_id", findings, *alias_columns(shipments="coalesce(shipments, 0)")
        )
        .filter("applies")
        .drop("applies")
    )


def _build_gate_result(
    name: str, counts: DataFrame, observed: Expression, passed: Expression
) -> DataFrame:
    return counts.select(
        F.lit(name).alias("gate"), "*", *alias_columns(observed=observed, passed=passed)
    )


def _count_matching_rows(
    df: DataFrame, conditions: Mapping[str, Column], count_col: str
) -> DataFrame:
    """Return one row per subject with the number of rows that match its condition."""
    counts = [
        F.struct(
            *alias_columns(subject=F.lit(subject), total_rows="count(*)"),
            F.count_if(condition).alias(count_col),
        )
        for subject, condition in conditions.items()
    ]
    return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))

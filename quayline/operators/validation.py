"""Normalisation and rule-based validation of source records.

An invalid record never fails a job: every row is returned, with the names of the columns that failed validation.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline import schemas
from quayline.functions.columns import alias_without_pushdown
from quayline.functions.numbers import nan_to_null
from quayline.functions.text import strip

Constraint = Callable[[Column], Column]

ORDER_STATUSES = (
    "PENDING",
    "CONFIRMED",
    "PICKING",
    "SHIPPED",
    "DELIVERED",
    "CANCELLED",
)
ORDER_IDS = ("order_id", "customer_id", "supplier_id", "warehouse_id", "product_id")


def at_least(minimum: int) -> Constraint:
    """Require a value greater than or equal to ``minimum``."""
    return lambda value: value >= minimum


def max_length(max_chars: int) -> Constraint:
    """Require a string of at most ``max_chars`` code points."""
    return lambda value: F.length(value) <= max_chars


def one_of(*choices: str) -> Constraint:
    """Require an exact match with one of ``choices``."""
    return lambda value: value.isin(*choices)


@dataclass(frozen=True)
class RecordRules:
    """Schema and validation rules for a record type.

    Attributes:
        columns: Column names and types, in the order in which failures are reported.
        required: Columns that must not be null after defaults are applied.
        limits: Additional constraints on required columns.
        defaults: Default values for null or missing columns.
        strip_text: Whether to trim leading and trailing whitespace from strings before validation.
    """

    columns: schemas.Columns
    required: tuple[str, ...]
    limits: Mapping[str, Constraint] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)
    strip_text: bool = True


ORDER_RULES = RecordRules(
    columns=schemas.ORDER_RECORD,
    required=tuple(
        column for column in schemas.ORDER_RECORD if column != "actual_delivery"
    ),
    limits={
        **dict.fromkeys(ORDER_IDS, max_length(64)),
        "quantity_ordered": at_least(1),
        "quantity_shipped": at_least(0),
        "unit_price": at_least(0),
        "currency": max_length(3),
        "status": one_of(*ORDER_STATUSES),
    },
    defaults={"currency": "USD", "status": "PENDING"},
)

SHIPMENT_RULES = RecordRules(
    columns=schemas.SHIPMENT_RECORD,
    required=(
        "shipment_id",
        "order_id",
        "carrier_id",
        "origin_warehouse",
        "destination_zip",
        "shipped_at",
        "expected_delivery",
        "source_system",
        "last_updated",
    ),
)

READING_RULES = RecordRules(columns=schemas.READING, required=schemas.READING_KEY)

SUPPLIER_RULES = RecordRules(
    columns=schemas.SUPPLIER_CHANGE,
    required=("supplier_id", "name", "country", "changed_at"),
    defaults={"quality_tier": "STANDARD", "contract_terms_days": 30},
    strip_text=False,
)


def normalize(df: DataFrame, rules: RecordRules) -> DataFrame:
    """Cast columns to their schema types, trim strings, replace NaN with null and apply defaults.

    Values that cannot be cast become null. Missing columns are added; extra columns pass through unchanged.
    """
    source_types = dict(df.dtypes)
    return df.withColumns(
        {
            name: _normalize_column(name, source_types.get(name), rules)
            for name in rules.columns
        }
    )


def validate_records(df: DataFrame, rules: RecordRules) -> DataFrame:
    """Normalise ``df`` and add ``reason``: a comma-separated list of failed columns, or null for a valid row."""
    failures = [
        F.when(_is_invalid(name, rules.limits.get(name)), name)
        for name in rules.columns
        if name in rules.required
    ]
    validated = normalize(df, rules).select(
        "*", alias_without_pushdown(reason=F.concat_ws(",", *failures))
    )
    return validated.withColumn("reason", F.expr("nullif(reason, '')"))


def with_validation_result(validated: DataFrame) -> DataFrame:
    """Replace ``reason`` with ``failed_columns`` (an empty string for a valid row) and ``is_valid``."""
    result_columns = {
        "failed_columns": F.coalesce("reason", F.lit("")),
        "is_valid": F.isnull("reason"),
    }
    return validated.withColumns(result_columns).drop("reason")


def filter_valid_records(validated: DataFrame) -> DataFrame:
    """Return the validated or decoded rows whose ``reason`` is null, and drop that column."""
    return validated.filter("reason IS NULL").drop("reason")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the invalid rows with their rejection ``reason``."""
    return validated.filter("reason IS NOT NULL")


def _normalize_column(name: str, source_type: str | None, rules: RecordRules) -> Column:
    target_type = rules.columns[name]
    value = F.col(name) if source_type else F.lit(None)
    if source_type != target_type:
        value = value.try_cast(target_type)
    if target_type == "string" and rules.strip_text:
        value = strip(value)
    elif target_type == "double":
        value = nan_to_null(value)
    return (
        F.coalesce(value, F.lit(rules.defaults[name]))
        if name in rules.defaults
        else value
    )


def _is_invalid(name: str, constraint: Constraint | None) -> Column:
    return F.isnull(name) | ~constraint(F.col(name)) if constraint else F.isnull(name)

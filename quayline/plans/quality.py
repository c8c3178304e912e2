"""Validation, quality gates and reconciliation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from quayline.execution import materialize, run_concurrently
from quayline.functions.columns import alias_columns
from quayline.jobs.gates import alert_on_failures, quarantine_orphans
from quayline.jobs.zones import Extract, split_by_validity
from quayline.operators import facts, quality, validation
from quayline.operators.joins import union_all
from quayline.operators.precedence import get_latest_orders, get_latest_shipments
from quayline.plans import inputs
from quayline.schemas import READING_KEY, SUPPLIER_ATTRIBUTES
from quayline.sources.landing import read_dimensions, read_table
from quayline.sources.weather_responses import (
    RESPONSE_KEY,
    decode_responses,
    clear_valid_response_bodies,
)
from quayline.storage.warehouse import Warehouse


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise all order records and flag the columns that fail validation."""
    return _validate(spark, data_dir, "order_records", validation.ORDER_RULES)


def validate_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise all shipment records and flag missing required values."""
    return _validate(spark, data_dir, "wms_shipments", validation.SHIPMENT_RULES)


def validate_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise all sensor readings and flag those missing a device ID or timestamp."""
    return _validate(spark, data_dir, "sensor_readings", validation.READING_RULES)


def validate_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return supplier records as candidate SCD2 versions, with defaults applied and missing required values flagged."""
    return _validate(
        spark, data_dir, "supplier_feed", validation.SUPPLIER_RULES
    ).select(
        "change_id",
        "supplier_id",
        *SUPPLIER_ATTRIBUTES,
        *alias_columns(effective_from="changed_at", is_current="true"),
        "failed_columns",
        "is_valid",
    )


def validate_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``ok`` or the rejection reason for each weather API response, and quarantine the failures."""
    decoded_df = materialize(
        clear_valid_response_bodies(
            decode_responses(read_table(spark, data_dir, "weather_responses"))
        )
    )
    Warehouse.scratch(spark).table("weather_responses", zone="quarantine").append(
        validation.rejected(decoded_df)
    )
    return decoded_df.select(
        *RESPONSE_KEY, "http_status", *alias_columns(verdict="coalesce(reason, 'ok')")
    ).distinct()


def dq_row_count_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the output-to-input row count ratio of five load stages and alert on each failure."""
    orders, shipments, raw_readings, responses = (
        read_table(spark, data_dir, name)
        for name in (
            "order_records",
            "wms_shipments",
            "sensor_readings",
            "weather_responses",
        )
    )
    readings = inputs.readings(spark, data_dir)
    stages = {
        "orders_merged": (orders, orders.select("order_id").distinct()),
        "shipments_merged": (shipments, shipments.select("shipment_id").distinct()),
        "readings_validated": (raw_readings, readings),
        "readings_merged": (raw_readings, readings.select(*READING_KEY).distinct()),
        "weather_fetched": (
            responses,
            responses.filter("http_status BETWEEN 200 AND 299"),
        ),
    }
    return _with_alerts(
        quality.check_row_counts(stage_name, *stage_dfs)
        for stage_name, stage_dfs in stages.items()
    )


def dq_null_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the null rate of every critical source column and alert on each failure."""
    critical_columns = {
        "order_records": quality.CRITICAL_ORDER_COLUMNS,
        "wms_shipments": quality.CRITICAL_SHIPMENT_COLUMNS,
        "sensor_readings": quality.CRITICAL_READING_COLUMNS,
    }
    return _with_alerts(
        quality.check_null_rates(name, read_table(spark, data_dir, name), columns)
        for name, columns in critical_columns.items()
    )


def dq_key_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that order and shipment dimension keys resolve, quarantine orphan rows and alert on failures."""
    warehouse = Warehouse.scratch(spark)
    dimensions = read_dimensions(spark, data_dir)

    def check_orders() -> DataFrame:
        records = read_table(spark, data_dir, "order_records")
        keyed_df = facts.with_order_keys(
            get_latest_orders(records), dimensions, key_source=records
        )
        return quarantine_orphans(
            warehouse, "orders", keyed_df, "order_id", "order_date", facts.ORDER_KEYS
        )

    def check_shipments() -> DataFrame:
        records = read_table(spark, data_dir, "wms_shipments")
        keyed_df = facts.with_shipment_keys(
            get_latest_shipments(records), dimensions, key_source=records
        )
        return quarantine_orphans(
            warehouse,
            "shipments",
            keyed_df,
            "shipment_id",
            "shipped_at",
            facts.SHIPMENT_KEYS,
        )

    return _with_alerts(run_concurrently(spark, check_orders, check_shipments))


def dq_gates_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check row counts, null rates and key resolution for each nightly order extract to identify failed batches."""
    return quality.check_nightly_orders(
        read_table(spark, data_dir, "order_records"),
        read_table(spark, data_dir, "dim_product"),
    )


def order_shipment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with discrepancies between the order system and the warehouse management system."""
    return quality.reconcile(
        inputs.orders(spark, data_dir), inputs.shipments(spark, data_dir)
    )


def _validate(
    spark: SparkSession, data_dir: str, table: str, rules: validation.RecordRules
) -> DataFrame:
    extract = Extract(table, "all", read_table(spark, data_dir, table))
    return validation.with_validation_result(
        split_by_validity(Warehouse.scratch(spark), extract, rules)
    )


def _with_alerts(check_results: Iterable[DataFrame]) -> DataFrame:
    results_df = materialize(union_all(check_results))
    alert_on_failures(results_df, "landed tables")
    return results_df

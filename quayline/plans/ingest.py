"""Plans for reading and decoding source data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayline.execution import run_concurrently, create_small_dataframe
from quayline.jobs import zones
from quayline.jobs.csv_report import build_csv_report
from quayline.jobs.landed_files import LandedFiles
from quayline.operators.dimensions import get_current_versions
from quayline.operators.validation import rejected
from quayline.plans import inputs
from quayline.schemas import READING
from quayline.session import scratch_path
from quayline.sources import csv_files, erp, messages
from quayline.sources.landing import read_table
from quayline.sources.weather_responses import with_current_weather
from quayline.storage.warehouse import Warehouse

_EXTRACT_LOG_SCHEMA = """
    run_number int, bookmark timestamp_ntz, rows_extracted bigint, rows_reread bigint, next_bookmark timestamp_ntz"""


def scan_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the order records as CSV files and read them back as typed rows."""
    return csv_files.read_orders_csv(spark, _export_orders(spark, data_dir))


def scan_telemetry_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the logger readings as CSV files and read them back as typed rows."""
    return csv_files.read_telemetry_csv(spark, _export_telemetry(spark, data_dir))


def run_csv_report(
    spark: SparkSession, data_dir: str, as_of: date = inputs.AS_OF
) -> DataFrame:
    """Export orders and readings as CSV files and build the same report as ``quayline report``."""
    csv_dfs = run_concurrently(
        spark,
        lambda: scan_orders_csv(spark, data_dir),
        lambda: scan_telemetry_csv(spark, data_dir),
    )
    return build_csv_report(*csv_dfs, scratch_path(spark, "report"), as_of)


def normalize_erp_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map all ERP orders to the order schema."""
    return erp.to_orders(read_table(spark, data_dir, "erp_orders"))


def extract_orders_since(
    spark: SparkSession, data_dir: str, since: date = inputs.LAST_MONTH_START
) -> DataFrame:
    """Return ERP orders created on or after ``since``, mapped to the order schema."""
    return erp.orders_created_since(read_table(spark, data_dir, "erp_orders"), since)


def extract_incremental(
    spark: SparkSession,
    data_dir: str,
    table: str = "wms_shipments",
    column: str = "last_updated",
    steps: Sequence[date] = (inputs.SECOND_HALF_START, inputs.LAST_MONTH_START),
) -> DataFrame:
    """Extract from a stored bookmark up to each cutoff in ``steps``, then with no cutoff. Return one row per run."""
    warehouse = Warehouse.scratch(spark)
    run_stats = []
    files = LandedFiles(warehouse, data_dir, table, table)
    for run_number, until in enumerate([*steps, None], start=1):
        extract = files.land_increment(column, before=until)
        zones.commit_bookmark(warehouse, extract)
        run_stats.append(
            (
                run_number,
                extract.bookmark,
                extract.rows_extracted,
                extract.rows_reread,
                extract.next_bookmark,
            )
        )
    return create_small_dataframe(spark, run_stats, _EXTRACT_LOG_SCHEMA)


def filter_topic(
    spark: SparkSession, data_dir: str, topics: str = messages.TELEMETRY_TOPICS
) -> DataFrame:
    """Return the tracker messages that match the topic filter."""
    return messages.filter_by_topic(
        read_table(spark, data_dir, "sensor_messages"), topics
    )


def decode_telemetry(
    spark: SparkSession, data_dir: str, topics: str = messages.TELEMETRY_TOPICS
) -> DataFrame:
    """Decode valid messages on the subscribed topics into typed readings, including redeliveries."""
    return messages.extract_valid_readings(
        read_table(spark, data_dir, "sensor_messages"), topics
    ).select("message_id", *READING)


def telemetry_rejects(
    spark: SparkSession, data_dir: str, topics: str = messages.TELEMETRY_TOPICS
) -> DataFrame:
    """Quarantine and return the subscribed messages that fail to decode, with their rejection reasons."""
    rejected_df = rejected(
        messages.decode_messages(filter_topic(spark, data_dir, topics))
    )
    quarantine_df = rejected_df.select("message_id", "topic", "payload", "reason")
    return zones.write_to_zone(
        Warehouse.scratch(spark), "quarantine", "sensor_messages", "all", quarantine_df
    )


def flatten_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid weather response into a snapshot in metric units."""
    return inputs.load_weather_snapshots(spark, data_dir)


def weather_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently fetched weather for each current warehouse's coordinates."""
    warehouses = get_current_versions(read_table(spark, data_dir, "dim_warehouse"))
    locations = warehouses.select("warehouse_sk", "warehouse_id", "lat", "lon")
    return with_current_weather(
        locations, read_table(spark, data_dir, "weather_responses")
    )


def _export_orders(spark: SparkSession, data_dir: str) -> str:
    path = scratch_path(spark, "orders-csv")
    csv_files.write_orders_csv(read_table(spark, data_dir, "order_records"), path)
    return path


def _export_telemetry(spark: SparkSession, data_dir: str) -> str:
    path = scratch_path(spark, "telemetry-csv")
    csv_files.write_telemetry_csv(read_table(spark, data_dir, "sensor_readings"), path)
    return path

"""Streaming jobs that each process all available landed data and return their output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quayline.operators.kpis import KPI_EXPRESSIONS
from quayline.operators.telemetry import WINDOW_STATISTICS
from quayline.schemas import READING_KEY
from quayline.sources.landing import stream_table
from quayline.storage.warehouse import Warehouse
from quayline.streaming import alerts, anomalies, devices, ingest, orders, windows
from quayline.streaming.landed import LandedStreams
from quayline.streaming.runner import read_log


def stream_telemetry_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw log of all subscribed tracker messages."""
    return read_log(
        _run_stream_to_completion(spark, data_dir, LandedStreams.message_log),
        ingest.MESSAGE_LOG,
    )


def stream_telemetry_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest tracker messages into ``fact_telemetry``, storing each reading once."""
    warehouse = Warehouse.scratch(spark)
    ingest.ingest_available_messages(
        stream_table(spark, data_dir, "sensor_messages"), warehouse
    )
    return warehouse.read("fact_telemetry")


def stream_dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streaming readings to remove redelivered messages."""
    readings = _run_stream_to_completion(
        spark, data_dir, LandedStreams.unique_readings
    ).read(ingest.UNIQUE_READINGS)
    return readings.select(*READING_KEY, "message_id", "shipment_id", "temperature_c")


def stream_telemetry_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute window statistics per tracker, including all late-arriving readings."""
    totals = _run_stream_to_completion(
        spark, data_dir, LandedStreams.live_windows
    ).read(windows.LIVE_WINDOWS)
    return totals.select(*windows.WINDOW_KEY, "readings", *WINDOW_STATISTICS)


def stream_windows_with_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly window statistics per tracker, with 15 minutes of allowed lateness."""
    return _run_stream_to_completion(
        spark, data_dir, LandedStreams.closing_windows
    ).read(windows.CLOSING_WINDOWS)


def stream_cold_chain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each streaming reading outside the cold-chain range."""
    return read_log(
        _run_stream_to_completion(spark, data_dir, LandedStreams.reading_alerts),
        alerts.ALERT_LOG,
    )


def stream_shipment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipments with temperature breaches, enriched with the order, carrier and customer to notify."""
    return _run_stream_to_completion(
        spark, data_dir, LandedStreams.shipment_alerts
    ).read(alerts.SHIPMENT_ALERTS)


def stream_breach_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each tracker's breaches into incidents, so that each failure triggers a single notification."""
    return (
        _run_stream_to_completion(spark, data_dir, LandedStreams.incidents)
        .read(alerts.INCIDENTS)
        .drop("first_slot", "last_slot")
    )


def stream_device_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracker's latest position, temperature and battery level."""
    return _run_stream_to_completion(spark, data_dir, LandedStreams.device_status).read(
        devices.DEVICE_STATUS
    )


def stream_silent_device_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each reporting gap of over 30 minutes from a tracker on an undelivered shipment."""
    return (
        _run_stream_to_completion(spark, data_dir, LandedStreams.silence_alerts)
        .read(devices.SILENT_DEVICES)
        .drop("slot_start")
    )


def stream_zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect temperature anomalies by z-score against each tracker's previously received readings."""
    return _run_stream_to_completion(
        spark, data_dir, LandedStreams.live_anomalies
    ).read(anomalies.LIVE_ANOMALIES)


def stream_kpi_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh warehouse KPIs from the order update stream, where each update replaces the order's previous state."""
    totals = _run_stream_to_completion(spark, data_dir, LandedStreams.live_kpis).read(
        orders.LIVE_KPIS
    )
    return totals.select("warehouse_id", "order_count", *KPI_EXPRESSIONS)


def stream_supplier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build supplier history from the change stream, correcting it when records arrive out of order."""
    return _run_stream_to_completion(
        spark, data_dir, LandedStreams.supplier_history
    ).read("supplier_history")


def _run_stream_to_completion(
    spark: SparkSession, data_dir: str, start: Callable[[LandedStreams], StreamingQuery]
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    start(LandedStreams(warehouse, data_dir)).awaitTermination()
    return warehouse

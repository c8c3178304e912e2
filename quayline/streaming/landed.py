"""Streaming jobs configured to read source files from a landing directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayline.execution import repartition_if_small
from quayline.functions.numbers import COLD_CHAIN, TemperatureRange
from quayline.jobs.dimension_loads import SUPPLIERS
from quayline.sources.landing import read_table, stream_table
from quayline.sources.messages import (
    TELEMETRY_TOPICS,
    decode_messages,
    extract_valid_readings,
    filter_by_topic,
)
from quayline.storage.warehouse import Warehouse
from quayline.streaming import (
    alerts,
    anomalies,
    devices,
    history,
    ingest,
    orders,
    windows,
)
from quayline.streaming.contacts import ORDER_CONTACTS, SHIPMENT_CONTACTS


@dataclass(frozen=True)
class LandedStreams:
    """Starts jobs that read new files from ``data_dir`` and write to ``warehouse``.

    Attributes:
        interval: Trigger interval for polling new files. If unset, a job processes the available files and stops.
        files_per_batch: Maximum files per micro-batch. If unset, a backlog is processed in a single batch.
    """

    warehouse: Warehouse
    data_dir: str
    interval: str | None = None
    files_per_batch: int | None = None
    allowed: TemperatureRange = COLD_CHAIN
    topics: str = TELEMETRY_TOPICS

    def message_log(self) -> StreamingQuery:
        """Log the raw messages on the subscribed topics."""
        return ingest.start_message_log(
            self._stream("sensor_messages"), self.warehouse, self.topics, self.interval
        )

    def telemetry_facts(self) -> StreamingQuery:
        """Load messages into ``fact_telemetry``."""
        messages = self._stream("sensor_messages")
        return ingest.start_ingest(
            messages,
            self.warehouse,
            ingest.MESSAGES,
            self.topics,
            self.allowed,
            self.interval,
        )

    def unique_readings(self) -> StreamingQuery:
        """Deduplicate redelivered readings."""
        return ingest.start_deduplication(
            self._readings(), self.warehouse, self.interval
        )

    def live_windows(self) -> StreamingQuery:
        """Maintain five-minute window statistics per tracker."""
        return windows.start_live_windows(
            self._readings(), self.warehouse, interval=self.interval
        )

    def closing_windows(self) -> StreamingQuery:
        """Maintain hourly window statistics, routing late readings to a separate table."""
        readings = self._readings()
        return windows.start_closing_windows(
            readings, self.warehouse, allowed=self.allowed, interval=self.interval
        )

    def reading_alerts(self) -> StreamingQuery:
        """Alert on every reading outside the allowed temperature range."""
        return alerts.start_alerts(
            self._readings(), self.warehouse, self.allowed, self.interval
        )

    def shipment_alerts(self) -> StreamingQuery:
        """List shipments with temperature breaches and the contacts to notify."""
        lookup_args = self.warehouse, self.data_dir, alerts.SHIPMENT_ALERTS
        lookups = SHIPMENT_CONTACTS.lookup(*lookup_args), ORDER_CONTACTS.lookup(
            *lookup_args
        )
        return alerts.start_shipment_alerts(
            self._readings(), self.warehouse, *lookups, self.allowed, self.interval
        )

    def incidents(self) -> StreamingQuery:
        """Group breaches into incidents."""
        return alerts.start_incidents(
            self._readings(), self.warehouse, self.allowed, interval=self.interval
        )

    def device_status(self) -> StreamingQuery:
        """Maintain each tracker's latest status."""
        return devices.start_device_status(
            self._readings(), self.warehouse, self.allowed, self.interval
        )

    def silence_alerts(self) -> StreamingQuery:
        """Alert on trackers that stop reporting while in transit."""
        lookup_shipments = SHIPMENT_CONTACTS.lookup(
            self.warehouse, self.data_dir, devices.SILENT_DEVICES
        )
        decoded_df = decode_messages(filter_by_topic(self._messages(), self.topics))
        return devices.start_silence_alerts(
            decoded_df, self.warehouse, lookup_shipments, interval=self.interval
        )

    def live_anomalies(self) -> StreamingQuery:
        """Score temperatures for anomalies against each tracker's history."""
        return anomalies.start_live_anomalies(
            self._readings(), self.warehouse, interval=self.interval
        )

    def live_kpis(self) -> StreamingQuery:
        """Maintain KPIs per warehouse."""
        return orders.start_live_kpis(
            self._stream("order_records"), self.warehouse, self.interval
        )

    def supplier_history(self) -> StreamingQuery:
        """Maintain SCD Type 2 history for suppliers."""
        return history.start_history(
            self._stream("supplier_feed"), self.warehouse, SUPPLIERS, self.interval
        )

    def _stream(self, table_name: str) -> DataFrame:
        return stream_table(
            self.warehouse.spark,
            self.data_dir,
            table_name,
            files_per_batch=self.files_per_batch,
        )

    def _messages(self) -> DataFrame:
        landed_df = read_table(self.warehouse.spark, self.data_dir, "sensor_messages")
        return repartition_if_small(
            self._stream("sensor_messages"), sized_like=landed_df
        )

    def _readings(self) -> DataFrame:
        return extract_valid_readings(self._messages(), self.topics)


STREAMS = {
    name: job
    for name, job in vars(LandedStreams).items()
    if callable(job) and not name.startswith("_")
}

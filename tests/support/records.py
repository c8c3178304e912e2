"""Builders for small test DataFrames. Tests specify only the relevant values; the rest use defaults."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from quayline import schemas
from quayline.execution import create_small_dataframe

BASE_TIME = datetime(2026, 5, 1, 8)

_ORDER_DEFAULTS = {
    "order_id": "O1",
    "customer_id": "B1",
    "supplier_id": "V1",
    "warehouse_id": "W1",
    "product_id": "M1",
    "quantity_ordered": 10,
    "quantity_shipped": 10,
    "unit_price": Decimal(3),
    "currency": "EUR",
    "order_date": date(2026, 5, 1),
    "requested_delivery": date(2026, 5, 5),
    "actual_delivery": date(2026, 5, 5),
    "status": "DELIVERED",
    "source_system": "shop",
    "extracted_at": datetime(2026, 5, 6, 2),
}
_SHIPMENT_DEFAULTS = {
    "shipment_id": "S1",
    "order_id": "O1",
    "carrier_id": "C1",
    "tracking_number": "T1",
    "origin_warehouse": "W1",
    "destination_zip": "10001",
    "shipped_at": BASE_TIME,
    "expected_delivery": date(2026, 5, 5),
    "source_system": "wms",
    "last_updated": BASE_TIME,
}
_READING_DEFAULTS = {
    "device_id": "D1",
    "shipment_id": "S1",
    "reading_timestamp": BASE_TIME,
    "temperature_c": 5.0,
}
_SUPPLIER_DEFAULTS = {
    "supplier_id": "V1",
    "name": "Alder",
    "country": "DE",
    "quality_tier": "STANDARD",
    "contract_terms_days": 30,
}


def at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after ``BASE_TIME``."""
    return BASE_TIME + timedelta(minutes=minutes)


def may_date(day: int) -> date:
    """Return the given day of the test month, May 2026."""
    return date(2026, 5, day)


def values(rows: DataFrame, *columns: str) -> list:
    """Collect the rows, sorted with nulls first, as tuples or as scalars if there is only one column."""
    collected = [tuple(row) for row in rows.select(*columns or "*").collect()]
    collected.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] if len(row) == 1 else row for row in collected]


@dataclass(frozen=True)
class Records:
    """Builds a DataFrame for each record type from default values and per-row overrides."""

    spark: SparkSession

    def table(self, schema: str, rows: Iterable[Sequence]) -> DataFrame:
        return create_small_dataframe(self.spark, rows, schema)

    def rows(
        self, columns: schemas.Columns, *rows: Mapping, **defaults: object
    ) -> DataFrame:
        return self.table(
            schemas.to_ddl(columns),
            [[{**defaults, **row}.get(name) for name in columns] for row in rows],
        )

    def orders(self, *rows: Mapping) -> DataFrame:
        return self.rows(schemas.ORDER_RECORD, *rows, **_ORDER_DEFAULTS)

    def shipments(self, *rows: Mapping) -> DataFrame:
        return self.rows(schemas.SHIPMENT_RECORD, *rows, **_SHIPMENT_DEFAULTS)

    def readings(self, *rows: Mapping) -> DataFrame:
        return self.rows(schemas.READING, *rows, **_READING_DEFAULTS)

    def temperatures(self, samples: Iterable[tuple[float, float | None]]) -> DataFrame:
        rows = [
            {"reading_timestamp": at(minute), "temperature_c": value}
            for minute, value in samples
        ]
        return self.readings(*rows)

    def supplier_changes(self, *rows: Mapping) -> DataFrame:
        change_rows = [
            {"change_id": index, "changed_at": at(index), **row}
            for index, row in enumerate(rows, 1)
        ]
        return self.rows(schemas.SUPPLIER_CHANGE, *change_rows, **_SUPPLIER_DEFAULTS)

    def supplier_versions(self, *rows: Mapping) -> DataFrame:
        version_rows = [
            {"supplier_sk": index, **row} for index, row in enumerate(rows, 1)
        ]
        scd2_defaults = {"effective_from": datetime(2026, 1, 1), "is_current": True}
        return self.rows(
            schemas.DIM_SUPPLIER, *version_rows, **_SUPPLIER_DEFAULTS, **scd2_defaults
        )

    def messages(self, *payloads: str | bytes) -> DataFrame:
        encoded = [
            payload.encode() if isinstance(payload, str) else payload
            for payload in payloads
        ]
        message_rows = [
            {"message_id": index, "payload": payload}
            for index, payload in enumerate(encoded)
        ]
        return self.rows(
            schemas.MESSAGE,
            *message_rows,
            topic="fleet/telemetry/D1",
            received_at=BASE_TIME
        )

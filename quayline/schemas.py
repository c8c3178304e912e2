"""Schema definitions for the source tables and the star schema.

All timestamps are ``timestamp_ntz`` values in UTC, so results do not depend on the session time zone.
"""

from collections.abc import Mapping

Columns = Mapping[str, str]


def to_ddl(columns: Columns) -> str:
    """Convert a column mapping to a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


# Source tables

ORDER = {
    "order_id": "string",
    "customer_id": "string",
    "supplier_id": "string",
    "warehouse_id": "string",
    "product_id": "string",
    "quantity_ordered": "bigint",
    "quantity_shipped": "bigint",
    "unit_price": "decimal(18,4)",
    "currency": "string",
    "order_date": "date",
    "requested_delivery": "date",
    "actual_delivery": "date",
    "status": "string",
}

ORDER_RECORD = {**ORDER, "source_system": "string", "extracted_at": "timestamp_ntz"}

ERP_ORDER = {
    "vbeln": "bigint",
    "kunnr": "string",
    "lifnr": "string",
    "werks": "string",
    "matnr": "string",
    "kwmeng": "decimal(15,3)",
    "lmeng": "decimal(15,3)",
    "netpr": "decimal(18,4)",
    "waers": "string",
    "erdat": "date",
    "edatu": "date",
}

SHIPMENT_RECORD = {
    "shipment_id": "string",
    "order_id": "string",
    "carrier_id": "string",
    "tracking_number": "string",
    "origin_warehouse": "string",
    "destination_zip": "string",
    "weight_kg": "decimal(18,4)",
    "shipped_at": "timestamp_ntz",
    "expected_delivery": "date",
    "actual_delivery": "date",
    "is_on_time": "boolean",
    "is_in_full": "boolean",
    "source_system": "string",
    "last_updated": "timestamp_ntz",
}

TRACKING_EVENT = {
    "event_id": "bigint",
    "received_at": "timestamp_ntz",
    "carrier_id": "string",
    "tracking_number": "string",
    "state": "string",
    "event_at": "timestamp_ntz",
}

MEASURES = (
    "temperature_c",
    "humidity_pct",
    "latitude",
    "longitude",
    "shock_g",
    "battery_pct",
)

READING = {
    "device_id": "string",
    "shipment_id": "string",
    "reading_timestamp": "timestamp_ntz",
    **dict.fromkeys(MEASURES, "double"),
}

READING_KEY = ("device_id", "reading_timestamp")

MESSAGE = {
    "message_id": "bigint",
    "topic": "string",
    "payload": "binary",
    "received_at": "timestamp_ntz",
}

WEATHER_RESPONSE = {
    "location_id": "string",
    "lat": "double",
    "lon": "double",
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "body": "string",
}

SUPPLIER_ATTRIBUTES = {
    "name": "string",
    "country": "string",
    "city": "string",
    "quality_tier": "string",
    "contract_terms_days": "bigint",
}

WAREHOUSE_ATTRIBUTES = {
    "name": "string",
    "country": "string",
    "city": "string",
    "postal_code": "string",
    "lat": "decimal(9,6)",
    "lon": "decimal(9,6)",
    "capacity_units": "bigint",
}

PRODUCT_ATTRIBUTES = {
    "sku": "string",
    "name": "string",
    "category": "string",
    "brand": "string",
    "unit_of_measure": "string",
    "is_cold_chain": "boolean",
}

CARRIER_ATTRIBUTES = {"name": "string", "sla_tier": "string"}

SUPPLIER_CHANGE = {
    "change_id": "bigint",
    "supplier_id": "string",
    **SUPPLIER_ATTRIBUTES,
    "changed_at": "timestamp_ntz",
}

MASTER_CHANGE = {
    "change_id": "bigint",
    "entity": "string",
    "entity_id": "string",
    **WAREHOUSE_ATTRIBUTES,
    **PRODUCT_ATTRIBUTES,
    **CARRIER_ATTRIBUTES,
    "changed_at": "timestamp_ntz",
}

# Star schema

VALIDITY_COLUMNS = {
    "effective_from": "timestamp_ntz",
    "effective_to": "timestamp_ntz",
    "is_current": "boolean",
}

DIM_SUPPLIER = {
    "supplier_sk": "bigint",
    "supplier_id": "string",
    **SUPPLIER_ATTRIBUTES,
    **VALIDITY_COLUMNS,
}

DIM_WAREHOUSE = {
    "warehouse_sk": "bigint",
    "warehouse_id": "string",
    **WAREHOUSE_ATTRIBUTES,
    **VALIDITY_COLUMNS,
}

DIM_PRODUCT = {
    "product_sk": "bigint",
    "product_id": "string",
    **PRODUCT_ATTRIBUTES,
    **VALIDITY_COLUMNS,
}

DIM_CARRIER = {"carrier_sk": "bigint", "carrier_id": "string", **CARRIER_ATTRIBUTES}

DIM_TIME = {
    "date_key": "date",
    "year": "bigint",
    "quarter": "bigint",
    "month": "bigint",
    "day": "bigint",
    "day_of_week": "bigint",
    "is_weekend": "boolean",
    "is_holiday": "boolean",
}

FACT_ORDER = {
    "order_id": "string",
    "supplier_sk": "bigint",
    "warehouse_sk": "bigint",
    "product_sk": "bigint",
    "order_date_key": "date",
    "requested_delivery_key": "date",
    "actual_delivery_key": "date",
    "quantity_ordered": "bigint",
    "quantity_shipped": "bigint",
    "unit_price": "decimal(18,4)",
    "currency": "string",
    "status": "string",
    "source_system": "string",
    "loaded_at": "timestamp_ntz",
}

FACT_SHIPMENT = {
    "shipment_id": "string",
    "order_id": "string",
    "carrier_sk": "bigint",
    "origin_warehouse_sk": "bigint",
    "destination_zip": "string",
    "shipped_at": "timestamp_ntz",
    "expected_delivery_key": "date",
    "actual_delivery_key": "date",
    "is_on_time": "boolean",
    "is_in_full": "boolean",
    "weight_kg": "decimal(18,4)",
    "source_system": "string",
}

FACT_TELEMETRY = {
    "reading_id": "string",
    "device_id": "string",
    "shipment_id": "string",
    "reading_timestamp": "timestamp_ntz",
    "temperature_c": "decimal(7,3)",
    "humidity_pct": "decimal(5,2)",
    "latitude": "decimal(9,6)",
    "longitude": "decimal(9,6)",
    "shock_g": "decimal(5,2)",
    "battery_pct": "decimal(5,2)",
    "is_cold_chain_breach": "boolean",
}

FACT_WEATHER = {
    "weather_id": "string",
    "location_id": "string",
    "snapshot_timestamp": "timestamp_ntz",
    "temp_c": "decimal(7,3)",
    "humidity_pct": "decimal(5,2)",
    "wind_kmh": "decimal(5,2)",
    "precip_mm": "decimal(5,2)",
    "condition": "string",
}

SOURCE_TABLES: Mapping[str, Columns] = {
    "order_records": ORDER_RECORD,
    "erp_orders": ERP_ORDER,
    "wms_shipments": SHIPMENT_RECORD,
    "carrier_events": TRACKING_EVENT,
    "sensor_readings": READING,
    "sensor_messages": MESSAGE,
    "weather_responses": WEATHER_RESPONSE,
    "supplier_feed": SUPPLIER_CHANGE,
    "master_feed": MASTER_CHANGE,
    "dim_supplier": DIM_SUPPLIER,
    "dim_warehouse": DIM_WAREHOUSE,
    "dim_product": DIM_PRODUCT,
    "dim_carrier": DIM_CARRIER,
}

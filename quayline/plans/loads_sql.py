"""DuckDB SQL for the fact tables and landing zones, each expressed as a single full load."""

from quayline.operators.tracking import PLACEHOLDER_NUMBER_PATTERN
from quayline.plans import dimensions_sql
from quayline.plans.ingest_sql import NORMALIZE_ERP_ORDERS
from quayline.plans.inputs_sql import (
    IS_BREACH,
    CLEAN_READINGS,
    LIVE_READINGS,
    ORDERS,
    SHIPMENTS,
    SNAPSHOTS,
    strip_whitespace_sql,
    version_lookup_sql,
)
from quayline.plans.quality_sql import (
    VALIDATE_ORDERS,
    validated_orders_sql,
    validated_shipments_sql,
)


def _cast_to_decimal(precision_and_scale: str, *columns: str) -> str:
    return ", ".join(
        f"try_cast({column}::VARCHAR AS DECIMAL({precision_and_scale})) AS {column}"
        for column in columns
    )


def _observation_id(id_column: str, time_column: str) -> str:
    composite_key = f"{id_column} || '@' || {time_column}::VARCHAR"
    return (
        f"IF(length({composite_key}) <= 64, {composite_key}, sha256({composite_key}))"
    )


def _order_facts_sql(orders: str) -> str:
    return f"""
        SELECT order_id,
            {version_lookup_sql("supplier", "supplier_sk", "o.supplier_id", "o.order_date")} AS supplier_sk,
            {version_lookup_sql("warehouse", "warehouse_sk", "o.warehouse_id", "o.order_date")} AS warehouse_sk,
            {version_lookup_sql("product", "product_sk", "o.product_id", "o.order_date")} AS product_sk,
            order_date AS order_date_key, requested_delivery AS requested_delivery_key,
            actual_delivery AS actual_delivery_key, quantity_ordered, quantity_shipped, unit_price, currency, status,
            source_system
        FROM {orders} o"""


def _shipment_facts_sql(shipments: str) -> str:
    return f"""
        SELECT shipment_id, order_id, carrier_sk,
            {version_lookup_sql("warehouse", "warehouse_sk", "s.origin_warehouse", "s.shipped_at")} AS origin_warehouse_sk,
            destination_zip, shipped_at, expected_delivery AS expected_delivery_key,
            s.actual_delivery AS actual_delivery_key,
            coalesce(is_on_time, s.actual_delivery <= expected_delivery) AS is_on_time,
            coalesce(is_in_full, quantity_shipped >= quantity_ordered) AS is_in_full, weight_kg, s.source_system
        FROM {shipments} s LEFT JOIN {ORDERS} USING (order_id) LEFT JOIN dim_carrier USING (carrier_id)"""


def telemetry_facts(readings: str, order_by: str) -> str:
    """Build the ``fact_telemetry`` query, keeping the first reading per device and timestamp by ``order_by``."""
    return f"""
        SELECT {_observation_id("device_id", "reading_timestamp")} AS reading_id,
            device_id, shipment_id, reading_timestamp, {_cast_to_decimal("7, 3", "temperature_c")},
            {_cast_to_decimal("5, 2", "humidity_pct")}, {_cast_to_decimal("9, 6", "latitude", "longitude")},
            {_cast_to_decimal("5, 2", "shock_g", "battery_pct")}, is_cold_chain_breach
        FROM (
            SELECT *, {IS_BREACH} AS is_cold_chain_breach FROM {readings}
            QUALIFY row_number() OVER (PARTITION BY device_id, reading_timestamp ORDER BY {order_by}) = 1)"""


_ERP_RECORDS = f"""(
    SELECT *, NULL::DATE AS actual_delivery, NULL::VARCHAR AS status, 'erp' AS source_system,
        order_date::TIMESTAMP AS extracted_at
    FROM ({NORMALIZE_ERP_ORDERS}))"""

ERP_ORDER_FACTS = _order_facts_sql(
    f"(SELECT * FROM ({validated_orders_sql(_ERP_RECORDS)}) WHERE is_valid)"
)

EXPORTED_ORDER_FACTS = _order_facts_sql(
    f"""(
    SELECT * FROM ({validated_orders_sql("(SELECT *, order_id AS raw_id FROM order_records)")}) WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC, raw_id) = 1)"""
)

VALID_SHIPMENTS = f"""(
    SELECT * EXCLUDE (raw_id, is_valid, failed_columns)
    FROM ({validated_shipments_sql("(SELECT *, shipment_id AS raw_id FROM wms_shipments)")}) WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY last_updated DESC, raw_id) = 1)"""

LOAD_WMS_SHIPMENTS = _shipment_facts_sql(VALID_SHIPMENTS)

_HAS_PLACEHOLDER = f"coalesce(regexp_full_match(upper(tracking_number), '{PLACEHOLDER_NUMBER_PATTERN}'), false)"

JOURNEY_EVENTS = f"""(
    WITH events AS (
        SELECT DISTINCT {strip_whitespace_sql("carrier_id")} AS carrier_id, {strip_whitespace_sql("tracking_number")} AS tracking_number,
            {strip_whitespace_sql("state")} AS state, event_at
        FROM carrier_events),
    parcels AS (FROM {VALID_SHIPMENTS} WHERE NOT {_HAS_PLACEHOLDER}),
    counted AS (
        SELECT shipment_id, carrier_id, state, event_at
        FROM parcels JOIN events USING (carrier_id, tracking_number)
        WHERE '' NOT IN (carrier_id, tracking_number, state)
            AND event_at BETWEEN shipped_at AND shipped_at + INTERVAL 90 DAYS
        WINDOW w AS (PARTITION BY shipment_id)
        QUALIFY (event_at > min(event_at) FILTER (state = 'DELIVERED') OVER w OR event_at >=
            min(event_at) FILTER (state = 'PICKED_UP' AND event_at > shipped_at + INTERVAL 7 DAYS) OVER w) IS NOT TRUE)
    SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY event_at, list_position(
        ['PICKED_UP', 'AT_HUB', 'IN_TRANSIT', 'EXCEPTION', 'OUT_FOR_DELIVERY', 'DELIVERED'], state) NULLS FIRST, state)
        AS place
    FROM counted)"""

TRACKED_SHIPMENTS = f"""
WITH newest AS (
    SELECT shipment_id, arg_max(state, place) AS tracking_state, max(event_at) AS tracked_at
    FROM {JOURNEY_EVENTS} GROUP BY ALL)
SELECT s.* REPLACE (
        coalesce(s.actual_delivery, IF(tracking_state = 'DELIVERED', tracked_at::DATE, NULL)) AS actual_delivery),
    tracking_state, tracked_at,
    CASE WHEN s.actual_delivery IS NOT NULL THEN 'warehouse' WHEN tracking_state = 'DELIVERED' THEN 'carrier' END
        AS delivery_source, carrier_sk, {_HAS_PLACEHOLDER} AS has_placeholder_number
FROM {VALID_SHIPMENTS} s LEFT JOIN newest USING (shipment_id) LEFT JOIN dim_carrier USING (carrier_id)"""

FACT_ORDER = (
    f"SELECT *, TIMESTAMP '2022-07-01' AS loaded_at FROM ({_order_facts_sql(ORDERS)})"
)

FACT_SHIPMENT = _shipment_facts_sql(SHIPMENTS)

FACT_TELEMETRY = telemetry_facts(
    CLEAN_READINGS,
    "temperature_c DESC, humidity_pct DESC, latitude DESC, longitude DESC, shock_g DESC, battery_pct DESC,"
    " shipment_id DESC",
)

ORDER_FULFILLMENT = f"""
WITH measured AS (
    SELECT shipment_id, count(*) AS n, count(*) FILTER (is_cold_chain_breach) AS breaches
    FROM ({FACT_TELEMETRY}) GROUP BY ALL),
progress AS (
    SELECT order_id, order_date_key AS order_date, status, count(shipment_id) AS shipments,
        count(shipment_id) - count(actual_delivery) AS open_shipments, min(shipped_at) AS first_shipped_at,
        coalesce(actual_delivery_key, IF(open_shipments = 0, max(actual_delivery), NULL)) AS delivered_on,
        coalesce(sum(n), 0)::BIGINT AS readings, coalesce(sum(breaches), 0)::BIGINT AS breach_readings
    FROM ({EXPORTED_ORDER_FACTS}) LEFT JOIN ({TRACKED_SHIPMENTS}) USING (order_id)
        LEFT JOIN measured USING (shipment_id)
    GROUP BY order_id, order_date_key, status, actual_delivery_key)
SELECT * EXCLUDE (status), (first_shipped_at::DATE - order_date)::INT AS days_to_ship,
    (delivered_on - first_shipped_at::DATE)::INT AS days_in_transit,
    CASE WHEN status = 'CANCELLED' THEN 'cancelled' WHEN delivered_on IS NOT NULL THEN 'delivered'
        WHEN shipments > 0 THEN 'shipped' ELSE 'ordered' END AS stage
FROM progress"""

FACT_WEATHER = f"""
SELECT {_observation_id("location_id", "snapshot_timestamp")} AS weather_id, location_id, snapshot_timestamp,
    {_cast_to_decimal("7, 3", "temp_c")}, {_cast_to_decimal("5, 2", "humidity_pct", "wind_kmh", "precip_mm")}, condition
FROM {SNAPSHOTS}"""

REFRESH_STAR_SCHEMA = f"""
WITH suppliers AS ({dimensions_sql.SUPPLIER_VERSIONS}), warehouses AS ({dimensions_sql.WAREHOUSE_VERSIONS}),
    products AS ({dimensions_sql.PRODUCT_VERSIONS}), carriers AS ({dimensions_sql.CARRIERS})
SELECT * FROM (
    WITH dim_supplier AS (SELECT * REPLACE (coalesce(supplier_sk, 0) AS supplier_sk) FROM suppliers),
    dim_warehouse AS (SELECT * REPLACE (coalesce(warehouse_sk, 0) AS warehouse_sk) FROM warehouses),
    dim_product AS (SELECT * REPLACE (coalesce(product_sk, 0) AS product_sk) FROM products),
    dim_carrier AS (SELECT * REPLACE (coalesce(carrier_sk, 0) AS carrier_sk) FROM carriers),
    exported AS ({EXPORTED_ORDER_FACTS}),
    order_facts AS (FROM exported UNION ALL FROM ({ERP_ORDER_FACTS}) ANTI JOIN exported USING (order_id)),
    reading_keys AS (
        SELECT device_id, reading_timestamp FROM {CLEAN_READINGS}
        UNION SELECT device_id, reading_timestamp FROM {LIVE_READINGS})
    SELECT 'dim_supplier' AS table_name, count(*) AS row_count, 0 AS unresolved_rows FROM dim_supplier
    UNION ALL SELECT 'dim_warehouse', count(*), 0 FROM dim_warehouse
    UNION ALL SELECT 'dim_product', count(*), 0 FROM dim_product
    UNION ALL SELECT 'dim_carrier', count(*), 0 FROM dim_carrier
    UNION ALL SELECT 'dim_time', count(*), 0 FROM ({dimensions_sql.CALENDAR})
    UNION ALL SELECT 'fact_order', count(*),
        count(*) FILTER (supplier_sk IS NULL OR warehouse_sk IS NULL OR product_sk IS NULL) FROM order_facts
    UNION ALL SELECT 'fact_shipment', count(*), count(*) FILTER (carrier_sk IS NULL OR origin_warehouse_sk IS NULL)
        FROM ({LOAD_WMS_SHIPMENTS})
    UNION ALL SELECT 'fact_telemetry', count(*), 0 FROM reading_keys
    UNION ALL SELECT 'fact_weather', count(*), 0 FROM {SNAPSHOTS})"""

CREATE_STAR_SCHEMA = """
SELECT 'dim_supplier' AS table_name, count(*) AS row_count FROM dim_supplier
UNION ALL SELECT 'dim_warehouse', count(*) FROM dim_warehouse
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_carrier', count(*) FROM dim_carrier
UNION ALL SELECT unnest(['dim_time', 'fact_order', 'fact_shipment', 'fact_telemetry', 'fact_weather']), 0"""

RAW_TO_CURATED = f"""
SELECT extracted_at::DATE AS load_date, count(*) AS raw_rows, count(*) FILTER (is_valid) AS curated_rows,
    count(*) FILTER (NOT is_valid) AS rejected_rows
FROM ({VALIDATE_ORDERS}) GROUP BY load_date"""

WRITE_FACT = f"SELECT count(*) AS rows_written, count(*) AS table_rows FROM {SNAPSHOTS}"

WRITE_FACT_APPEND = """
SELECT unnest([1, 2, 3]) AS call_number, unnest([early, 0, total - early]) AS rows_written,
    unnest([early, early, total]) AS table_rows
FROM (
    SELECT count(*) AS total, count(*) FILTER (reading_timestamp < DATE '2022-01-01') AS early FROM sensor_readings)"""

CLUSTERED_FACT_WRITE = """
SELECT 'orders' AS dataset, order_date AS data_date, count(*) AS row_count, count(DISTINCT order_id) AS distinct_ids
FROM order_records GROUP BY ALL
UNION ALL
SELECT 'telemetry', reading_timestamp::DATE, count(*), count(DISTINCT device_id) FROM sensor_readings GROUP BY ALL"""

UPSERT_FACT = f"""
WITH sides AS (
    SELECT shipment_id, max(last_updated) FILTER (last_updated < DATE '2022-06-01') AS in_target,
        max(last_updated) FILTER (last_updated >= DATE '2022-05-25') AS in_batch
    FROM wms_shipments GROUP BY shipment_id)
SELECT s.*, CASE WHEN in_target IS NULL THEN 'inserted' WHEN in_batch IS NULL THEN 'untouched'
    WHEN in_batch > in_target THEN 'updated' ELSE 'ignored' END AS merge_action
FROM {SHIPMENTS} s JOIN sides USING (shipment_id)"""

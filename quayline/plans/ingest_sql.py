"""DuckDB SQL for reading and decoding source data."""

from quayline.plans.inputs_sql import (
    IS_BREACH,
    DECODED_MESSAGES,
    DECODED_RESPONSES,
    LIVE_READINGS,
    MEASURES_WITHOUT_NAN,
    READINGS,
    SNAPSHOTS,
    SUBSCRIBED_MESSAGES,
)
from quayline.plans.orders_sql import KPI_AGGREGATES

SCAN_ORDERS_CSV = """
SELECT nullif(order_id, '') AS order_id, nullif(customer_id, '') AS customer_id, nullif(supplier_id, '') AS supplier_id,
    nullif(warehouse_id, '') AS warehouse_id, nullif(product_id, '') AS product_id, quantity_ordered, quantity_shipped,
    unit_price, nullif(currency, '') AS currency, order_date, requested_delivery, actual_delivery,
    nullif(status, '') AS status
FROM order_records"""

SCAN_TELEMETRY_CSV = f"""
SELECT nullif(device_id, '') AS device_id, nullif(shipment_id, '') AS shipment_id, reading_timestamp,
    {MEASURES_WITHOUT_NAN}
FROM sensor_readings"""

CSV_REPORT = f"""
WITH readings AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTES, reading_timestamp) AS start FROM {READINGS} WHERE device_id <> ''),
spans AS (SELECT date_diff('minute', min(start), max(start)) // 5 + 1 AS windows FROM readings GROUP BY device_id),
demand AS (SELECT DISTINCT product_id, order_date FROM order_records WHERE product_id <> '' AND order_date IS NOT NULL)
SELECT {KPI_AGGREGATES}, DATE '2022-07-01' AS as_of,
    (SELECT coalesce(sum(windows), 0)::BIGINT FROM spans) AS window_rows,
    (SELECT count(*) FROM readings WHERE {IS_BREACH}) AS breach_count,
    (SELECT count(*) FROM demand) AS feature_rows, 18 AS feature_columns
FROM order_records"""

NORMALIZE_ERP_ORDERS = """
SELECT vbeln::VARCHAR AS order_id, kunnr AS customer_id, lifnr AS supplier_id, werks AS warehouse_id,
    matnr AS product_id, trunc(kwmeng)::BIGINT AS quantity_ordered,
    coalesce(trunc(lmeng), 0)::BIGINT AS quantity_shipped, netpr AS unit_price, waers AS currency,
    erdat AS order_date, edatu AS requested_delivery
FROM erp_orders"""

EXTRACT_ORDERS_SINCE = f"{NORMALIZE_ERP_ORDERS} WHERE erdat >= DATE '2022-06-01'"

EXTRACT_INCREMENTAL = """
WITH runs(run_number, shown_before) AS (
    VALUES (1, TIMESTAMP '2022-01-01'), (2, TIMESTAMP '2022-06-01'), (3, TIMESTAMP 'infinity')),
ends AS (
    SELECT *, (SELECT max(last_updated) FROM wms_shipments WHERE last_updated < shown_before) AS next_bookmark
    FROM runs),
spans AS (SELECT *, lag(next_bookmark) OVER (ORDER BY run_number) AS bookmark FROM ends)
SELECT run_number, bookmark, count(last_updated) AS rows_extracted,
    count(*) FILTER (last_updated = bookmark) AS rows_reread, next_bookmark
FROM spans LEFT JOIN wms_shipments
    ON last_updated >= coalesce(bookmark, TIMESTAMP '-infinity') AND last_updated < shown_before
GROUP BY ALL"""

FILTER_TOPIC = (
    f"SELECT message_id, topic, payload, received_at FROM {SUBSCRIBED_MESSAGES}"
)

DECODE_TELEMETRY = f"SELECT * EXCLUDE (received_at) FROM {LIVE_READINGS}"

TELEMETRY_REJECTS = f"SELECT message_id, topic, payload, reason FROM {DECODED_MESSAGES} WHERE reason IS NOT NULL"

FLATTEN_WEATHER = f"SELECT * FROM {SNAPSHOTS}"

CURRENT_WAREHOUSE_WEATHER = f"""
SELECT warehouse_sk, warehouse_id, w.lat, w.lon, location_id, fetched_at AS snapshot_timestamp,
    temp_c, humidity_pct, wind_kmh, condition, precip_mm
FROM dim_warehouse w LEFT JOIN {DECODED_RESPONSES} r ON verdict = 'ok'
    AND try_cast(r.lat::VARCHAR AS DECIMAL(7, 4)) = round(w.lat, 4)
    AND try_cast(r.lon::VARCHAR AS DECIMAL(7, 4)) = round(w.lon, 4)
WHERE is_current
QUALIFY row_number() OVER (PARTITION BY warehouse_sk ORDER BY fetched_at DESC, location_id DESC) = 1"""

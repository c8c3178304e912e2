"""DuckDB SQL for the final results of the streaming jobs, expressed as batch queries over the full input."""

from quayline.plans.inputs_sql import (
    IS_BREACH,
    LIVE_READINGS,
    ORDERS,
    SHIPMENTS,
    SUBSCRIBED_MESSAGES,
)
from quayline.plans.loads_sql import telemetry_facts
from quayline.plans.orders_sql import KPI_AGGREGATES
from quayline.plans.telemetry_sql import (
    ALERT_COLUMNS,
    FIRST_ARRIVALS,
    WINDOW_STATISTICS,
)

STREAM_TELEMETRY_INGEST = telemetry_facts(LIVE_READINGS, "message_id")

STREAM_DEDUP_READINGS = f"""
SELECT device_id, reading_timestamp, message_id, shipment_id, temperature_c FROM {LIVE_READINGS}
QUALIFY row_number() OVER (PARTITION BY device_id, reading_timestamp ORDER BY message_id) = 1"""

STREAM_TELEMETRY_WINDOWS = f"""
SELECT device_id, time_bucket(INTERVAL 5 MINUTES, reading_timestamp) AS window_start, count(*) AS readings,
    {WINDOW_STATISTICS}
FROM {LIVE_READINGS} GROUP BY ALL"""

STREAM_WINDOWS_WITH_CUTOFF = f"""
WITH judged AS (
    SELECT *, date_trunc('hour', reading_timestamp) AS window_start,
        received_at > window_start + INTERVAL 75 MINUTES AS late
    FROM {FIRST_ARRIVALS})
SELECT device_id, window_start, count(*) FILTER (NOT late) AS timely_readings, count(*) FILTER (late) AS late_readings,
    count(*) FILTER (NOT late AND {IS_BREACH}) AS breaches, avg(temperature_c) FILTER (NOT late) AS temperature_c_mean
FROM judged GROUP BY ALL"""

LATE_MESSAGES = f"""
SELECT message_id FROM {FIRST_ARRIVALS}
WHERE received_at > date_trunc('hour', reading_timestamp) + INTERVAL 75 MINUTES"""

STREAM_COLD_CHAIN_ALERTS = (
    f"SELECT message_id, {ALERT_COLUMNS} FROM {LIVE_READINGS} WHERE {IS_BREACH}"
)

STREAM_SHIPMENT_ALERTS = f"""
SELECT shipment_id, order_id, carrier_id, customer_id,
    count(DISTINCT (device_id, reading_timestamp)) AS breach_readings,
    min(reading_timestamp) AS first_breach_at, max(reading_timestamp) AS last_breach_at
FROM {LIVE_READINGS} LEFT JOIN {SHIPMENTS} USING (shipment_id) LEFT JOIN {ORDERS} USING (order_id)
WHERE shipment_id IS NOT NULL AND {IS_BREACH} GROUP BY ALL"""

STREAM_BREACH_INCIDENTS = f"""
WITH linked AS (
    SELECT device_id, reading_timestamp AS t, temperature_c,
        t - lag(t) OVER (PARTITION BY device_id ORDER BY t) <= INTERVAL 30 MINUTES AS continues
    FROM {LIVE_READINGS} WHERE {IS_BREACH}),
numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY device_id ORDER BY t) AS incident FROM linked)
SELECT device_id, min(t) AS started_at, max(t) AS ended_at, count(DISTINCT t) AS breach_times,
    min(temperature_c) AS min_temperature_c, max(temperature_c) AS max_temperature_c
FROM numbered GROUP BY device_id, incident"""

STREAM_DEVICE_STATUS = f"""
SELECT device_id, reading_timestamp, shipment_id, temperature_c, latitude, longitude, battery_pct,
    {IS_BREACH} AS in_breach, max(received_at) OVER (PARTITION BY device_id) AS last_received_at
FROM {LIVE_READINGS}
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY reading_timestamp DESC, message_id) = 1"""

STREAM_ZSCORE_ANOMALIES = f"""
SELECT message_id, device_id, reading_timestamp, temperature_c AS value, count(*) OVER w AS history_count,
    abs(temperature_c - avg(temperature_c) OVER w) / stddev_pop(temperature_c) OVER w AS z_score
FROM {LIVE_READINGS} WHERE isfinite(temperature_c)
WINDOW w AS (PARTITION BY device_id ORDER BY message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY history_count >= 5 AND min(temperature_c) OVER w < max(temperature_c) OVER w AND z_score >= 2.5 - 1e-9"""

STREAM_KPI_REFRESH = f"SELECT warehouse_id, count(*) AS order_count, {KPI_AGGREGATES} FROM {ORDERS} GROUP BY warehouse_id"

SILENT_DEVICE_ALERTS = f"""
WITH silences AS (
    SELECT device_id, shipment_id, received_at AS last_heard_at, received_at + INTERVAL 30 MINUTES AS alert_at
    FROM {LIVE_READINGS}
    QUALIFY alert_at < coalesce(
        lead(received_at) OVER (PARTITION BY device_id, shipment_id ORDER BY received_at),
        (SELECT max(received_at) FROM {SUBSCRIBED_MESSAGES})))
SELECT device_id, shipment_id, order_id, carrier_id, last_heard_at, alert_at
FROM silences JOIN {SHIPMENTS} USING (shipment_id)
WHERE actual_delivery IS NULL OR actual_delivery > alert_at::DATE"""

"""DuckDB SQL for the lane, carrier and weather reports."""

from quayline.plans.inputs_sql import (
    IS_BREACH,
    ORDERS,
    SHIPMENTS,
    SNAPSHOTS,
    strip_whitespace_sql,
    version_lookup_sql,
)
from quayline.plans.loads_sql import JOURNEY_EVENTS

_ON_TIME_PCT = (
    "avg(100 * coalesce(is_on_time, actual_delivery <= expected_delivery)::INT)"
)
_TRANSIT_DAYS = "(actual_delivery - shipped_at::DATE)::INT"
_SHIPMENTS_WITH_POSTAL_CODE = f"""(
    SELECT *, {version_lookup_sql("warehouse", "postal_code", "s.origin_warehouse", "s.shipped_at")} AS postal_code
    FROM {SHIPMENTS} s)"""

SHIPMENT_FLAGS = f"""
SELECT shipment_id, order_id, coalesce(is_on_time, s.actual_delivery <= expected_delivery) AS is_on_time,
    coalesce(is_in_full, quantity_shipped >= quantity_ordered) AS is_in_full
FROM {SHIPMENTS} s LEFT JOIN {ORDERS} USING (order_id)"""

SHIPMENT_LEGS = f"""
WITH changes AS (
    FROM {JOURNEY_EVENTS} QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY shipment_id ORDER BY place)),
legs AS (
    SELECT shipment_id, (row_number() OVER w)::INT AS leg_number, carrier_id, state, lead(state) OVER w AS next_state,
        event_at AS started_at, lead(event_at) OVER w AS ended_at
    FROM changes WINDOW w AS (PARTITION BY shipment_id ORDER BY place) QUALIFY state <> 'DELIVERED'),
moments AS (
    SELECT {strip_whitespace_sql("shipment_id")} AS shipment, reading_timestamp AS t, bool_or({IS_BREACH}) AS breach
    FROM sensor_readings WHERE isfinite(temperature_c) GROUP BY ALL)
SELECT legs.*, count(t) AS moments, count(*) FILTER (breach) AS breach_moments
FROM legs LEFT JOIN moments ON shipment = shipment_id AND t >= started_at AND t < coalesce(ended_at, 'infinity')
GROUP BY ALL"""

LANE_PERFORMANCE = f"""
SELECT origin_warehouse, destination_zip, count(*) AS shipments, count(actual_delivery) AS delivered,
    {_ON_TIME_PCT} AS on_time_pct, avg({_TRANSIT_DAYS}) AS avg_transit_days
FROM {SHIPMENTS} GROUP BY ALL"""

CARRIER_SCORECARD = f"""
SELECT carrier_id, date_trunc('month', shipped_at)::DATE AS ship_month, sla_tier, count(*) AS shipments,
    coalesce(sum(weight_kg), 0)::DECIMAL(28, 4) AS total_weight_kg, {_ON_TIME_PCT} AS on_time_pct,
    quantile_disc({_TRANSIT_DAYS}, 0.5) AS transit_p50, quantile_disc({_TRANSIT_DAYS}, 0.9) AS transit_p90
FROM {SHIPMENTS} LEFT JOIN dim_carrier USING (carrier_id)
WHERE carrier_id IS NOT NULL AND shipped_at IS NOT NULL GROUP BY ALL"""

TRANSIT_TIMES = f"""
SELECT * FROM (SELECT carrier_id, origin_warehouse, destination_zip, {_TRANSIT_DAYS} AS days FROM {SHIPMENTS})
WHERE COLUMNS(*) IS NOT NULL"""

RECENT_SHIPMENT_OUTCOMES = f"""
SELECT shipment_id, actual_delivery > expected_delivery AS is_late
FROM {SHIPMENTS} WHERE shipped_at >= DATE '2022-05-01' AND expected_delivery IS NOT NULL"""

WEATHER_WITH_WAREHOUSE = f"""
WITH snapshots AS {SNAPSHOTS},
matches AS (
    SELECT location_id, snapshot_timestamp, warehouse_id, warehouse_sk
    FROM snapshots s JOIN dim_warehouse w ON postal_code = location_id
    WHERE warehouse_sk = {version_lookup_sql("warehouse", "warehouse_sk", "w.warehouse_id", "s.snapshot_timestamp")})
SELECT location_id, snapshot_timestamp, warehouse_id, warehouse_sk, temp_c, precip_mm, wind_kmh, condition
FROM snapshots LEFT JOIN matches USING (location_id, snapshot_timestamp)"""

SHIPMENT_WEATHER_AT_DISPATCH = f"""
SELECT shipment_id, shipped_at, postal_code, snapshot_timestamp, condition, temp_c, precip_mm, wind_kmh
FROM {_SHIPMENTS_WITH_POSTAL_CODE} LEFT JOIN {SNAPSHOTS}
    ON location_id = postal_code AND snapshot_timestamp BETWEEN shipped_at - INTERVAL 24 HOURS AND shipped_at
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY snapshot_timestamp DESC) = 1"""

WEATHER_DELAY_IMPACT = f"""
WITH days AS (
    SELECT location_id, snapshot_timestamp::DATE AS day, max(precip_mm) AS rain FROM {SNAPSHOTS} GROUP BY ALL)
SELECT carrier_id, CASE WHEN rain IS NULL THEN 'unknown' WHEN rain > 0 THEN 'rain' ELSE 'dry' END AS weather,
    count(*) AS shipments, avg(100 * (actual_delivery > expected_delivery)::INT) AS late_pct,
    avg(greatest(actual_delivery - expected_delivery, 0)) AS avg_days_late
FROM {_SHIPMENTS_WITH_POSTAL_CODE} LEFT JOIN days ON location_id = postal_code AND day = shipped_at::DATE
WHERE COLUMNS(['carrier_id', 'shipped_at', 'expected_delivery', 'actual_delivery']) IS NOT NULL
GROUP BY ALL"""

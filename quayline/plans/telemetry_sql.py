"""DuckDB SQL equivalents of the telemetry window, cold-chain and anomaly detection plans."""

from quayline.plans.inputs_sql import (
    IS_BREACH,
    CLEAN_READINGS,
    LIVE_READINGS,
    ORDERS,
    READINGS,
    SHIPMENTS,
    version_lookup_sql,
)

WINDOW_STATISTICS = """
    avg(temperature_c) AS temperature_c_mean, min(temperature_c) AS temperature_c_min,
    max(temperature_c) AS temperature_c_max, avg(humidity_pct) AS humidity_pct_mean,
    min(humidity_pct) AS humidity_pct_min, max(humidity_pct) AS humidity_pct_max, max(shock_g) AS shock_g_max"""

ALERT_COLUMNS = """
    device_id, shipment_id, reading_timestamp, 'temperature_c' AS metric, temperature_c AS value,
    2::DOUBLE AS min_allowed, 8::DOUBLE AS max_allowed, 'CRITICAL' AS severity"""

FIRST_ARRIVALS = f"""(
    SELECT * FROM {LIVE_READINGS}
    QUALIFY row_number() OVER (PARTITION BY device_id, reading_timestamp ORDER BY received_at, message_id) = 1)"""

TELEMETRY_WINDOWS = f"""
SELECT width_minutes, device_id, time_bucket(to_minutes(width_minutes), reading_timestamp) AS window_start,
    count(*) AS readings, {WINDOW_STATISTICS}
FROM (SELECT *, unnest([1, 5, 60]) AS width_minutes FROM {READINGS}) GROUP BY ALL"""

TELEMETRY_WINDOWS_DENSE = f"""
WITH occupied AS (
    SELECT device_id, time_bucket(INTERVAL 5 MINUTES, reading_timestamp) AS window_start, {WINDOW_STATISTICS}
    FROM {READINGS} GROUP BY ALL),
grid AS (
    SELECT device_id, unnest(generate_series(min(o.window_start), max(o.window_start), INTERVAL 5 MINUTES))
        AS window_start
    FROM occupied o GROUP BY device_id)
SELECT * FROM grid LEFT JOIN occupied USING (device_id, window_start)"""

TELEMETRY_WITH_SHIPMENT = f"""
SELECT device_id, shipment_id, reading_timestamp, temperature_c, order_id, carrier_id, origin_warehouse, destination_zip
FROM {READINGS} LEFT JOIN {SHIPMENTS} USING (shipment_id)"""

COLD_CHAIN_ALERTS = f"SELECT {ALERT_COLUMNS} FROM {CLEAN_READINGS} WHERE {IS_BREACH}"

COLD_CHAIN_BREACH_COUNT = (
    f"SELECT count(*) AS breach_count FROM {READINGS} WHERE {IS_BREACH}"
)

COLD_CHAIN_EXCURSIONS = f"""
WITH moments AS (
    SELECT device_id, reading_timestamp AS t, bool_or({IS_BREACH}) AS breach,
        min(temperature_c) FILTER ({IS_BREACH}) AS lowest, max(temperature_c) FILTER ({IS_BREACH}) AS highest
    FROM {READINGS} WHERE isfinite(temperature_c) GROUP BY ALL),
linked AS (
    SELECT *, lag(breach) OVER w AND t - lag(t) OVER w <= INTERVAL 30 MINUTES AS continues
    FROM moments WINDOW w AS (PARTITION BY device_id ORDER BY t)),
numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY device_id ORDER BY t) AS excursion
    FROM linked WHERE breach)
SELECT device_id, min(t) AS started_at, max(t) AS ended_at, count(*) AS moments,
    min(lowest) AS min_temperature_c, max(highest) AS max_temperature_c
FROM numbered GROUP BY device_id, excursion"""

SHIPMENT_COLD_CHAIN_REPORT = f"""
WITH distinct_times AS (
    SELECT shipment_id, epoch_us(reading_timestamp) AS t, bool_or({IS_BREACH}) AS breach,
        min(temperature_c) AS lowest, max(temperature_c) AS highest
    FROM sensor_readings
    WHERE shipment_id IS NOT NULL AND reading_timestamp IS NOT NULL AND isfinite(temperature_c) GROUP BY ALL),
timed AS (
    SELECT *, least(lead(t, 1, t) OVER (PARTITION BY shipment_id ORDER BY t) - t, 1800000000) AS micros
    FROM distinct_times)
SELECT shipment_id, count(*) AS moments, count(*) FILTER (breach) AS breach_moments,
    sum(micros) / 1e6 AS monitored_seconds, sum(IF(breach, micros, 0)) / 1e6 AS breach_seconds,
    min(lowest) AS min_temperature_c, max(highest) AS max_temperature_c, NOT bool_or(breach) AS compliant
FROM timed GROUP BY shipment_id"""

SHIPMENT_KINETIC_TEMPERATURE = """
WITH weighted AS (
    SELECT shipment_id, temperature_c, time_bucket(INTERVAL 5 MINUTES, reading_timestamp) AS start,
        1 / count(*) OVER (PARTITION BY shipment_id, start) AS weight
    FROM sensor_readings
    WHERE shipment_id IS NOT NULL AND start IS NOT NULL AND isfinite(temperature_c) AND temperature_c > -273.15)
SELECT shipment_id, count(DISTINCT start) AS windows, sum(weight * temperature_c) / windows AS mean_temperature_c,
    -10000 / ln(sum(weight * exp(-10000 / (temperature_c + 273.15))) / windows) - 273.15 AS kinetic_temperature_c,
    round(kinetic_temperature_c, 2) > 8 AS too_warm
FROM weighted GROUP BY shipment_id"""

STUCK_TEMPERATURE_PROBES = f"""
WITH moments AS (
    SELECT device_id, reading_timestamp AS t, IF(count(DISTINCT temperature_c) = 1, min(temperature_c), NULL) AS value
    FROM {READINGS} WHERE isfinite(temperature_c) GROUP BY ALL),
linked AS (
    SELECT *, t - lag(t) OVER w <= INTERVAL 30 MINUTES AND lag(value) OVER w = value AS continues
    FROM moments WINDOW w AS (PARTITION BY device_id ORDER BY t)),
numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY device_id ORDER BY t) AS spell FROM linked)
SELECT device_id, min(t) AS started_at, max(t) AS ended_at, epoch(max(t) - min(t)) / 3600 AS hours,
    value AS temperature_c
FROM numbered GROUP BY device_id, spell, value HAVING hours >= 3"""


def _haversine_km(start: str, end: str) -> str:
    return f"""2 * 6371 * asin(sqrt(least(1, sin(radians({end}.lat - {start}.lat) / 2) ** 2
        + cos(radians({start}.lat)) * cos(radians({end}.lat)) * sin(radians({end}.lon - {start}.lon) / 2) ** 2)))"""


SHIPMENT_ROUTES = f"""
WITH positions AS (
    SELECT shipment_id, device_id, reading_timestamp AS t, min({{'lat': latitude, 'lon': longitude}}) AS p
    FROM {READINGS} WHERE shipment_id IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180 GROUP BY ALL),
hops AS (
    SELECT *, {_haversine_km("q", "p")} AS km
    FROM (
        SELECT *, lag(p, 1, p) OVER w AS q, epoch(t - lag(t, 1, t) OVER w) AS seconds
        FROM positions WINDOW w AS (PARTITION BY shipment_id, device_id ORDER BY t)))
SELECT shipment_id, device_id, count(*) AS positions, min(t) AS started_at, max(t) AS ended_at, sum(km) AS distance_km,
    {_haversine_km("(arg_min(p, t))", "(arg_max(p, t))")} AS direct_km,
    sum(IF(km * 3600 < seconds, seconds, 0)) AS standing_seconds
FROM hops GROUP BY ALL"""

COLD_CHAIN_BY_CARRIER = f"""
WITH outcomes AS (
    SELECT shipment_id, bool_or({IS_BREACH}) AS breach FROM sensor_readings WHERE isfinite(temperature_c) GROUP BY 1)
SELECT carrier_id, count(*) AS cold_shipments, count(breach) AS monitored, count(*) FILTER (breach) AS breached,
    avg(100 * breach::INT) AS breach_pct
FROM {SHIPMENTS} s JOIN {ORDERS} o USING (order_id) LEFT JOIN outcomes USING (shipment_id)
WHERE {version_lookup_sql("product", "is_cold_chain", "o.product_id", "s.shipped_at")}
GROUP BY carrier_id"""

DEVICE_REPORTING_GAPS = f"""
SELECT device_id, shipment_id,
    lag(reading_timestamp) OVER (PARTITION BY device_id, shipment_id ORDER BY reading_timestamp) AS gap_start,
    reading_timestamp AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM {READINGS} WHERE shipment_id IS NOT NULL QUALIFY gap_seconds > 1800"""

ALERT_LATENCY_SLA = f"""
SELECT received_at::DATE AS received_date, count(*) AS readings, count(*) FILTER (delay >= 300) AS late_readings,
    count(*) FILTER (delay < 0) AS future_readings, count(*) FILTER ({IS_BREACH}) AS breaches,
    count(*) FILTER ({IS_BREACH} AND delay >= 300) AS late_breaches, max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(reading_timestamp)) / 1e6 AS delay FROM {FIRST_ARRIVALS})
GROUP BY ALL"""

_ROUNDED_SCORE = "round_even(z::DECIMAL(18, 10), 2)::DOUBLE AS z_score"

ZSCORE_ANOMALIES = f"""
WITH scored AS (
    SELECT *, abs(temperature_c - avg(temperature_c) OVER ()) / stddev_pop(temperature_c) OVER () AS z
    FROM {CLEAN_READINGS} WHERE isfinite(temperature_c)
    QUALIFY count(*) OVER () >= 5 AND min(temperature_c) OVER () < max(temperature_c) OVER ())
SELECT device_id, reading_timestamp, 'temperature_c' AS metric, temperature_c AS value, {_ROUNDED_SCORE}
FROM scored WHERE z >= 2.5"""

ZSCORE_ANOMALIES_BY_DEVICE = f"""
WITH scored AS (
    SELECT *, abs(value - avg(value) OVER w) / stddev_pop(value) OVER w AS z
    FROM (UNPIVOT {CLEAN_READINGS} ON temperature_c, humidity_pct, shock_g INTO NAME metric VALUE value)
    WHERE isfinite(value)
    WINDOW w AS (PARTITION BY device_id, metric)
    QUALIFY count(*) OVER w >= 5 AND min(value) OVER w < max(value) OVER w)
SELECT device_id, reading_timestamp, metric, value, {_ROUNDED_SCORE} FROM scored WHERE z >= 2.5 - 1e-9"""

ACTIVE_DEVICES = f"""
WITH daily AS (
    SELECT reading_timestamp::DATE AS day, device_id, shipment_id, count(*) AS n FROM {READINGS} GROUP BY ALL)
SELECT reading_date, (sum(n) FILTER (day = reading_date))::BIGINT AS readings,
    count(DISTINCT device_id) FILTER (day = reading_date) AS devices_day,
    count(DISTINCT device_id) AS devices_30d, count(DISTINCT shipment_id) AS shipments_30d
FROM (SELECT DISTINCT day AS reading_date FROM daily) JOIN daily ON day BETWEEN reading_date - 29 AND reading_date
GROUP BY reading_date"""

TEMPERATURES_BY_CARRIER_AND_MONTH = f"""
SELECT carrier_id, date_trunc('month', reading_timestamp)::DATE AS reading_month,
    list(temperature_c ORDER BY temperature_c) AS temperatures
FROM sensor_readings LEFT JOIN {SHIPMENTS} USING (shipment_id)
WHERE reading_timestamp IS NOT NULL AND isfinite(temperature_c) GROUP BY ALL"""

TOP_BREACH_DEVICES = f"""
SELECT device_id, count(*) AS breaches_estimate FROM {READINGS} WHERE {IS_BREACH}
GROUP BY device_id QUALIFY 500 * count(*) >= sum(count(*)) OVER ()"""

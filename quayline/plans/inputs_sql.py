"""DuckDB subqueries for the inputs shared across plans."""

from quayline.schemas import MEASURES


def strip_whitespace_sql(expr: str) -> str:
    """Build SQL that strips leading and trailing Unicode whitespace from ``expr``."""
    return rf"regexp_replace({expr}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def version_lookup_sql(entity: str, column: str, natural_key: str, as_of: str) -> str:
    """Build a point-in-time lookup of ``column`` from the ``dim_<entity>`` version valid at ``as_of``."""
    return f"""(
        SELECT arg_max_null(v.{column}, v.{entity}_sk)
        FROM (SELECT *, min(effective_from) OVER (PARTITION BY {entity}_id) AS earliest FROM dim_{entity}) v
        WHERE v.{entity}_id = {natural_key} AND CASE
            WHEN {as_of} < v.effective_from THEN v.effective_from = v.earliest
            WHEN {as_of} >= v.effective_from THEN v.effective_to IS NULL OR {as_of} < v.effective_to END)"""


IS_BREACH = (
    "coalesce(NOT isnan(temperature_c) AND temperature_c NOT BETWEEN 2 AND 8, false)"
)

MEASURES_WITHOUT_NAN = ", ".join(
    f"IF(isnan({name}), NULL, {name}) AS {name}" for name in MEASURES
)

ORDERS = """(
    SELECT * FROM order_records
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) = 1)"""

SHIPMENTS = """(
    SELECT * FROM wms_shipments
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY last_updated DESC) = 1)"""

READINGS = f"""(
    SELECT device_id, shipment_id, reading_timestamp, {MEASURES_WITHOUT_NAN}
    FROM sensor_readings WHERE device_id IS NOT NULL AND reading_timestamp IS NOT NULL)"""

CLEAN_READINGS = f"""(
    SELECT * REPLACE ({strip_whitespace_sql("device_id")} AS device_id, {strip_whitespace_sql("shipment_id")} AS shipment_id)
    FROM {READINGS})"""

SUBSCRIBED_MESSAGES = "(SELECT * FROM sensor_messages WHERE regexp_full_match(topic, 'fleet/telemetry/[^/]*'))"

_ISO_TIME = r"^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?)(?:Z|([+-])(\d\d):?(\d\d)?)?$"

DECODED_MESSAGES = f"""(
    WITH texts AS (SELECT *, try(decode(payload)) AS text FROM {SUBSCRIBED_MESSAGES}),
    documents AS (SELECT *, CASE WHEN json_valid(text) THEN text END AS doc FROM texts),
    times AS (
        SELECT *, regexp_extract(doc ->> '$.timestamp', '{_ISO_TIME}', ['clock', 'sign', 'hours', 'minutes']) AS t
        FROM documents),
    readings AS (
        SELECT *,
            {strip_whitespace_sql("(doc ->> '$.device_id')")} AS device_id,
            {strip_whitespace_sql("(doc ->> '$.shipment_id')")} AS shipment_id,
            try_cast(t.clock AS TIMESTAMP) - to_minutes(
                (t.sign || '0' || t.hours)::INT * 60 + (t.sign || '0' || t.minutes)::INT) AS reading_timestamp,
            {", ".join(f"try_cast(doc ->> '$.{name}' AS DOUBLE) AS {name}" for name in MEASURES)}
        FROM times)
    SELECT message_id, topic, payload, received_at, device_id, shipment_id, reading_timestamp, {MEASURES_WITHOUT_NAN},
        CASE WHEN text IS NULL THEN 'encoding'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'json'
            WHEN json_type(doc, '$.device_id') IS DISTINCT FROM 'VARCHAR' THEN 'device_id'
            WHEN reading_timestamp IS NULL THEN 'timestamp'
            WHEN json_type(doc, '$.shipment_id') NOT IN ('VARCHAR', 'NULL') THEN 'shipment_id'
            WHEN {" OR ".join(f"((doc ->> '$.{name}') IS NOT NULL AND r.{name} IS NULL)" for name in MEASURES)}
                THEN 'measure' END AS reason
    FROM readings r)"""

LIVE_READINGS = f"(SELECT * EXCLUDE (topic, payload, reason) FROM {DECODED_MESSAGES} WHERE reason IS NULL)"

DECODED_RESPONSES = """(
    SELECT location_id, lat, lon, fetched_at, http_status,
        try_cast(doc ->> '$.main.temp' AS DOUBLE) AS temp_c,
        try_cast(doc ->> '$.main.humidity' AS DOUBLE) AS humidity_pct,
        try_cast(doc ->> '$.wind.speed' AS DOUBLE) * 3.6::DOUBLE AS wind_kmh,
        doc ->> '$.weather[0].main' AS condition,
        coalesce(try_cast(doc ->> '$.rain."1h"' AS DOUBLE), 0) AS precip_mm,
        CASE WHEN coalesce(http_status, 0) NOT BETWEEN 200 AND 299 THEN 'http'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'json'
            WHEN temp_c IS NULL THEN 'temp_c'
            WHEN humidity_pct IS NULL THEN 'humidity_pct'
            WHEN wind_kmh IS NULL THEN 'wind_kmh'
            WHEN json_type(doc, '$.weather[0].main') IS DISTINCT FROM 'VARCHAR' THEN 'condition'
            ELSE 'ok' END AS verdict
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM weather_responses))"""

SNAPSHOTS = f"""(
    SELECT location_id, fetched_at AS snapshot_timestamp, temp_c, humidity_pct, wind_kmh, condition, precip_mm
    FROM {DECODED_RESPONSES} WHERE verdict = 'ok')"""

US_HOLIDAYS = """(
    WITH days AS (SELECT range::DATE AS d FROM range(DATE '1970-01-01', DATE '2100-01-01', INTERVAL 1 DAY)),
    fixed AS (
        SELECT d FROM days
        WHERE strftime(d, '%m-%d') IN ('01-01', '07-04', '11-11', '12-25')
            OR (strftime(d, '%m-%d') = '06-19' AND year(d) >= 2021))
    SELECT d FROM fixed
    UNION SELECT d - 1 FROM fixed WHERE dayname(d) = 'Saturday'
    UNION SELECT d + 1 FROM fixed WHERE dayname(d) = 'Sunday'
    UNION SELECT d FROM (SELECT d, concat_ws(' ', (day(d) + 6) // 7, dayname(d), monthname(d)) AS nth FROM days)
    WHERE nth IN ('3 Monday February', '1 Monday September', '2 Monday October', '4 Thursday November')
        OR (nth = '3 Monday January' AND year(d) >= 1986)
        OR (nth LIKE '% Monday May' AND month(d + 7) = 6))"""

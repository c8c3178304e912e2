"""DuckDB SQL for validation, quality gates and reconciliation."""

from quayline.plans.inputs_sql import (
    DECODED_RESPONSES,
    MEASURES_WITHOUT_NAN,
    ORDERS,
    READINGS,
    SHIPMENTS,
    strip_whitespace_sql,
    version_lookup_sql,
)


def _strip_all(*columns: str) -> str:
    return ", ".join(
        f"{strip_whitespace_sql(column)} AS {column}" for column in columns
    )


def _null_checks(*columns: str) -> str:
    return ", ".join(f"IF({column} IS NULL, '{column}', NULL)" for column in columns)


def _with_validation_result(source_sql: str, checks_sql: str) -> str:
    return f"SELECT *, concat_ws(',', {checks_sql}) AS failed_columns, failed_columns = '' AS is_valid FROM ({source_sql})"


def validated_orders_sql(relation: str) -> str:
    """Build a query that normalises order records and adds ``failed_columns`` and ``is_valid``."""
    id_columns = (
        "order_id",
        "customer_id",
        "supplier_id",
        "warehouse_id",
        "product_id",
    )
    return _with_validation_result(
        f"""SELECT * REPLACE ({_strip_all(*id_columns, "source_system")},
            coalesce({strip_whitespace_sql("currency")}, 'USD') AS currency, coalesce({strip_whitespace_sql("status")}, 'PENDING') AS status)
        FROM {relation}""",
        f"""{", ".join(f"IF(length({column}) <= 64, NULL, '{column}')" for column in id_columns)},
        IF(quantity_ordered >= 1, NULL, 'quantity_ordered'), IF(quantity_shipped >= 0, NULL, 'quantity_shipped'),
        IF(unit_price >= 0, NULL, 'unit_price'), IF(length(currency) <= 3, NULL, 'currency'),
        {_null_checks("order_date", "requested_delivery")},
        IF(status IN ('PENDING', 'CONFIRMED', 'PICKING', 'SHIPPED', 'DELIVERED', 'CANCELLED'), NULL, 'status'),
        {_null_checks("source_system", "extracted_at")}""",
    )


def validated_shipments_sql(relation: str) -> str:
    """Build a query that normalises shipment records and adds ``failed_columns`` and ``is_valid``."""
    id_columns = (
        "shipment_id",
        "order_id",
        "carrier_id",
        "origin_warehouse",
        "destination_zip",
    )
    return _with_validation_result(
        f"SELECT * REPLACE ({_strip_all(*id_columns, 'tracking_number', 'source_system')}) FROM {relation}",
        _null_checks(
            *id_columns,
            "shipped_at",
            "expected_delivery",
            "source_system",
            "last_updated",
        ),
    )


VALIDATE_ORDERS = validated_orders_sql("order_records")

VALIDATE_SHIPMENTS = validated_shipments_sql("wms_shipments")

VALIDATE_TELEMETRY = _with_validation_result(
    f"SELECT {_strip_all('device_id', 'shipment_id')}, reading_timestamp, {MEASURES_WITHOUT_NAN} FROM sensor_readings",
    _null_checks("device_id", "reading_timestamp"),
)

VALIDATE_SUPPLIERS = _with_validation_result(
    """SELECT change_id, supplier_id, name, country, city, coalesce(quality_tier, 'STANDARD') AS quality_tier,
        coalesce(contract_terms_days, 30) AS contract_terms_days, changed_at AS effective_from, true AS is_current
    FROM supplier_feed""",
    _null_checks("supplier_id", "name", "country"),
)

VALIDATE_WEATHER = (
    f"SELECT location_id, fetched_at, http_status, verdict FROM {DECODED_RESPONSES}"
)

DQ_ROW_COUNT_RATIO = f"""
WITH stages(subject, rows_in, rows_out) AS (
    SELECT 'orders_merged', count(*), count(DISTINCT order_id) FROM order_records
    UNION ALL SELECT 'shipments_merged', count(*), count(DISTINCT shipment_id) FROM wms_shipments
    UNION ALL SELECT 'readings_validated', count(*), (SELECT count(*) FROM {READINGS}) FROM sensor_readings
    UNION ALL SELECT 'readings_merged', count(*),
        (SELECT count(DISTINCT (device_id, reading_timestamp)) FROM {READINGS}) FROM sensor_readings
    UNION ALL SELECT 'weather_fetched', count(*), count(*) FILTER (http_status BETWEEN 200 AND 299)
        FROM weather_responses)
SELECT 'row_count_ratio' AS gate, *, rows_out / nullif(rows_in, 0) AS observed,
    100 * rows_out BETWEEN 95 * rows_in AND 105 * rows_in AS passed
FROM stages"""

DQ_NULL_RATE = r"""
WITH filled AS (
    SELECT count(*) AS total_rows,
        count(COLUMNS('^(supplier_id|warehouse_id|product_id|quantity_.*|order_date|requested_delivery)$'))
            AS "order_records.\1"
    FROM order_records
    UNION ALL BY NAME
    SELECT count(*) AS total_rows,
        count(COLUMNS('^(order_id|carrier_id|origin_warehouse|shipped_at|expected_delivery)$')) AS "wms_shipments.\1"
    FROM wms_shipments
    UNION ALL BY NAME
    SELECT count(*) AS total_rows, count(COLUMNS('^(device_id|reading_timestamp)$')) AS "sensor_readings.\1",
        count(*) FILTER (NOT isnan(temperature_c)) AS "sensor_readings.temperature_c"
    FROM sensor_readings)
SELECT 'null_rate' AS gate, subject, total_rows, total_rows - present AS null_rows,
    null_rows / greatest(total_rows, 1) AS observed, 100 * null_rows < greatest(total_rows, 1) AS passed
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME subject VALUE present)"""

DQ_KEY_RESOLUTION = f"""
WITH counts(subject, total_rows, resolved) AS (
    SELECT 'supplier_sk', count(*), count({version_lookup_sql("supplier", "supplier_sk", "o.supplier_id", "o.order_date")})
    FROM {ORDERS} o
    UNION ALL SELECT 'warehouse_sk', count(*),
        count({version_lookup_sql("warehouse", "warehouse_sk", "o.warehouse_id", "o.order_date")}) FROM {ORDERS} o
    UNION ALL SELECT 'product_sk', count(*),
        count({version_lookup_sql("product", "product_sk", "o.product_id", "o.order_date")}) FROM {ORDERS} o
    UNION ALL SELECT 'origin_warehouse_sk', count(*),
        count({version_lookup_sql("warehouse", "warehouse_sk", "s.origin_warehouse", "s.shipped_at")}) FROM {SHIPMENTS} s
    UNION ALL SELECT 'carrier_sk', count(*), count(carrier_sk)
        FROM {SHIPMENTS} LEFT JOIN dim_carrier USING (carrier_id))
SELECT 'key_resolution' AS gate, subject, total_rows, total_rows - resolved AS orphan_rows,
    coalesce(resolved / nullif(total_rows, 0), 1) AS observed, resolved = total_rows AS passed
FROM counts"""

DQ_GATES_BY_BATCH = f"""
WITH records AS (SELECT *, product_id IN (SELECT product_id FROM dim_product) AS known FROM order_records)
SELECT extracted_at::DATE AS load_date, count(*) AS total_rows,
    count(*) FILTER (is_valid) / count(*) AS valid_ratio, valid_ratio >= 0.95 AS row_count_passed,
    (count(*) - least(count(supplier_id), count(warehouse_id), count(product_id), count(quantity_ordered),
        count(order_date))) / count(*) AS worst_null_rate,
    worst_null_rate < 0.01 AS null_rate_passed, count(*) FILTER (known IS NOT TRUE) AS orphan_rows,
    orphan_rows = 0 AS keys_passed, row_count_passed AND null_rate_passed AND keys_passed AS passed
FROM ({validated_orders_sql("records")}) GROUP BY load_date"""

ORDER_SHIPMENT_RECONCILIATION = f"""
WITH o AS {ORDERS}, s AS (SELECT * FROM {SHIPMENTS} WHERE order_id IS NOT NULL),
findings(order_id, finding) AS (
    SELECT order_id, 'no_shipment' FROM o ANTI JOIN s USING (order_id) WHERE quantity_shipped > 0
    UNION SELECT order_id, 'no_order' FROM s ANTI JOIN o USING (order_id)
    UNION SELECT order_id, 'origin_differs' FROM o JOIN s USING (order_id) WHERE origin_warehouse <> warehouse_id
    UNION SELECT order_id, 'delivery_differs' FROM o JOIN s USING (order_id)
        GROUP BY order_id HAVING max(s.actual_delivery) <> max(o.actual_delivery))
SELECT order_id, finding, count(shipment_id) AS shipments FROM findings LEFT JOIN s USING (order_id) GROUP BY ALL"""

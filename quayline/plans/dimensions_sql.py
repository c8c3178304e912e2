"""DuckDB SQL for dimension maintenance. New rows have a null surrogate key here, since any unused key is valid."""

from quayline.plans.inputs_sql import ORDERS, US_HOLIDAYS


def _latest_changes_sql(changes_sql: str, key: str) -> str:
    return f"""(
        SELECT * EXCLUDE (change_id, changed_at) FROM {changes_sql}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY changed_at DESC, change_id DESC) = 1)"""


def _master_records_sql(entity: str, attributes: str) -> str:
    changes_sql = f"""(
        SELECT change_id, changed_at, entity_id AS {entity}_id, {attributes}
        FROM master_feed WHERE entity = '{entity}' AND entity_id IS NOT NULL)"""
    return _latest_changes_sql(changes_sql, f"{entity}_id")


def _classify_changes_sql(entity: str, incoming_sql: str, tracked_columns: str) -> str:
    change_condition = " OR ".join(
        f"d.{column} IS DISTINCT FROM i.{column}"
        for column in tracked_columns.split(", ")
    )
    return f"""(
        SELECT *,
            CASE (SELECT bool_or({change_condition}) FROM dim_{entity} d WHERE d.{entity}_id = i.{entity}_id AND is_current)
            WHEN true THEN 'changed' WHEN false THEN 'unchanged' ELSE 'new' END AS key_state
        FROM {incoming_sql} i)"""


def _apply_scd2_sql(entity: str, incoming_sql: str, tracked_columns: str) -> str:
    return f"""
        WITH classified AS {_classify_changes_sql(entity, incoming_sql, tracked_columns)},
        stored AS (
            SELECT *, is_current AND {entity}_id IN (SELECT {entity}_id FROM classified WHERE key_state = 'changed')
                AS expires
            FROM dim_{entity})
        SELECT * EXCLUDE (expires) REPLACE (
            IF(expires, TIMESTAMP '2022-07-01', effective_to) AS effective_to, is_current AND NOT expires AS is_current)
        FROM stored
        UNION ALL BY NAME
        SELECT * EXCLUDE (key_state), TIMESTAMP '2022-07-01' AS effective_from, true AS is_current
        FROM classified WHERE key_state <> 'unchanged'"""


_SUPPLIER_TRACKED_COLUMNS = "name, country, city, quality_tier"
_WAREHOUSE_TRACKED_COLUMNS = (
    "name, country, city, postal_code, lat, lon, capacity_units"
)
_PRODUCT_TEXT_COLUMNS = "sku, name, category, brand, unit_of_measure"
_SUPPLIER_CHANGES = """(
    SELECT * REPLACE (
        coalesce(quality_tier, 'STANDARD') AS quality_tier, coalesce(contract_terms_days, 30) AS contract_terms_days)
    FROM supplier_feed WHERE supplier_id IS NOT NULL AND name IS NOT NULL AND country IS NOT NULL)"""
_SUPPLIERS = _latest_changes_sql(_SUPPLIER_CHANGES, "supplier_id")
_PRODUCTS = _master_records_sql(
    "product",
    f"{_PRODUCT_TEXT_COLUMNS}, coalesce(is_cold_chain, false) AS is_cold_chain",
)

SUPPLIER_VERSIONS = _apply_scd2_sql("supplier", _SUPPLIERS, _SUPPLIER_TRACKED_COLUMNS)

WAREHOUSE_VERSIONS = _apply_scd2_sql(
    "warehouse",
    _master_records_sql("warehouse", _WAREHOUSE_TRACKED_COLUMNS),
    _WAREHOUSE_TRACKED_COLUMNS,
)

PRODUCT_VERSIONS = _apply_scd2_sql(
    "product", _PRODUCTS, f"{_PRODUCT_TEXT_COLUMNS}, is_cold_chain"
)

CARRIERS = f"""
WITH incoming AS {_master_records_sql("carrier", "name, sla_tier")}
SELECT carrier_sk, incoming.* FROM incoming LEFT JOIN dim_carrier USING (carrier_id)
UNION ALL SELECT * FROM dim_carrier ANTI JOIN incoming USING (carrier_id)"""

FIRST_SUPPLIER_VERSIONS = f"""
SELECT NULL::BIGINT AS supplier_sk, *, TIMESTAMP '2022-07-01' AS effective_from, NULL::TIMESTAMP AS effective_to,
    true AS is_current
FROM {_SUPPLIERS}"""

CALENDAR = f"""
WITH years AS (SELECT year(unnest([order_date, requested_delivery, actual_delivery])) AS y FROM order_records),
days AS (
    SELECT unnest(generate_series(make_date(min(y), 1, 1), make_date(max(y), 12, 31), INTERVAL 1 DAY))::DATE AS date_key
    FROM years)
SELECT date_key, year(date_key) AS year, quarter(date_key) AS quarter, month(date_key) AS month, day(date_key) AS day,
    isodow(date_key) - 1 AS day_of_week, isodow(date_key) >= 6 AS is_weekend, date_key IN {US_HOLIDAYS} AS is_holiday
FROM days"""

SCD2_CURRENT = "SELECT * FROM dim_supplier WHERE is_current"

SCD2_CLASSIFY = f"SELECT * FROM {_classify_changes_sql('supplier', _SUPPLIERS, _SUPPLIER_TRACKED_COLUMNS)}"

SCD2_DIFF = f"""
WITH classified AS ({SCD2_CLASSIFY})
SELECT 'expiring' AS record_set, 'changed' AS key_state,
    * REPLACE (TIMESTAMP '2022-07-01' AS effective_to, false AS is_current)
FROM dim_supplier d
WHERE d.is_current AND supplier_id IN (SELECT supplier_id FROM classified WHERE key_state = 'changed')
UNION ALL BY NAME
SELECT 'new' AS record_set, *, TIMESTAMP '2022-07-01' AS effective_from, true AS is_current
FROM classified WHERE key_state <> 'unchanged'
UNION ALL BY NAME
SELECT 'unchanged' AS record_set, * FROM classified WHERE key_state = 'unchanged'"""

SCD2_NEW_RECORDS = f"SELECT * EXCLUDE (record_set, key_state, supplier_sk) FROM ({SCD2_DIFF}) WHERE record_set = 'new'"

SCD2_EXPIRING_RECORDS = f"SELECT * EXCLUDE (record_set, key_state) FROM ({SCD2_DIFF}) WHERE record_set = 'expiring'"

SCD2_UNCHANGED_RECORDS = (
    f"SELECT * EXCLUDE (key_state) FROM ({SCD2_CLASSIFY}) WHERE key_state = 'unchanged'"
)

SCD2_CHANGE_COUNTS = f"""
SELECT count(*) FILTER (record_set = 'new') AS new_records,
    count(*) FILTER (record_set = 'expiring') AS expiring_records,
    count(*) FILTER (record_set = 'unchanged') AS unchanged_records
FROM ({SCD2_DIFF})"""

SUPPLIERS_NEEDING_KEYS = (
    f"SELECT supplier_id, supplier_sk FROM ({SCD2_DIFF}) WHERE record_set = 'new'"
)

SUPPLIER_HISTORY = f"""
WITH records AS (
    SELECT * FROM {_SUPPLIER_CHANGES}
    QUALIFY row_number() OVER (PARTITION BY supplier_id, changed_at ORDER BY change_id DESC) = 1),
openings AS (
    SELECT * FROM records
    QUALIFY [{_SUPPLIER_TRACKED_COLUMNS}]
        IS DISTINCT FROM lag([{_SUPPLIER_TRACKED_COLUMNS}]) OVER (PARTITION BY supplier_id ORDER BY changed_at))
SELECT * EXCLUDE (change_id, changed_at), changed_at AS effective_from,
    lead(changed_at) OVER (PARTITION BY supplier_id ORDER BY changed_at) AS effective_to,
    effective_to IS NULL AS is_current
FROM openings"""

SCD2_INTEGRITY_AUDIT = """
WITH history(dimension, natural_id, sk, effective_from, effective_to, is_current) AS (
    SELECT 'dim_supplier', supplier_id, supplier_sk, effective_from, effective_to, is_current FROM dim_supplier
    UNION ALL
    SELECT 'dim_warehouse', warehouse_id, warehouse_sk, effective_from, effective_to, is_current FROM dim_warehouse
    UNION ALL
    SELECT 'dim_product', product_id, product_sk, effective_from, effective_to, is_current FROM dim_product),
pairs AS (
    SELECT *, lead(effective_from) OVER (PARTITION BY dimension, natural_id ORDER BY effective_from, sk) AS next_from
    FROM history)
SELECT dimension, natural_id, count(*) AS versions, count(*) FILTER (is_current) AS current_versions,
    count(*) FILTER (coalesce(effective_to, TIMESTAMP 'infinity') > next_from) AS overlap_count,
    count(*) FILTER (effective_to < next_from) AS gap_count
FROM pairs GROUP BY dimension, natural_id
HAVING overlap_count > 0 OR gap_count > 0 OR current_versions <> 1"""

FORMER_ORPHANS = f"""
SELECT order_id, o.product_id, p.product_id IS NOT NULL AS repaired, sku
FROM {ORDERS} o LEFT JOIN {_PRODUCTS} p ON p.product_id = o.product_id
WHERE o.product_id IS NOT NULL AND o.product_id NOT IN (SELECT product_id FROM dim_product)"""

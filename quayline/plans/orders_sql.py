"""DuckDB SQL for the order KPIs and reports."""

from quayline.plans.inputs_sql import IS_BREACH, ORDERS, SHIPMENTS, version_lookup_sql

_IS_OTIF = (
    "actual_delivery <= requested_delivery AND quantity_shipped >= quantity_ordered"
)

KPI_AGGREGATES = f"""
    coalesce(100 * count(*) FILTER ({_IS_OTIF}) / nullif(count(actual_delivery), 0), 0) AS otif_pct,
    coalesce(100 * sum(quantity_shipped) / nullif(sum(quantity_ordered), 0), 0) AS fill_rate_pct,
    coalesce(avg(actual_delivery - order_date), 0) AS avg_lead_time_days,
    coalesce(100 * count(*) FILTER (quantity_shipped < quantity_ordered) / nullif(count(*), 0), 0)
        AS backorder_rate_pct"""

KPI_SUMMARY = f"""
SELECT DATE '2022-07-01' AS as_of, count(*) AS order_count, count(actual_delivery) AS delivered_count, {KPI_AGGREGATES}
FROM {ORDERS}"""

KPI_OTIF = f"SELECT otif_pct FROM ({KPI_SUMMARY})"

KPI_FILL_RATE = f"SELECT fill_rate_pct FROM ({KPI_SUMMARY})"

KPI_AVG_LEAD_TIME = f"SELECT avg_lead_time_days FROM ({KPI_SUMMARY})"

KPI_BACKORDER_RATE = f"SELECT backorder_rate_pct FROM ({KPI_SUMMARY})"

KPI_BY_DIMENSION = f"""
SELECT grouping(order_month, quality_tier, country, category)::INT AS rolled_up,
    order_month, quality_tier, country, category, count(*) AS order_count, {KPI_AGGREGATES}
FROM (
    SELECT *, date_trunc('month', order_date)::DATE AS order_month,
        {version_lookup_sql("supplier", "quality_tier", "o.supplier_id", "o.order_date")} AS quality_tier,
        {version_lookup_sql("warehouse", "country", "o.warehouse_id", "o.order_date")} AS country,
        {version_lookup_sql("product", "category", "o.product_id", "o.order_date")} AS category
    FROM {ORDERS} o)
GROUP BY CUBE (order_month, quality_tier, country, category)
HAVING count(*) > 0"""

KPI_ROLLING_TREND = f"""
SELECT warehouse_id, day AS order_date, * EXCLUDE (warehouse_id, day)
FROM (
    SELECT d.warehouse_id, d.day, count(*) AS order_count, {KPI_AGGREGATES}
    FROM (SELECT DISTINCT warehouse_id, order_date AS day FROM {ORDERS}) d
    JOIN {ORDERS} o ON o.warehouse_id = d.warehouse_id AND o.order_date BETWEEN d.day - 27 AND d.day
    GROUP BY ALL)"""

KPI_SNAPSHOT_BACKFILL = f"""
WITH days AS (
    SELECT unnest(generate_series(min(extracted_at)::DATE, max(extracted_at)::DATE, INTERVAL 1 DAY))::DATE AS as_of
    FROM order_records),
states AS (
    SELECT *, lead(extracted_at::DATE, 1, DATE 'infinity') OVER (PARTITION BY order_id ORDER BY extracted_at) AS ends
    FROM order_records)
SELECT as_of, count(*) AS order_count, {KPI_AGGREGATES}
FROM days JOIN states ON extracted_at::DATE <= as_of AND as_of < ends
GROUP BY as_of"""

PUBLISH_KPIS = f"""
WITH days(as_of) AS (VALUES (DATE '2022-06-30'), (DATE '2022-07-01')),
known AS (
    SELECT * FROM days LEFT JOIN order_records ON extracted_at::DATE <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, order_id ORDER BY extracted_at DESC) = 1)
UNPIVOT (SELECT as_of, {KPI_AGGREGATES} FROM known GROUP BY as_of)
ON COLUMNS(* EXCLUDE (as_of)) INTO NAME metric VALUE value"""

SUPPLIER_SCORECARD = f"""
WITH kpis AS (
    SELECT supplier_id, count(*) AS order_count, {KPI_AGGREGATES} FROM {ORDERS} WHERE supplier_id IS NOT NULL GROUP BY 1),
suppliers AS (
    SELECT * FROM dim_supplier WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY supplier_id ORDER BY supplier_sk DESC) = 1)
SELECT supplier_id, name, quality_tier, kpis.* EXCLUDE (supplier_id),
    rank() OVER (PARTITION BY quality_tier ORDER BY otif_pct DESC) AS otif_rank
FROM kpis LEFT JOIN suppliers USING (supplier_id)"""

ESTABLISHED_SUPPLIER_KPIS = f"""
SELECT supplier_id, {KPI_AGGREGATES} FROM {ORDERS} WHERE supplier_id IS NOT NULL
GROUP BY supplier_id HAVING count(actual_delivery) >= 5"""

OTIF_MISS_REASONS = f"""
WITH judged AS (
    SELECT warehouse_id, date_trunc('month', actual_delivery)::DATE AS delivery_month,
        actual_delivery > requested_delivery AS late, quantity_shipped < quantity_ordered AS short,
        CASE WHEN late IS NULL OR short IS NULL THEN 'unknown' WHEN late AND short THEN 'late_and_short'
            WHEN late THEN 'late' WHEN short THEN 'short' ELSE 'otif' END AS outcome
    FROM {ORDERS} WHERE actual_delivery IS NOT NULL)
SELECT warehouse_id, delivery_month, outcome, count(*) AS order_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY warehouse_id, delivery_month) AS share_pct
FROM judged GROUP BY warehouse_id, delivery_month, outcome"""

OPEN_ORDER_BACKLOG = f"""
WITH placed AS (
    SELECT * FROM {ORDERS}
    WHERE warehouse_id IS NOT NULL AND order_date IS NOT NULL AND status IS DISTINCT FROM 'CANCELLED'),
days AS (
    SELECT warehouse_id,
        unnest(generate_series(min(order_date), DATE '2022-06-30', INTERVAL 1 DAY))::DATE AS backlog_date
    FROM placed GROUP BY warehouse_id)
SELECT d.warehouse_id, backlog_date, count(order_id) AS open_orders,
    try_cast(coalesce(sum(quantity_ordered), 0) AS BIGINT) AS open_units,
    count(*) FILTER (requested_delivery < backlog_date) AS overdue_orders
FROM days d LEFT JOIN placed o ON o.warehouse_id = d.warehouse_id AND order_date <= backlog_date
    AND backlog_date < coalesce(actual_delivery, DATE 'infinity')
GROUP BY ALL"""

LEAD_TIME_PERCENTILES = f"""
SELECT IF(grouping(warehouse_id) = 1, 'all', 'warehouse') AS scope, warehouse_id, count(*) AS order_count,
    quantile_disc(days, 0.5) AS lead_p50, quantile_disc(days, 0.9) AS lead_p90, quantile_disc(days, 0.99) AS lead_p99
FROM (SELECT warehouse_id, (actual_delivery - order_date)::INT AS days FROM {ORDERS})
WHERE warehouse_id IS NOT NULL AND days IS NOT NULL
GROUP BY ROLLUP (warehouse_id)"""

PERFECT_ORDER_RATE = f"""
WITH monitored AS (
    SELECT order_id, bool_or({IS_BREACH}) AS breached
    FROM sensor_readings JOIN {SHIPMENTS} USING (shipment_id) WHERE NOT isnan(temperature_c) GROUP BY order_id)
SELECT warehouse_id, count(*) AS delivered, count(*) FILTER ({_IS_OTIF}) AS otif_orders,
    count(breached) AS monitored_orders, count(*) FILTER (breached) AS breached_orders,
    100 * count(*) FILTER ({_IS_OTIF} AND breached IS NOT TRUE) / count(*) AS perfect_pct
FROM {ORDERS} LEFT JOIN monitored USING (order_id)
WHERE actual_delivery IS NOT NULL GROUP BY warehouse_id"""

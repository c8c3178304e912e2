"""DuckDB reference queries for the demand and forecasting feature plans."""

from quayline.plans.inputs_sql import ORDERS, SNAPSHOTS, US_HOLIDAYS, version_lookup_sql


def _daily_demand_sql(series_keys: str, orders: str = ORDERS) -> str:
    return f"""(
        SELECT * FROM (
            SELECT {series_keys}, order_date AS demand_date, coalesce(sum(quantity_ordered), 0)::BIGINT AS quantity
            FROM {orders} GROUP BY ALL)
        WHERE COLUMNS(*) IS NOT NULL)"""


def _history_features_sql(demand: str, series_keys: str = "product_id") -> str:
    lags = [
        f"lag(quantity, {offset}) OVER w AS qty_lag_{offset}"
        for offset in (1, 7, 14, 30)
    ]
    rolling = [
        f"IF(row_number() OVER w > {size}, {function}(quantity) OVER (w ROWS BETWEEN {size} PRECEDING AND 1 PRECEDING),"
        f" NULL) AS qty_rolling_{statistic}_{size}"
        for size in (7, 14, 30)
        for statistic, function in (("mean", "avg"), ("std", "stddev_samp"))
    ]
    return f"""(
        SELECT *, {", ".join(lags + rolling)} FROM {demand}
        WINDOW w AS (PARTITION BY {series_keys} ORDER BY demand_date))"""


_CALENDAR_COLUMNS = """
    (isodow(demand_date) - 1)::INT AS dow, month(demand_date)::INT AS month,
    (isodow(demand_date) >= 6)::INT AS is_weekend, quarter(demand_date)::INT AS quarter"""
_HOLIDAY_COLUMN = f"(demand_date IN {US_HOLIDAYS})::INT AS is_holiday"
_POSTAL_CODE = version_lookup_sql(
    "warehouse", "postal_code", "d.warehouse_id", "d.demand_date"
)
_PRODUCT_DEMAND = _daily_demand_sql("product_id")
_PRODUCT_HISTORY = _history_features_sql(_PRODUCT_DEMAND)
_WAREHOUSE_DEMAND = _daily_demand_sql("warehouse_id, product_id")
_ORDERS_BEFORE_JUNE = """(
    SELECT * FROM order_records WHERE extracted_at < DATE '2022-06-01'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) = 1)"""

DAILY_DEMAND = f"SELECT * FROM {_PRODUCT_DEMAND}"

DEMAND_FEATURES = (
    f"SELECT *, {_CALENDAR_COLUMNS}, {_HOLIDAY_COLUMN} FROM {_PRODUCT_HISTORY}"
)

DEMAND_LAGS = f"SELECT product_id, demand_date, quantity, COLUMNS('qty_lag') FROM {_PRODUCT_HISTORY}"

DEMAND_ROLLING_MEAN = f"SELECT product_id, demand_date, quantity, COLUMNS('rolling_mean') FROM {_PRODUCT_HISTORY}"

DEMAND_ROLLING_STD = f"SELECT product_id, demand_date, quantity, COLUMNS('rolling_std') FROM {_PRODUCT_HISTORY}"

CALENDAR_FEATURES = f"SELECT *, {_CALENDAR_COLUMNS} FROM {_PRODUCT_DEMAND}"

HOLIDAY_FLAG = f"SELECT *, {_HOLIDAY_COLUMN} FROM {_PRODUCT_DEMAND}"

DEMAND_FEATURES_CALENDAR = f"""
WITH demand AS {_PRODUCT_DEMAND},
days AS (
    SELECT product_id, unnest(generate_series(first_day, (SELECT max(demand_date) FROM demand), INTERVAL 1 DAY))::DATE
        AS demand_date
    FROM (SELECT product_id, min(demand_date) AS first_day FROM demand GROUP BY product_id)),
filled AS (
    SELECT product_id, demand_date, coalesce(quantity, 0) AS quantity
    FROM days LEFT JOIN demand USING (product_id, demand_date))
SELECT * FROM {_history_features_sql("filled")}"""

DEMAND_FEATURES_REFRESH = f"""
WITH stored AS {_history_features_sql(_daily_demand_sql("product_id", _ORDERS_BEFORE_JUNE))},
fresh AS {_PRODUCT_HISTORY},
equal_rows AS (
    SELECT product_id, demand_date, quantity, round(COLUMNS('qty_'), 9) FROM stored
    INTERSECT SELECT product_id, demand_date, quantity, round(COLUMNS('qty_'), 9) FROM fresh),
compared AS (
    SELECT product_id, demand_date,
        CASE WHEN stored.quantity IS NULL THEN 'inserted' WHEN fresh.quantity IS NULL THEN 'deleted' ELSE 'updated' END
            AS change_type,
        fresh.* EXCLUDE (product_id, demand_date)
    FROM fresh FULL JOIN stored USING (product_id, demand_date))
SELECT * FROM compared ANTI JOIN equal_rows USING (product_id, demand_date)"""

WEATHER_ENRICH = f"""
SELECT located.*, snapshot_timestamp, temp_c, precip_mm, wind_kmh
FROM (SELECT *, {_POSTAL_CODE} AS warehouse_postal_code FROM {_WAREHOUSE_DEMAND} d) located
LEFT JOIN {SNAPSHOTS} ON location_id = warehouse_postal_code AND snapshot_timestamp::DATE = demand_date"""

WAREHOUSE_DEMAND_FEATURES = f"""
WITH features AS (
    SELECT *, {_CALENDAR_COLUMNS}, {_HOLIDAY_COLUMN}, {_POSTAL_CODE} AS warehouse_postal_code
    FROM {_history_features_sql(_WAREHOUSE_DEMAND, "warehouse_id, product_id")} d),
weather AS (
    SELECT location_id AS warehouse_postal_code, snapshot_timestamp::DATE AS demand_date,
        avg(temp_c) AS temp_c, sum(precip_mm) AS precip_mm, avg(wind_kmh) AS wind_kmh
    FROM {SNAPSHOTS} GROUP BY ALL)
SELECT * FROM features LEFT JOIN weather USING (warehouse_postal_code, demand_date)"""

DEMAND_PATTERNS = f"""
WITH demand AS {_PRODUCT_DEMAND},
sales AS (
    SELECT *, lead(demand_date, 1, (SELECT max(demand_date) + 1 FROM demand)) OVER w - demand_date AS wait
    FROM demand WHERE quantity > 0 WINDOW w AS (PARTITION BY product_id ORDER BY demand_date))
SELECT product_id, count(*) AS demand_days, avg(wait) AS interval_days,
    var_samp(quantity) / avg(quantity) ** 2 AS size_variation,
    ['smooth', 'erratic', 'intermittent', 'lumpy'][1 + 2 * (interval_days >= 1.32)::INT + (size_variation >= 0.49)::INT]
        AS pattern
FROM sales GROUP BY product_id"""

DEMAND_BASELINE_BACKTEST = f"""
WITH forecasts AS (
    SELECT demand_date, quantity, unnest(['lag_1', 'lag_7', 'mean_7', 'mean_30']) AS baseline,
        unnest([qty_lag_1, qty_lag_7, qty_rolling_mean_7, qty_rolling_mean_30]) - quantity AS miss
    FROM {_PRODUCT_HISTORY} WHERE qty_lag_30 IS NOT NULL)
SELECT baseline, date_trunc('month', demand_date)::DATE AS demand_month, count(*) AS forecasts,
    avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
    100 * sum(abs(miss)) / nullif(sum(abs(quantity)), 0) AS wape_pct
FROM forecasts GROUP BY ALL"""

DEMAND_EXPONENTIAL_SMOOTHING = f"""
WITH RECURSIVE series AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY demand_date) AS n FROM {_PRODUCT_DEMAND}),
steps AS (
    SELECT product_id, n, unnest(range(1, 10)) / 10 AS alpha, quantity::DOUBLE AS level, 0::DOUBLE AS squares
    FROM series WHERE n = 1
    UNION ALL
    SELECT s.product_id, s.n, alpha, level + alpha * (quantity - level), squares + (quantity - level) ** 2
    FROM steps JOIN series s ON s.product_id = steps.product_id AND s.n = steps.n + 1),
fits AS (SELECT * FROM steps QUALIFY n = max(n) OVER (PARTITION BY product_id)),
best AS (SELECT * FROM fits QUALIFY squares <= min(squares) OVER (PARTITION BY product_id) * (1 + 1e-9))
SELECT product_id, n AS demand_days, alpha, level AS forecast, sqrt(squares / nullif(n - 1, 0)) AS rmse
FROM best QUALIFY alpha = min(alpha) OVER (PARTITION BY product_id)"""

HELD_OUT_DEMAND = f"""
SELECT product_id, demand_date, quantity, qty_lag_1 AS baseline
FROM {_PRODUCT_HISTORY} WHERE qty_lag_30 IS NOT NULL AND demand_date >= DATE '2022-06-01'"""

HORIZON_DEMAND = f"""
WITH demand AS {_PRODUCT_DEMAND},
days AS (
    SELECT product_id, unnest(range(28))::INT AS ahead
    FROM (SELECT DISTINCT product_id FROM demand WHERE demand_date < DATE '2022-06-01'))
SELECT d.product_id, DATE '2022-06-01' + ahead AS forecast_date,
    coalesce(actual.quantity, 0) AS quantity, coalesce(past.quantity, 0) AS baseline
FROM days d
LEFT JOIN demand actual ON actual.product_id = d.product_id AND actual.demand_date = DATE '2022-06-01' + ahead
LEFT JOIN demand past ON past.product_id = d.product_id AND past.demand_date = DATE '2022-05-25' + ahead % 7"""

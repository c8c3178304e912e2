"""Plans for demand aggregation, feature engineering and forecasting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayline.execution import materialize
from quayline.jobs.feature_store import refresh_features
from quayline.models import forecasting, horizon
from quayline.operators import demand, weather
from quayline.operators.demand import DEMAND_KEY, LAG_COLUMNS, ROLLING_COLUMNS
from quayline.plans import inputs
from quayline.plans.inputs import LAST_MONTH_START
from quayline.sources.incremental import rows_before
from quayline.sources.landing import read_table
from quayline.storage.warehouse import Warehouse

_WAREHOUSE_PRODUCT_KEY = ("warehouse_id", "product_id")


def daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity ordered per product and day."""
    return inputs.load_product_demand(spark, data_dir)


def demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the forecasting feature table: daily demand with lag, rolling, calendar and holiday features."""
    return demand.demand_features(daily_demand(spark, data_dir))


def demand_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily demand with each product's quantity lagged by 1, 7, 14 and 30 demand days."""
    return demand.with_history_features(daily_demand(spark, data_dir), widths=())


def demand_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily demand with the rolling mean over each product's previous 7, 14 and 30 demand days."""
    return _build_rolling_features(spark, data_dir, "mean")


def demand_rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily demand with the sample standard deviation over each product's previous 7, 14 and 30 demand days."""
    return _build_rolling_features(spark, data_dir, "std")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily demand with day of week, month, weekend flag and quarter."""
    return demand.with_calendar_features(daily_demand(spark, data_dir))


def holiday_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily demand with a flag for US holidays."""
    return demand.with_holiday_flag(daily_demand(spark, data_dir))


def demand_features_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags and rolling statistics over calendar days, filling days without orders with zero demand."""
    return demand.with_history_features(
        demand.fill_missing_days(materialize(daily_demand(spark, data_dir)))
    )


def demand_features_refresh(
    spark: SparkSession, data_dir: str, built_on: date = LAST_MONTH_START
) -> DataFrame:
    """Write the feature table as of ``built_on``, refresh it with all records, and return the changed rows."""
    warehouse = Warehouse.scratch(spark)
    records = read_table(spark, data_dir, "order_records")
    refresh_features(warehouse, rows_before(records, "extracted_at", built_on))
    changes = refresh_features(warehouse, records)
    return changes.select(
        *DEMAND_KEY, "change_type", "quantity", *LAG_COLUMNS, *ROLLING_COLUMNS
    )


def weather_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily demand per warehouse and product, with one row per weather snapshot for that location and date."""
    return _with_weather(
        spark, data_dir, _load_warehouse_demand(spark, data_dir), daily=False
    )


def warehouse_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build forecasting features per warehouse and product, enriched with daily weather."""
    features = demand.demand_features(
        _load_warehouse_demand(spark, data_dir), _WAREHOUSE_PRODUCT_KEY
    )
    return _with_weather(spark, data_dir, features, daily=True)


def demand_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product's demand as smooth, erratic, intermittent or lumpy to guide forecast model selection."""
    return demand.classify_demand_patterns(daily_demand(spark, data_dir))


def demand_baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly error metrics for naive forecasts, as a benchmark for demand models."""
    return demand.backtest_baselines(
        demand.with_history_features(daily_demand(spark, data_dir))
    )


def demand_exponential_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's best-fit smoothing factor and the forecast for its next demand day."""
    return forecasting.fit_exponential_smoothing(daily_demand(spark, data_dir))


def demand_forecast_model(
    spark: SparkSession, data_dir: str, test_from: date = LAST_MONTH_START
) -> DataFrame:
    """Return one-step-ahead forecasts for demand days on or after ``test_from``, with the lag-1 quantity as a baseline."""
    complete_features = materialize(
        demand_features(spark, data_dir).filter("qty_lag_30 IS NOT NULL")
    )
    forecasts = forecasting.forecast_one_step(complete_features, test_from)
    return forecasts.selectExpr(
        *DEMAND_KEY, "quantity", "qty_lag_1 AS baseline", "predicted"
    )


def demand_forecast_horizon(
    spark: SparkSession, data_dir: str, start: date = LAST_MONTH_START, days: int = 28
) -> DataFrame:
    """Forecast each product's daily demand for ``days`` days from ``start``, with actuals and a weekly seasonal baseline."""
    daily = materialize(daily_demand(spark, data_dir))
    return horizon.with_actuals_and_baseline(
        horizon.forecast_horizon(daily, start, days), daily, start
    )


def _build_rolling_features(
    spark: SparkSession, data_dir: str, statistic: str
) -> DataFrame:
    columns = [
        f"qty_rolling_{statistic}_{window_size}"
        for window_size in demand.ROLLING_WIDTHS
    ]
    return demand.with_history_features(daily_demand(spark, data_dir)).select(
        *DEMAND_KEY, "quantity", *columns
    )


def _load_warehouse_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.aggregate_daily_demand(
        inputs.orders(spark, data_dir), _WAREHOUSE_PRODUCT_KEY
    )


def _with_weather(
    spark: SparkSession, data_dir: str, rows: DataFrame, daily: bool
) -> DataFrame:
    warehouses, records = (
        read_table(spark, data_dir, name) for name in ("dim_warehouse", "order_records")
    )
    rows_with_postal_code = weather.with_warehouse_postal_code(
        rows, warehouses, key_source=records
    )
    return weather.enrich_with_weather(
        rows_with_postal_code, inputs.load_weather_snapshots(spark, data_dir), daily
    )

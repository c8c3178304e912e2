"""Daily demand aggregation and feature engineering for forecasting models.

Orders are aggregated by day before any window function runs, so even the best-selling product has at
most one row per calendar day. Lag and rolling features use only preceding rows, to avoid target leakage.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from quayline.functions.columns import (
    any_of,
    alias_columns,
    all_not_null,
    explode_records,
)
from quayline.functions.holidays import is_us_holiday
from quayline.functions.numbers import percentage
from quayline.functions.times import day_of, month_of
from quayline.operators.joins import lookup_join
from quayline.operators.series import preceding_rows_window, repeat_daily
from quayline.session import shuffle_partitions

LAGS = (1, 7, 14, 30)
ROLLING_WIDTHS = (7, 14, 30)
PRODUCT_KEY = ("product_id",)
DEMAND_KEY = ("product_id", "demand_date")

LAG_COLUMNS = tuple(f"qty_lag_{lag}" for lag in LAGS)
ROLLING_COLUMNS = tuple(
    f"qty_rolling_{name}_{width}"
    for width in ROLLING_WIDTHS
    for name in ("mean", "std")
)

# Maps each naive baseline to the feature column used as its forecast.
BASELINES = {
    "lag_1": "qty_lag_1",
    "lag_7": "qty_lag_7",
    "mean_7": "qty_rolling_mean_7",
    "mean_30": "qty_rolling_mean_30",
}

# Syntetos, Boylan and Croston (2005) thresholds: average demand interval (days) and squared CV of demand size.
ADI_THRESHOLD = 1.32
CV_SQUARED_THRESHOLD = 0.49

# Squares of very large quantities overflow 38-digit decimals, so each is split into high * _SPLIT_BASE + low.
_SPLIT_BASE = 10**15
_HIGH_PART = f"IF(quantity div {_SPLIT_BASE} = 0, NULL, quantity div {_SPLIT_BASE})"
_LOW_PART = f"CAST(quantity % {_SPLIT_BASE} AS DECIMAL(15, 0))"
_INTEGER_TERMS = {
    "_low": _LOW_PART,
    "_low_squared": f"{_LOW_PART} * {_LOW_PART}",
    "_high": _HIGH_PART,
    "_high_squared": f"{_HIGH_PART} * {_HIGH_PART}",
    "_product": f"{_HIGH_PART} * {_LOW_PART}",
}
_FRACTIONAL_TERMS = {
    "_low": "double(quantity)",
    "_low_squared": "double(quantity) * quantity",
}

# SQL templates that combine those terms' sums over an n-row frame into sum(x) and the scatter, n * sum(x^2) - sum(x)^2.
_LOW_SCATTER = "(_low_squared_{n} * {n} - _low_{n} * _low_{n})"
_HIGH_SCATTER = "(_high_squared_{n} * {n} - _high_{n} * _high_{n})"
_LEADING_SCATTER = f"({_HIGH_SCATTER} * {_SPLIT_BASE}BD + 2 * (_product_{{n}} * {{n}} - _high_{{n}} * _low_{{n}}))"
_FRACTIONAL_FRAME = "_low_{n}", _LOW_SCATTER
_INTEGER_FRAME = (
    f"double(_high_{{n}} * {_SPLIT_BASE}BD + _low_{{n}})",
    f"""CASE WHEN _high_squared_{{n}} = 0 THEN double({_LOW_SCATTER})
        WHEN {_HIGH_SCATTER} < 1e6 THEN double({_LEADING_SCATTER} * {_SPLIT_BASE}BD + {_LOW_SCATTER})
        ELSE double({_LEADING_SCATTER}) * {_SPLIT_BASE} + {_LOW_SCATTER} END""",
)


def aggregate_daily_demand(
    orders: DataFrame, by: Sequence[str] = PRODUCT_KEY
) -> DataFrame:
    """Sum the ordered ``quantity`` per series and ``demand_date``. Days without orders are omitted."""
    return (
        orders.filter(all_not_null(*by, "order_date"))
        .groupBy(*by, day_of("order_date").alias("demand_date"))
        .agg(*alias_columns(quantity="coalesce(sum(quantity_ordered), 0)"))
    )


def fill_missing_days(demand: DataFrame, by: Sequence[str] = PRODUCT_KEY) -> DataFrame:
    """Zero-fill missing days in each series, from its first date through the latest date across all series.

    Lags over the result count calendar days instead of rows. The partition count is fixed because
    sparse series grow by orders of magnitude after the shuffle.
    """
    end_date = demand.agg(F.date_add(F.max("demand_date"), 1)).scalar()
    series = demand.repartition(
        shuffle_partitions(demand.sparkSession), *by
    ).withColumn("_end", end_date)
    next_demand_date = F.lead("demand_date").over(
        Window.partitionBy(*by).orderBy("demand_date")
    )
    expanded = repeat_daily(series, "demand_date", F.coalesce(next_demand_date, "_end"))
    return expanded.select(
        *by, "demand_date", *alias_columns(quantity="IF(step = 0, quantity, 0)")
    )


def with_history_features(
    demand: DataFrame,
    by: Sequence[str] = PRODUCT_KEY,
    lags: Sequence[int] = LAGS,
    widths: Sequence[int] = ROLLING_WIDTHS,
) -> DataFrame:
    """Add lagged quantities, and the rolling mean and sample standard deviation of the preceding rows.

    A rolling value is null unless its frame is full. All features share one shuffle and one sort. Frame
    sums are differences of running totals, so cost does not depend on frame width. Integer
    quantities are summed as decimals, so identical frames give bit-identical results.
    """
    series_window = Window.partitionBy(*by).orderBy("demand_date")
    preceding_window = preceding_rows_window(by, "demand_date")
    is_integral = isinstance(demand.schema["quantity"].dataType, IntegralType)
    terms = _INTEGER_TERMS if is_integral else _FRACTIONAL_TERMS
    aggs = {
        "_count": F.count("quantity"),
        **{name: F.sum(F.expr(term)) for name, term in terms.items()},
    }
    frame_sums = {
        f"{name}_{width}": F.col(name) - F.lag(name, width).over(series_window)
        for name in aggs
        for width in widths
    }
    total, scatter = _INTEGER_FRAME if is_integral else _FRACTIONAL_FRAME
    rolling_exprs = {}
    for width in widths:
        statistics = {
            "mean": f"{total} / {width}",
            "std": f"sqrt(try_divide(abs({scatter}), {width * (width - 1)}))",
        }
        for name, template in statistics.items():
            rolling_exprs[f"qty_rolling_{name}_{width}"] = (
                f"IF(_count_{width} = {width}, {template.format(n=width)}, NULL)"
            )
    return (
        demand.withColumns(
            {
                name: F.zeroifnull(agg.over(preceding_window))
                for name, agg in aggs.items()
            }
        )
        .withColumns(
            {
                **{
                    f"qty_lag_{lag}": F.lag("quantity", lag).over(series_window)
                    for lag in lags
                },
                **frame_sums,
            }
        )
        .select("*", *alias_columns(**rolling_exprs))
        .drop(*aggs, *frame_sums)
    )


def with_calendar_features(demand: DataFrame) -> DataFrame:
    """Add ``dow`` (Monday is 0), ``month``, ``is_weekend`` (0 or 1) and ``quarter``."""
    return demand.select(
        "*",
        *alias_columns(
            dow="weekday(demand_date)",
            month="month(demand_date)",
            is_weekend="int(weekday(demand_date) >= 5)",
            quarter="quarter(demand_date)",
        ),
    )


def with_holiday_flag(
    demand: DataFrame, holidays: DataFrame | None = None
) -> DataFrame:
    """Add ``is_holiday`` (0 or 1) from ``holidays.holiday_date``, defaulting to US federal holidays."""
    if holidays is None:
        return demand.withColumn("is_holiday", is_us_holiday("demand_date").cast("int"))
    holiday_date = F.col("holiday_date").cast(demand.schema["demand_date"].dataType)
    holiday_flags = holidays.select(
        *alias_columns(demand_date=holiday_date, is_holiday=F.lit(1))
    ).distinct()
    return lookup_join(demand, holiday_flags, ["demand_date"]).fillna({"is_holiday": 0})


def demand_features(
    demand: DataFrame,
    by: Sequence[str] = PRODUCT_KEY,
    holidays: DataFrame | None = None,
) -> DataFrame:
    """Add lag, rolling, calendar and holiday features to daily demand."""
    return with_holiday_flag(
        with_calendar_features(with_history_features(demand, by)), holidays
    )


def find_changed_products(demand: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the products whose daily demand has changed since the ``stored`` features were built.

    ``changed_from`` is the earliest date that differs for a product. Features before that date are unaffected.
    """
    stored_demand = stored.select(
        *DEMAND_KEY, *alias_columns(stored_quantity="quantity")
    )
    return (
        demand.join(stored_demand, list(DEMAND_KEY), "full")
        .filter("quantity IS DISTINCT FROM stored_quantity")
        .groupBy(*PRODUCT_KEY)
        .agg(*alias_columns(changed_from="min(demand_date)"))
    )


def diff_features(recomputed: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the ``inserted``, ``updated`` and ``deleted`` feature rows with their recomputed values."""
    value_columns = ["quantity", *LAG_COLUMNS, *ROLLING_COLUMNS]
    change_type = (
        F.when(F.isnull("stored"), "inserted")
        .when(F.isnull("quantity"), "deleted")
        .when(
            any_of(
                f"{column} IS DISTINCT FROM stored.{column}" for column in value_columns
            ),
            "updated",
        )
    )
    return (
        recomputed.join(
            stored.select(*DEMAND_KEY, *alias_columns(stored="struct(*)")),
            list(DEMAND_KEY),
            "full",
        )
        .select(
            *DEMAND_KEY,
            change_type.alias("change_type"),
            *recomputed.drop(*DEMAND_KEY).columns,
        )
        .filter("change_type IS NOT NULL")
    )


def classify_demand_patterns(
    demand: DataFrame, by: Sequence[str] = PRODUCT_KEY
) -> DataFrame:
    """Classify each series by demand frequency and variability, to guide the choice of forecasting method.

    ``smooth`` is frequent and stable, ``erratic`` frequent and variable, ``intermittent`` infrequent and stable, and
    ``lumpy`` infrequent and variable. Only days with positive demand count; with just one, the pattern is null.
    The interval is measured from the first sale through the latest demand date across all series, so a series that has
    stopped selling counts as infrequent.
    """
    high_adi = F.col("interval_days") >= ADI_THRESHOLD
    high_cv = F.col("size_variation") >= CV_SQUARED_THRESHOLD
    pattern = (
        F.when(high_adi & high_cv, "lumpy")
        .when(high_adi, "intermittent")
        .when(high_cv, "erratic")
        .otherwise("smooth")
    )
    days_on_sale = (
        F.datediff(demand.agg(F.max("demand_date")).scalar(), "first_sale") + 1
    )
    return (
        demand.filter("quantity > 0")
        .groupBy(*by)
        .agg(
            *alias_columns(
                demand_days="count(*)",
                first_sale="min(demand_date)",
                size_variation="var_samp(quantity) / pow(avg(quantity), 2)",
            )
        )
        .select(
            *by,
            "demand_days",
            *alias_columns(interval_days=days_on_sale / F.col("demand_days")),
            "size_variation",
        )
        .withColumn("pattern", F.when(F.col("demand_days") > 1, pattern))
    )


def backtest_baselines(features: DataFrame) -> DataFrame:
    """Compute monthly error metrics for four naive forecasts, on the days where all four are available."""
    actual = F.col("quantity").cast("double")
    errors = explode_records(
        {"baseline": F.lit(name), "error": F.col(feature) - actual}
        for name, feature in BASELINES.items()
    )
    return (
        features.filter("qty_lag_30 IS NOT NULL")
        .select(
            errors, *alias_columns(demand_month=month_of("demand_date"), actual=actual)
        )
        .groupBy("baseline", "demand_month")
        .agg(
            *alias_columns(
                forecasts="count(*)",
                mae="avg(abs(error))",
                rmse="sqrt(avg(error * error))",
                wape_pct=percentage("sum(abs(error))", "sum(abs(actual))"),
            )
        )
    )

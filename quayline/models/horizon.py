"""Daily demand forecasts over a multi-week horizon.

Most products have demand too sparse to estimate their own weekly seasonality. A forecast is therefore the
product's level times a calendar profile pooled across all products. The level is an exponentially weighted mean
with a per-product half-life: days for steady best sellers, months for products with intermittent demand.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from quayline.functions.columns import alias_columns, all_not_null
from quayline.functions.holidays import is_us_holiday
from quayline.operators.series import repeat_daily

# Half-life per unit of a product's daily coefficient of variation, and the minimum half-life.
HALF_LIFE_DAYS = 14
MIN_HALF_LIFE_DAYS = 3

# Lower bound on a product's age, so that a first order does not dominate its level.
MIN_AGE_DAYS = 28

# Additive smoothing prior for each day type, in average days, so that no factor is zero.
PRIOR_DAYS = 0.1


@dataclass(frozen=True)
class CalendarProfile:
    """Seasonal factors for each weekday relative to the average day, and an additional holiday multiplier."""

    weekdays: Sequence[float] = (1.0,) * 7
    holiday: float = 1.0

    def factor(self, date_col: str) -> Column:
        """Return the seasonal factor for the date in ``date_col``."""
        return F.lit(list(self.weekdays))[F.weekday(date_col)] * F.when(
            is_us_holiday(date_col), self.holiday
        ).otherwise(1.0)


def fit_calendar_profile(history: DataFrame, until: date) -> CalendarProfile:
    """Fit the profile to the ``units`` of all products before ``until``, including days with no demand."""
    first_day = history.agg(F.min("demand_date").alias("demand_date")).filter(
        all_not_null("demand_date")
    )
    date_spine = repeat_daily(first_day, "demand_date", F.lit(until)).select(
        "demand_date", F.lit(0.0)
    )
    day_type_totals = (
        history.select("demand_date", "units")
        .union(date_spine)
        .groupBy("demand_date")
        .agg(*alias_columns(units="sum(units)"))
        .groupBy(
            *alias_columns(
                weekday="weekday(demand_date)", is_holiday=is_us_holiday("demand_date")
            )
        )
        .agg(*alias_columns(units="sum(units)", days="count(*)"))
        .collect()
    )
    if not any(row.units for row in day_type_totals):
        return CalendarProfile()
    avg_daily_units = sum(row.units for row in day_type_totals) / sum(
        row.days for row in day_type_totals
    )

    def estimate_factor(rows: Sequence[Row], base_factors: Sequence[float]) -> float:
        normalized_units = sum(row.units for row in rows) / avg_daily_units
        return (normalized_units + PRIOR_DAYS) / (
            sum(row.days * base_factors[row.weekday] for row in rows) + PRIOR_DAYS
        )

    non_holidays = [row for row in day_type_totals if not row.is_holiday]
    weekday_factors = [
        estimate_factor([row for row in non_holidays if row.weekday == day], [1.0] * 7)
        for day in range(7)
    ]
    return CalendarProfile(
        weekday_factors,
        estimate_factor(
            [row for row in day_type_totals if row.is_holiday], weekday_factors
        ),
    )


def forecast_horizon(demand: DataFrame, start: date, horizon_days: int) -> DataFrame:
    """Forecast each known product's demand for ``horizon_days`` days from ``start``, using only earlier demand."""
    history = demand.filter(F.col("demand_date") < start).withColumn(
        "units", F.expr("greatest(double(quantity), 0)")
    )
    profile = fit_calendar_profile(history, start)
    features_df = history.withColumns(
        {
            "age": F.datediff(F.lit(start), "demand_date"),
            "busy": profile.factor("demand_date"),
        }
    )
    return (
        _levels(features_df)
        .withColumn(
            "forecast_date",
            F.explode(
                F.sequence(
                    F.lit(start), F.lit(start + timedelta(days=horizon_days - 1))
                )
            ),
        )
        .select(
            "product_id",
            "forecast_date",
            (F.col("level") * profile.factor("forecast_date")).alias("predicted"),
        )
    )


def _levels(history: DataFrame) -> DataFrame:
    """Estimate each product's deseasonalized daily demand. Missing days count as zero in the weighted mean."""
    product_window = Window.partitionBy("product_id")
    history_days = F.greatest(F.max("age").over(product_window), F.lit(MIN_AGE_DAYS))
    total = F.sum("units").over(product_window)
    sum_squares = F.sum(F.expr("units * units / busy")).over(product_window)
    coef_of_variation = F.sqrt(
        F.greatest(
            F.try_divide(history_days * sum_squares, total * total) - 1, F.lit(0)
        )
    )
    decay = F.pow(
        0.5,
        1 / F.greatest(coef_of_variation * HALF_LIFE_DAYS, F.lit(MIN_HALF_LIFE_DAYS)),
    )
    return (
        history.withColumns({"days": history_days, "decay": decay})
        .withColumn(
            "weight",
            F.expr("pow(decay, age - 1) * (1 - decay) / (1 - pow(decay, days))"),
        )
        .groupBy("product_id")
        .agg(*alias_columns(level="sum(weight * units / busy)"))
    )


def with_actuals_and_baseline(
    forecast: DataFrame, demand: DataFrame, start: date
) -> DataFrame:
    """Add the actual ``quantity`` and a seasonal naive ``baseline`` to the output of :func:`forecast_horizon`.

    The baseline is the quantity on the same weekday in the week before ``start``.
    """
    actuals = demand.filter(F.col("demand_date") >= start).withColumnRenamed(
        "demand_date", "forecast_date"
    )
    last_week = demand.filter(
        F.col("demand_date").between(
            start - timedelta(days=7), start - timedelta(days=1)
        )
    )
    baselines = last_week.select(
        "product_id",
        *alias_columns(weekday="weekday(demand_date)", baseline="quantity")
    )
    return (
        forecast.withColumn("weekday", F.weekday("forecast_date"))
        .join(actuals, ["product_id", "forecast_date"], "left")
        .join(baselines, ["product_id", "weekday"], "left")
        .fillna({"quantity": 0, "baseline": 0})
        .select("product_id", "forecast_date", "quantity", "baseline", "predicted")
    )

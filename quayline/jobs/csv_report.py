"""A one-page summary of order and telemetry files, for initial exploration of new data."""

from datetime import date

from pyspark.sql import DataFrame, Row

from quayline.execution import (
    cached,
    run_concurrently,
    create_small_dataframe,
    write_and_count,
)
from quayline.functions.numbers import COLD_CHAIN, TemperatureRange
from quayline.operators import cold_chain, demand, kpis, telemetry
from quayline.schemas import READING_KEY

_READING_COLUMNS = (
    *READING_KEY,
    "shipment_id",
    "temperature_c",
    "humidity_pct",
    "shock_g",
)
_REPORT_SCHEMA = f"""
    {", ".join(f"{name} double" for name in kpis.KPI_EXPRESSIONS)}, as_of date,
    window_rows bigint, breach_count bigint, feature_rows bigint, feature_columns int"""


def build_csv_report(
    orders: DataFrame,
    readings: DataFrame,
    output_dir: str,
    as_of: date,
    allowed_range: TemperatureRange = COLD_CHAIN,
) -> DataFrame:
    """Write the ``windows`` and ``features`` tables under ``output_dir`` and return one row of counts and KPIs.

    Orders and readings are not deduplicated, so every input row counts. Each file is parsed once.
    """
    with cached(orders), cached(
        telemetry.prepare_readings(readings).select(*_READING_COLUMNS)
    ) as prepared_readings:
        windows = telemetry.build_dense_windows(prepared_readings, "5 minutes")
        features = demand.demand_features(demand.aggregate_daily_demand(orders))
        window_row_count, feature_row_count, breaches, kpi_summary = run_concurrently(
            orders.sparkSession,
            lambda: write_and_count(windows, f"{output_dir}/windows"),
            lambda: write_and_count(features, f"{output_dir}/features"),
            cold_chain.breach_count(prepared_readings, allowed_range).first,
            kpis.kpi_summary(orders, as_of)
            .select(*kpis.KPI_EXPRESSIONS, "as_of")
            .first,
        )
    metrics = [
        *kpi_summary,
        window_row_count,
        *breaches,
        feature_row_count,
        len(features.columns),
    ]
    return create_small_dataframe(orders.sparkSession, [metrics], _REPORT_SCHEMA)


def format_report(report: Row) -> str:
    """Format the report as aligned lines of text, with floats rounded to two decimal places."""
    return "\n".join(
        (
            f"{name:<20}{value:>14.2f}"
            if isinstance(value, float)
            else f"{name:<20}{value!s:>14}"
        )
        for name, value in report.asDict().items()
    )

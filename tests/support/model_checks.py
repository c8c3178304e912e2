"""Checks for plans with no SQL equivalent: brute-force implementations, error bounds and holdout accuracy."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from quayline.operators.kpis import KPI_EXPRESSIONS
from quayline.plans import demand_sql, orders_sql, shipments_sql, telemetry_sql
from quayline.plans.inputs_sql import READINGS
from tests.support.comparison import assert_same_table, run_sql


def clip(values: Sequence[float]) -> dict[str, float]:
    """Run iterative sigma clipping in plain Python and return the baseline statistics."""
    inliers, iterations = list(values), 0
    while len(inliers) >= 5 and len(set(inliers)) > 1:
        mean, stddev = statistics.fmean(inliers), statistics.pstdev(inliers)
        remaining = [
            value for value in inliers if abs(value - mean) / stddev < 2.5 - 1e-9
        ]
        if len(remaining) == len(inliers):
            break
        inliers, iterations = remaining, iterations + 1
    baseline = {
        "baseline_mean": statistics.fmean(inliers),
        "baseline_std": statistics.pstdev(inliers),
    }
    return {
        "readings": len(values),
        "kept": len(inliers),
        "rounds": iterations,
        **baseline,
    }


def assert_clipped(
    result: pa.Table, values_by_device: Mapping[str, Sequence[float]]
) -> None:
    expected = [
        {"device_id": device_id, **clip(values)}
        for device_id, values in values_by_device.items()
    ]
    assert_same_table(result, pa.Table.from_pylist(expected, result.schema))


def clipped_baselines(result: pa.Table, data_dir: str) -> None:
    sql = f"SELECT device_id, list(temperature_c) AS values FROM {READINGS} WHERE isfinite(temperature_c) GROUP BY 1"
    device_rows = run_sql(data_dir, sql).to_pylist()
    assert_clipped(result, {row["device_id"]: row["values"] for row in device_rows})


def joint_anomalies(result: pa.Table, data_dir: str) -> None:
    features = ["temperature_c", "humidity_pct", "shock_g"]
    features_expr = f"COLUMNS({features})"
    sql = f"SELECT device_id, reading_timestamp, {features_expr} FROM {READINGS} WHERE isfinite({features_expr})"
    readings = run_sql(data_dir, sql).to_pandas()
    is_recent = readings.reading_timestamp >= "2022-05-01"
    training = readings[~is_recent][features]
    recent = readings[is_recent]
    if len(training) < 5:
        assert result.num_rows == 0
        return
    centered = (recent[features] - training.mean()).to_numpy()
    recent = recent.assign(
        distance=np.sqrt(
            (centered @ np.linalg.inv(training.cov(ddof=0)) * centered).sum(axis=1)
        )
    )
    assert_same_table(
        result, pa.Table.from_pandas(recent[recent.distance >= 3], result.schema)
    )


def fit_ridge_transit_times(trips: pd.DataFrame) -> pd.Series:
    """Return each carrier's adjusted transit time by solving the dense ridge regression normal equations."""
    carriers = pd.get_dummies(trips.carrier_id, dtype=float)
    design = np.hstack(
        [
            carriers,
            pd.get_dummies(
                trips.groupby(["origin_warehouse", "destination_zip"]).ngroup()
            ),
        ]
    )
    mean = trips.days.mean()
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]), design.T @ (trips.days - mean)
    )
    return pd.Series(mean + effects[: carriers.shape[1]], carriers.columns)


def adjusted_transit(result: pa.Table, data_dir: str) -> None:
    trips = run_sql(data_dir, shipments_sql.TRANSIT_TIMES).to_pandas()
    actual = result.to_pandas().set_index("carrier_id")
    days_by_carrier = trips.groupby("carrier_id").days
    assert actual.shipments.to_dict() == days_by_carrier.count().to_dict()
    assert actual.avg_transit_days.to_dict() == pytest.approx(
        days_by_carrier.mean().to_dict()
    )
    assert actual.adjusted_transit_days.to_dict() == pytest.approx(
        fit_ridge_transit_times(trips).to_dict(), rel=1e-3
    )


def late_delivery_risk(result: pa.Table, data_dir: str) -> None:
    outcomes = run_sql(data_dir, shipments_sql.RECENT_SHIPMENT_OUTCOMES)
    assert_same_table(result.drop_columns("late_probability"), outcomes)
    scored = result.to_pandas()
    assert scored.late_probability.between(0, 1).all()
    labeled = scored.dropna()
    if len(labeled) >= 500:
        late, on_time = (
            labeled.late_probability[labeled.is_late == label].to_numpy()
            for label in (True, False)
        )
        assert (np.sign(late[:, None] - on_time).mean() + 1) / 2 >= 0.65


def one_step_forecast(result: pa.Table, data_dir: str) -> None:
    forecasts = _forecasts(result, run_sql(data_dir, demand_sql.HELD_OUT_DEMAND))
    if len(forecasts) >= 250:
        mae = (
            forecasts[["predicted", "baseline"]]
            .sub(forecasts.quantity, axis=0)
            .abs()
            .mean()
        )
        assert mae.predicted <= 0.9 * mae.baseline


def horizon_forecast(result: pa.Table, data_dir: str) -> None:
    forecasts = _forecasts(result, run_sql(data_dir, demand_sql.HORIZON_DEMAND)).assign(
        nothing=0
    )
    if forecasts.product_id.nunique() >= 100:
        rmse = (
            forecasts[["predicted", "baseline", "nothing"]]
            .sub(forecasts.quantity, axis=0)
            .pow(2)
            .mean()
            ** 0.5
        )
        assert rmse.predicted <= 0.9 * rmse.baseline
        assert rmse.predicted < rmse.nothing


def _forecasts(result: pa.Table, expected: pa.Table) -> pd.DataFrame:
    assert_same_table(result.drop_columns("predicted"), expected)
    assert all(
        0 <= predicted < math.inf for predicted in result["predicted"].to_pylist()
    )
    return result.to_pandas()


def supplier_segments(result: pa.Table, data_dir: str) -> None:
    assert_same_table(
        result.drop_columns("segment"),
        run_sql(data_dir, orders_sql.ESTABLISHED_SUPPLIER_KPIS),
    )
    suppliers = result.to_pandas()
    kpis = suppliers[list(KPI_EXPRESSIONS)]
    assert set(suppliers.segment) == set(range(min(4, len(kpis.drop_duplicates()))))
    if len(suppliers) >= 100:
        scaled_kpis = (kpis - kpis.mean()) / kpis.std(ddof=0)
        centroids = scaled_kpis.groupby(suppliers.segment).mean().to_numpy()
        squared_distances = ((scaled_kpis.to_numpy()[:, None] - centroids) ** 2).sum(
            axis=2
        )
        assert (
            squared_distances[suppliers.index, suppliers.segment].sum()
            <= 0.6 * (scaled_kpis.to_numpy() ** 2).sum()
        )
        assert (squared_distances.argmin(axis=1) == suppliers.segment).mean() >= 0.95


def temperature_percentiles(result: pa.Table, data_dir: str) -> None:
    groups = run_sql(
        data_dir, telemetry_sql.TEMPERATURES_BY_CARRIER_AND_MONTH
    ).to_pylist()
    temperatures = {
        (group["carrier_id"], group["reading_month"]): group["temperatures"]
        for group in groups
    }
    for row in result.to_pylist():
        values = temperatures.pop((row["carrier_id"], row["reading_month"]))
        assert row["readings"] == len(values)
        for name, quantile in {
            "temp_p01": 0.01,
            "temp_p50": 0.5,
            "temp_p99": 0.99,
        }.items():
            assert row[name] in values
            assert bisect_left(values, row[name]) <= (quantile + 0.005) * len(values)
            assert bisect_right(values, row[name]) >= (quantile - 0.005) * len(values)
    assert not temperatures


def active_devices(result: pa.Table, data_dir: str) -> None:
    actual = result.sort_by("reading_date")
    expected = run_sql(data_dir, telemetry_sql.ACTIVE_DEVICES).sort_by("reading_date")
    approx_columns = ["devices_day", "devices_30d", "shipments_30d"]
    assert_same_table(
        actual.drop_columns(approx_columns), expected.drop_columns(approx_columns)
    )
    for name in approx_columns:
        assert actual[name].to_pylist() == pytest.approx(
            expected[name].to_pylist(), rel=0.05, abs=2
        )

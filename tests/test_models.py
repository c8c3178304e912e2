"""Model tests on small synthetic inputs, including degenerate cases."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quayline.models import clipping, forecasting, mahalanobis
from quayline.models.delivery_risk import score_late_delivery_risk
from quayline.models.horizon import forecast_horizon
from quayline.models.segments import with_segment
from quayline.models.transit_effects import compute_adjusted_transit
from quayline.operators.demand import demand_features
from tests.support import model_checks
from tests.support.records import at, may_date, values

DEMAND_SCHEMA = "product_id string, demand_date date, quantity bigint"


@pytest.mark.parametrize(
    "max_bins", [clipping.MAX_HISTOGRAM_BINS, 1], ids=["in one row", "across tasks"]
)
def test_sigma_clipping_detects_outliers_masked_by_spike(make, max_bins):
    rng = random.Random(1)
    devices = {
        "spiky": [round(rng.gauss(5, 0.2), 1) for _ in range(40)] + [9.0, 30.0, 400.0],
        "stuck": [0.1] * 12 + [7.0],
        "steady": [4.0] * 6,
        "on the threshold": [0.0] * 25 + [1.0] * 4,
        "short": [1.0, 1.0, 1.0, 99.0],
    }
    rows = [
        {"device_id": device, "temperature_c": value}
        for device, series in devices.items()
        for value in series
    ]
    readings = make.readings(
        *rows,
        {"device_id": "short", "temperature_c": math.nan},
        {"temperature_c": None},
    )
    model_checks.assert_clipped(
        clipping.compute_sigma_clipped_baselines(readings, max_bins=max_bins).toArrow(),
        devices,
    )


def test_smoothing_tracks_trend_and_breaks_ties_by_smallest_alpha(make):
    series = {"flat": [4, 4, 4], "rising": [0, 10, 20], "single": [7]}
    daily_df = make.table(
        DEMAND_SCHEMA,
        [
            (name, may_date(day), q)
            for name, quantities in series.items()
            for day, q in enumerate(quantities, 1)
        ],
    )
    assert values(forecasting.fit_exponential_smoothing(daily_df)) == [
        ("flat", 3, 0.1, 4.0, 0.0),
        (
            "rising",
            3,
            0.9,
            pytest.approx(18.9),
            pytest.approx(math.sqrt((10**2 + 11**2) / 2)),
        ),
        ("single", 1, 0.1, 7.0, None),
    ]


@pytest.fixture
def weekly_demand(make):
    rng = random.Random(2)
    days = [may_date(1) - timedelta(days=offset) for offset in range(-7, 120)]
    return make.table(
        DEMAND_SCHEMA,
        [
            ("M1", day, rng.randrange(5) + (5 if day.weekday() >= 5 else 50))
            for day in days
        ],
    )


def with_altered_future_demand(daily_df):
    return daily_df.withColumn(
        "quantity",
        F.when(F.col("demand_date") >= may_date(1), 9999).otherwise(F.col("quantity")),
    )


def test_one_step_forecast_learns_weekly_seasonality_without_leakage(weekly_demand):
    baseline, altered = (
        values(
            forecasting.forecast_one_step(demand_features(daily_df), may_date(1)),
            "demand_date",
            "predicted",
            "quantity",
        )
        for daily_df in (weekly_demand, with_altered_future_demand(weekly_demand))
    )
    assert all(
        predicted == pytest.approx(quantity, abs=5)
        for _, predicted, quantity in baseline
    )
    assert altered[0][1] == pytest.approx(baseline[0][1])


def test_forecast_falls_back_to_rolling_mean_without_training_data(weekly_demand):
    forecasts = forecasting.forecast_one_step(
        demand_features(weekly_demand), may_date(1) - timedelta(days=999)
    )
    assert set(values(forecasts.select(F.expr("predicted = qty_rolling_mean_30")))) == {
        True
    }


def test_horizon_forecast_learns_weekly_seasonality_without_leakage(weekly_demand):
    baseline, altered = (
        dict(
            values(
                forecast_horizon(daily_df, may_date(1), 7), "forecast_date", "predicted"
            )
        )
        for daily_df in (weekly_demand, with_altered_future_demand(weekly_demand))
    )
    assert baseline == pytest.approx(
        {
            may_date(day): 7 if may_date(day).weekday() >= 5 else 52
            for day in range(1, 8)
        },
        abs=4,
    )
    assert altered == pytest.approx(baseline)


def test_horizon_forecast_handles_level_shifts_holidays_and_intermittent_demand(make):
    history = [may_date(20) - timedelta(days=offset) for offset in range(1, 141)]
    holidays = {date(2026, 1, 1), date(2026, 1, 19), date(2026, 2, 16)}
    steady_rows = [
        (
            "steady",
            day,
            40 if day in holidays else 200 if day >= date(2026, 4, 15) else 100,
        )
        for day in history
    ]
    intermittent_rows = [
        ("rare", history[0], 70),
        ("rare", history[-1], 70),
        ("returned", history[5], -3),
    ]
    forecasts = forecast_horizon(
        make.table(DEMAND_SCHEMA, steady_rows + intermittent_rows), may_date(20), 7
    )
    predicted = {(product, day): value for product, day, value in values(forecasts)}
    assert predicted["steady", may_date(26)] == pytest.approx(200, rel=0.1)
    assert predicted["steady", may_date(25)] < 100
    assert predicted["rare", may_date(26)] == pytest.approx(1, rel=0.2)
    assert predicted["returned", may_date(26)] == 0


def test_adjusted_transit_controls_for_lane_effects(make):
    trips = (
        [("near", "A", 2)] * 90
        + [("near", "B", 2)] * 10
        + [("far", "A", 8)] * 10
        + [("far", "B", 8)] * 90
    )
    rows = [
        {
            "destination_zip": dest,
            "carrier_id": carrier,
            "actual_delivery": may_date(1 + days),
        }
        for dest, carrier, days in trips
    ]
    result = compute_adjusted_transit(
        make.shipments(*rows, {"carrier_id": None}, {"carrier_id": "undelivered"})
    )
    trips_pdf = pd.DataFrame(
        trips, columns=["destination_zip", "carrier_id", "days"]
    ).assign(origin_warehouse="W1")
    adjusted = dict(values(result, "carrier_id", "adjusted_transit_days"))
    assert adjusted == pytest.approx(
        model_checks.fit_ridge_transit_times(trips_pdf).to_dict(), rel=1e-3
    )
    assert adjusted["B"] - adjusted["A"] < 1


def test_risk_model_trains_only_on_deliveries_known_at_cutoff(make):
    def build_shipments(carrier, delivery_day, count):
        return [
            {"carrier_id": carrier, "actual_delivery": may_date(delivery_day)}
        ] * count

    training_rows = (
        build_shipments("slow", 9, 80)
        + build_shipments("slow", 4, 20)
        + build_shipments("quick", 4, 95)
        + build_shipments("quick", 9, 5)
    )
    delivered_after_cutoff = build_shipments("quick", 25, 900)
    carriers = ("slow", "quick", "new", None)
    scoring_rows = [
        {"shipment_id": str(carrier), "carrier_id": carrier, "shipped_at": at(30_000)}
        for carrier in carriers
    ]
    scored_df = score_late_delivery_risk(
        make.shipments(*training_rows, *delivered_after_cutoff, *scoring_rows),
        may_date(20),
    )
    risk = dict(values(scored_df, "shipment_id", "late_probability"))
    assert (
        0
        < risk["quick"]
        < min(risk["new"], risk["None"])
        <= max(risk["new"], risk["None"])
        < risk["slow"]
        < 1
    )


def test_risk_defaults_to_fifty_percent_without_history(make):
    assert values(score_late_delivery_risk(make.shipments({}), may_date(1))) == [
        ("S1", None, 0.5)
    ]


def test_segmentation_finds_four_clusters_and_ignores_constant_feature(make):
    points = make.table(
        "x double, y double",
        [(x, 1.0) for x in (0.0, 0.5, 10.0, 10.5, 20.0, 20.5, 30.0, 30.5)],
    )
    segments = dict(values(with_segment(points, ["x", "y"], 4), "x", "segment"))
    assert list(segments.values()) == [3, 3, 2, 2, 1, 1, 0, 0]


@pytest.mark.parametrize(
    "points",
    [[1.0] * 5, [1.0] * 50 + [2.0], [0.0] * 200 + [1e-6, 1.0, 1000.0]],
    ids=len,
)
def test_distinct_points_get_separate_segments_when_fewer_than_k(make, points):
    segments = values(
        with_segment(make.table("x double", [(x,) for x in points]), ["x"], 4),
        "segment",
    )
    assert set(segments) == set(range(len(set(points))))


def test_mahalanobis_detects_correlation_outlier_and_is_scale_invariant(make):
    rng = np.random.default_rng(6)
    training_df = make.table(
        "a double, b double",
        rng.multivariate_normal([0, 0], [[1, 0.95], [0.95, 1]], 500).tolist(),
    )
    scoring_df = make.table("a double, b double", [(1.5, 1.5), (1.5, -1.5)])
    distances = []
    for scale in (1, 1e9):
        model = mahalanobis.fit_mahalanobis_model(
            training_df.withColumn("b", F.col("b") * scale), ["a", "b"], 5
        )
        anomalies = mahalanobis.detect_multivariate_anomalies(
            scoring_df.withColumn("b", F.col("b") * scale), model, 3
        )
        distances.append(values(anomalies, "distance"))
    assert len(distances[0]) == 1
    assert distances[1] == pytest.approx(distances[0])


@pytest.mark.parametrize(
    ("rows", "b"), [(4, "id * id"), (50, "0.1"), (50, "id * 0.3 + 7")]
)
def test_mahalanobis_fit_returns_none_for_insufficient_constant_or_collinear_data(
    spark, rows, b
):
    training_df = spark.range(rows).selectExpr("double(id) AS a", f"double({b}) AS b")
    model = mahalanobis.fit_mahalanobis_model(training_df, ["a", "b"], 5)
    assert model is None
    assert mahalanobis.detect_multivariate_anomalies(training_df, model, 0).isEmpty()

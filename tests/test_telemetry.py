"""Tests for windowed aggregations, cold-chain monitoring and anomaly detection."""

import math

import pytest

from quayline.functions.columns import alias_columns
from quayline.functions.numbers import TemperatureRange
from quayline.operators import cold_chain, telemetry
from quayline.operators.anomalies import zscore_anomalies
from tests.support.event_log import EventLog
from tests.support.records import BASE_TIME, at, may_date, values


def test_alerts_only_on_temperatures_strictly_outside_range(make):
    readings = make.temperatures(
        enumerate([15.0, -2.0, 5.0, 2.0, 8.0, None, math.nan, 1.999, 8.001])
    )
    alerts = cold_chain.alerts(readings)
    assert values(alerts, "value") == [-2.0, 1.999, 8.001, 15.0]
    assert set(values(alerts, "severity", "min_allowed", "max_allowed")) == {
        ("CRITICAL", 2.0, 8.0)
    }
    assert values(cold_chain.breach_count(readings)) == [4]


def test_temperature_range_is_configurable(make):
    alerts = cold_chain.alerts(
        make.temperatures(enumerate([-20.0, 5.0])), TemperatureRange(-25, -15)
    )
    assert values(alerts, "value", "min_allowed", "max_allowed") == [
        (5.0, -25.0, -15.0)
    ]


def test_window_start_is_inclusive_and_end_is_exclusive(make):
    readings = make.temperatures([(0, 2.0), (4.999, 4.0), (2, math.nan), (5, 9.0)])
    windows = telemetry.windows(readings, [5, 60])
    actual = values(
        windows, "width_minutes", "window_start", "readings", "temperature_c_mean"
    )
    assert actual == [(5, at(0), 3, 3.0), (5, at(5), 1, 9.0), (60, at(0), 4, 5.0)]


def test_window_task_memory_does_not_grow_with_file_size(
    spark, tmp_path_factory, monkeypatch
):
    monkeypatch.setattr(telemetry, "WINDOW_TASK_BYTES", 2**17, raising=False)

    def measure_peak_memory(row_count: int) -> int:
        tmp_dir = tmp_path_factory.mktemp("windows")
        timestamp_expr = f"TIMESTAMP_NTZ '{BASE_TIME}' + id * INTERVAL 1 HOUR"
        columns = alias_columns(
            device_id="'D1'",
            reading_timestamp=timestamp_expr,
            temperature_c="5D",
            humidity_pct="60D",
            shock_g="0D",
        )
        spark.range(0, row_count, 1, 1).select(*columns).write.parquet(
            str(tmp_dir / "readings")
        )
        event_log = EventLog(spark, tmp_dir)
        windows = telemetry.windows(
            spark.read.parquet(str(tmp_dir / "readings")), [1, 5, 60]
        )
        assert windows.toArrow().num_rows == 3 * row_count
        return event_log.peak_task_memory()

    assert measure_peak_memory(400_000) < 1.2 * measure_peak_memory(100_000)


def test_large_input_windows_handle_repeated_timestamps(make, monkeypatch):
    readings = make.temperatures(
        [*[(minute * 7, minute % 9) for minute in range(600)], *[(3, 4.0)] * 300]
    )
    expected = values(telemetry.windows(readings, [1, 45, 60])), values(
        telemetry.build_dense_windows(readings)
    )
    monkeypatch.setattr(telemetry, "WINDOW_TASK_BYTES", 2**13)
    assert (
        values(telemetry.windows(readings, [1, 45, 60])),
        values(telemetry.build_dense_windows(readings)),
    ) == expected


def test_dense_windows_include_empty_windows(make):
    dense_windows = telemetry.build_dense_windows(
        make.temperatures([(1, 4.0), (15, 6.0)]), "5min"
    )
    expected = [(at(0), 4.0), (at(5), None), (at(10), None), (at(15), 6.0)]
    assert values(dense_windows, "window_start", "temperature_c_max") == expected


def test_dense_windows_fill_long_reporting_gap(make):
    dense_windows = telemetry.build_dense_windows(
        make.temperatures([(0, 4.0), (5000, 6.0)]), "1min"
    )
    assert values(dense_windows, "window_start") == [
        at(minute) for minute in range(5001)
    ]


def test_window_width_must_divide_a_day_evenly(make):
    with pytest.raises(ValueError, match="do not divide a day"):
        telemetry.build_dense_windows(make.readings(), "7min")


def test_excursion_spans_time_buckets_and_ends_at_in_range_timestamp_or_gap(make):
    readings = make.temperatures(
        [
            (29, 9.0),
            (31, 5.0),
            (31, 11.0),
            (61, 1.0),
            (62, 5.0),
            (63, 9.0),
            (64, 5.0),
            (65, 9.5),
            (95.01, 12.0),
        ]
    )
    assert values(cold_chain.detect_excursions(readings).drop("device_id")) == [
        (at(29), at(61), 3, 1.0, 11.0),
        (at(63), at(63), 1, 9.0, 9.0),
        (at(65), at(65), 1, 9.5, 9.5),
        (at(95.01), at(95.01), 1, 12.0, 12.0),
    ]


def test_reading_duration_is_time_to_next_timestamp_capped_at_30_minutes(make):
    readings = make.temperatures(
        [(0, 5.0), (25, 9.0), (25, 5.0), (35, 9.0), (200, 10.0), (201, math.inf)]
    )
    assert values(cold_chain.build_shipment_report(readings)) == [
        ("S1", 4, 3, 65 * 60.0, 40 * 60.0, 5.0, 10.0, False)
    ]


def test_mean_kinetic_temperature_weights_high_temperatures_but_not_reporting_frequency(
    make,
):
    readings = make.temperatures(
        [*[(second / 60, 0.0) for second in range(50)], (5, 15.0), (10, -999.0)]
    )
    expected_mkt = (
        10_000
        / -math.log((math.exp(-10_000 / 273.15) + math.exp(-10_000 / 288.15)) / 2)
        - 273.15
    )
    assert values(cold_chain.compute_mean_kinetic_temperature(readings)) == [
        ("S1", 2, 7.5, pytest.approx(expected_mkt), True)
    ]


def test_detects_stuck_probe_by_duration_of_constant_value(make):
    long_run = [
        (120, 4.1),
        *[(minute, 4.2) for minute in range(125, 356, 10)],
        (358, 4.3),
    ]
    across_three_clock_hours = [
        (minute, 5.0) for minute in (418, 419, 440, 460, 480, 481)
    ]
    split_by_gap = [
        (minute, 6.0) for minute in [*range(600, 721, 30), *range(751, 900, 30)]
    ]
    split_by_conflict = [
        *[(minute, 7.0) for minute in range(1000, 1300, 10)],
        (1150, 7.5),
    ]
    readings = make.temperatures(
        long_run + across_three_clock_hours + split_by_gap + split_by_conflict
    )
    assert values(cold_chain.detect_stuck_probes(readings, 3)) == [
        ("D1", at(125), at(355), pytest.approx(230 / 60), 4.2)
    ]


def test_reporting_gap_must_exceed_30_minutes(make):
    gaps = cold_chain.find_reporting_gaps(
        make.temperatures([(10, None), (40, None), (70.5, None)])
    )
    assert values(gaps, "gap_start", "gap_end", "gap_seconds") == [
        (at(40), at(70.5), 1830.0)
    ]


def test_active_device_counts_include_empty_ids_and_use_exact_trailing_window(make):
    def build_daily_rows(day_offset, *device_ids):
        return [
            {
                "reading_timestamp": at(1440 * day_offset),
                "device_id": device_id,
                "shipment_id": None,
            }
            for device_id in device_ids
        ]

    rows_without_shipment = [
        *build_daily_rows(0, "", "D2", "D2", None),
        *build_daily_rows(29, "D3"),
        *build_daily_rows(30, "D3"),
    ]
    counts = telemetry.estimate_active_devices(
        make.readings({}, {"reading_timestamp": None}, *rows_without_shipment)
    )
    assert values(counts) == [
        (may_date(1), 4, 3, 3, 1),
        (may_date(30), 1, 1, 4, 1),
        (may_date(31), 1, 1, 1, 0),
    ]


def test_temperature_percentiles_ignore_invalid_values_and_stay_within_rank_tolerance(
    make,
):
    temperatures = [float(value * 7919 % 30_000) for value in range(30_000)] + [
        None,
        math.nan,
        math.inf,
    ]
    readings = make.temperatures((0, value) for value in temperatures)
    ((month, count, *percentiles),) = values(
        telemetry.estimate_monthly_temperature_percentiles(readings, [])
    )
    assert (month, count) == (may_date(1), 30_000)
    assert percentiles == pytest.approx([300, 15_000, 29_700], abs=0.005 * 30_000)


@pytest.mark.parametrize("spike", [50.0, 1e160, -1.7e308])
def test_detects_single_spike_in_constant_series(make, spike):
    anomalies = zscore_anomalies(
        make.temperatures(enumerate([5.0] * 10 + [spike, None, math.nan, math.inf]))
    )
    assert values(anomalies, "metric", "value", "z_score") == [
        ("temperature_c", spike, 3.16)
    ]


@pytest.mark.parametrize(
    "temperatures", [[1.0, 2.0, 3.0, 90.0], [0.1] * 30], ids=["too few", "all equal"]
)
def test_no_anomalies_with_too_few_samples_or_zero_variance(make, temperatures):
    assert zscore_anomalies(
        make.temperatures(enumerate(temperatures)), threshold=0
    ).isEmpty()


def test_value_can_be_anomalous_per_device_but_not_globally(make):
    low_humidity, high_humidity = (
        {"device_id": device_id, "humidity_pct": humidity}
        for device_id, humidity in (("dry", 10.0), ("damp", 90.0))
    )
    readings = make.readings(
        *[low_humidity, high_humidity] * 10, {**low_humidity, "humidity_pct": 50.0}
    )
    assert zscore_anomalies(readings, ["humidity_pct"]).isEmpty()
    device_anomalies = zscore_anomalies(readings, ["humidity_pct"], by=["device_id"])
    assert values(device_anomalies, "device_id", "value") == [("dry", 50.0)]

"""Tests for the CLI and the source list used by the refresh command."""

import os
import time
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from quayline import schemas
from quayline.cli import main
from quayline.execution import materialize
from quayline.functions.numbers import TemperatureRange
from quayline.jobs.refresh import count_table_rows
from quayline.jobs.source_list import read_source_list
from quayline.plans import loads_sql
from quayline.plans.catalog import get_available_plans, with_settings
from quayline.sources import csv_files
from quayline.storage.merge import read_matching_rows
from quayline.storage.table import TableLayout
from tests.support.comparison import assert_same_table, run_sql
from tests.support.records import at, values


def test_report_prints_metrics_from_order_and_telemetry_csvs(make, tmp_path, capsys):
    csv_files.write_orders_csv(
        make.orders({}, {}, {"quantity_shipped": 0, "product_id": "M2"}),
        f"{tmp_path}/o",
    )
    csv_files.write_telemetry_csv(
        make.temperatures([(0, 5.0), (11, 7.0)]), f"{tmp_path}/t"
    )
    main(
        f"report --orders {tmp_path}/o --telemetry {tmp_path}/t --as-of 2026-06-01 --max-temperature 6".split()
    )
    assert dict(line.split() for line in capsys.readouterr().out.splitlines()) == {
        "otif_pct": "66.67",
        "fill_rate_pct": "66.67",
        "avg_lead_time_days": "4.00",
        "backorder_rate_pct": "33.33",
        "as_of": "2026-06-01",
        "window_rows": "3",
        "breach_count": "1",
        "feature_rows": "2",
        "feature_columns": "18",
    }


def test_report_writes_every_window_statistic_and_feature(spark, make, tmp_path):
    orders = make.orders(
        *[
            {"order_date": date(2026, 5, day), "quantity_ordered": day}
            for day in range(18, 26)
        ]
    )
    csv_files.write_orders_csv(orders, f"{tmp_path}/o")
    csv_files.write_telemetry_csv(
        make.temperatures([(0, 5.0), (1, 6.0), (11, 7.0)]), f"{tmp_path}/t"
    )
    main(
        f"report --orders {tmp_path}/o --telemetry {tmp_path}/t --output {tmp_path}/report --single-line".split()
    )
    windows, features = (
        spark.read.parquet(f"{tmp_path}/report/{name}")
        for name in ("windows", "features")
    )
    assert values(windows, "window_start", "temperature_c_mean") == [
        (at(0), 5.5),
        (at(5), None),
        (at(10), 7.0),
    ]
    assert values(features, "is_holiday", "qty_lag_7", "qty_rolling_mean_7")[-1] == (
        1,
        18,
        21.0,
    )
    assert (len(windows.columns), len(features.columns)) == (9, 18)


def test_refresh_loads_one_or_all_sources_and_is_idempotent(warehouse, tiny_dir):
    refresh_args = f"refresh --data {tiny_dir} --warehouse {warehouse.root} --run-time 2022-07-01".split()
    main([*refresh_args, "--source", "carriers"])
    assert values(
        count_table_rows(warehouse).filter("row_count > 0"), "table_name"
    ) == ["dim_carrier"]
    for _ in range(2):
        main(refresh_args)
        assert_same_table(
            count_table_rows(warehouse).toArrow(),
            run_sql(tiny_dir, loads_sql.REFRESH_STAR_SCHEMA),
        )
    with pytest.raises(ValueError, match="no source is named 'nope'"):
        main([*refresh_args, "--source", "nope"])


def test_kpi_feature_stream_and_compact_commands_write_to_warehouse(
    warehouse, tiny_dir
):
    path_args = f"--data {tiny_dir} --warehouse {warehouse.root}"
    commands = {
        "publish-kpis": "kpi_metrics",
        "refresh-features": "demand_features",
        "stream live_windows --files-per-batch 1 --daily-folders": "live_windows",
    }
    for command, table in commands.items():
        main(f"{command} {path_args}".split())
        assert not warehouse.read(table).isEmpty()

    main(f"compact live_windows --warehouse {warehouse.root}".split())
    window_layout = TableLayout(
        ("device_id", "window_start"), time="window_start", key_fixes_time=True
    )
    compacted = warehouse.table("live_windows", window_layout)
    assert all("_date=" in path for path in compacted.live_paths())
    assert (
        read_matching_rows(compacted, materialize(compacted.read().limit(5))).count()
        == 5
    )


def test_refresh_ingests_only_new_files_regardless_of_mtime(make, warehouse, tmp_path):
    (tmp_path / "sensor_readings.parquet").mkdir()
    for minute, mtime in enumerate([time.time(), 0]):
        file = tmp_path / "sensor_readings.parquet" / f"download {minute}.parquet"
        pq.write_table(
            make.readings(
                {"reading_timestamp": at(minute)}, {"device_id": None}
            ).toArrow(),
            file,
        )
        os.utime(file, (mtime, mtime))
        main(
            f"refresh --source logger_readings --data {tmp_path} --warehouse {warehouse.root}".split()
        )
    assert warehouse.table("logger_readings", zone="quarantine").read().count() == 2
    assert warehouse.read("fact_telemetry").count() == 2


def test_refresh_reads_jdbc_source(make, warehouse, tmp_path, monkeypatch):
    order = {"vbeln": 1, "erdat": date(2026, 5, 1)}
    source_df = make.rows(schemas.ERP_ORDER, order).withColumnRenamed("erdat", "ERDAT")
    load_calls = []
    monkeypatch.setattr(
        DataFrameReader,
        "load",
        lambda _, **options: load_calls.append(options) or source_df,
    )
    # Dummy password for this test.
    monkeypatch.setenv("ERP_PASSWORD", "not-a-secret")
    (tmp_path / "sources.toml").write_text(
        """
        [[source]]
        name = "erp"
        kind = "erp_orders"
        table = "erp_orders"
        target = "fact_order"
        bookmark = "erdat"
        jdbc = { url = "jdbc:example:erp", table = "orders", options = { password = "${ERP_PASSWORD}" } }"""
    )

    main(
        f"refresh --sources {tmp_path}/sources.toml --data {tmp_path} --warehouse {warehouse.root}".split()
    )

    assert load_calls[0]["password"] == "not-a-secret"
    assert values(warehouse.table("erp", zone="raw").read(), *order) == [
        tuple(order.values())
    ]
    assert warehouse.bookmark("erp").get().date() == order["erdat"]


def test_maintenance_commands_print_affected_row_counts(
    make, warehouse, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(DataFrameWriter, "save", lambda *_, **__: None)
    warehouse.table("dim_carrier").append(
        make.rows(schemas.DIM_CARRIER, {"carrier_sk": 1, "carrier_id": "C1"})
    )
    make.shipments({}).write.parquet(f"{tmp_path}/wms_shipments.parquet")
    make.rows(schemas.TRACKING_EVENT).write.parquet(
        f"{tmp_path}/carrier_events.parquet"
    )
    expected_outputs = {
        "compact dim_carrier": "1 rows rewritten",
        "export dim_carrier --url jdbc:example:marts": "1 rows written",
        f"load-tracking --data {tmp_path}": "1 shipments changed",
        f"load-tracking --data {tmp_path}/": "0 shipments changed",
        "repair-keys": "dim_product: 0 orders repaired",
    }
    for command, expected in expected_outputs.items():
        main(f"{command} --warehouse {warehouse.root}".split())
        assert expected in capsys.readouterr().out


def test_plan_parameter_types_are_inferred_from_defaults():
    settings = {
        "kpi_summary": ("as_of=2026-05-01", date(2026, 5, 1)),
        "telemetry_windows": ("widths_minutes=10,30", (10, 30)),
        "cold_chain_alerts": ("allowed=-25,-15", TemperatureRange(-25, -15)),
        "zscore_anomalies": ("threshold=3", 3.0),
        "device_reporting_gaps": ("max_gap=1h", "1h"),
    }
    for name, (setting, expected) in settings.items():
        assert list(
            with_settings(get_available_plans()[name], [setting]).keywords.values()
        ) == [expected]
    with pytest.raises(ValueError, match="no parameter 'when'"):
        with_settings(get_available_plans()["kpi_summary"], ["when=now"])


def test_lists_plans_and_writes_plan_output(spark, tiny_dir, tmp_path, capsys):
    main(["plans"])
    assert "lane_performance" in capsys.readouterr().out
    main(["run", "kpi_otif", "--data", tiny_dir, "--output", f"{tmp_path}/otif"])
    assert spark.read.parquet(f"{tmp_path}/otif").columns == ["otif_pct"]


@pytest.mark.parametrize(
    ("kind", "target", "problem"),
    [("fax", "fact_order", "kind must be"), ("erp_orders", "dim_time", "cannot feed")],
)
def test_invalid_source_list_raises(tmp_path, kind, target, problem):
    file = tmp_path / "sources.toml"
    file.write_text(
        f'[[source]]\nname = "a"\ntable = "b"\nkind = "{kind}"\ntarget = "{target}"'
    )
    with pytest.raises(ValueError, match=problem):
        read_source_list(str(file))

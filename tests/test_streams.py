"""Streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest

from quayline import schemas
from quayline.functions.times import utc_now
from quayline.plans import dimensions_sql, ingest_sql, streams_sql
from quayline.plans.telemetry_sql import FIRST_ARRIVALS
from quayline.storage.warehouse import Warehouse
from quayline.streaming import alerts, anomalies, devices, ingest, orders, windows
from quayline.streaming.landed import STREAMS, LandedStreams
from quayline.streaming.runner import read_log
from tests.support.comparison import assert_same_table, run_sql
from tests.support.outages import FailureInjector
from tests.support.records import at, may_date, values

LIVE_READING = {
    "message_id": "bigint",
    "received_at": "timestamp_ntz",
    **schemas.READING,
    "reason": "string",
}


class StreamCase(NamedTuple):
    """A job's reference SQL per output table, its source, and an expression splitting source rows into three files."""

    tables: dict[str, str]
    source: str = "sensor_messages"
    file_number: str = "hash(row_number() OVER ()) % 3"


IN_ORDER_FILE_INDEX = "ntile(3) OVER (ORDER BY message_id) - 1"
CASES = {
    "message_log": StreamCase({ingest.MESSAGE_LOG: ingest_sql.FILTER_TOPIC}),
    "telemetry_facts": StreamCase(
        {"fact_telemetry": streams_sql.STREAM_TELEMETRY_INGEST}
    ),
    "unique_readings": StreamCase(
        {
            ingest.UNIQUE_READINGS: f"SELECT device_id, reading_timestamp FROM {FIRST_ARRIVALS}"
        }
    ),
    "live_windows": StreamCase(
        {windows.LIVE_WINDOWS: streams_sql.STREAM_TELEMETRY_WINDOWS}
    ),
    "closing_windows": StreamCase(
        {
            windows.CLOSING_WINDOWS: streams_sql.STREAM_WINDOWS_WITH_CUTOFF,
            windows.LATE_READINGS: streams_sql.LATE_MESSAGES,
        }
    ),
    "reading_alerts": StreamCase(
        {alerts.ALERT_LOG: streams_sql.STREAM_COLD_CHAIN_ALERTS}
    ),
    "shipment_alerts": StreamCase(
        {alerts.SHIPMENT_ALERTS: streams_sql.STREAM_SHIPMENT_ALERTS}
    ),
    "incidents": StreamCase({alerts.INCIDENTS: streams_sql.STREAM_BREACH_INCIDENTS}),
    "device_status": StreamCase(
        {devices.DEVICE_STATUS: streams_sql.STREAM_DEVICE_STATUS}
    ),
    "silence_alerts": StreamCase(
        {devices.SILENT_DEVICES: streams_sql.SILENT_DEVICE_ALERTS}
    ),
    "live_anomalies": StreamCase(
        {anomalies.LIVE_ANOMALIES: streams_sql.STREAM_ZSCORE_ANOMALIES},
        file_number=IN_ORDER_FILE_INDEX,
    ),
    "live_kpis": StreamCase(
        {orders.LIVE_KPIS: streams_sql.STREAM_KPI_REFRESH}, "order_records"
    ),
    "supplier_history": StreamCase(
        {"supplier_history": dimensions_sql.SUPPLIER_HISTORY}, "supplier_feed"
    ),
}


def read_output(warehouse, table_name):
    return (
        read_log(warehouse, table_name)
        if Path(warehouse.log(table_name)).exists()
        else warehouse.read(table_name)
    )


@pytest.fixture(scope="module")
def fed_in_three_runs(request, spark, sample_dir, tmp_path_factory):
    """Map each selected job to a future of its warehouse after three runs, with repeated failures injected in the second."""

    def run_incrementally(job, landing_dir):
        case = CASES[job]
        warehouse = Warehouse.scratch(spark)
        (landing_dir / f"{case.source}.parquet").mkdir()
        for static_source in {"order_records", "wms_shipments"} - {case.source}:
            (landing_dir / f"{static_source}.parquet").symlink_to(
                f"{sample_dir}/{static_source}.parquet"
            )

        def run_stream():
            STREAMS[job](LandedStreams(warehouse, str(landing_dir))).awaitTermination()

        for file_index in range(3):
            rows = run_sql(
                sample_dir,
                f"SELECT * FROM {case.source} QUALIFY {case.file_number} = {file_index}",
            )
            pq.write_table(
                rows, landing_dir / f"{case.source}.parquet" / f"{file_index}.parquet"
            )
            if file_index == 1:
                failure_injector.retry(warehouse, run_stream)
            else:
                run_stream()
        return warehouse

    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with pytest.MonkeyPatch.context() as monkeypatch, ThreadPoolExecutor(
        max_workers=8
    ) as pool:
        failure_injector = FailureInjector(monkeypatch)
        return {
            job: pool.submit(run_incrementally, job, tmp_path_factory.mktemp(job))
            for job in jobs
        }


@pytest.mark.parametrize("job", STREAMS)
def test_stream_output_matches_batch_result(fed_in_three_runs, sample_dir, job):
    warehouse = fed_in_three_runs[job].result()
    for table_name, sql in CASES[job].tables.items():
        expected = run_sql(sample_dir, sql)
        assert expected.num_rows > 0
        assert_same_table(
            read_output(warehouse, table_name).select(*expected.column_names).toArrow(),
            expected,
        )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends a batch as one file and runs ``start_query`` on the landing directory to completion."""

    def append_and_process(batch_df, start_query):
        batch_df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/landed")
        start_query(
            spark.readStream.schema(batch_df.schema).parquet(f"{tmp_path}/landed")
        ).awaitTermination()

    return append_and_process


def build_on_time_readings(make, *minutes, **overrides):
    """Build readings whose arrival time equals their event time."""
    rows = [
        {"reading_timestamp": at(minute), "received_at": at(minute), **overrides}
        for minute in minutes
    ]
    return make.rows(
        LIVE_READING, *rows, device_id="D1", shipment_id="S1", temperature_c=9.0
    )


def test_late_reading_merges_incidents_and_resend_updates_max_temperature(
    make, warehouse, deliver
):
    def process_and_get_incidents(batch_df):
        deliver(batch_df, lambda readings: alerts.start_incidents(readings, warehouse))
        return values(
            warehouse.read(alerts.INCIDENTS),
            "started_at",
            "ended_at",
            "breach_times",
            "max_temperature_c",
        )

    assert process_and_get_incidents(build_on_time_readings(make, 0, 60)) == [
        (at(0), at(0), 1, 9.0),
        (at(60), at(60), 1, 9.0),
    ]
    assert process_and_get_incidents(build_on_time_readings(make, 30)) == [
        (at(0), at(60), 3, 9.0)
    ]
    assert process_and_get_incidents(
        build_on_time_readings(make, 60, temperature_c=20.0)
    ) == [(at(0), at(60), 3, 20.0)]


def test_live_kpis_drop_warehouse_with_no_remaining_orders(make, warehouse, deliver):
    for order_version in (
        {"warehouse_id": None},
        {"warehouse_id": "W2", "extracted_at": at(99_999), "quantity_shipped": 5},
    ):
        deliver(
            make.orders(order_version),
            lambda records: orders.start_live_kpis(records, warehouse),
        )
    assert values(
        warehouse.read(orders.LIVE_KPIS), "warehouse_id", "order_count", "fill_rate_pct"
    ) == [("W2", 1, 50.0)]


def test_running_stream_picks_up_new_shipments(make, warehouse, tmp_path):
    def append_to_source(source_name, df):
        df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/{source_name}.parquet")

    def build_breach_message(shipment_id):
        reading = {
            "device_id": "D1",
            "shipment_id": shipment_id,
            "timestamp": str(at(0)),
            "temperature_c": 9,
        }
        return make.messages(json.dumps(reading))

    append_to_source("order_records", make.orders({}))
    append_to_source("wms_shipments", make.shipments({}))
    append_to_source("sensor_messages", build_breach_message("S1"))
    query = LandedStreams(
        warehouse, str(tmp_path), interval="1 second"
    ).shipment_alerts()
    try:
        query.processAllAvailable()
        append_to_source(
            "wms_shipments", make.shipments({"shipment_id": "S2", "carrier_id": "C2"})
        )
        append_to_source("sensor_messages", build_breach_message("S2"))
        while sum(progress.numInputRows for progress in query.recentProgress) < 2:
            query.processAllAvailable()
    finally:
        query.stop()
    actual = values(
        warehouse.read(alerts.SHIPMENT_ALERTS),
        "shipment_id",
        "carrier_id",
        "customer_id",
    )
    assert actual == [("S1", "C1", "B1"), ("S2", "C2", "B1")]


def test_zscore_uses_earlier_message_ids_across_batches(make, warehouse, deliver):
    start_query = partial(anomalies.start_live_anomalies, warehouse=warehouse)
    batches = [
        {-(2**62): 1000.1, 0: 1000.1, 1: None},
        {7: 1000.1, 8: 1000.1, 9: 1000.1, 10: 1000.7, 2**62: 1001.7},
    ]
    for temperatures in batches:
        rows = [
            {"message_id": message_id, "temperature_c": value}
            for message_id, value in reversed(temperatures.items())
        ]
        deliver(make.rows(LIVE_READING, *rows, device_id="D1"), start_query)
    actual = values(
        warehouse.read(anomalies.LIVE_ANOMALIES),
        "message_id",
        "history_count",
        "z_score",
    )
    assert actual == [(2**62, 6, pytest.approx(1.5 / 0.05**0.5))]


def test_silence_alerts_fire_for_open_gaps_and_late_messages_split_or_retract_them(
    make, warehouse, deliver
):
    shipments = make.shipments(
        {}, {"shipment_id": "done", "actual_delivery": may_date(1)}
    )

    def process_and_get_alerts(batch_df):
        deliver(
            batch_df,
            lambda messages: devices.start_silence_alerts(
                messages, warehouse, lambda _: shipments
            ),
        )
        return values(
            warehouse.read(devices.SILENT_DEVICES), "last_heard_at", "alert_at"
        )

    assert (
        process_and_get_alerts(
            build_on_time_readings(make, -9, 21).union(
                build_on_time_readings(make, 0, 51, device_id="D2", shipment_id="done")
            )
        )
        == []
    )
    assert process_and_get_alerts(
        build_on_time_readings(make, 52, device_id="D2", shipment_id=None)
    ) == [(at(21), at(51))]
    assert process_and_get_alerts(
        build_on_time_readings(make, 120).union(
            build_on_time_readings(make, 900, reason="json")
        )
    ) == [(at(21), at(51)), (at(120), at(150))]
    assert process_and_get_alerts(build_on_time_readings(make, 52, 140)) == [
        (at(21), at(51)),
        (at(52), at(82)),
        (at(140), at(170)),
    ]
    assert process_and_get_alerts(build_on_time_readings(make, 30, 70, 95)) == [
        (at(140), at(170))
    ]


def test_running_stream_emits_silence_alert_without_new_input(
    spark, make, warehouse, tmp_path
):
    last_message = build_on_time_readings(
        make, 0, received_at=utc_now() - timedelta(minutes=29, seconds=50)
    )
    last_message.write.parquet(f"{tmp_path}/landed")
    messages = spark.readStream.schema(last_message.schema).parquet(
        f"{tmp_path}/landed"
    )
    query = devices.start_silence_alerts(
        messages, warehouse, lambda _: make.shipments({}), interval="1 second"
    )
    try:
        deadline = time.monotonic() + 120
        while (
            warehouse.table(devices.SILENT_DEVICES).is_empty()
            and time.monotonic() < deadline
        ):
            query.awaitTermination(0.5)
    finally:
        query.stop()
    assert values(warehouse.read(devices.SILENT_DEVICES), "device_id") == ["D1"]

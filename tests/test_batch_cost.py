"""Tests that small batches and incremental extracts scan about the same number of rows regardless of history size."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from quayline import execution
from quayline.functions.columns import alias_columns
from quayline.jobs import zones
from quayline.jobs.landed_files import LandedFiles
from quayline.storage import table as stored_tables
from quayline.storage.merge import merge, pending_merge
from quayline.storage.warehouse import Warehouse
from quayline.streaming.landed import STREAMS, LandedStreams
from tests.support.event_log import EventLog
from tests.support.records import BASE_TIME, at

HISTORY_SIZES = (3000, 30_000)
JOBS = [
    *(
        "telemetry_facts",
        "unique_readings",
        "live_windows",
        "closing_windows",
        "incidents",
    ),
    *("shipment_alerts", "silence_alerts", "device_status", "supplier_history"),
]
TIMESTAMP_EXPR = f"TIMESTAMP_NTZ '{BASE_TIME}' + id * INTERVAL 1 MINUTE"
READINGS_LAYOUT = stored_tables.TableLayout(
    ("device_id", "reading_timestamp"), time="reading_timestamp", key_fixes_time=True
)


def write_source_rows(ids_df, folder, *tables: str) -> None:
    """Append a row per id to each table, one minute apart. Each group of ten shares a device, shipment and supplier."""
    group_id = "format_string('%08d', id div 10)"
    reading = F.struct(
        *alias_columns(
            device_id=group_id,
            shipment_id=group_id,
            timestamp=f"string({TIMESTAMP_EXPR})",
            temperature_c="9",
        )
    )
    row_id = "format_string('%08d', id)"
    columns_by_table = {
        "sensor_messages": alias_columns(
            message_id="id",
            received_at=TIMESTAMP_EXPR,
            topic="'fleet/telemetry/x'",
            payload=F.to_json(reading).cast("binary"),
        ),
        "wms_shipments": alias_columns(
            shipment_id=row_id, order_id=row_id, last_updated=TIMESTAMP_EXPR
        ),
        "order_records": alias_columns(
            order_id=row_id, customer_id=row_id, extracted_at=TIMESTAMP_EXPR
        ),
        "supplier_feed": alias_columns(
            change_id="id",
            supplier_id=group_id,
            name=row_id,
            country="'DE'",
            changed_at=TIMESTAMP_EXPR,
        ),
    }
    for table in tables:
        ids_df.select(*columns_by_table[table]).write.mode("append").parquet(
            f"{folder}/{table}.parquet"
        )


@pytest.fixture(scope="module")
def with_history(
    spark, tmp_path_factory
) -> Iterator[dict[tuple[str, int], LandedStreams]]:
    """Run every job on a short and a long history. Page and file sizes are scaled down to match the test data."""

    def load_history(job: str, history_size: int, folder) -> LandedStreams:
        lookup_tables = (
            ["wms_shipments", "order_records"] if job.endswith("_alerts") else []
        )
        write_source_rows(
            spark.range(0, history_size, 1, 1),
            folder,
            get_source_table(job),
            *lookup_tables,
        )
        streams = LandedStreams(Warehouse.scratch(spark), str(folder))
        STREAMS[job](streams).awaitTermination()
        return streams

    with pytest.MonkeyPatch.context() as monkeypatch, ThreadPoolExecutor(
        max_workers=8
    ) as pool:
        monkeypatch.setattr(stored_tables, "PAGE_ROWS", 100)
        monkeypatch.setattr(stored_tables, "SMALL_FILE_ROWS", 200)
        cases = product(JOBS, HISTORY_SIZES)
        futures = {
            case: pool.submit(load_history, *case, tmp_path_factory.mktemp("landing"))
            for case in cases
        }
        yield {case: future.result() for case, future in futures.items()}


def get_source_table(job: str) -> str:
    return "supplier_feed" if job == "supplier_history" else "sensor_messages"


@pytest.mark.parametrize("job", JOBS)
def test_micro_batch_with_late_rows_does_not_scan_full_history(
    spark, with_history, tmp_path_factory, job
):
    def measure_rows_scanned(history_size: int) -> int:
        streams = with_history[job, history_size]
        new_df = spark.range(history_size, history_size + 30, 1, 1)
        late_df = spark.range(7, history_size, history_size // 3, 1)
        write_source_rows(
            new_df.union(late_df), streams.data_dir, get_source_table(job)
        )
        log = EventLog(spark, tmp_path_factory.mktemp("events"))
        STREAMS[job](streams).awaitTermination()
        return log.rows_scanned()

    short_history_scanned, long_history_scanned = map(
        measure_rows_scanned, HISTORY_SIZES
    )
    assert long_history_scanned < 1.5 * short_history_scanned + 1000


def test_incremental_extract_reads_only_new_files_and_file_at_bookmark(
    spark, warehouse, tmp_path, tmp_path_factory
):
    def run_extract() -> zones.PersistedExtract:
        extract = LandedFiles(
            warehouse, str(tmp_path / "a b"), "wms_shipments", "wms"
        ).land_increment("last_updated")
        zones.commit_bookmark(warehouse, extract)
        return extract

    write_source_rows(spark.range(0, 20_000, 1, 20), tmp_path / "a b", "wms_shipments")
    assert run_extract().rows_extracted == 20_000
    write_source_rows(
        spark.range(19_990, 20_100, 1, 1), tmp_path / "a b", "wms_shipments"
    )
    log = EventLog(spark, tmp_path_factory.mktemp("events"))
    second_run = run_extract()
    assert log.rows_scanned() < 2000
    assert (
        second_run.rows_extracted,
        second_run.rows_reread,
        second_run.next_bookmark,
    ) == (102, 2, at(20_099))

    files = LandedFiles(warehouse, str(tmp_path / "a b"), "wms_shipments", "wms")
    assert (
        files.land_increment(
            "last_updated", lookback=timedelta(minutes=1599)
        ).rows_extracted
        == 1610
    )


def create_readings_table(spark, folder, prefix: str, num_rows: int):
    """Write and read back ``num_rows`` readings, one minute apart, from ten devices whose ids start with ``prefix``."""
    columns = alias_columns(
        device_id=f"concat('{prefix}', id % 10)",
        reading_timestamp=TIMESTAMP_EXPR,
        value="id",
    )
    spark.range(0, num_rows, 1, 4).select(*columns).write.parquet(str(folder / prefix))
    return spark.read.parquet(str(folder / prefix))


def test_large_initial_batch_is_computed_once(spark, warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(execution, "SMALL_INPUT_BYTES", 0)
    batch_df = create_readings_table(spark, tmp_path, "logger", 5000)
    log = EventLog(spark, tmp_path)
    assert merge(warehouse.table("readings", READINGS_LAYOUT), batch_df) == 5000
    assert log.rows_scanned() == 5000


def test_large_merge_prunes_target_by_device_and_day(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    table = Warehouse.scratch(session).table("readings", READINGS_LAYOUT)
    history_size = 40_000
    history_df = create_readings_table(session, tmp_path, "logger", history_size)
    merge(table, history_df)
    updates_df = history_df.filter("value = 7").withColumn("value", F.lit(-7))
    batch_df = (
        create_readings_table(session, tmp_path, "tracker", history_size)
        .filter("value % 20 = 0")
        .union(updates_df)
    )
    log = EventLog(session, tmp_path)
    with pending_merge(table, batch_df) as pending:
        assert log.rows_shuffled() < history_size / 2
        assert pending.commit() == 2001
    assert (table.read().count(), table.read().filter("value = -7").count()) == (
        history_size + 2000,
        1,
    )

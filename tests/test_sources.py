"""Tests for the CSV, ERP and JDBC sources."""

import itertools
import math
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader, DataFrameWriter

from quayline import schemas
from quayline.sources import csv_files, erp
from quayline.sources.jdbc import JdbcTable
from tests.support.records import at, may_date, values

TELEMETRY_HEADER = "device_id,shipment_id,timestamp,temperature_c,humidity_pct,latitude,longitude,shock_g,battery_pct"


def test_csv_round_trip_preserves_special_characters(spark, make, tmp_path):
    tokens = [",", '"', "\\", "\n", "\r", " ", "\t", "#", "é", "\x00", "\ufeff", "null"]
    texts = [
        "".join(parts)
        for length in (1, 2, 3)
        for parts in itertools.product(tokens, repeat=length)
    ]
    orders = make.orders(
        *[
            {"order_id": text, "status": text, "unit_price": Decimal("0.0001")}
            for text in texts
        ]
    )
    csv_files.write_orders_csv(orders, f"{tmp_path}/orders")
    assert values(csv_files.read_orders_csv(spark, f"{tmp_path}/orders")) == values(
        orders, *schemas.ORDER
    )


def test_telemetry_csv_writes_utc_timestamps_and_nulls_as_empty_fields(
    spark, make, tmp_path
):
    dst_gap_timestamp = datetime(2022, 3, 13, 2, 30, 0, 250)
    readings = make.readings(
        {"shipment_id": "", "temperature_c": math.nan},
        {"reading_timestamp": dst_gap_timestamp, "temperature_c": -math.inf},
        dict.fromkeys(schemas.READING),
    )
    csv_files.write_telemetry_csv(readings.coalesce(1), f"{tmp_path}/readings")
    (file,) = (tmp_path / "readings").glob("*.csv")
    assert file.read_text().splitlines()[:2] == [
        TELEMETRY_HEADER,
        "D1,,2026-05-01 08:00:00,NaN,,,,,",
    ]
    reloaded_df = csv_files.read_telemetry_csv(spark, str(file))
    assert values(reloaded_df, "reading_timestamp", "shipment_id", "temperature_c") == [
        (None, None, None),
        (dst_gap_timestamp, "S1", -math.inf),
        (at(0), None, None),
    ]


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    header = ",".join([*reversed(TELEMETRY_HEADER.split(",")), "note"])
    (tmp_path / "readings.csv").write_text(
        f"\ufeff{header}\r\n90,,,,,4.5,2026-05-01T08:00:00,S1,D1,hello\r\n"
    )
    readings = csv_files.read_telemetry_csv(spark, str(tmp_path))
    assert values(readings) == [("D1", "S1", at(0), 4.5, None, None, None, None, 90.0)]


@pytest.mark.parametrize("multi_line", [True, False])
def test_reads_mixed_csv_formats_from_one_directory(spark, tmp_path, multi_line):
    lines = [
        "NA,S1,2026-05-01T08:00:00Z,NA,nan,NULL,N/A,,1",
        "D1,S1,2026-05-01 10:00:00+02:00, 4.5 ,,,,,2",
    ]
    (tmp_path / "one tool.csv").write_text("\n".join([TELEMETRY_HEADER, *lines]))
    reversed_header = ",".join(["", *reversed(TELEMETRY_HEADER.split(","))])
    (tmp_path / "another.csv").write_text(
        f"{reversed_header}\r\n0,3,,,,,,20260501T080000,S1,D2\r\n1,4,,,,,,NaT,S1,D3\r\n"
    )
    (tmp_path / "empty.csv").touch()
    readings = csv_files.read_telemetry_csv(spark, str(tmp_path), multi_line)
    assert values(
        readings, "battery_pct", "device_id", "reading_timestamp", "temperature_c"
    ) == [
        (1.0, "NA", at(0), None),
        (2.0, "D1", at(0), 4.5),
        (3.0, "D2", at(0), None),
        (4.0, "D3", None, None),
    ]


def test_missing_csv_column_raises(spark, tmp_path):
    (tmp_path / "orders.csv").write_text("order_id\nO1\n")
    with pytest.raises(ValueError, match="lack the columns"):
        csv_files.read_orders_csv(spark, str(tmp_path))


def test_csv_type_mismatch_raises(spark, tmp_path):
    (tmp_path / "readings.csv").write_text(
        f"{TELEMETRY_HEADER}\nD1,S1,2026-05-01 08:00:00,warm,,,,,\n"
    )
    with pytest.raises(
        PySparkException, match="temperature_c must be a double, not warm"
    ):
        csv_files.read_telemetry_csv(spark, str(tmp_path)).collect()


def test_erp_extract_filters_by_inclusive_start_date_and_truncates_quantities(make):
    erp_df = make.rows(
        schemas.ERP_ORDER,
        {"vbeln": 1, "erdat": may_date(1)},
        {"vbeln": 2, "erdat": may_date(2), "kwmeng": Decimal("2.999")},
        {"vbeln": 3, "erdat": may_date(3), "lmeng": Decimal("-1.5")},
    )
    orders = erp.orders_created_since(erp_df, may_date(2))
    assert values(orders, "order_id", "quantity_ordered", "quantity_shipped") == [
        ("2", 2, 0),
        ("3", None, -1),
    ]


def test_jdbc_read_derives_partition_bounds_from_filtered_rows(
    spark, make, monkeypatch
):
    source_df = make.table(
        "VBELN int, ERDAT date",
        [(1, may_date(1)), (50, may_date(2)), (90, may_date(3))],
    )
    load_calls = []
    monkeypatch.setattr(
        DataFrameReader,
        "load",
        lambda _, **options: load_calls.append(options) or source_df,
    )

    df = JdbcTable("jdbc:example:erp", "orders", split_by="vbeln", connections=4).read(
        spark, "erdat", may_date(2)
    )

    assert values(df, "vbeln") == [50, 90]
    partition_options = {
        "partitionColumn": "vbeln",
        "lowerBound": "50",
        "upperBound": "90",
        "numPartitions": "4",
    }
    assert partition_options.items() <= load_calls[-1].items()


def test_jdbc_write_appends_and_returns_row_count(spark, monkeypatch):
    save_calls = []
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda _, **options: save_calls.append(options)
    )
    # Dummy password, used only in this test.
    target = JdbcTable(
        "jdbc:example:marts", "fact_order", options={"password": "not-a-secret"}
    )
    assert target.append(spark.range(3)) == 3
    assert target.append(spark.range(0)) == 0
    assert [(call["format"], call["mode"], call["dbtable"]) for call in save_calls] == [
        ("jdbc", "append", "fact_order")
    ]
    assert "not-a-secret" not in repr(target)

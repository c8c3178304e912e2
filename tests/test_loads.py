"""Tests for dimension and fact loads: bookmarks, zones, late-arriving data, replays and retries."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

from quayline import schemas
from quayline.jobs import dimension_loads, fact_loads, late_dimensions, zones
from quayline.jobs.dimension_loads import CARRIERS, SUPPLIERS
from quayline.jobs.kpi_snapshots import METRICS, publish_snapshot
from quayline.operators.validation import ORDER_RULES
from quayline.sources.landing import stream_table
from quayline.streaming.ingest import ingest_available_messages
from tests.support.outages import FailureInjector
from tests.support.records import at, may_date, values

AS_OF = date(2026, 6, 1)


def load_orders(warehouse, records, run_id):
    extract = zones.Extract("exports", run_id, records)
    return fact_loads.load_order_records(warehouse, extract, warehouse.dimensions())


def test_scd2_load_recovers_from_failures_and_is_idempotent(
    make, warehouse, monkeypatch
):
    dimension_loads.seed_dimension(
        warehouse, "dim_supplier", make.supplier_versions({})
    )
    feed = make.supplier_changes(
        {"name": "Birch"}, {"supplier_id": "V2"}, {"supplier_id": None}
    )

    assert FailureInjector(monkeypatch).retry(
        warehouse, lambda: dimension_loads.load_type2(warehouse, SUPPLIERS, feed, AS_OF)
    )

    loaded = warehouse.read("dim_supplier")
    expected = [("V1", "Alder", False), ("V1", "Birch", True), ("V2", "Alder", True)]
    assert values(loaded, "supplier_id", "name", "is_current") == expected
    assert values(
        warehouse.table("dim_supplier", zone="quarantine").read(), "reason"
    ) == ["supplier_id"]
    counts = dimension_loads.load_type2(warehouse, SUPPLIERS, feed, AS_OF)
    assert counts == {"new_records": 0, "expiring_records": 0, "unchanged_records": 2}
    assert values(warehouse.read("dim_supplier")) == values(loaded)


def test_scd1_load_upserts_carriers_and_preserves_surrogate_keys(make, warehouse):
    existing = make.table(
        schemas.to_ddl(schemas.DIM_CARRIER), [(7, "C1", "Old", "EXPRESS")]
    )
    dimension_loads.seed_dimension(warehouse, "dim_carrier", existing)
    changes = [{"entity_id": "C1"}, {"entity_id": "C2"}]
    feed = make.rows(
        schemas.MASTER_CHANGE, *changes, entity="carrier", name="New", changed_at=at(0)
    )
    assert [
        dimension_loads.load_type1(warehouse, CARRIERS, feed, AS_OF) for _ in range(2)
    ] == [2, 0]
    assert values(warehouse.read("dim_carrier"))[0] == (7, "C1", "New", None)


def test_incremental_load_recovers_from_failure_after_any_step(
    make, warehouse, monkeypatch
):
    def load(*rows):
        extract = zones.land_increment(
            warehouse, "wms", make.shipments(*rows), "last_updated"
        )
        return fact_loads.load_shipments(
            warehouse, extract, make.orders({}), warehouse.dimensions()
        )

    delivered = {"actual_delivery": may_date(4), "last_updated": at(60)}
    second_batch = [
        {},
        delivered,
        {"shipment_id": "S2", "last_updated": at(30)},
        {"shipment_id": "S3", "carrier_id": None},
    ]
    load({})

    def load_second_batch():
        if warehouse.bookmark("wms").get() == at(0):
            load(*second_batch)

    assert FailureInjector(monkeypatch).retry(warehouse, load_second_batch) >= 5

    assert values(warehouse.read("fact_shipment"), "shipment_id", "is_on_time") == [
        ("S1", True),
        ("S2", None),
    ]
    assert warehouse.bookmark("wms").get() == at(60)
    zone_counts = {
        zone: warehouse.table("wms", zone=zone).read().count()
        for zone in ("raw", "curated", "quarantine")
    }
    assert zone_counts == {"raw": 5, "curated": 4, "quarantine": 1}
    report = load(*second_batch)
    assert (report.rows_extracted, report.rows_written) == (1, 0)


def test_lookback_extracts_late_arriving_rows_older_than_bookmark(make, warehouse):
    warehouse.bookmark("wms").advance(at(60))
    source = make.shipments({"last_updated": at(-120)}, {"last_updated": at(30)})
    assert (
        zones.land_increment(warehouse, "wms", source, "last_updated").rows_extracted
        == 0
    )
    extract = zones.land_increment(
        warehouse, "wms", source, "last_updated", lookback=timedelta(hours=1)
    )
    assert (extract.rows_extracted, extract.rows_reread, extract.next_bookmark) == (
        1,
        1,
        at(60),
    )


def test_stale_exports_and_erp_rows_do_not_overwrite_newer_orders(make, warehouse):
    invalid_update = {
        "order_id": "1",
        "quantity_ordered": 0,
        "extracted_at": datetime(2026, 5, 9),
    }
    report = load_orders(
        warehouse, make.orders({"order_id": " 1"}, invalid_update), "first"
    )
    assert (report.rows_rejected, report.rows_written) == (1, 1)
    assert report.failed_gates == [
        "exports",
        "product_sk",
        "supplier_sk",
        "warehouse_sk",
    ]

    stale_export = make.orders(
        {"order_id": "1", "status": "PICKING", "extracted_at": datetime(2026, 5, 2)}
    )
    assert load_orders(warehouse, stale_export, "late").rows_written == 0
    erp_rows = make.table(
        schemas.to_ddl(schemas.ERP_ORDER),
        [
            (
                order_id,
                "B1",
                "V1",
                "W1",
                "M1",
                Decimal(1),
                None,
                Decimal(1),
                None,
                may_date(1),
                may_date(5),
            )
            for order_id in (1, 2)
        ],
    )
    fact_loads.load_erp_orders(
        warehouse,
        zones.land_batch(warehouse, "erp", erp_rows, "all"),
        warehouse.dimensions(),
    )

    assert values(warehouse.read("fact_order"), "order_id", "status") == [
        ("1", "DELIVERED"),
        ("2", "PENDING"),
    ]


def test_logger_reading_overrides_streamed_reading_with_same_timestamp(
    spark, make, warehouse, tmp_path
):
    payloads = [
        json.dumps(
            {"device_id": "D1", "timestamp": str(at(minute)), "temperature_c": 9}
        )
        for minute in (0, 1, 1)
    ]
    make.messages(*payloads, "not a reading").write.parquet(
        f"{tmp_path}/sensor_messages.parquet"
    )
    assert ingest_available_messages(
        stream_table(spark, str(tmp_path), "sensor_messages"), warehouse
    ) == (3, 1, 2)

    logger_readings = make.temperatures([(0, 8.0004), (0, 3.0), (2, 1e9)])
    extracts = [
        zones.Extract("loggers", run_id, logger_readings)
        for run_id in ("first", "again")
    ]
    reports = [
        fact_loads.load_logger_readings(warehouse, extract) for extract in extracts
    ]

    assert [report.rows_written for report in reports] == [2, 0]
    facts = values(
        warehouse.read("fact_telemetry"),
        "reading_timestamp",
        "temperature_c",
        "is_cold_chain_breach",
    )
    assert facts == [
        (at(0), Decimal(8), True),
        (at(1), Decimal(9), True),
        (at(2), None, True),
    ]


def test_late_arriving_supplier_backfills_order_surrogate_keys(make, warehouse):
    load_orders(
        warehouse, make.orders({}, {"order_id": "O2", "supplier_id": "never"}), "first"
    )
    feed = make.supplier_changes({})
    facts = warehouse.table("fact_order")
    for expected in (1, 0):
        assert (
            late_dimensions.add_late_members(warehouse, SUPPLIERS, feed, AS_OF)
            == expected
        )
        assert late_dimensions.rekey_order_facts(warehouse)["dim_supplier"] == expected
    (supplier_sk,) = values(warehouse.read("dim_supplier"), "supplier_sk")
    assert values(facts.read(), "order_id", "supplier_sk") == [
        ("O1", supplier_sk),
        ("O2", None),
    ]


def test_reloading_corrected_day_clears_its_quarantined_rows(make, warehouse):
    other_day = {"extracted_at": datetime(2026, 5, 7)}
    zones.land_by_day(
        warehouse,
        "exports",
        make.orders({"status": "?"}, other_day),
        "extracted_at",
        ORDER_RULES,
    )
    assert values(zones.count_daily_rows(warehouse, "exports")) == [
        (may_date(6), 1, 0, 1),
        (may_date(7), 1, 1, 0),
    ]
    zones.land_by_day(
        warehouse, "exports", make.orders({}, {}), "extracted_at", ORDER_RULES
    )
    assert values(zones.count_daily_rows(warehouse, "exports")) == [
        (may_date(6), 2, 2, 0),
        (may_date(7), 1, 1, 0),
    ]


def test_republishing_overwrites_snapshot_for_same_date(make, warehouse):
    for day, shipped in ((may_date(6), 5), (may_date(7), 5), (may_date(7), 8)):
        publish_snapshot(warehouse, make.orders({"quantity_shipped": shipped}), day)
    fill_rates = warehouse.read(METRICS).filter("metric = 'fill_rate_pct'")
    assert values(fill_rates, "as_of", "value") == [
        (may_date(6), 50.0),
        (may_date(7), 80.0),
    ]


def test_weather_load_deduplicates_snapshots_in_curated_zone(make, warehouse):
    body = json.dumps(
        {
            "main": {"temp": 4, "humidity": 50},
            "wind": {"speed": 1},
            "weather": [{"main": "Rain"}],
        }
    )
    response = {
        "location_id": "10001",
        "lat": 0.0,
        "lon": 0.0,
        "fetched_at": at(0),
        "http_status": 200,
        "body": body,
    }
    responses = make.rows(schemas.WEATHER_RESPONSE, response, response)
    fact_loads.load_weather(
        warehouse, zones.land_batch(warehouse, "weather", responses, "all")
    )
    assert values(warehouse.table("weather", zone="curated").read()) == [
        ("10001", at(0), 4.0, 50.0, 3.6, "Rain", 0.0)
    ]

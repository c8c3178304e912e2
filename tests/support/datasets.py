"""Edge-case and empty copies of the source tables. The corruption in the edge-case copy is synthetic."""

from pathlib import Path

import duckdb

from quayline.schemas import SOURCE_TABLES

# These columns are never null. Their hash selects the rows to corrupt, so duplicate rows stay identical.
IDENTITY_COLUMNS = {
    "order_records": ("order_id", "extracted_at"),
    "erp_orders": ("vbeln", "erdat"),
    "wms_shipments": ("shipment_id", "last_updated"),
    "carrier_events": ("event_id", "received_at"),
    "sensor_readings": ("file_row_number",),
    "sensor_messages": ("message_id", "topic", "payload", "received_at"),
    "weather_responses": ("location_id", "fetched_at", "lat", "lon"),
    "supplier_feed": ("change_id", "changed_at"),
    "master_feed": ("change_id", "changed_at", "entity"),
    "dim_supplier": ("supplier_sk", "supplier_id", "effective_from", "is_current"),
    "dim_warehouse": ("warehouse_sk", "warehouse_id", "effective_from", "is_current"),
    "dim_product": ("product_sk", "product_id", "effective_from", "is_current"),
    "dim_carrier": ("carrier_sk", "carrier_id"),
}

# Timestamps spanning the hour that daylight saving time skips in the test time zone.
_DST_GAP_TIMESTAMP = "TIMESTAMP '2022-03-13 01:30:00' + to_microseconds((file_row_number * 7919 % 9000) * 999983)"
_VALIDITY_CORRUPTIONS = {
    "effective_from": [(15, "TIMESTAMP '2021-12-01'")],
    "effective_to": [(10, "TIMESTAMP '2021-07-20'"), (10, "TIMESTAMP '2022-03-01'")],
}

# (percentage of rows, replacement SQL expression) pairs, by table and column.
CORRUPTION_RULES = {
    "order_records": {
        "supplier_id": [(33, "'V0000000'"), (2, "''")],
        "warehouse_id": [(33, "'W0000000'"), (2, "''")],
        "product_id": [(33, "'M0000000'"), (2, "''")],
        "customer_id": [(2, "'#a,\"b\"' || chr(13) || '\\' || chr(10)")],
        "quantity_ordered": [(1, "5000000000"), (1, "-7")],
        "quantity_shipped": [(2, "9223372036854775807")],
        "order_date": [(1, "DATE '2019-12-31'"), (1, "DATE '2022-08-15'")],
        "actual_delivery": [(1, "DATE '1985-01-21'"), (1, "DATE '2027-12-31'")],
    },
    "erp_orders": {
        "matnr": [(33, "'M0000000'")],
        "kwmeng": [(2, "999999999999.999")],
        "lmeng": [(5, "-0.5")],
    },
    "wms_shipments": {
        "order_id": [(33, "'SO0000000007'")],
        "carrier_id": [(33, "'C000'")],
        "origin_warehouse": [(33, "'W0000000'")],
        "shipped_at": [(3, "TIMESTAMP '2022-03-13 02:30:00.25'")],
        "weight_kg": [(2, "99999999999999.9999")],
        "tracking_number": [(15, "'UNKNOWN'"), (2, "'TK000000000000'")],
    },
    "carrier_events": {
        "carrier_id": [(33, "'C000'")],
        "tracking_number": [(33, "'TK000000000000'"), (10, "'UNKNOWN'")],
        "event_at": [(10, "TIMESTAMP '2022-05-03'")],
    },
    "sensor_readings": {
        "device_id": [(33, "'LG0000000'"), (1, "''"), (1, "repeat('long', 20)")],
        "shipment_id": [(33, "'SH0000000000'")],
        "reading_timestamp": [(1, _DST_GAP_TIMESTAMP)],
        "temperature_c": [
            (1, "'inf'"),
            (1, "'-inf'"),
            (1, "'nan'"),
            (1, "12345.678"),
            (20, "8.0005"),
        ],
        "humidity_pct": [(1, "'inf'"), (1, "999.995")],
    },
    "supplier_feed": {
        "supplier_id": [(33, "'V0000000'")],
        "changed_at": [(20, "TIMESTAMP '2022-06-10'")],
    },
    "dim_supplier": {"supplier_id": [(33, "'V0000000'")], **_VALIDITY_CORRUPTIONS},
    "dim_warehouse": {"warehouse_id": [(33, "'W0000000'")], **_VALIDITY_CORRUPTIONS},
    "dim_product": {"product_id": [(33, "'M0000000'")], **_VALIDITY_CORRUPTIONS},
}


def write_edge_case_copy(source_dir: str, target_dir: Path) -> str:
    """Copy the tables, injecting nulls, extreme values, duplicates, and skewed keys that hold a third of the rows."""
    with duckdb.connect() as connection:
        for table, columns in SOURCE_TABLES.items():
            source = connection.read_parquet(
                f"{source_dir}/{table}.parquet", file_row_number=True
            )
            corrupted = source.project(
                ", ".join(_corrupt_column_sql(table, column) for column in columns)
            )
            if table in (
                "order_records",
                "wms_shipments",
                "sensor_readings",
                "weather_responses",
            ):
                duplicates = corrupted.limit(1, offset=11).cross(
                    connection.sql("FROM range(300)")
                )
                corrupted = corrupted.union(duplicates.project(", ".join(columns)))
            corrupted.write_parquet(f"{target_dir}/{table}.parquet")
    return str(target_dir)


def write_empty_copy(source_dir: str, target_dir: Path) -> str:
    """Write an empty copy of each source table, preserving its schema."""
    with duckdb.connect() as connection:
        for table in SOURCE_TABLES:
            connection.read_parquet(f"{source_dir}/{table}.parquet").limit(
                0
            ).write_parquet(f"{target_dir}/{table}.parquet")
    return str(target_dir)


def _corrupt_column_sql(table: str, column: str) -> str:
    replacements = [
        *CORRUPTION_RULES.get(table, {}).get(column, []),
        (0 if column in IDENTITY_COLUMNS[table] else 3, "NULL"),
    ]
    hash_bucket = f"md5_number(concat_ws('|', {', '.join(IDENTITY_COLUMNS[table])}, '{column}')) % 100"
    cases, cumulative_percent = [], 0
    for percent, value in replacements:
        cumulative_percent += percent
        cases.append(
            f"WHEN {hash_bucket} < {cumulative_percent} THEN cast_to_type({value}, {column})"
        )
    return f"CASE {' '.join(cases)} ELSE {column} END AS {column}"

"""Plans for loading fact tables and landing zones, and for previewing facts without writing them."""

from collections.abc import Iterator, Sequence
from datetime import date, datetime, timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline import schemas
from quayline.execution import run_concurrently, create_small_dataframe
from quayline.functions.columns import alias_columns
from quayline.functions.times import day_of, utc_literal
from quayline.jobs import carrier_tracking, fact_loads, fulfillment, zones
from quayline.jobs.dimension_loads import MASTER_DATA, seed_dimension
from quayline.jobs.landed_files import LandedFiles
from quayline.jobs.refresh import Refresh, count_table_rows
from quayline.jobs.source_list import read_source_list
from quayline.operators import facts
from quayline.operators.joins import union_all
from quayline.operators.merge import classify_batch
from quayline.operators.precedence import (
    get_latest_orders,
    get_latest_shipments,
    prefer_greatest,
)
from quayline.operators.tracking import has_placeholder_number
from quayline.operators.validation import ORDER_RULES, READING_RULES, normalize
from quayline.plans import inputs
from quayline.plans.inputs import AS_OF, LAST_MONTH_START
from quayline.sources.incremental import rows_before, rows_since
from quayline.sources.landing import read_dimensions, read_table
from quayline.storage.merge import merge, upsert
from quayline.storage.table import TableLayout
from quayline.storage.warehouse import Warehouse

# Arrival timestamp column for each source table.
_ARRIVAL_TIME_COLUMNS = {
    "order_records": "extracted_at",
    "wms_shipments": "last_updated",
    "carrier_events": "received_at",
    "sensor_readings": "reading_timestamp",
}


def load_erp_orders(
    spark: SparkSession, data_dir: str, steps: Sequence[date] = (LAST_MONTH_START,)
) -> DataFrame:
    """Load ERP orders incrementally, in batches split at ``steps``, and return ``fact_order``."""
    warehouse = Warehouse.scratch(spark)
    source_df = read_table(spark, data_dir, "erp_orders")
    dimensions = read_dimensions(spark, data_dir)
    for until in [*steps, None]:
        extract = zones.land_increment(
            warehouse, "erp_orders", rows_before(source_df, "erdat", until), "erdat"
        )
        fact_loads.load_erp_orders(warehouse, extract, dimensions)
    return warehouse.read("fact_order")


def load_order_records(
    spark: SparkSession, data_dir: str, steps: Sequence[date] = (LAST_MONTH_START,)
) -> DataFrame:
    """Load order exports in batches split at ``steps`` and return ``fact_order``."""
    warehouse = Warehouse.scratch(spark)
    dimensions = read_dimensions(spark, data_dir)
    files = LandedFiles(warehouse, data_dir, "order_records", "order_exports")
    for since, until in pairwise([None, *steps, None]):
        batch = files.between("extracted_at", since, until)
        extract = zones.Extract("order_exports", f"from-{since or 'start'}", batch)
        fact_loads.load_order_records(warehouse, extract, dimensions)
    return warehouse.read("fact_order")


def load_wms_shipments(
    spark: SparkSession, data_dir: str, steps: Sequence[date] = (LAST_MONTH_START,)
) -> DataFrame:
    """Load shipment updates incrementally, in batches split at ``steps``, and return ``fact_shipment``."""
    warehouse = Warehouse.scratch(spark)
    dimensions = read_dimensions(spark, data_dir)
    files = LandedFiles(warehouse, data_dir, "wms_shipments", "shipments")
    for until in [*steps, None]:
        extract = files.land_increment("last_updated", before=until)
        fact_loads.load_shipments(
            warehouse, extract, read_table(spark, data_dir, "order_records"), dimensions
        )
    return warehouse.read("fact_shipment")


def load_sensor_readings(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Load the logger readings ``deliveries`` times to simulate redelivery, and return ``fact_telemetry``."""
    warehouse = Warehouse.scratch(spark)
    source_df = read_table(spark, data_dir, "sensor_readings")
    for delivery in range(1, deliveries + 1):
        extract = zones.Extract("logger_readings", f"delivery-{delivery}", source_df)
        fact_loads.load_logger_readings(warehouse, extract)
    return warehouse.read("fact_telemetry")


def load_weather(
    spark: SparkSession, data_dir: str, steps: Sequence[date] = (LAST_MONTH_START,)
) -> DataFrame:
    """Load weather responses incrementally, in batches split at ``steps``, and return ``fact_weather``."""
    warehouse = Warehouse.scratch(spark)
    files = LandedFiles(warehouse, data_dir, "weather_responses", "weather")
    for until in [*steps, None]:
        fact_loads.load_weather(
            warehouse, files.land_increment("fetched_at", before=until)
        )
    return warehouse.read("fact_weather")


def load_carrier_tracking(
    spark: SparkSession, data_dir: str, steps: Sequence[date] = (LAST_MONTH_START,)
) -> DataFrame:
    """Load shipments and carrier events in batches split at ``steps`` and return the enriched shipments."""
    warehouse = Warehouse.scratch(spark)
    carriers = read_table(spark, data_dir, "dim_carrier")
    for run_id, batches in _iter_batches(
        warehouse, data_dir, ["carrier_events", "wms_shipments"], steps
    ):
        carrier_tracking.load_tracking_events(warehouse, *batches, carriers, run_id)
    tracked_shipments = warehouse.read(carrier_tracking.TRACKED_SHIPMENTS).drop(
        "source_id"
    )
    return tracked_shipments.withColumn(
        "has_placeholder_number", has_placeholder_number()
    )


def load_order_fulfillment(
    spark: SparkSession, data_dir: str, steps: Sequence[date] = (LAST_MONTH_START,)
) -> DataFrame:
    """Track each order from placement to delivery using four sources, loaded in batches split at ``steps``."""
    warehouse = Warehouse.scratch(spark)
    for run_id, batches in _iter_batches(
        warehouse, data_dir, fulfillment.SourceRows._fields, steps
    ):
        fulfillment.load_fulfillment(
            warehouse, fulfillment.SourceRows(*batches), run_id
        )
    return warehouse.read(fulfillment.FULFILLMENT)


def refresh_star_schema(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Load all nine tables from the default source list, and count their rows and unresolved facts."""
    warehouse = Warehouse.scratch(spark)
    Refresh(warehouse, data_dir, datetime.fromisoformat(as_of.isoformat())).run(
        read_source_list()
    )
    return count_table_rows(warehouse)


def create_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the nine tables, seed the dimensions from landed data, and return row counts per table."""
    warehouse = Warehouse.scratch(spark)
    warehouse.create_star_schema()
    seed_tasks = [
        partial(seed_dimension, warehouse, name, read_table(spark, data_dir, name))
        for name in MASTER_DATA
    ]
    run_concurrently(spark, *seed_tasks)
    return count_table_rows(warehouse).drop("unresolved_rows")


def raw_to_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the order exports by day, reload the latest day, and count each day's rows in the three zones."""
    warehouse = Warehouse.scratch(spark)
    exports = read_table(spark, data_dir, "order_records")
    load_dates = zones.land_by_day(
        warehouse, "order_exports", exports, "extracted_at", ORDER_RULES
    )
    if load_dates:
        latest_exports = exports.filter(day_of("extracted_at") == max(load_dates))
        zones.land_by_day(
            warehouse, "order_exports", latest_exports, "extracted_at", ORDER_RULES
        )
    return zones.count_daily_rows(warehouse, "order_exports")


def write_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the weather facts to ``fact_weather`` in one call and return the reported and stored row counts."""
    warehouse = Warehouse.scratch(spark)
    rows_written = warehouse.table("fact_weather").append(fact_weather(spark, data_dir))
    return warehouse.read("fact_weather").agg(
        *alias_columns(rows_written=f"{rows_written}L", table_rows="count(*)")
    )


def write_fact_append(
    spark: SparkSession, data_dir: str, cut: date = inputs.SECOND_HALF_START
) -> DataFrame:
    """Append readings before ``cut``, an empty batch, then the rest to one table. Return row counts per append."""
    warehouse = Warehouse.scratch(spark)
    readings = read_table(spark, data_dir, "sensor_readings")
    is_before_cutoff = (F.col("reading_timestamp") < utc_literal(cut)).eqNullSafe(True)
    batches = [
        ("readings", is_before_cutoff),
        ("readings", F.lit(False)),
        ("READINGS", ~is_before_cutoff),
    ]
    append_stats = []
    for call_number, (table_name, predicate) in enumerate(batches, start=1):
        rows_written = warehouse.table(table_name).append(readings.filter(predicate))
        append_stats.append(
            (call_number, rows_written, warehouse.read("readings").count())
        )
    return create_small_dataframe(
        spark, append_stats, "call_number int, rows_written bigint, table_rows bigint"
    )


def clustered_fact_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write orders clustered by order date and readings by timestamp. Return daily row and distinct ID counts."""
    warehouse = Warehouse.scratch(spark)

    def write_and_count(
        dataset: str, source_table: str, time_column: str, id_column: str
    ) -> DataFrame:
        table = warehouse.table(dataset, TableLayout(time=time_column))
        table.append(read_table(spark, data_dir, source_table))
        return (
            table.read()
            .groupBy(
                *alias_columns(dataset=F.lit(dataset), data_date=f"date({time_column})")
            )
            .agg(
                *alias_columns(
                    row_count="count(*)", distinct_ids=f"count(DISTINCT {id_column})"
                )
            )
        )

    write_orders = partial(
        write_and_count, "orders", "order_records", "order_date", "order_id"
    )
    write_telemetry = partial(
        write_and_count,
        "telemetry",
        "sensor_readings",
        "reading_timestamp",
        "device_id",
    )
    return union_all(run_concurrently(spark, write_orders, write_telemetry))


def upsert_fact(
    spark: SparkSession,
    data_dir: str,
    cut: date = LAST_MONTH_START,
    overlap_days: int = 7,
) -> DataFrame:
    """Write the shipments as of ``cut``, merge an overlapping batch, and return each row with its merge action."""
    updates = read_table(spark, data_dir, "wms_shipments")
    layout = TableLayout(
        ("shipment_id",), prefer_greatest("last_updated"), time="shipped_at"
    )
    table = Warehouse.scratch(spark).table("shipments", layout)
    upsert(table, rows_before(updates, "last_updated", cut))
    batch = get_latest_shipments(
        rows_since(updates, "last_updated", cut - timedelta(days=overlap_days))
    )
    actions = classify_batch(batch, table.read(), layout.keys, layout.rule).select(
        "shipment_id", "merge_action"
    )
    merge(table, batch)
    return (
        table.read()
        .join(actions, "shipment_id", "left")
        .fillna({"merge_action": "untouched"})
    )


def fact_order(
    spark: SparkSession, data_dir: str, loaded_at: date = AS_OF
) -> DataFrame:
    """Build facts from the latest order records, with dimension versions as of the order date. Nothing is written."""
    records = read_table(spark, data_dir, "order_records")
    facts_df = facts.build_order_facts(
        get_latest_orders(records),
        read_dimensions(spark, data_dir),
        loaded_at,
        key_source=records,
    )
    return facts_df.select(*schemas.FACT_ORDER)


def fact_shipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build facts from the latest shipment records, with flags and dimension keys. Nothing is written."""
    records = read_table(spark, data_dir, "wms_shipments")
    orders = inputs.orders(spark, data_dir)
    facts_df = facts.build_shipment_facts(
        get_latest_shipments(records), orders, read_dimensions(spark, data_dir), records
    )
    return facts_df.select(*schemas.FACT_SHIPMENT)


def fact_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build facts from the logger readings, deduplicated by device and timestamp. Nothing is written."""
    readings = facts.deduplicate_logger_readings(
        normalize(inputs.readings(spark, data_dir), READING_RULES)
    )
    return facts.telemetry_facts(readings).select(*schemas.FACT_TELEMETRY)


def fact_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build facts from the weather snapshots. Nothing is written."""
    return facts.weather_facts(inputs.load_weather_snapshots(spark, data_dir)).select(
        *schemas.FACT_WEATHER
    )


def _iter_batches(
    warehouse: Warehouse, data_dir: str, tables: Sequence[str], steps: Sequence[date]
) -> Iterator[tuple[str, list[DataFrame]]]:
    """Yield a run ID and one batch per table for each arrival-time interval delimited by ``steps``."""
    files = {table: LandedFiles(warehouse, data_dir, table, table) for table in tables}
    for since, until in pairwise([None, *steps, None]):
        read_tasks = [
            partial(files[table].between, _ARRIVAL_TIME_COLUMNS[table], since, until)
            for table in tables
        ]
        yield f"from-{since or 'start'}", run_concurrently(warehouse.spark, *read_tasks)

"""Plans for maintaining dimension tables and previewing the changes a load would make."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.execution import materialize, run_concurrently
from quayline.functions.columns import alias_columns
from quayline.jobs import dimension_loads, late_dimensions
from quayline.jobs.dimension_loads import (
    CARRIERS,
    PRODUCTS,
    SUPPLIERS,
    WAREHOUSES,
    MasterData,
)
from quayline.operators import dimensions
from quayline.operators.joins import lookup_join, union_all
from quayline.operators.kpis import ORDER_DATES
from quayline.operators.precedence import get_latest_orders
from quayline.operators.validation import filter_valid_records
from quayline.plans.inputs import AS_OF
from quayline.schemas import VALIDITY_COLUMNS
from quayline.sources.landing import read_table
from quayline.storage.merge import merge
from quayline.storage.table import TableLayout
from quayline.storage.warehouse import Warehouse


def load_dim_supplier(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Apply the supplier feed to a scratch copy of the supplier dimension and return all its versions."""
    return _load_dimension(spark, data_dir, SUPPLIERS, "supplier_feed", as_of)


def load_dim_warehouse(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Apply the master records to a scratch copy of the warehouse dimension and return all its versions."""
    return _load_dimension(spark, data_dir, WAREHOUSES, "master_feed", as_of)


def load_dim_product(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Apply the master records to a scratch copy of the product dimension and return all its versions."""
    return _load_dimension(spark, data_dir, PRODUCTS, "master_feed", as_of)


def load_dim_carrier(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Upsert the master records into a scratch copy of the carrier dimension (SCD Type 1, no history)."""
    return _load_dimension(spark, data_dir, CARRIERS, "master_feed", as_of)


def load_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the calendar dimension, with weekend and US holiday flags, for all years covered by the orders."""
    warehouse = Warehouse.scratch(spark)
    dimension_loads.load_calendar(
        warehouse, read_table(spark, data_dir, "order_records")
    )
    return warehouse.read("dim_time")


def scd2_initial_load(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Load the supplier feed into an empty dimension, inserting the first version of each supplier."""
    warehouse = Warehouse.scratch(spark)
    dimension_loads.load_type2(
        warehouse, SUPPLIERS, read_table(spark, data_dir, "supplier_feed"), as_of
    )
    return warehouse.read(SUPPLIERS.table)


def dim_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the carrier dimension with the master records applied, without writing it."""
    incoming = CARRIERS.incoming(read_table(spark, data_dir, "master_feed"))
    return dimensions.apply_scd1(
        incoming, read_table(spark, data_dir, "dim_carrier"), "carrier_id", "carrier_sk"
    )


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calendar dimension for all years covered by the orders, without writing it."""
    return dimensions.build_calendar_dimension(
        read_table(spark, data_dir, "order_records"), ORDER_DATES
    )


def scd2_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current supplier versions."""
    return dimensions.get_current_versions(read_table(spark, data_dir, "dim_supplier"))


def scd2_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each supplier in the feed as new, changed or unchanged."""
    return dimensions.classify_changes(
        *_read_supplier_inputs(spark, data_dir), SUPPLIERS.key, SUPPLIERS.tracked
    )


def scd2_diff(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    tracked: Sequence[str] = SUPPLIERS.tracked,
) -> DataFrame:
    """Return the new, expiring and unchanged supplier records for review before merging, and log their counts."""
    diff = materialize(
        dimensions.compute_scd2_diff(
            *_read_supplier_inputs(spark, data_dir), SUPPLIERS.key, tracked, as_of
        )
    )
    dimension_loads.report_changes(SUPPLIERS, diff)
    return diff


def scd2_new_records(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the versions that the supplier feed would insert."""
    return _get_record_set(spark, data_dir, as_of, "new").drop("supplier_sk")


def scd2_expiring_records(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the existing versions that the supplier feed would expire."""
    return _get_record_set(spark, data_dir, as_of, "expiring")


def scd2_unchanged_records(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the suppliers in the feed whose tracked attributes are unchanged."""
    return _get_record_set(spark, data_dir, as_of, "unchanged").drop(
        "supplier_sk", *VALIDITY_COLUMNS
    )


def scd2_change_counts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count the supplier records that would be inserted, expired and left unchanged."""
    return dimensions.count_changes(_compute_supplier_diff(spark, data_dir, as_of))


def surrogate_keys(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the surrogate key that each new supplier version would be assigned."""
    new_versions = scd2_new_records(spark, data_dir, as_of).select("supplier_id")
    existing = read_table(spark, data_dir, "dim_supplier")
    return dimensions.with_surrogate_keys(
        new_versions, existing, SUPPLIERS.key, SUPPLIERS.surrogate_key
    )


def scd2_apply(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the supplier dimension with the feed applied, without writing it."""
    incoming, existing = _read_supplier_inputs(spark, data_dir)
    return dimensions.apply_scd2(
        incoming,
        existing,
        SUPPLIERS.key,
        SUPPLIERS.surrogate_key,
        SUPPLIERS.tracked,
        as_of,
    )


def scd2_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild supplier history from the full feed, including every intermediate state."""
    changes = filter_valid_records(
        SUPPLIERS.screened(read_table(spark, data_dir, "supplier_feed"))
    )
    return dimensions.build_history(changes, SUPPLIERS.key, SUPPLIERS.tracked)


def scd2_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys in the three SCD Type 2 dimensions that have overlaps or gaps, or do not have exactly one current version."""
    audits = []
    for master in (SUPPLIERS, WAREHOUSES, PRODUCTS):
        findings = dimensions.audit_history(
            read_table(spark, data_dir, master.table), master.key, master.surrogate_key
        )
        audits.append(
            findings.select(*alias_columns(dimension=F.lit(master.table)), "*")
        )
    return union_all(audits)


def rekey_late_dimensions(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Load orders and late-arriving products, rekey the orphaned orders, and return them with their repair status."""
    warehouse = Warehouse.scratch(spark)
    records, existing_products = (
        read_table(spark, data_dir, name) for name in ("order_records", "dim_product")
    )
    facts = warehouse.table(
        "ordered_products", TableLayout(("order_id",), time="order_date")
    )

    def load_orders() -> None:
        orders = get_latest_orders(records).select(
            "order_id", "product_id", "order_date"
        )
        merge(
            facts,
            late_dimensions.with_surrogate_key(
                orders, existing_products, PRODUCTS, "order_date", key_source=records
            ),
        )

    def update_dimension() -> None:
        dimension_loads.seed_dimension(warehouse, PRODUCTS.table, existing_products)
        late_dimensions.add_late_members(
            warehouse, PRODUCTS, read_table(spark, data_dir, "master_feed"), as_of
        )

    run_concurrently(spark, load_orders, update_dimension)
    unmatched_orders = facts.read().filter(
        "product_id IS NOT NULL AND product_sk IS NULL"
    )
    existing_ids = existing_products.select("product_id").distinct()
    orphans = lookup_join(
        unmatched_orders,
        existing_ids,
        ["product_id"],
        "left_anti",
        key_source=unmatched_orders,
    )
    products = warehouse.read(PRODUCTS.table)
    late_dimensions.rekey_orphans(facts, products, PRODUCTS, "order_date")
    former_orphans = facts.read().join(
        orphans.select("order_id"), "order_id", "left_semi"
    )
    return lookup_join(
        former_orphans, products.select("product_sk", "sku"), ["product_sk"]
    ).select(
        "order_id",
        "product_id",
        *alias_columns(repaired="product_sk IS NOT NULL"),
        "sku",
        "product_sk",
    )


def _load_dimension(
    spark: SparkSession, data_dir: str, master: MasterData, feed: str, as_of: date
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    dimension_loads.seed_dimension(
        warehouse, master.table, read_table(spark, data_dir, master.table)
    )
    dimension_loads.load_master_data(
        warehouse, master, read_table(spark, data_dir, feed), as_of
    )
    return warehouse.read(master.table)


def _read_supplier_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return SUPPLIERS.incoming(read_table(spark, data_dir, "supplier_feed")), read_table(
        spark, data_dir, "dim_supplier"
    )


def _compute_supplier_diff(
    spark: SparkSession, data_dir: str, as_of: date
) -> DataFrame:
    return dimensions.compute_scd2_diff(
        *_read_supplier_inputs(spark, data_dir), SUPPLIERS.key, SUPPLIERS.tracked, as_of
    )


def _get_record_set(
    spark: SparkSession, data_dir: str, as_of: date, name: str
) -> DataFrame:
    return (
        _compute_supplier_diff(spark, data_dir, as_of)
        .filter(f"record_set = '{name}'")
        .drop("record_set", "key_state")
    )

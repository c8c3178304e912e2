"""Load master data into the dimension tables."""

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline import schemas
from quayline.execution import run_concurrently, staged
from quayline.jobs.gates import quarantine_and_measure, record_gates
from quayline.operators import dimensions
from quayline.operators.kpis import ORDER_DATES
from quayline.operators.validation import (
    SUPPLIER_RULES,
    RecordRules,
    filter_valid_records,
    validate_records,
)
from quayline.storage.merge import merge
from quayline.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MasterData:
    """Configuration for a master data entity and its dimension table.

    Attributes:
        entity: Entity name, used for the table ``dim_<entity>`` and its keys ``<entity>_id`` and ``<entity>_sk``.
        rules: Validation rules for change records.
        tracked: Attributes whose changes create a new SCD Type 2 version; empty for a Type 1 dimension.
    """

    entity: str
    rules: RecordRules
    tracked: tuple[str, ...] = ()

    @property
    def table(self) -> str:
        """The dimension table name."""
        return f"dim_{self.entity}"

    @property
    def key(self) -> str:
        """The natural key."""
        return f"{self.entity}_id"

    @property
    def surrogate_key(self) -> str:
        """The surrogate key referenced by fact tables."""
        return f"{self.entity}_sk"

    def screened(self, feed: DataFrame) -> DataFrame:
        """Validate this entity's change records from a dedicated or shared feed, adding a rejection ``reason``."""
        if "entity" in feed.columns:
            feed = feed.filter(F.col("entity") == self.entity).withColumnRenamed(
                "entity_id", self.key
            )
        return validate_records(feed, self.rules).select(*self.rules.columns, "reason")

    def incoming(self, feed: DataFrame) -> DataFrame:
        """Return the latest valid change record for each key in the feed."""
        return dimensions.get_latest_changes(
            filter_valid_records(self.screened(feed)), self.key
        )


def _build_master_rules(
    key: str, attributes: schemas.Columns, **defaults: object
) -> RecordRules:
    columns = {
        "change_id": "bigint",
        key: "string",
        **attributes,
        "changed_at": "timestamp_ntz",
    }
    return RecordRules(
        columns, required=(key, "changed_at"), defaults=defaults, strip_text=False
    )


SUPPLIERS = MasterData(
    "supplier", SUPPLIER_RULES, tracked=("name", "country", "city", "quality_tier")
)
WAREHOUSES = MasterData(
    "warehouse",
    _build_master_rules("warehouse_id", schemas.WAREHOUSE_ATTRIBUTES),
    tuple(schemas.WAREHOUSE_ATTRIBUTES),
)
PRODUCTS = MasterData(
    "product",
    _build_master_rules("product_id", schemas.PRODUCT_ATTRIBUTES, is_cold_chain=False),
    tuple(schemas.PRODUCT_ATTRIBUTES),
)
CARRIERS = MasterData(
    "carrier", _build_master_rules("carrier_id", schemas.CARRIER_ATTRIBUTES)
)

MASTER_DATA = {
    master.table: master for master in (SUPPLIERS, WAREHOUSES, PRODUCTS, CARRIERS)
}


def seed_dimension(warehouse: Warehouse, name: str, history: DataFrame) -> None:
    """Seed a dimension from a legacy system, preserving its keys. Does nothing if the table already has rows."""
    table = warehouse.table(name)
    if table.is_empty():
        table.append(history)


def load_master_data(
    warehouse: Warehouse, master: MasterData, feed: DataFrame, as_of: date | datetime
) -> None:
    """Load ``feed`` into its dimension as SCD Type 2 if any attribute is tracked, otherwise as Type 1."""
    load_fn = load_type2 if master.tracked else load_type1
    load_fn(warehouse, master, feed, as_of)


def load_type2(
    warehouse: Warehouse, master: MasterData, feed: DataFrame, as_of: date | datetime
) -> dict[str, int]:
    """Expire changed versions and insert new ones effective ``as_of``, in one commit. Return the record counts."""
    table = warehouse.table(master.table)
    existing = table.read()
    with staged(
        dimensions.compute_scd2_diff(
            master.incoming(feed), existing, master.key, master.tracked, as_of
        )
    ) as diff:
        versions = dimensions.build_versions_to_upsert(
            diff, existing, master.key, master.surrogate_key
        )
        counts, *_ = run_concurrently(
            warehouse.spark,
            lambda: report_changes(master, diff),
            lambda: _check_feed(warehouse, master, feed, as_of),
            lambda: merge(table, versions, is_staged=True),
        )
    return counts


def load_type1(
    warehouse: Warehouse, master: MasterData, feed: DataFrame, as_of: date | datetime
) -> int:
    """Upsert dimension members without keeping history, and return the number of rows changed."""
    table = warehouse.table(master.table)
    upserts = dimensions.build_scd1_rows(
        master.incoming(feed), table.read(), master.key, master.surrogate_key
    )
    changed_count, _ = run_concurrently(
        warehouse.spark,
        lambda: merge(table, upserts),
        lambda: _check_feed(warehouse, master, feed, as_of),
    )
    log.info("%s: %d rows changed", master.table, changed_count)
    return changed_count


def load_calendar(warehouse: Warehouse, orders: DataFrame) -> int:
    """Extend ``dim_time`` to cover all years in ``orders``, and return the number of days added."""
    return merge(
        warehouse.table("dim_time"),
        dimensions.build_calendar_dimension(orders, ORDER_DATES),
    )


def report_changes(master: MasterData, diff: DataFrame) -> dict[str, int]:
    """Log and return the number of new, expiring and unchanged records in a diff."""
    counts = dimensions.count_changes(diff).first().asDict()
    log.info("%s: %s", master.table, counts)
    return counts


def _check_feed(
    warehouse: Warehouse, master: MasterData, feed: DataFrame, as_of: date | datetime
) -> None:
    """Quarantine invalid records and record the feed's quality gate results."""
    run_id = f"as-of-{as_of:%Y%m%dT%H%M%S}"
    metrics = quarantine_and_measure(
        warehouse, master.table, run_id, master.screened(feed), master.rules.required
    )
    record_gates(warehouse, master.table, run_id, metrics.gates)

"""Late-arriving dimensions: backfill surrogate keys for facts loaded before their master record."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.functions.times import utc_literal
from quayline.jobs.dimension_loads import PRODUCTS, SUPPLIERS, WAREHOUSES, MasterData
from quayline.operators.dimensions import with_surrogate_keys
from quayline.operators.merge import ConflictPolicy
from quayline.operators.versions import with_version
from quayline.storage.merge import merge
from quayline.storage.table import StoredTable
from quayline.storage.warehouse import Warehouse


def add_late_members(
    warehouse: Warehouse, master: MasterData, feed_df: DataFrame, as_of: date | datetime
) -> int:
    """Insert an initial dimension version for each new natural key in ``feed_df``. Return the number inserted."""
    table = warehouse.table(master.table)
    dimension_df = table.read()
    new_members_df = master.incoming(feed_df).join(
        dimension_df.select(master.key).distinct(), master.key, "left_anti"
    )
    keyed_df = with_surrogate_keys(
        new_members_df, dimension_df, master.key, master.surrogate_key
    )
    return merge(table, keyed_df.withColumn("effective_from", utc_literal(as_of)))


def with_surrogate_key(
    facts_df: DataFrame,
    dimension_df: DataFrame,
    master: MasterData,
    time_column: str,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Add the surrogate key of the version valid at ``time_column``. A null time resolves to the earliest version."""
    lookup_time = F.coalesce(
        F.col(time_column).cast("timestamp_ntz"), utc_literal(date.min)
    )
    return with_version(
        facts_df,
        dimension_df,
        master.entity,
        lookup_time,
        [master.surrogate_key],
        key_source=key_source,
    )


def rekey_orphans(
    fact_table: StoredTable,
    dimension_df: DataFrame,
    master: MasterData,
    time_column: str,
) -> int:
    """Backfill null surrogate keys that now resolve in ``dimension_df``. Return the number of facts updated.

    A member's initial version has no lower time bound, so it also matches facts that predate its master record.
    """
    orphans_df = (
        fact_table.read()
        .filter(F.isnull(master.surrogate_key))
        .drop(master.surrogate_key)
    )
    rekeyed_df = with_surrogate_key(
        orphans_df, dimension_df, master, time_column, key_source=orphans_df
    )
    return merge(
        fact_table,
        rekeyed_df.filter(F.isnotnull(master.surrogate_key)),
        rule=ConflictPolicy.INCOMING,
    )


def rekey_order_facts(warehouse: Warehouse) -> dict[str, int]:
    """Backfill null surrogate keys in ``fact_order``. Return the number of facts updated per dimension."""
    fact_table = warehouse.table("fact_order")
    return {
        master.table: rekey_orphans(
            fact_table, warehouse.read(master.table), master, "order_date_key"
        )
        for master in (SUPPLIERS, WAREHOUSES, PRODUCTS)
    }

"""Incremental refresh of the demand feature table."""

from pyspark.sql import DataFrame

from quayline.execution import materialize
from quayline.operators import demand
from quayline.operators.precedence import get_latest_orders
from quayline.storage.merge import merge
from quayline.storage.table import TableLayout
from quayline.storage.warehouse import Warehouse

FEATURES = "demand_features"


def refresh_features(warehouse: Warehouse, order_records_df: DataFrame) -> DataFrame:
    """Update the feature table to match a full rebuild from ``order_records_df`` and return the changes.

    A late or corrected order affects all later lag features of its product. The narrow daily demand aggregate is
    compared with the stored table first, so features are only diffed from each product's first changed date onward.
    """
    table = warehouse.table(
        FEATURES,
        TableLayout(demand.DEMAND_KEY, time="demand_date", key_fixes_time=True),
    )
    daily_df = demand.aggregate_daily_demand(get_latest_orders(order_records_df))
    if table.is_empty():
        merge(table, demand.demand_features(daily_df))
        return demand.diff_features(table.read(), table.read().filter("false"))
    daily_df, stored_df = materialize(daily_df), table.read()
    changed_products_df = materialize(demand.find_changed_products(daily_df, stored_df))
    new_features_df, old_features_df = (
        df.filter("demand_date >= changed_from").drop("changed_from")
        for df in (
            demand.demand_features(daily_df.join(changed_products_df, "product_id")),
            stored_df.join(changed_products_df, "product_id"),
        )
    )
    changes_df = materialize(demand.diff_features(new_features_df, old_features_df))
    deleted_df = changes_df.filter("change_type = 'deleted'")
    merge(
        table,
        changes_df.filter("change_type <> 'deleted'").drop("change_type"),
        deleted_df,
    )
    return changes_df

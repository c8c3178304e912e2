"""SCD Type 2 history maintained from a stream of change records."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayline.execution import run_concurrently, staged
from quayline.jobs.dimension_loads import MasterData
from quayline.operators.dimensions import build_history
from quayline.operators.precedence import prefer_greatest
from quayline.operators.validation import filter_valid_records, rejected
from quayline.storage.merge import merge, rows_with, upsert
from quayline.storage.table import BatchId, TableLayout
from quayline.storage.warehouse import Warehouse
from quayline.streaming.runner import for_each_batch


def start_history(
    change_feed: DataFrame,
    warehouse: Warehouse,
    dimension: MasterData,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``<entity>_history`` with every version of each dimension member, handling out-of-order changes.

    A late-arriving record can split a version or make a later one redundant. All change records are therefore
    retained, and each batch rebuilds the history of only the keys it contains.
    """
    table_name = f"{dimension.entity}_history"
    version_key = [dimension.key, "effective_from"]
    changes_layout = TableLayout(
        (dimension.key, "changed_at"), prefer_greatest("change_id"), by_key=True
    )
    changes_table = warehouse.table(f"{dimension.entity}_changes", changes_layout)
    history_table = warehouse.table(
        table_name, TableLayout(tuple(version_key), by_key=True)
    )
    quarantine_table = warehouse.table(table_name, zone="quarantine")

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        run_concurrently(
            warehouse.spark,
            lambda: upsert(changes_table, filter_valid_records(batch_df)),
            lambda: quarantine_table.append(rejected(batch_df), str(batch_id)),
        )
        keys_df = filter_valid_records(batch_df).select(dimension.key)
        with staged(
            build_history(
                rows_with(changes_table, dimension.key, keys_df),
                dimension.key,
                dimension.tracked,
            )
        ) as rebuilt_df:
            existing_df = rows_with(
                history_table.create(rebuilt_df.schema), dimension.key, keys_df
            )
            merge(
                history_table,
                rebuilt_df,
                deletes=existing_df.join(rebuilt_df, version_key, "left_anti"),
            )

    return for_each_batch(
        dimension.screened(change_feed), warehouse, table_name, process_batch, interval
    )

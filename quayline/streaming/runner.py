"""Helpers for starting streaming queries and applying each micro-batch exactly once."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quayline.execution import staged
from quayline.operators.series import Aggregations, aggregate_columns
from quayline.storage.merge import merge, read_matching_rows
from quayline.storage.table import BatchId, StoredTable
from quayline.storage.warehouse import Warehouse


def for_each_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    batch_handler: Callable[[DataFrame, BatchId], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``batch_handler`` on each micro-batch. An error stops the stream, and a restart replays that batch."""

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(batch_df, BatchId(query_id or name, batch_number))

    return (
        _build_stream_writer(stream_df, warehouse, name, interval)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
        .start()
    )


def append_to_log(
    stream_df: DataFrame, warehouse: Warehouse, name: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to the Parquet log ``name`` using Spark's built-in exactly-once file sink."""
    return (
        _build_stream_writer(stream_df, warehouse, name, interval)
        .format("parquet")
        .start(warehouse.log(name))
    )


def read_log(warehouse: Warehouse, name: str) -> DataFrame:
    """Read the committed rows of a log written by :func:`append_to_log`."""
    return warehouse.spark.read.parquet(warehouse.log(name))


def merge_aggregates(
    table: StoredTable,
    partial_agg_df: DataFrame,
    aggregations: Aggregations,
    batch_id: BatchId,
    finalize: Callable[[DataFrame], DataFrame] | None = None,
    delete_condition: Column | None = None,
) -> None:
    """Merge a batch's partial aggregates (one row per key) into ``table``, skipping batches already applied.

    Partial aggregates computed against another table must be merged before that table is updated, so that
    a replayed batch either sees the other table unchanged or is skipped here.

    Args:
        finalize: Adds the table's derived columns to the combined aggregates.
        delete_condition: Keys whose rows match this condition are deleted from the table.
    """

    def write_aggregates(combined_df: DataFrame) -> None:
        result_df = finalize(combined_df) if finalize else combined_df
        if delete_condition is None:
            merge(table, result_df, batch_id=batch_id)
        else:
            merge(
                table,
                result_df.filter(~delete_condition),
                result_df.filter(delete_condition),
                batch_id=batch_id,
            )

    if table.has_merged(batch_id):
        return
    if table.is_empty():
        write_aggregates(partial_agg_df)
        return
    with staged(partial_agg_df) as partial_agg_df:
        existing_df = read_matching_rows(table, partial_agg_df).select(
            *partial_agg_df.columns
        )
        write_aggregates(
            partial_agg_df.union(existing_df)
            .groupBy(*table.layout.keys)
            .agg(*aggregate_columns(aggregations))
        )


def _build_stream_writer(
    stream_df: DataFrame, warehouse: Warehouse, name: str, interval: str | None
) -> DataStreamWriter:
    writer = stream_df.writeStream.option(
        "checkpointLocation", warehouse.checkpoint(name)
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )

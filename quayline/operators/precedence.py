"""Deduplication by key, using precedence rules to select the row to keep."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


class SortKey(NamedTuple):
    """A sort column and direction used to rank duplicates. Null sorts as the lowest value."""

    column: str
    greatest_wins: bool


Precedence = tuple[SortKey, ...]


def prefer_greatest(*columns: str) -> Precedence:
    """Build a precedence that sorts by ``columns`` in descending order. Chain precedences with ``+``."""
    return tuple(SortKey(column, True) for column in columns)


def prefer_least(*columns: str) -> Precedence:
    """Build a precedence that sorts by ``columns`` in ascending order."""
    return tuple(SortKey(column, False) for column in columns)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], precedence: Precedence
) -> DataFrame:
    """Return the highest-precedence row for each key, with all its columns.

    Spark also applies the rank filter map-side, so each task shuffles at most one row per key,
    regardless of the number of duplicates.
    """
    # Put string keys last: sorting compares a prefix of the first key, and string IDs tend to share a prefix.
    partition_keys = sorted(
        keys, key=lambda key: isinstance(df.schema[key].dataType, StringType)
    )
    sort_order = [
        F.desc(sort_key.column) if sort_key.greatest_wins else F.asc(sort_key.column)
        for sort_key in precedence
    ]
    row_number = F.row_number().over(
        Window.partitionBy(*partition_keys).orderBy(*sort_order)
    )
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def get_latest_orders(order_records: DataFrame) -> DataFrame:
    """Return the most recently extracted record for each order."""
    return deduplicate_by_key(
        order_records, ["order_id"], prefer_greatest("extracted_at")
    )


def get_latest_shipments(shipment_records: DataFrame) -> DataFrame:
    """Return the most recently updated record for each shipment."""
    return deduplicate_by_key(
        shipment_records, ["shipment_id"], prefer_greatest("last_updated")
    )

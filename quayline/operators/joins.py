"""Skew-aware joins that keep partitions balanced when one key accounts for a large share of the rows."""

import math
from collections.abc import Iterable, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.execution import fits_broadcast, create_small_dataframe
from quayline.functions.columns import all_of, alias_columns, all_not_null
from quayline.functions.times import (
    Duration,
    duration_seconds,
    interval,
    time_bucket_index,
)
from quayline.session import shuffle_partitions

# Each salt bucket of a hot key is sized to at most 1 / SALT_BUCKETS_PER_TASK of the average rows per task.
SALT_BUCKETS_PER_TASK = 4

# Maximum number of keys to salt. Any other key has under 0.1% of the rows and is left to adaptive query execution (AQE).
MAX_HOT_KEYS = 1000
SKETCH_COUNTERS = 12 * MAX_HOT_KEYS

# Per-partition sketches are first merged in this many groups, so that no single task has to merge them all.
SKETCH_GROUPS = 256

# Number of time buckets per tolerance interval in an as-of join.
AS_OF_SLOTS = 6


class HotKeyDetector:
    """Lazily detects the hot values of multiple join keys in a single scan of ``rows``."""

    def __init__(self, rows: DataFrame, *keys: Sequence[str]) -> None:
        self._rows = rows
        self._keys = [tuple(key) for key in keys]

    def slices(self, key: Sequence[str]) -> dict[int, int]:
        """Return the salt bucket count for each hot value of ``key``, keyed by the value's hash."""
        return self._slices[self._keys.index(tuple(key))]

    @cached_property
    def _slices(self) -> list[dict[int, int]]:
        """Compute salt bucket counts, shuffling only sketches. Hashes are never null, so a null item holds the row count."""
        row_count_entry = F.array(
            F.struct(*alias_columns(item="bigint(NULL)", count="count(*)"))
        )
        sketch_args = F.lit(MAX_HOT_KEYS), F.lit(SKETCH_COUNTERS)
        sketches = [
            F.concat(
                F.call_function("approx_top_k", F.xxhash64(*key), *sketch_args),
                row_count_entry,
            )
            for key in self._keys
        ]
        top_items = (
            self._rows.groupBy(F.spark_partition_id() % SKETCH_GROUPS)
            .agg(F.array(*sketches).alias("sketches"))
            .select(F.posexplode("sketches").alias("key", "counts"))
            .select("key", F.inline("counts"))
            .groupBy("key", "item")
            .agg(*alias_columns(rows="sum(count)"))
            .orderBy(F.desc("rows"))
            .take(len(self._keys) * (MAX_HOT_KEYS + 1))
        )
        total_rows = max((row.rows for row in top_items if row.item is None), default=0)
        total_buckets = SALT_BUCKETS_PER_TASK * shuffle_partitions(
            self._rows.sparkSession
        )
        bucket_counts = [{} for _ in self._keys]
        for key_index, key_hash, row_count in top_items:
            if key_hash is not None and total_buckets * row_count > total_rows:
                bucket_counts[key_index][key_hash] = math.ceil(
                    total_buckets * row_count / total_rows
                )
        return bucket_counts


KeySource = DataFrame | HotKeyDetector | None


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def null_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on a primary key using null-safe equality."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    keys_match = all_of(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    return rows.join(other.withColumnsRenamed(key_aliases), keys_match, how).drop(
        *key_aliases.values()
    )


def prefilter_by_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``rows`` to the keys present in ``other``, if that key set is small enough to broadcast.

    Applied before a join on the same keys, this avoids shuffling a large table without changing the result.
    """
    filter_keys = other.select(*keys)
    return (
        null_safe_join(rows, filter_keys, keys, "left_semi")
        if fits_broadcast(filter_keys)
        else rows
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    key_source: KeySource = None,
    skewed: Sequence[str] | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``lookup`` that has few rows per key.

    If either side fits the broadcast threshold, broadcasting is left to Spark. Otherwise a shuffle join spreads
    each hot key across tasks. With a ``key_source``, hot keys are detected eagerly by a Spark job and
    salted. Any others are split by AQE after the shuffle, which avoids scanning an expensive input twice.

    Args:
        on: Join key columns, with the same names and types on both sides. Null keys never match.
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        condition: Join predicate to apply in addition to key equality.
        key_source: Data that is cheap to scan and has roughly the same key distribution as ``rows``, such as
            its source table. It affects only partition balance, never the join result.
        skewed: Columns that identify hot keys, if ``key_source`` has only a subset of ``on``.
    """
    join_keys = list(on)
    dtypes = dict(rows.dtypes)
    lookup_dtypes = dict(lookup.dtypes)
    if mismatched_keys := [key for key in on if dtypes[key] != lookup_dtypes[key]]:
        raise TypeError(
            f"the sides of a lookup differ in the types of {mismatched_keys}, so their hashes would too"
        )
    if not (fits_broadcast(lookup) or fits_broadcast(rows)):
        if key_source is not None and (
            bucket_counts := compute_salt_bucket_counts(key_source, skewed or on)
        ):
            rows, lookup = _salt(rows, lookup, skewed or on, bucket_counts)
        else:
            # AQE splits skewed partitions only when both join sides read directly from a shuffle. An extra
            # join key prevents Spark from reusing either side's partitioning from an earlier step.
            rows, lookup = (
                df.withColumn("_salt", F.xxhash64(*on)) for df in (rows, lookup)
            )
        join_keys.append("_salt")
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    keys_match = all_of(f"{key} = {alias}" for key, alias in key_aliases.items())
    joined = rows.join(
        lookup.withColumnsRenamed(key_aliases),
        keys_match if condition is None else keys_match & condition,
        how,
    )
    return joined.drop("_salt", *key_aliases.values())


def compute_salt_bucket_counts(
    source: DataFrame | HotKeyDetector, keys: Sequence[str]
) -> dict[int, int]:
    """Return a mapping from each hot key's hash to the number of salt buckets it needs."""
    return (
        source if isinstance(source, HotKeyDetector) else HotKeyDetector(source, keys)
    ).slices(keys)


def _salt(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    bucket_counts: dict[int, int],
) -> tuple[DataFrame, DataFrame]:
    """Distribute each hot key's rows across its salt buckets, and replicate its lookup rows to every bucket.

    The salt comes from the input partition ID. Unlike a hash, this spreads exact duplicates; it is also stable on retry.
    """
    hot_keys = F.broadcast(
        create_small_dataframe(
            rows.sparkSession, bucket_counts.items(), "_hash bigint, _slices int"
        )
    )
    num_buckets = F.coalesce("_slices", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys, F.xxhash64(*keys) == F.col("_hash"), "left").select(
            *df.columns, salt.alias("_salt")
        )

    return with_salt(rows, F.spark_partition_id() % num_buckets), with_salt(
        lookup, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )


def as_of_join(
    rows: DataFrame,
    history: DataFrame,
    key: str,
    time_column: str,
    history_time_column: str,
    tolerance: Duration,
) -> DataFrame:
    """Join each row to the latest ``history`` row with the same key that is at most ``tolerance`` older.

    ``history`` must have one row per key and timestamp. Both sides are unioned and sorted within short time buckets,
    and each bucket's last history row is carried forward to the later buckets where it could match. This avoids
    generating candidate pairs, and spreads a hot key over as many tasks as it has buckets.
    """
    bucket_width = f"{math.ceil(duration_seconds(tolerance) / AS_OF_SLOTS)} seconds"
    history_values = F.struct(*history.drop(key).columns)
    bucketed_history = history.filter(all_not_null(key, history_time_column)).select(
        key,
        *alias_columns(
            _slot=time_bucket_index(history_time_column, bucket_width),
            _at=history_time_column,
            _known=history_values,
        ),
    )
    next_bucket = F.lead("_slot").over(Window.partitionBy(key).orderBy("_slot"))
    carried_forward = (
        bucketed_history.groupBy(key, "_slot")
        .agg(*alias_columns(_at="max(_at)", _known="max_by(_known, _at)"))
        .withColumn("_reach", F.least(next_bucket, F.col("_slot") + AS_OF_SLOTS))
        .select(
            key,
            *alias_columns(_slot="explode(sequence(_slot + 1, _reach))"),
            "_at",
            "_known",
        )
    )
    # Rows with a null timestamp never match, so bucket them by partition ID to avoid skew.
    bucketed_rows = rows.select(
        "*",
        *alias_columns(
            _slot=F.coalesce(
                time_bucket_index(time_column, bucket_width), F.spark_partition_id()
            ),
            _at=time_column,
        ),
    )
    running_window = (
        Window.partitionBy(key, "_slot")
        .orderBy("_at", F.isnull("_known"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_within_tolerance = F.col("_at") - F.col("_latest")[
        history_time_column
    ] <= interval(tolerance)
    return (
        bucketed_rows.unionByName(
            bucketed_history.unionByName(carried_forward), allowMissingColumns=True
        )
        .withColumn("_latest", F.last("_known", ignorenulls=True).over(running_window))
        .filter("_known IS NULL")
        .withColumn("_latest", F.when(is_within_tolerance, F.col("_latest")))
        .select(*rows.columns, "_latest.*")
    )

"""Join-based, copy-on-write merges of batches into stored tables by primary key.

A batch is staged in the shared scratch directory, so that every step sees the same rows even if executors are
lost. It is compared with the stored keys, and only the files that contain a replaced row are rewritten.
Inserts and replays therefore rewrite nothing.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from quayline.execution import fits_broadcast, staging_area
from quayline.functions.columns import any_of
from quayline.functions.times import day_of
from quayline.operators.joins import null_safe_join, lookup_join, prefilter_by_keys
from quayline.operators.merge import ConflictPolicy, MergeRule, classify_batch
from quayline.operators.precedence import deduplicate_by_key
from quayline.storage.table import BatchId, Manifest, StoredTable

# Number of ids at each end of a batch to match individually. IN lists of up to ten are pushed down to Parquet as is.
MAX_SINGLE_ID_FILTERS = 100
IDS_PER_LIST = 10

_ACTION_WITH_DELETES = """
    CASE WHEN NOT _delete THEN merge_action WHEN merge_action = 'inserted' THEN 'ignored' ELSE 'deleted' END"""


@dataclass(frozen=True)
class PendingMerge:
    """A merge that has been computed but not yet committed.

    Attributes:
        changes: The rows to insert, update or delete, with their ``merge_action`` and the affected ``_file``.
    """

    table: StoredTable
    base: Manifest
    changes: DataFrame

    def commit(self, batch_id: BatchId | None = None) -> int:
        """Write the changes and the unchanged rows of the affected files, and return the number of changes."""
        table = self.table
        manifest = self.base
        keys = self.table.layout.keys
        output_df = self.changes.filter("merge_action <> 'deleted'").select(
            *manifest.schema.names
        )
        if not manifest.paths:
            return table.replace(manifest, [], output_df, batch_id=batch_id)
        changes_per_file = dict(self.changes.groupBy("_file").count().collect())
        affected_files = [file for file in changes_per_file if file]
        if affected_files:
            replaced_keys = self.changes.filter("_file IS NOT NULL").select(*keys)
            unchanged_df = null_safe_join(
                table.scan(manifest._replace(paths=affected_files)),
                replaced_keys,
                keys,
                "left_anti",
            )
            output_df = output_df.unionByName(unchanged_df.drop("_file"))
        if changes_per_file or batch_id:
            table.replace(
                manifest,
                affected_files,
                output_df if changes_per_file else None,
                batch_id=batch_id,
            )
        return sum(changes_per_file.values())


@contextmanager
def pending_merge(
    table: StoredTable,
    batch: DataFrame,
    deletes: DataFrame | None = None,
    rule: MergeRule | None = None,
    stored_columns: Sequence[str] = (),
    is_staged: bool = False,
) -> Iterator[PendingMerge]:
    """Compute the changes from merging ``batch`` (one row per key), so a job can use them before committing.

    Args:
        deletes: Keys to delete in the same commit. They must not also appear in ``batch``.
        rule: Overrides the table's merge rule, for example to apply corrections.
        stored_columns: Columns whose previous values are included in the changes as ``stored_<column>``.
        is_staged: Skip staging because the batch is derived cheaply and deterministically from staged rows.
    """
    manifest = table.manifest(batch)
    keys = table.layout.keys
    rule = rule or table.layout.rule
    affected_file_sql = (
        "string(NULL)"
        if rule is ConflictPolicy.STORED and deletes is None
        else "stored__file"
    )
    incoming = table.conform(manifest, batch).withColumn("_delete", F.lit(False))
    if deletes is not None:
        incoming = incoming.unionByName(
            deletes.select(*keys, F.lit(True).alias("_delete")),
            allowMissingColumns=True,
        )
    with staging_area() as stage:
        incoming = incoming if is_staged else stage(incoming)
        stored = _read_merge_candidates(table, manifest, incoming, stage)
        changes = (
            classify_batch(incoming, stored, keys, rule)
            .withColumns(
                {
                    "merge_action": F.expr(_ACTION_WITH_DELETES),
                    "_file": F.expr(affected_file_sql),
                }
            )
            .filter("merge_action <> 'ignored'")
            .select(
                *manifest.schema.names,
                "merge_action",
                "_file",
                *[f"stored_{name}" for name in stored_columns],
            )
        )
        yield PendingMerge(
            table, manifest, stage(changes) if manifest.paths else changes
        )


def merge(
    table: StoredTable,
    batch: DataFrame,
    deletes: DataFrame | None = None,
    rule: MergeRule | None = None,
    batch_id: BatchId | None = None,
    is_staged: bool = False,
) -> int:
    """Upsert ``batch``, which must have one row per key, and return the number of changed keys.

    A ``batch_id`` is recorded in the same commit, for updates that must not be applied twice.
    """
    manifest = table.manifest(batch)
    if not manifest.paths:
        return table.replace(manifest, [], batch, batch_id=batch_id)
    with pending_merge(table, batch, deletes, rule, is_staged=is_staged) as pending:
        return pending.commit(batch_id)


def upsert(table: StoredTable, batch: DataFrame) -> int:
    """Deduplicate ``batch`` by key using the table's precedence rule, then :func:`merge` it."""
    if isinstance(table.layout.rule, ConflictPolicy):
        raise ValueError(
            f"{table.path} has no precedence by which to choose among rows with the same key"
        )
    return merge(table, deduplicate_by_key(batch, table.layout.keys, table.layout.rule))


def read_matching_rows(table: StoredTable, batch: DataFrame) -> DataFrame:
    """Return the stored rows whose key appears in ``batch``, which is evaluated more than once."""
    keys = table.layout.keys
    stored = _read_pruned_rows(table, table.manifest(), batch).drop("_file")
    return null_safe_join(stored, batch.select(*keys), keys, "left_semi")


def rows_with(table: StoredTable, column: str, wanted: DataFrame) -> DataFrame:
    """Return the stored rows whose ``column`` value appears in ``wanted``, which is evaluated more than once.

    Most of the table is skipped if it is sorted by that column, or by one that increases with it.
    """
    stored = _prefilter_by_values(table.read(), wanted, column)
    values = wanted.select(column).distinct()
    return lookup_join(stored, values, [column], "left_semi", key_source=stored)


def _read_merge_candidates(
    table: StoredTable,
    manifest: Manifest,
    batch: DataFrame,
    stage: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Read the stored rows that may match ``batch``, prefiltered to reduce the shuffle.

    If the batch has too many keys to broadcast, filter on its (series, day) pairs, which are far fewer.
    """
    layout = table.layout
    stored = _read_pruned_rows(table, manifest, batch)
    if not (manifest.paths and layout.key_fixes_time) or fits_broadcast(
        batch.select(*layout.keys)
    ):
        return prefilter_by_keys(stored, batch, layout.keys)
    series_day_hash = F.xxhash64(
        layout.series or layout.keys[0], day_of(layout.time)
    ).alias("_series_day")
    batch_hashes = stage(batch.select(series_day_hash).distinct())
    return prefilter_by_keys(
        stored.select("*", series_day_hash), batch_hashes, batch_hashes.columns
    ).drop(*batch_hashes.columns)


def _read_pruned_rows(
    table: StoredTable, manifest: Manifest, batch: DataFrame
) -> DataFrame:
    """Scan for the stored rows that may match ``batch``, pruning by time or else by id where the layout allows.

    Ids mostly increase with time, so id filters also skip most row groups in a table clustered by time.
    """
    layout, key = table.layout, table.layout.keys[0]
    if manifest.paths and layout.key_fixes_time:
        return table.scan_near(manifest, batch)
    is_sorted = (
        layout.by_key
        or layout.time
        and isinstance(manifest.schema[key].dataType, StringType | IntegralType)
    )
    return (
        _prefilter_by_values(table.scan(manifest), batch, key)
        if manifest.paths and is_sorted
        else table.scan(manifest)
    )


def _prefilter_by_values(
    stored: DataFrame, wanted: DataFrame, column: str
) -> DataFrame:
    """Return a superset of the ``stored`` rows that match ``wanted`` on ``column``, using predicate pushdown.

    The lowest and highest values use IN lists and the rest a range, so a few old or outlier ids do not widen the range.
    """
    values = wanted.select(column).distinct()
    lowest, highest = (
        values.orderBy(order(column)).limit(MAX_SINGLE_ID_FILTERS)
        for order in (F.asc, F.desc)
    )
    ids = {value for (value,) in lowest.union(highest).collect()}
    sorted_ids = sorted(ids - {None})
    conditions = [
        f"`{column}` IN ({', '.join(chunk)})"
        for chunk in batched(map(_to_sql_literal, sorted_ids), IDS_PER_LIST)
    ]
    if len(ids) == 2 * MAX_SINGLE_ID_FILTERS:
        conditions.insert(
            0,
            F.col(column).between(
                sorted_ids[-MAX_SINGLE_ID_FILTERS - 1],
                sorted_ids[-MAX_SINGLE_ID_FILTERS],
            ),
        )
    return stored.filter(
        any_of([*conditions, F.isnull(column)] if None in ids else conditions)
    )


def _to_sql_literal(identifier: str | int) -> str:
    """Format an id as a SQL literal. Strings are hex-encoded to avoid escaping."""
    return (
        f"string(X'{identifier.encode().hex()}')"
        if isinstance(identifier, str)
        else f"{identifier:d}"
    )

"""A Parquet table with atomic commits."""

import posixpath
import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayline.execution import is_small
from quayline.functions.times import (
    Duration,
    day_of,
    duration_seconds,
    month_of,
    time_bucket_index,
)
from quayline.operators.joins import union_all
from quayline.operators.merge import ConflictPolicy, MergeRule
from quayline.storage.files import Folder, VersionedJsonLog

# A date, an ISO date string, or None for rows with a null time.
Day = date | str | None

# Parquet reads whole pages, so small pages keep point lookups cheap.
PAGE_ROWS = 2048

# Updating a row rewrites its whole file, so tables with scattered updates cap their files at this many rows.
SMALL_FILE_ROWS = 100_000

# Number of series hash buckets per time slot. Slot and bucket together form the clustering key, ``_place``.
PLACES_PER_SLOT = 2**16

# Limits on clustering key ranges per slot and per batch. A batch that needs more falls back to scanning whole days.
RANGES_PER_SLOT = 4
MAX_RANGES = 2048
RANGES_PER_SCAN = 64

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_RUN_ID = re.compile(r"[\w.-]+", re.ASCII)


@dataclass(frozen=True)
class TableLayout:
    """A table's primary key, merge rule, partitioning and sort order.

    Attributes:
        keys: The primary key, for tables that are merge targets.
        rule: How a merge resolves conflicts between rows with the same key.
        time: The date or timestamp column to cluster by, with one partition per month.
        daily: Partition by day instead, which suits tables that grow by gigabytes a day.
        key_fixes_time: The key determines the time and series. Rows are then sorted by time ``slot`` and
            series, and a merge reads only the slots in its batch, or for a few late rows only their series.
        series: The column that identifies a time series, such as the device id. Defaults to the first key.
        by_key: For a table without a time column, sort all files by key so a merge reads only its batch's keys.
        small_files: Cap the file size, as ``by_key`` does, for tables with scattered updates.
        defaults: Default values for columns missing from a batch.
    """

    keys: tuple[str, ...] = ()
    rule: MergeRule = ConflictPolicy.INCOMING
    time: str | None = None
    daily: bool = False
    key_fixes_time: bool = False
    slot: Duration = "5 minutes"
    series: str | None = None
    by_key: bool = False
    small_files: bool = False
    defaults: Mapping[str, object] = field(default_factory=dict)

    def arrangement(self) -> dict[str, object]:
        """Return the physical layout settings that every writer of the table must follow."""
        field_names = (
            "keys",
            "time",
            "daily",
            "key_fixes_time",
            "series",
            "by_key",
            "small_files",
        )
        return {
            **{name: getattr(self, name) for name in field_names},
            "slot": f"{duration_seconds(self.slot)} seconds",
        }

    def place(self) -> Column:
        """Build the clustering key from time slot and series. Parquet can skip pages by it, but not by the time."""
        series_bucket = F.pmod(
            F.hash(self.series or self.keys[0]), F.lit(PLACES_PER_SLOT)
        )
        return (
            time_bucket_index(F.col(self.time).cast("timestamp_ntz"), self.slot)
            * PLACES_PER_SLOT
            + series_bucket
        )


class BatchId(NamedTuple):
    """Identifies a micro-batch of a stream. Spark replays a batch with the same id after a restart."""

    stream: str
    number: int

    def __str__(self) -> str:
        return f"{self.stream}-{self.number}"


class Manifest(NamedTuple):
    """A table snapshot: its live ``paths`` and the last micro-batch merged by each stream.

    ``has_places`` is false for tables created before the ``_place`` clustering key was introduced.
    """

    number: int
    schema: StructType
    paths: Sequence[str]
    batches: Mapping[str, int]
    has_places: bool = True

    def paths_in(self, folders: set[str]) -> list[str]:
        """Return the live paths that have one of ``folders`` as a path component."""
        return [path for path in self.paths if not folders.isdisjoint(path.split("/"))]


class StoredTable:
    """A table of Parquet files under ``data/``. The latest manifest under ``manifests/`` lists the live files.

    A DataFrame stays pinned to the snapshot it was read from. Only one writer at a time is supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: TableLayout | None = None
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.layout = layout or TableLayout()
        self._data = Folder(spark, f"{self.path}/data")
        self._manifests = VersionedJsonLog(spark, f"{self.path}/manifests")

    def create(self, schema: StructType | str) -> "StoredTable":
        """Create an empty table if none exists. Without this call, the first write determines the schema."""
        if not self._manifests.latest()[0]:
            schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            self.replace(Manifest(0, schema.toNullable(), [], {}), [], None)
        return self

    def manifest(self, initial_df: DataFrame | None = None) -> Manifest:
        """Return the current manifest. A missing table is treated as empty, with the schema of ``initial_df``."""
        version, record = self._manifests.latest()
        if record:
            schema = StructType.fromJson(record["schema"])
            return Manifest(
                version,
                schema,
                record["paths"],
                record["batches"],
                record.get("has_places", False),
            )
        if initial_df is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return Manifest(0, initial_df.schema.toNullable(), [], {})

    def live_paths(self) -> list[str]:
        """Return the directories and files in use. A retention job may delete the rest once no reader needs them."""
        return [
            f"{self._data.path}/{path}"
            for path in self._manifests.latest()[1].get("paths", [])
        ]

    def is_empty(self) -> bool:
        """Return whether the table is missing or has no rows."""
        return not self.live_paths()

    def has_merged(self, batch_id: BatchId) -> bool:
        """Return whether this micro-batch has already been committed to the table."""
        return (
            self._manifests.latest()[1].get("batches", {}).get(batch_id.stream, -1)
            >= batch_id.number
        )

    def read(self, days: Collection[Day] | None = None) -> DataFrame:
        """Read all rows, or only those of the given ``days``, using partition and row group pruning."""
        return self.scan(self.manifest(), days).drop("_file")

    def read_slots(self, start: datetime, end: datetime) -> DataFrame:
        """Read the time slots from the one containing ``start`` through the one containing ``end``."""
        slot_width = timedelta(seconds=duration_seconds(self.layout.slot))
        lower, upper = (
            (timestamp - datetime.min) // slot_width * PLACES_PER_SLOT
            for timestamp in (start, end + slot_width)
        )
        days = map(date.fromordinal, range(start.toordinal(), end.toordinal() + 1))
        return self.scan(self.manifest(), list(days), [(lower, upper - 1)]).drop(
            "_file"
        )

    def read_run(self, run_id: str) -> DataFrame:
        """Read the rows that were appended under ``run_id``."""
        manifest = self.manifest()
        return self.scan(
            manifest._replace(paths=manifest.paths_in({_run_folder(run_id)}))
        ).drop("_file")

    def append(self, rows: DataFrame, run_id: str | None = None) -> int:
        """Append ``rows`` and return the row count. Reusing a ``run_id`` overwrites that run's rows."""
        manifest = self.manifest(rows)
        return self.replace(
            manifest,
            manifest.paths_in({_run_folder(run_id)}) if run_id else [],
            rows,
            run_id=run_id,
        )

    def replace_days(self, rows: DataFrame, days: Collection[Day]) -> int:
        """Overwrite the partitions for ``days`` in a daily table with ``rows``, leaving other days untouched."""
        if not self.layout.daily:
            raise ValueError(f"{self.path} is not stored by day")
        manifest = self.manifest(rows)
        return self.replace(
            manifest, manifest.paths_in(set(map(_day_folder, days))), rows
        )

    def compact(self, months: Collection[date] | None = None) -> int:
        """Compact small files by rewriting the whole table or the given ``months``.

        Uses the layout recorded by the table's last writer, so the caller does not need to know it.
        """
        manifest = self.manifest()
        recorded_layout = self._manifests.latest()[1].get("arrangement", {})
        layout = replace(
            self.layout,
            **{
                **recorded_layout,
                "daily": self.layout.daily or recorded_layout.get("daily", False),
            },
        )
        paths = [
            path
            for path in manifest.paths
            if months is None or any(f"={month:%Y-%m}-" in path for month in months)
        ]
        rows = self.scan(manifest._replace(paths=paths)).drop("_file")
        return StoredTable(self.spark, self.path, layout).replace(manifest, paths, rows)

    def scan(
        self,
        manifest: Manifest,
        days: Collection[Day] | None = None,
        places: Sequence[tuple[int, int]] = (),
    ) -> DataFrame:
        """Read a snapshot with each row's source ``_file``, optionally filtered by days and ``_place`` ranges."""
        paths = (
            manifest.paths
            if days is None
            else manifest.paths_in({*map(_day_folder, days), *map(_month_folder, days)})
        )
        if not paths:
            null_columns = [
                F.expr(
                    f"CAST(NULL AS {column.dataType.simpleString()}) AS `{column.name}`"
                )
                for column in manifest.schema
            ]
            return (
                self.spark.range(0)
                .filter("false")
                .select(*null_columns, F.expr("string(NULL) AS _file"))
            )
        reader = self.spark.read.schema(
            StructType(list(manifest.schema)).add("_day", "date").add("_place", "long")
        )
        rows = reader.parquet(*[f"{self._data.path}/{path}" for path in paths])
        rows = rows if days is None else rows.filter(_day_filter(days))
        if places:
            rows = rows.filter(
                " OR ".join(
                    f"(_place >= {lower} AND _place <= {upper})"
                    for lower, upper in places
                )
            )
        return rows.select(
            *manifest.schema.names,
            F.expr("substring_index(_metadata.file_path, '/data/', -1) AS _file"),
        )

    def scan_near(self, manifest: Manifest, batch: DataFrame) -> DataFrame:
        """:meth:`scan` a superset of the rows that match ``batch`` on time slot and series."""
        time = self.layout.time
        clustering_key = self.layout.place()
        range_id = F.floor(clustering_key / (PLACES_PER_SLOT // RANGES_PER_SLOT))
        bounds_df = batch.groupBy(range_id).agg(
            F.min(clustering_key),
            F.max(clustering_key),
            F.min(day_of(time)).cast("string"),
        )
        ranges = (
            [row[1:] for row in bounds_df.take(MAX_RANGES + 1)]
            if manifest.has_places
            else []
        )
        if not 0 < len(ranges) <= MAX_RANGES or (None, None, None) in ranges:
            return self.scan(manifest, distinct_days(batch, time))
        return union_all(
            self.scan(
                manifest, {day for *_, day in chunk}, [bounds for *bounds, _ in chunk]
            )
            for chunk in batched(sorted(ranges, reverse=True), RANGES_PER_SCAN)
        )

    def conform(self, manifest: Manifest, rows: DataFrame) -> DataFrame:
        """Apply the table's defaults, column order and types to ``rows``. Raise on missing or unknown columns."""
        input_columns = set(rows.columns)
        defaults = {
            name: F.lit(value)
            for name, value in self.layout.defaults.items()
            if name not in input_columns
        }
        if mismatched := input_columns.union(defaults).symmetric_difference(
            manifest.schema.names
        ):
            raise ValueError(
                f"the batch and {self.path} differ in the columns {sorted(mismatched)}"
            )
        return (rows.withColumns(defaults) if defaults else rows).to(manifest.schema)

    def replace(
        self,
        manifest: Manifest,
        removed_paths: Collection[str],
        rows: DataFrame | None,
        run_id: str | None = None,
        batch_id: BatchId | None = None,
    ) -> int:
        """Write ``rows``, commit them in place of the manifest's ``removed_paths``, and return the row count."""
        folder = posixpath.join(
            uuid.uuid4().hex, _run_folder(run_id) if run_id else "rows"
        )
        added_paths, row_count = (
            ([], 0)
            if rows is None
            else self._write(self.conform(manifest, rows), folder)
        )
        record = {
            "schema": manifest.schema.jsonValue(),
            "paths": self._without(manifest.paths, set(removed_paths)) + added_paths,
            "batches": (
                {**manifest.batches, batch_id.stream: batch_id.number}
                if batch_id
                else manifest.batches
            ),
            "has_places": manifest.has_places,
            "arrangement": self.layout.arrangement(),
        }
        self._manifests.add(manifest.number + 1, record)
        return row_count

    def _write(self, rows: DataFrame, folder: str) -> tuple[list[str], int]:
        """Write ``rows`` to a new directory and return the written paths and the row count."""
        layout = self.layout
        path = f"{self._data.path}/{folder}"
        observation = Observation()
        observed_df = _repartition_for_write(rows, layout).observe(
            observation, F.expr("count(*) AS rows")
        )
        time = layout.time
        options = (
            {"parquet.page.row.count.limit": PAGE_ROWS}
            if layout.by_key or layout.key_fixes_time
            else {}
        )
        if layout.by_key or layout.small_files:
            options["maxRecordsPerFile"] = SMALL_FILE_ROWS
        if time is None:
            output_df = (
                observed_df.sortWithinPartitions(*layout.keys)
                if layout.by_key
                else observed_df
            )
            output_df.write.options(**options).parquet(path)
            return [folder] if observation.get["rows"] else [], observation.get["rows"]
        partition_column, partition_expr = (
            ("_date", day_of(time)) if layout.daily else ("_month", month_of(time))
        )
        # Parquet cannot skip row groups by a timestamp_ntz column, so the day is stored too.
        sort_columns = {
            partition_column: partition_expr,
            "_day": day_of(time),
            **({"_place": layout.place()} if layout.key_fixes_time else {}),
        }
        output_df = observed_df.withColumns(sort_columns).sortWithinPartitions(
            *sort_columns, time, *layout.keys
        )
        output_df.write.options(**options).partitionBy(partition_column).parquet(path)
        return [
            f"{folder}/{name}"
            for name in self._data.names(f"{folder}/{partition_column}=*")
        ], observation.get["rows"]

    def _without(self, paths: Sequence[str], removed_paths: set[str]) -> list[str]:
        """Return ``paths`` minus ``removed_paths``. A directory that loses a file is expanded into its other files."""
        affected_dirs = {posixpath.dirname(path) for path in removed_paths}
        remaining = []
        for path in paths:
            entries = (
                [f"{path}/{name}" for name in self._data.names(f"{path}/*.parquet")]
                if path in affected_dirs
                else [path]
            )
            remaining += [entry for entry in entries if entry not in removed_paths]
        return remaining


def distinct_days(rows: DataFrame, time: str) -> list[Day]:
    """Collect the distinct dates in the ``time`` column. The result is bounded at one value per calendar day.

    Dates are returned as strings, because a faulty clock can produce a year outside Python's date range.
    """
    days = rows.select(day_of(time).alias("day")).distinct()
    return [day for (day,) in days.select(F.col("day").cast("string")).collect()]


def _repartition_for_write(rows: DataFrame, layout: TableLayout) -> DataFrame:
    """Repartition rows to keep the file count low without sending a skewed day to a single task."""
    if layout.by_key:
        return rows.repartitionByRange(*layout.keys)
    if layout.time is None:
        return rows.hint("rebalance") if layout.keys else rows
    if layout.daily and is_small(rows):
        # Creating partition directories dominates here, and AQE would coalesce that work into one task.
        return rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, day_of(layout.time)
        )
    # Range partitioning needs an extra pass to sample the input, which is too expensive for a large merge batch.
    if layout.daily or layout.keys and not is_small(rows):
        return rows.withColumn("_day", day_of(layout.time)).hint("rebalance", "_day")
    tiebreakers = layout.keys or ["_origin"]
    with_partition_id = rows.withColumn("_origin", F.spark_partition_id())
    return with_partition_id.repartitionByRange(layout.time, *tiebreakers).drop(
        "_origin"
    )


def _day_filter(days: Collection[Day]) -> Column:
    date_literals = ", ".join(f"DATE '{day}'" if day else "NULL" for day in days)
    return F.expr(f"_day IN ({date_literals}) OR (_day IS NULL AND {None in days})")


def _run_folder(run_id: str) -> str:
    if not _RUN_ID.fullmatch(run_id):
        raise ValueError(
            f"the run id {run_id!r} may only hold letters, digits, '_', '.' and '-'"
        )
    return f"run-{run_id}"


def _day_folder(day: Day) -> str:
    return f"_date={day or _NULL_PARTITION}"


def _month_folder(day: Day) -> str:
    return f"_month={str(day)[:-2]}01" if day else f"_month={_NULL_PARTITION}"

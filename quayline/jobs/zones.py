"""Landing zones: ``raw`` holds rows as received, ``curated`` valid rows and ``quarantine`` rejected rows."""

from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.execution import run_concurrently, repartition_if_small
from quayline.functions.times import day_of, utc_literal
from quayline.operators.joins import union_all
from quayline.operators.validation import (
    RecordRules,
    filter_valid_records,
    rejected,
    validate_records,
)
from quayline.sources.incremental import rows_since
from quayline.storage.table import Day, TableLayout, distinct_days
from quayline.storage.warehouse import Warehouse

BY_LOAD_DATE = TableLayout(time="load_date", daily=True)


@dataclass(frozen=True)
class Extract:
    """The rows extracted from a source in one run.

    Files retained in their landing directory already serve as a raw copy and can be loaded as a plain extract.

    Attributes:
        run_id: Identifies the run in every zone. A retry reuses the ID and overwrites the earlier output.
    """

    source: str
    run_id: str
    rows: DataFrame


@dataclass(frozen=True)
class PersistedExtract(Extract):
    """An extract from a mutable source, persisted in the raw zone. Loads also write its valid rows to ``curated``.

    Attributes:
        bookmark: The high-water mark at the start of the run, or ``None`` for a full extract.
        next_bookmark: The high-water mark for the next run.
        rows_reread: Number of rows at or before the bookmark, which an earlier run may have processed.
    """

    rows_extracted: int
    bookmark: datetime | None = None
    next_bookmark: datetime | None = None
    rows_reread: int = 0


def land_batch(
    warehouse: Warehouse, source: str, df: DataFrame, run_id: str
) -> PersistedExtract:
    """Write a batch to the raw zone. Downstream steps read that copy, so the source is only read once."""
    raw_table = warehouse.table(source, zone="raw")
    row_count = raw_table.append(repartition_if_small(df), run_id)
    return PersistedExtract(source, run_id, raw_table.read_run(run_id), row_count)


def land_increment(
    warehouse: Warehouse,
    source: str,
    df: DataFrame,
    bookmark_column: str,
    lookback: timedelta = timedelta(),
) -> PersistedExtract:
    """Write rows at or after the stored bookmark to the raw zone, without advancing the bookmark.

    ``lookback`` moves the start back to pick up late-arriving rows.
    """
    bookmark = warehouse.bookmark(source).get()
    run_id = f"from-{bookmark:%Y%m%dT%H%M%S.%f}" if bookmark else "from-start"
    extract = land_batch(
        warehouse,
        source,
        rows_since(df, bookmark_column, bookmark and bookmark - lookback),
        run_id,
    )
    timestamp = F.col(bookmark_column).cast("timestamp_ntz")
    bookmark_literal = utc_literal(bookmark) if bookmark else F.lit(None)
    next_bookmark, rows_reread = extract.rows.agg(
        F.greatest(F.max(timestamp), bookmark_literal),
        F.count_if(timestamp <= bookmark_literal),
    ).first()
    return replace(
        extract, bookmark=bookmark, next_bookmark=next_bookmark, rows_reread=rows_reread
    )


def commit_bookmark(warehouse: Warehouse, extract: PersistedExtract) -> None:
    """Advance the source's bookmark. Call this last, after all outputs derived from the extract are written."""
    warehouse.bookmark(extract.source).advance(extract.next_bookmark)


def write_to_zone(
    warehouse: Warehouse, zone: str, source: str, run_id: str, df: DataFrame
) -> DataFrame:
    """Write a run's rows to a zone and return a DataFrame that reads the stored copy."""
    table = warehouse.table(source, zone=zone)
    table.append(df, run_id)
    return table.read_run(run_id)


def split_by_validity(
    warehouse: Warehouse, extract: Extract, rules: RecordRules
) -> DataFrame:
    """Validate an extract, route its rows to the curated or quarantine zone, and return all rows with their ``reason``."""
    validated_df = validate_records(repartition_if_small(extract.rows), rules)
    curated_df, quarantined_df = run_concurrently(
        warehouse.spark,
        lambda: write_to_zone(
            warehouse,
            "curated",
            extract.source,
            extract.run_id,
            filter_valid_records(validated_df),
        ),
        lambda: write_to_zone(
            warehouse,
            "quarantine",
            extract.source,
            extract.run_id,
            rejected(validated_df),
        ),
    )
    return curated_df.unionByName(quarantined_df, allowMissingColumns=True)


def land_by_day(
    warehouse: Warehouse,
    source: str,
    df: DataFrame,
    time_column: str,
    rules: RecordRules,
) -> list[Day]:
    """Land ``df`` in all three zones, partitioned by the ``load_date`` of ``time_column``, and return those days.

    Each day in the input is fully overwritten, even in a zone that no longer has any rows for that day.
    """
    dated_df = df.withColumn("load_date", day_of(time_column))
    days = distinct_days(dated_df, "load_date")
    validated_df = validate_records(repartition_if_small(dated_df), rules)
    zone_dfs = {
        "raw": dated_df,
        "curated": filter_valid_records(validated_df),
        "quarantine": rejected(validated_df),
    }
    write_tasks = [
        partial(warehouse.table(source, BY_LOAD_DATE, zone).replace_days, zone_df, days)
        for zone, zone_df in zone_dfs.items()
    ]
    run_concurrently(warehouse.spark, *write_tasks)
    return days


def count_daily_rows(warehouse: Warehouse, source: str) -> DataFrame:
    """Count the rows per load date that :func:`land_by_day` has written to each zone."""
    zone_aliases = {
        "raw": "raw_rows",
        "curated": "curated_rows",
        "quarantine": "rejected_rows",
    }
    all_zones_df = union_all(
        warehouse.table(source, BY_LOAD_DATE, zone)
        .read()
        .select("load_date", F.lit(zone).alias("zone"))
        for zone in zone_aliases
    )
    count_columns = [
        F.count_if(F.col("zone") == zone).alias(name)
        for zone, name in zone_aliases.items()
    ]
    return all_zones_df.groupBy("load_date").agg(*count_columns)

"""Tests for table storage: appends, merges, clustering and write atomicity."""

from datetime import date, datetime, timedelta

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quayline import schemas
from quayline.operators.merge import ConflictPolicy
from quayline.operators.precedence import prefer_greatest
from quayline.storage.files import ConcurrentWriteError, VersionedJsonLog
from quayline.storage.merge import merge, pending_merge, read_matching_rows, upsert
from quayline.storage.table import BatchId, TableLayout
from quayline.storage.warehouse import STAR_SCHEMA, Warehouse
from tests.support.physical_plans import final_plan
from tests.support.records import Records, at, may_date, values

ROW_SCHEMA = "id string, version int, day date"
VERSIONED_LAYOUT = TableLayout(("id",), prefer_greatest("version"), time="day")
JUNE = date(2026, 6, 1)


@pytest.fixture
def table(make, warehouse):
    target = warehouse.table("facts", VERSIONED_LAYOUT)
    merge(
        target,
        make.table(
            ROW_SCHEMA,
            [
                ("a", 2, may_date(1)),
                ("b", 2, may_date(2)),
                ("c", 2, JUNE),
                (None, 2, None),
            ],
        ),
    )
    return target


def test_append_returns_row_count_and_table_names_are_case_insensitive(
    spark, warehouse
):
    counts = [
        warehouse.table(name).append(spark.range(num_rows))
        for name, num_rows in (("log", 3), ("Log", 0), ("LOG", 2))
    ]
    assert counts == [3, 0, 2]
    assert values(warehouse.read("log")) == [0, 0, 1, 1, 2]


def test_append_with_same_run_id_overwrites_that_run(spark, warehouse):
    log_table = warehouse.table("log")
    for run_id, df in (
        ("1", spark.range(5)),
        ("10", spark.range(10, 11)),
        ("1", spark.range(2)),
    ):
        log_table.append(df, run_id)
    assert values(log_table.read()) == [0, 1, 10]
    assert values(log_table.read_run("1")) == [0, 1]


def test_upsert_keeps_latest_version_and_is_idempotent(make, table):
    latest_rows = [("a", 3, JUNE), (None, 3, None), ("d", 1, None)]
    batch = make.table(
        ROW_SCHEMA,
        [*latest_rows, ("a", 1, JUNE), ("b", 1, JUNE), ("c", 2, may_date(9))],
    )
    assert upsert(table, batch) == 3
    assert values(table.read()) == [
        (None, 3, None),
        ("a", 3, JUNE),
        ("b", 2, may_date(2)),
        ("c", 2, JUNE),
        ("d", 1, None),
    ]
    manifest_before = table.manifest()
    assert upsert(table, batch) == 0
    assert table.manifest() == manifest_before


def test_merge_rewrites_only_affected_files(make, table):
    files_before = set(table.read().inputFiles())
    merge(table, make.table(ROW_SCHEMA, [("c", 3, JUNE), ("new", 1, may_date(1))]))
    assert [
        "_month=2026-06-01" in file
        for file in files_before - set(table.read().inputFiles())
    ] == [True]


@pytest.mark.parametrize(
    ("rule", "version", "changed"),
    [(ConflictPolicy.STORED, 2, 0), (ConflictPolicy.INCOMING, 1, 1)],
)
def test_stored_and_incoming_conflict_policies_ignore_version(
    make, table, rule, version, changed
):
    assert (
        merge(
            table,
            make.table(ROW_SCHEMA, [("a", 1, may_date(1)), ("b", 2, may_date(2))]),
            rule=rule,
        )
        == changed
    )
    assert values(table.read().filter("id = 'a'"), "version") == [version]


def test_pending_merge_exposes_changes_before_commit(make, table):
    batch = make.table(ROW_SCHEMA, [("a", 5, may_date(1))])
    deletes = make.table("id string", [("b",), ("unknown",)])
    with pending_merge(table, batch, deletes, stored_columns=["version"]) as pending:
        changes = values(pending.changes, "id", "merge_action", "stored_version")
        assert changes == [("a", "updated", 2), ("b", "deleted", 2)]
        assert table.read().count() == 4
        pending.commit(BatchId("stream", 7))
    assert values(table.read(), "id", "version") == [(None, 2), ("a", 5), ("c", 2)]
    assert table.has_merged(BatchId("stream", 7))
    assert not table.has_merged(BatchId("stream", 8))
    assert not table.has_merged(BatchId("other", 0))


def test_failed_write_raises_and_leaves_table_unchanged(spark, table):
    rows_before = values(table.read())
    fail_on_last_row_expr = "IF(id = 99, raise_error('lost'), 1) AS version"
    failing_df = spark.range(100).selectExpr(
        "string(id) AS id", fail_on_last_row_expr, "date(NULL) AS day"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="lost"):
        table.append(failing_df)
    assert values(table.read()) == rows_before


def test_readers_keep_snapshot_and_concurrent_write_is_rejected(make, table):
    snapshot_df = table.read()
    with pending_merge(
        table, make.table(ROW_SCHEMA, [("a", 9, may_date(1))])
    ) as stale_merge:
        merge(table, make.table(ROW_SCHEMA, [("a", 3, may_date(1))]))
        with pytest.raises(ConcurrentWriteError):
            stale_merge.commit()
    assert [
        values(df.filter("id = 'a'"), "version") for df in (snapshot_df, table.read())
    ] == [[2], [3]]


def test_append_rejects_schema_mismatch(make, table):
    with pytest.raises(ValueError, match=r"differ in the columns \['day', 'note'\]"):
        table.append(make.table("id string, version int, note string", []))


def test_read_by_date_prunes_partitions(table):
    assert values(table.read([may_date(2), None]), "id") == [None, "b"]
    assert not any("2026-06" in file for file in table.read([may_date(2)]).inputFiles())
    assert table.read([]).isEmpty()


def test_date_and_key_range_filters_are_pushed_down(make, table):
    small_batch = make.table(ROW_SCHEMA, [("b", 1, None), ("c", 1, None)])
    large_batch = small_batch.union(
        make.table(ROW_SCHEMA, [(f"b{i:03d}", 1, None) for i in range(999)])
    )
    assert "In(id, [b,c])" in final_plan(
        read_matching_rows(table, small_batch), "formatted"
    )
    assert "EqualTo(_day,2026-05-02)" in final_plan(
        table.read([may_date(2)]), "formatted"
    )
    matched_df = read_matching_rows(table, large_batch)
    assert "GreaterThanOrEqual(id,b098),LessThanOrEqual(id,b900)" in final_plan(
        matched_df, "formatted"
    )
    assert values(matched_df, "id") == ["b", "c"]
    assert values(
        read_matching_rows(table, make.table(ROW_SCHEMA, [(None, 1, JUNE)]))
    ) == [(None, 2, None)]


def test_merge_handles_out_of_range_timestamps(spark, warehouse):
    readings = warehouse.table(
        "readings", TableLayout(("time",), time="time", key_fixes_time=True)
    )
    timestamps_expr = "explode(array(TIMESTAMP_NTZ '0000-12-31 19:00', TIMESTAMP_NTZ '+10000-01-01 04:00')) AS time"
    changed_counts = [
        merge(readings, spark.range(1).selectExpr(timestamps_expr, f"{value} AS value"))
        for value in (1, 1, 2)
    ]
    assert changed_counts == [2, 0, 2]
    assert values(readings.read(), "value") == [2, 2]


def test_files_cover_disjoint_time_ranges(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    readings = Warehouse.scratch(session).table(
        "readings", TableLayout(time="reading_timestamp")
    )
    readings.append(
        Records(session).temperatures(
            (minute * 7919 % 20_000, 5.0) for minute in range(2000)
        )
    )
    file_ranges = (
        readings.read()
        .groupBy(F.input_file_name())
        .agg(F.min("reading_timestamp"), F.max("reading_timestamp"))
    )
    bounds = [
        bound
        for time_range in sorted(row[1:] for row in file_ranges.collect())
        for bound in time_range
    ]
    assert len(bounds) > 2
    assert bounds == sorted(bounds)


def test_replace_days_overwrites_or_clears_only_specified_partitions(make, warehouse):
    daily_table = warehouse.table("daily", TableLayout(time="day", daily=True))
    daily_table.append(
        make.table(
            ROW_SCHEMA,
            [("a", 1, may_date(1)), ("b", 1, may_date(2)), ("c", 1, may_date(3))],
        )
    )
    daily_table.replace_days(
        make.table(ROW_SCHEMA, [("z", 1, may_date(2))]), [may_date(2), may_date(3)]
    )
    assert values(daily_table.read(), "id") == ["a", "z"]


def test_compaction_preserves_rows_and_skips_other_partitions(make, table):
    merge(table, make.table(ROW_SCHEMA, [("d", 1, may_date(3))]))
    rows_before = values(table.read())
    june_files = table.read([JUNE]).inputFiles()
    assert table.compact([may_date(1)]) == 3
    assert values(table.read()) == rows_before
    assert sum("2026-05" in path for path in table.live_paths()) == 1
    assert table.read([JUNE]).inputFiles() == june_files


def test_warehouse_can_switch_to_daily_partitions(spark, make, warehouse, table):
    daily_table = Warehouse(spark, warehouse.root, daily_folders=True).table(
        "facts", VERSIONED_LAYOUT
    )
    merge(
        daily_table,
        make.table(ROW_SCHEMA, [("d", 1, may_date(2)), ("c", 3, may_date(2))]),
    )
    assert values(daily_table.read([may_date(2)]), "id") == ["b", "c", "d"]
    assert daily_table.read().count() == 5


def test_create_star_schema_applies_types_and_defaults_and_is_idempotent(
    spark, make, warehouse
):
    warehouse.create_star_schema()
    product = make.rows(schemas.DIM_PRODUCT, {"product_sk": 1}).drop(
        "is_cold_chain", "is_current", "effective_to"
    )
    warehouse.table("DIM_PRODUCT").append(product)
    warehouse.create_star_schema()
    warehouse.register_views()
    assert values(
        spark.sql("SELECT is_cold_chain, is_current, effective_to FROM dim_product")
    ) == [(False, True, None)]
    assert all(
        spark.table(name).dtypes == list(spec.columns.items())
        for name, spec in STAR_SCHEMA.items()
    )


def test_path_traversal_and_missing_table_raise(spark, warehouse):
    with pytest.raises(ValueError, match="not a valid name"):
        warehouse.table("../elsewhere")
    with pytest.raises(ValueError, match="run id"):
        warehouse.table("log").append(spark.range(1), "../elsewhere")
    with pytest.raises(FileNotFoundError):
        warehouse.read("missing")


def test_versioned_log_returns_latest_entry_after_each_add(spark, tmp_path):
    log = VersionedJsonLog(spark, str(tmp_path))
    assert log.latest() == (0, {})
    for version in range(1, 19):
        log.add(version, {"n": version})
        assert log.latest() == (version, {"n": version})


def test_bookmark_advances_monotonically(warehouse):
    bookmark = warehouse.bookmark("source")
    high_watermark = at(5) + timedelta(microseconds=1)
    assert bookmark.get() is None
    for value in (at(0), high_watermark, None, datetime(2000, 1, 1)):
        bookmark.advance(value)
    assert warehouse.bookmark("source").get() == high_watermark


@pytest.mark.parametrize("count", [150, 199, 200, 400])
def test_read_matching_rows_returns_each_key_once_for_large_batches(
    make, warehouse, count
):
    ids = [None, *[f"K{i:04}" for i in range(1000)]]
    target = warehouse.table("keys", TableLayout(("id",), by_key=True))
    merge(target, make.table("id string", zip(ids)))
    lookup_ids = ids[: 2 * count : 2]
    assert (
        values(read_matching_rows(target, make.table("id string", zip(lookup_ids))))
        == lookup_ids
    )

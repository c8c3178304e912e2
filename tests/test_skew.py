"""Test that joins and time series operators give correct results and balanced tasks on skewed keys."""

import itertools
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quayline.operators import series, telemetry, versions
from quayline.operators.joins import (
    HotKeyDetector,
    as_of_join,
    compute_salt_bucket_counts,
    lookup_join,
    prefilter_by_keys,
)
from quayline.operators.precedence import deduplicate_by_key, prefer_greatest
from tests.support.physical_plans import final_plan
from tests.support.records import at, values

ROWS = 48_000


def skewed_rows(spark):
    """Return a DataFrame where a third of the rows have key 0 and another third have a null key."""
    return spark.range(0, ROWS, 1, 32).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


def lookup_table(spark):
    return (
        spark.range(0, ROWS, 2)
        .groupBy(F.col("id").alias("key"))
        .agg(F.max(F.col("id") * 10).alias("label"))
    )


@pytest.fixture
def own_session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("salted", [True, False])
def test_lookup_join_matches_standard_join(shuffling_spark, how, salted):
    df = skewed_rows(shuffling_spark)
    lookup_df = lookup_table(shuffling_spark)
    joined_df = lookup_join(
        df, lookup_df, ["key"], how, key_source=df if salted else None
    )
    expected = df.join(lookup_df, "key", how).select(joined_df.columns)
    assert joined_df.toArrow().sort_by("id") == expected.toArrow().sort_by("id")


def test_lookup_join_rejects_mismatched_key_types_even_for_small_inputs(spark):
    with pytest.raises(TypeError, match="differ in the types"):
        lookup_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


def test_only_hot_keys_are_salted(spark):
    assert sorted(compute_salt_bucket_counts(skewed_rows(spark), ["key"]).values()) == [
        11,
        11,
    ]
    assert (
        compute_salt_bucket_counts(skewed_rows(spark), ["id"])
        == compute_salt_bucket_counts(spark.range(0), ["id"])
        == {}
    )


def test_salting_balances_partitions_without_aqe(own_session):
    own_session.conf.set("spark.sql.adaptive.enabled", "false")
    df = skewed_rows(own_session)
    joined_df = lookup_join(df, lookup_table(own_session), ["key"], key_source=df)
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("rows"), F.count("label"))
        .collect()
    )
    assert max(partition.rows for partition in partition_counts) < ROWS / 6


def test_hot_key_detector_handles_multiple_join_keys(spark):
    detector = HotKeyDetector(
        skewed_rows(spark).withColumn("flag", F.lit(1)), ["id"], ["key"], ["flag"]
    )
    assert [
        sorted(detector.slices([key]).values()) for key in ("id", "key", "flag")
    ] == [[], [11, 11], [32]]


def test_key_with_many_versions_does_not_disable_salting_for_other_keys(
    own_session, monkeypatch
):
    own_session.conf.set("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(versions, "SMALL_DIMENSION_BYTES", 0)
    effective_from_expr = (
        "TIMESTAMP_NTZ '2022-01-01' + id * INTERVAL 1 MINUTE AS effective_from"
    )
    dimension = own_session.range(ROWS + 200).selectExpr(
        "id AS part_sk",
        f"IF(id < {ROWS}, id, 5) AS part_id",
        effective_from_expr,
        "CAST(NULL AS TIMESTAMP_NTZ) AS effective_to",
    )
    facts = skewed_rows(own_session).selectExpr(
        "key AS part_id", "DATE '2022-06-01' AS day"
    )
    joined_df = versions.with_versions(
        facts, {"part": (dimension, ["part_sk"])}, "day", key_source=facts
    )
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("rows"), F.count("part_sk"))
        .collect()
    )
    assert sum(partition.rows for partition in partition_counts) == ROWS
    assert max(partition.rows for partition in partition_counts) < ROWS / 5


def test_gap_fill_after_epoch_timestamp_is_distributed_across_partitions(make):
    readings = make.readings({}, {"reading_timestamp": datetime(1970, 1, 1)})
    partition_counts = values(
        telemetry.build_dense_windows(readings).groupBy(F.spark_partition_id()).count(),
        "count",
    )
    assert (
        sum(partition_counts)
        == (at(0) - datetime(1970, 1, 1)) // timedelta(minutes=5) + 1
    )
    assert max(partition_counts) < sum(partition_counts) / 6


def test_aqe_splits_skewed_partitions_without_key_source(own_session):
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        own_session.conf.set(f"spark.sql.adaptive.{setting}", "8k")
    joined_df = lookup_join(
        skewed_rows(own_session), lookup_table(own_session), ["key"]
    )
    assert joined_df.toArrow().num_rows == ROWS
    assert "skew=true" in final_plan(joined_df)


def test_small_lookup_is_broadcast_without_salting(spark):
    plan = final_plan(lookup_join(skewed_rows(spark), lookup_table(spark), ["key"]))
    assert "BroadcastHashJoin" in plan
    assert "_salt" not in plan


@pytest.mark.parametrize(
    ("session", "remaining"), [("spark", 5), ("shuffling_spark", ROWS)]
)
def test_prefilter_applies_only_when_no_shuffle_is_needed(request, session, remaining):
    spark = request.getfixturevalue(session)
    assert (
        prefilter_by_keys(skewed_rows(spark), spark.range(5), ["id"]).count()
        == remaining
    )


def test_partial_deduplication_runs_before_shuffle(spark):
    plan = final_plan(
        deduplicate_by_key(skewed_rows(spark), ["key"], prefer_greatest("id"))
    )
    assert "Partial" in plan.partition("Exchange")[2]


def test_as_of_join_matches_brute_force_lookup(make):
    rng = random.Random(3)
    history = [
        (key, at(minute), minute)
        for key in "ab"
        for minute in rng.sample(range(0, 3000, 5), 40)
    ]
    queries = list(
        itertools.product(["a", "b", "c", None], [None, *map(at, range(-10, 3200, 1))])
    )

    def lookup_as_of(key, time):
        candidates = [
            value
            for k, t, value in history
            if k == key and time and t <= time <= t + timedelta(hours=2)
        ]
        return max(candidates, default=None)

    joined_rows = as_of_join(
        make.table("key string, time timestamp_ntz", queries),
        make.table("key string, seen_at timestamp_ntz, value int", history),
        *("key", "time", "seen_at", "2 hours"),
    ).collect()
    assert len(joined_rows) == len(queries)
    assert {(row.key, row.time): row.value for row in joined_rows} == {
        query: lookup_as_of(*query) for query in queries
    }


@pytest.mark.parametrize("following", [False, True])
def test_adjacent_value_matches_lag_partitioned_by_key(make, following):
    rng = random.Random(4)
    events = sorted(
        {(rng.randrange(3), at(rng.randrange(300) ** 2 / 20)) for _ in range(500)}
    )
    df = make.table(
        "key int, time timestamp_ntz, id int",
        [(*event, i) for i, event in enumerate(events)],
    )
    key_window = Window.partitionBy("key").orderBy("time")
    expected = df.withColumn(
        "neighbour", F.lag("id", -1 if following else 1).over(key_window)
    )
    assert values(
        series.with_adjacent_value(df, ["key"], "time", "id", "neighbour", following)
    ) == values(expected)


def test_preceding_aggregates_match_window_partitioned_by_key(spark):
    df = spark.range(500).selectExpr(
        "id", "nullif(id % 3, 0) AS key", "id * 7 % 11 AS total", "-id % 97 AS lowest"
    )
    preceding_window = series.preceding_rows_window(["key"], "id")
    expected = df.select(
        "*",
        F.sum("total").over(preceding_window),
        F.min("lowest").over(preceding_window),
    )
    actual = series.with_preceding_aggregates(
        df, ["key"], "id", "id DIV 37", {"total": F.sum, "lowest": F.min}
    )
    assert values(actual) == values(expected)

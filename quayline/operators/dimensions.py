"""Slowly changing dimensions: change detection, surrogate keys, history and audits."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayline.functions.columns import alias_columns, all_not_null
from quayline.functions.holidays import is_us_holiday
from quayline.functions.times import utc_literal
from quayline.operators.joins import lookup_join
from quayline.operators.precedence import deduplicate_by_key, prefer_greatest
from quayline.operators.series import repeat_daily, with_adjacent_value

RECORD_SETS = ("new", "expiring", "unchanged")

# Number of independent sequences used to generate surrogate keys.
KEY_SEQUENCES = 4096


def get_latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the latest change feed record for each key, ordered by ``changed_at`` and then ``change_id``."""
    return deduplicate_by_key(
        changes, [key], prefer_greatest("changed_at", "change_id")
    ).drop("changed_at", "change_id")


def get_current_versions(dimension: DataFrame) -> DataFrame:
    """Return the current versions, or all rows if the table has no ``is_current`` column."""
    return (
        dimension.filter("is_current")
        if "is_current" in dimension.columns
        else dimension
    )


def classify_changes(
    incoming: DataFrame, dimension: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Add ``key_state`` to ``incoming``, which must have one row per key.

    A key is ``new`` if it has no current version, ``changed`` if any of its current versions differs in a
    tracked column, and otherwise ``unchanged``. The comparison is null-safe, so replays are idempotent.
    """
    state = F.struct(*tracked_columns)
    stored = (
        get_current_versions(dimension)
        .groupBy(key)
        .agg(*alias_columns(_least=F.min(state), _greatest=F.max(state)))
    )
    key_state = (
        F.when(F.isnull("_least"), "new")
        .when((state == F.col("_least")) & (state == F.col("_greatest")), "unchanged")
        .otherwise("changed")
    )
    return incoming.join(stored, key, "left").select(
        *incoming.columns, key_state.alias("key_state")
    )


def compute_scd2_diff(
    incoming: DataFrame,
    dimension: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    as_of: date | datetime,
) -> DataFrame:
    """Compute the SCD Type 2 changes needed to apply ``incoming``, labelled by ``record_set``.

    ``new`` rows start a version at ``as_of`` for new and changed keys, ``expiring`` rows are the stored
    versions that end at the same timestamp, and ``unchanged`` rows are the remaining incoming rows.
    Keys absent from ``incoming`` produce no rows and stay current.
    """
    classified = classify_changes(incoming, dimension, key, tracked_columns)
    is_new_version = F.col("key_state") != "unchanged"
    incoming_records = classified.withColumns(
        {
            "record_set": F.when(is_new_version, "new").otherwise("unchanged"),
            "effective_from": F.when(is_new_version, utc_literal(as_of)),
            "effective_to": F.lit(None).cast("timestamp_ntz"),
            "is_current": F.when(is_new_version, True),
        }
    )
    changed_keys = classified.filter("key_state = 'changed'").select(key, "key_state")
    current = get_current_versions(dimension)
    expiring_records = lookup_join(
        current, changed_keys, [key], "inner", key_source=current
    ).withColumns(
        {
            "record_set": F.lit("expiring"),
            "effective_to": utc_literal(as_of),
            "is_current": F.lit(False),
        }
    )
    diff = expiring_records.unionByName(incoming_records, allowMissingColumns=True)
    return diff.select(
        *dict.fromkeys(["record_set", "key_state", *dimension.columns, *diff.columns])
    )


def count_changes(diff: DataFrame) -> DataFrame:
    """Return one row counting the new, expiring and unchanged records from :func:`compute_scd2_diff`."""
    return diff.agg(
        *[
            F.count_if(F.col("record_set") == name).alias(f"{name}_records")
            for name in RECORD_SETS
        ]
    )


def with_surrogate_keys(
    inserts: DataFrame, dimension: DataFrame, key: str, surrogate_key: str
) -> DataFrame:
    """Assign each row of ``inserts`` (one per key) a positive surrogate key above the maximum in ``dimension``.

    Natural keys are hashed into interleaved sequences that are numbered in parallel. Assignment is
    deterministic, so a retried task or run generates the same keys. Keys are unique but not consecutive.
    """
    max_surrogate_key = dimension.agg(
        F.greatest(F.max(surrogate_key), F.lit(0))
    ).scalar()
    row_number = (
        F.row_number().over(Window.partitionBy("_sequence").orderBy(key)).cast("bigint")
    )
    return (
        inserts.withColumn("_sequence", F.pmod(F.xxhash64(key), KEY_SEQUENCES))
        .withColumn("_offset", row_number * KEY_SEQUENCES - F.col("_sequence"))
        .withColumn(surrogate_key, F.col("_offset") + max_surrogate_key)
        .drop("_sequence", "_offset")
    )


def build_versions_to_upsert(
    diff: DataFrame, dimension: DataFrame, key: str, surrogate_key: str
) -> DataFrame:
    """Return the expiring and new versions from :func:`compute_scd2_diff`, assigning surrogate keys to the new ones."""
    new_versions = with_surrogate_keys(
        diff.filter("record_set = 'new'"), dimension, key, surrogate_key
    )
    return (
        diff.filter("record_set = 'expiring'")
        .unionByName(new_versions)
        .select(*dimension.columns)
    )


def apply_scd2(
    incoming: DataFrame,
    dimension: DataFrame,
    key: str,
    surrogate_key: str,
    tracked_columns: Sequence[str],
    as_of: date | datetime,
) -> DataFrame:
    """Apply ``incoming`` as SCD Type 2 changes at ``as_of`` and return the full dimension."""
    diff = compute_scd2_diff(incoming, dimension, key, tracked_columns, as_of)
    unaffected_versions = dimension.join(
        diff.filter("record_set = 'expiring'"), surrogate_key, "left_anti"
    )
    return build_versions_to_upsert(diff, dimension, key, surrogate_key).unionByName(
        unaffected_versions
    )


def build_scd1_rows(
    incoming: DataFrame, dimension: DataFrame, key: str, surrogate_key: str
) -> DataFrame:
    """Convert ``incoming`` to SCD Type 1 dimension rows. Existing keys keep their surrogate key."""
    joined = incoming.join(dimension.select(key, surrogate_key), key, "left")
    inserts = with_surrogate_keys(
        joined.filter(F.isnull(surrogate_key)), dimension, key, surrogate_key
    )
    return (
        joined.filter(F.isnotnull(surrogate_key))
        .unionByName(inserts)
        .select(*dimension.columns)
    )


def apply_scd1(
    incoming: DataFrame, dimension: DataFrame, key: str, surrogate_key: str
) -> DataFrame:
    """Upsert ``incoming`` as SCD Type 1 changes and return the full dimension."""
    upserts = build_scd1_rows(incoming, dimension, key, surrogate_key)
    return upserts.unionByName(dimension.join(incoming, key, "left_anti"))


def build_history(
    changes: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build the full version history from a change feed. Each version is valid until the next one starts.

    A record starts a new version if it differs from the key's previous record in a tracked column.
    Ties on ``changed_at`` are resolved by keeping the highest ``change_id``.
    """
    state = F.struct(*tracked_columns)
    deduplicated = deduplicate_by_key(
        changes, [key, "changed_at"], prefer_greatest("change_id")
    )
    version_starts = (
        with_adjacent_value(deduplicated, [key], "changed_at", state, "_before")
        .filter(~state.eqNullSafe(F.col("_before")))
        .drop("_before", "change_id")
        .withColumnRenamed("changed_at", "effective_from")
    )
    versions = with_adjacent_value(
        version_starts,
        [key],
        "effective_from",
        "effective_from",
        "effective_to",
        following=True,
    )
    return versions.withColumn("is_current", F.isnull("effective_to"))


def audit_history(dimension: DataFrame, key: str, surrogate_key: str) -> DataFrame:
    """Return the keys whose versions overlap, have gaps, or do not include exactly one current version.

    Versions are first grouped by key and ``effective_from``. Each version's end is compared with its group's start,
    except for the version with the highest surrogate key, whose end is compared with the key's next start.
    """
    checks = {
        "overlap_count": lambda end, next_start: F.isnotnull(next_start)
        & (F.isnull(end) | (end > next_start)),
        "gap_count": lambda end, next_start: end < next_start,
    }
    start_col, end_col, last_end_col, next_start_col = map(
        F.col, ["effective_from", "effective_to", "last_ends", "next_begins"]
    )
    counts_by_start = dimension.groupBy(key, start_col).agg(
        *alias_columns(
            versions="count(*)",
            current_versions="count_if(is_current)",
            last_ends=F.max_by(end_col, surrogate_key),
        ),
        *alias_columns(
            **{
                name: F.count_if(check(end_col, start_col))
                for name, check in checks.items()
            }
        ),
    )
    violation_counts = {
        name: F.sum(name)
        - F.count_if(check(last_end_col, start_col))
        + F.count_if(check(last_end_col, next_start_col))
        for name, check in checks.items()
    }
    return (
        with_adjacent_value(
            counts_by_start,
            [key],
            "effective_from",
            start_col,
            "next_begins",
            following=True,
        )
        .groupBy(*alias_columns(natural_id=key))
        .agg(
            *alias_columns(
                versions="sum(versions)",
                current_versions="sum(current_versions)",
                **violation_counts,
            )
        )
        .filter("overlap_count > 0 OR gap_count > 0 OR current_versions <> 1")
    )


def build_calendar_dimension(rows: DataFrame, date_columns: Sequence[str]) -> DataFrame:
    """Build a calendar dimension covering every year from the earliest to the latest in ``date_columns``."""
    date_range = rows.select(F.explode(F.array(*date_columns)).alias("day")).agg(
        *alias_columns(
            date_key="make_date(year(min(day)), 1, 1)",
            end="make_date(year(max(day)) + 1, 1, 1)",
        )
    )
    return repeat_daily(
        date_range.filter(all_not_null("date_key")), "date_key", F.col("end")
    ).select(
        "date_key",
        *alias_columns(
            year="bigint(year(date_key))",
            quarter="bigint(quarter(date_key))",
            month="bigint(month(date_key))",
            day="bigint(day(date_key))",
            day_of_week="bigint(weekday(date_key))",
            is_weekend="weekday(date_key) >= 5",
            is_holiday=is_us_holiday("date_key"),
        ),
    )

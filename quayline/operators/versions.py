"""Point-in-time lookups in SCD Type 2 dimensions.

A version is valid from ``effective_from`` (inclusive) to ``effective_to`` (exclusive; null while open). A key's
earliest version also covers all earlier time, since facts often predate the initial load of their
dimension. Where stored versions overlap, the highest surrogate key takes precedence.

Most keys have only a few versions. Long histories are split into time buckets (the ``_era`` column), which are
resolved and joined independently, so that no single task or fact lookup has to scan the full history.

By convention the dimension of an entity such as ``supplier`` has the natural key ``supplier_id`` and the
surrogate key ``supplier_sk``.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.execution import estimate_size_bytes, materialize, run_concurrently
from quayline.functions.columns import Expression, as_column, alias_columns
from quayline.functions.times import interval, seconds_between
from quayline.operators.joins import HotKeyDetector, KeySource, lookup_join
from quayline.operators.precedence import deduplicate_by_key, prefer_greatest

# Target number of versions per time bucket. The bucket cap limits how often a long-lived version is replicated.
VERSIONS_PER_ERA = 200
MAX_TIME_BUCKETS = 4096

# A dimension below this size has only a few thousand versions in total, so the check for long histories is skipped.
SMALL_DIMENSION_BYTES = 128 * 2**10

_UNBOUNDED_INTERVAL = "named_struct('begins', CAST(NULL AS TIMESTAMP_NTZ), 'ends', CAST(NULL AS TIMESTAMP_NTZ))"


def with_version(
    facts: DataFrame,
    dimension: DataFrame,
    entity: str,
    time: Expression,
    attributes: Sequence[str],
    key: str | None = None,
    key_source: KeySource = None,
) -> DataFrame:
    """Add the ``attributes`` of the version valid at ``time`` (null if none), without dropping or duplicating facts.

    ``key`` names the natural key column in ``facts`` and defaults to ``<entity>_id``. For ``key_source``
    see :func:`~quayline.operators.joins.lookup_join`.
    """
    return _VersionLookup(dimension, entity, attributes, key or f"{entity}_id").attach(
        facts, time, key_source
    )


def with_versions(
    facts: DataFrame,
    lookups: Mapping[str, tuple[DataFrame, Sequence[str]]],
    time: Expression,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Apply :func:`with_version` for each entity's dimension and attributes.

    The dimensions are prepared concurrently, and a single scan detects the hot keys for all of them.
    """
    hot_keys = key_source and HotKeyDetector(
        key_source, *[[f"{entity}_id"] for entity in lookups]
    )
    tasks = [
        partial(_VersionLookup, dimension, entity, attrs, f"{entity}_id")
        for entity, (dimension, attrs) in lookups.items()
    ]
    for lookup in run_concurrently(facts.sparkSession, *tasks):
        facts = lookup.attach(facts, time, hot_keys)
    return facts


def with_dimension_attributes(
    facts: DataFrame,
    dimension: DataFrame,
    entity: str,
    attributes: Sequence[str],
    key_source: KeySource = None,
) -> DataFrame:
    """Add ``attributes`` from an SCD Type 1 dimension or from current versions, joining on the natural key only."""
    key = f"{entity}_id"
    latest_versions = deduplicate_by_key(
        dimension, [key], prefer_greatest(f"{entity}_sk")
    ).select(key, *attributes)
    return lookup_join(facts, latest_versions, [key], key_source=key_source)


def build_timeline(
    dimension: DataFrame, entity: str, attributes: Sequence[str]
) -> DataFrame:
    """Split each key's history into disjoint periods, each with the attributes of its highest-precedence version.

    A period runs from ``valid_from`` (inclusive) to ``valid_to`` (exclusive); null means unbounded.
    Resolving overlaps here means that a fact matches at most one row, which avoids a second shuffle.
    """
    key = f"{entity}_id"
    versions = _split_into_time_buckets(
        dimension, key, _plan_time_buckets(dimension, key)
    )
    return _periods(versions, key, f"{entity}_sk", attributes).drop("_era")


def is_valid_at(time: Expression) -> Column:
    """Return true where a :func:`build_timeline` period contains ``time``. A date is treated as midnight."""
    timestamp = as_column(time).cast("timestamp_ntz")
    has_started = F.coalesce("valid_from", timestamp) <= timestamp
    return has_started & (F.isnull("valid_to") | (timestamp < F.col("valid_to")))


class _VersionLookup:
    """A dimension prepared for point-in-time lookups of ``attributes`` on the fact column ``key``."""

    def __init__(
        self, dimension: DataFrame, entity: str, attributes: Sequence[str], key: str
    ) -> None:
        dimension = dimension.withColumnRenamed(f"{entity}_id", key)
        self._key = key
        self._long = _plan_time_buckets(dimension, key)
        self._periods = _periods(
            _split_into_time_buckets(dimension, key, self._long),
            key,
            f"{entity}_sk",
            attributes,
        )

    def attach(
        self, facts: DataFrame, time: Expression, key_source: KeySource
    ) -> DataFrame:
        """Left join ``facts`` to the attributes that were valid at ``time``."""
        keys = [self._key]
        if self._long is None:
            joined = lookup_join(
                facts,
                self._periods.drop("_era"),
                keys,
                "left",
                is_valid_at(time),
                key_source,
            )
        else:
            bucketed = lookup_join(facts, self._long, keys, key_source=key_source)
            bucketed = bucketed.select(
                *facts.columns, _era(_time_bucket_index(time)).alias("_era")
            )
            joined = lookup_join(
                bucketed,
                self._periods,
                [*keys, "_era"],
                "left",
                is_valid_at(time),
                key_source,
                skewed=keys,
            )
        return joined.drop("_era", "valid_from", "valid_to")


def _periods(
    versions: DataFrame, key: str, surrogate_key: str, attributes: Sequence[str]
) -> DataFrame:
    """Build validity periods per key and time bucket, starting a new one when the highest-precedence version changes."""
    step_window = Window.partitionBy(key, "_era").orderBy("step")
    bounds = {
        "valid_from": F.greatest("moment", "_era.begins"),
        "valid_to": F.least(F.lead("moment").over(step_window), "_era.ends"),
    }
    return (
        _resolve_overlapping_versions(versions, key, surrogate_key, attributes)
        .withColumn("previous", F.lag("winner").over(step_window))
        .filter("winner IS DISTINCT FROM previous")
        .withColumns(bounds)
        .filter("winner IS NOT NULL AND (valid_to <= valid_from) IS NOT TRUE")
        .select(key, "_era", *bounds, *[f"winner.{name}" for name in attributes])
    )


def _resolve_overlapping_versions(
    versions: DataFrame, key: str, surrogate_key: str, attributes: Sequence[str]
) -> DataFrame:
    """Select the highest-precedence version (``winner``) at each version start or end timestamp (``moment``).

    ``step`` numbers these timestamps from 1; step 0 covers all earlier time. A closed version is exploded
    across the steps that it spans, while an open one is carried forward by a running maximum.
    """
    bucket_window = Window.partitionBy(key, "_era")
    version = F.struct(*dict.fromkeys([surrogate_key, *attributes]))
    boundaries = "array_compact(array(effective_from, IF(effective_to < effective_from, effective_from, effective_to)))"
    max_closed = F.max(F.when(F.expr("step < last_edge"), version)).over(
        bucket_window.orderBy("step").rangeBetween(0, 0)
    )
    max_open = F.max(F.when(F.isnull("effective_to"), version)).over(
        bucket_window.orderBy("step")
    )
    return (
        versions.withColumn("moment", F.explode(F.expr(boundaries)))
        .withColumn("edge", F.dense_rank().over(bucket_window.orderBy("moment")))
        .withColumn(
            "last_edge",
            F.max("edge").over(Window.partitionBy(key, "_era", surrogate_key)),
        )
        .withColumn(
            "step",
            F.expr(
                "explode(sequence(IF(edge = 1 AND _era.begins IS NULL, 0, edge), last_edge))"
            ),
        )
        .withColumn("winner", F.greatest(max_closed, max_open))
        .filter("step IN (0, edge)")
        .select(
            key,
            "_era",
            "step",
            "winner",
            *alias_columns(moment="IF(step > 0, moment, NULL)"),
        )
    )


def _plan_time_buckets(dimension: DataFrame, key: str) -> DataFrame | None:
    """Return the bucket origin, count and width for each key that needs multiple time buckets, or None if no key does."""
    if estimate_size_bytes(dimension) < SMALL_DIMENSION_BYTES:
        return None
    first = F.min("effective_from")
    last = F.max("effective_from")
    n_buckets = F.least(
        F.ceil(F.count("*") / VERSIONS_PER_ERA), F.lit(MAX_TIME_BUCKETS)
    )
    aggs = alias_columns(
        _first=first,
        _eras=n_buckets,
        _era_seconds=(seconds_between(first, last) / n_buckets).cast("bigint") + 1,
    )
    bucket_plan = dimension.groupBy(key).agg(*aggs).filter("_eras > 1")
    return None if bucket_plan.isEmpty() else materialize(bucket_plan)


def _split_into_time_buckets(
    dimension: DataFrame, key: str, bucket_plan: DataFrame | None
) -> DataFrame:
    """Explode each version into one row per overlapping time bucket (``_era``), clipped to the bucket's bounds.

    ``effective_to`` is set to null where the version lasts to the end of the bucket or beyond.
    """
    if bucket_plan is None:
        return dimension.withColumn("_era", F.expr(_UNBOUNDED_INTERVAL))
    last_bucket = F.when(
        F.isnull("effective_to"), F.expr("coalesce(_eras, 1) - 1")
    ).otherwise(_time_bucket_index("effective_to"))
    return (
        lookup_join(dimension, bucket_plan, [key], key_source=dimension)
        .withColumn(
            "_number",
            F.explode(F.sequence(_time_bucket_index("effective_from"), last_bucket)),
        )
        .withColumn("_era", _era(F.col("_number")))
        .withColumn("effective_from", F.greatest("effective_from", "_era.begins"))
        .withColumn(
            "effective_to", F.expr("IF(effective_to >= _era.ends, NULL, effective_to)")
        )
    )


def _time_bucket_index(time: Expression) -> Column:
    """Return the zero-based index of the bucket containing ``time``; always 0 for a key that is not bucketed."""
    elapsed = seconds_between("_first", as_column(time).cast("timestamp_ntz"))
    return F.greatest(
        F.least((elapsed / F.col("_era_seconds")).cast("bigint"), F.col("_eras") - 1),
        F.lit(0),
    )


def _era(bucket_index: Column) -> Column:
    """Return a time bucket's ``begins`` and ``ends``. The first bucket has no lower bound and the last no upper bound."""

    def boundary(index: Column) -> Column:
        timestamp = F.col("_first") + index * F.col("_era_seconds") * interval(
            "1 second"
        )
        return F.when((index > 0) & (index < F.col("_eras")), timestamp)

    return F.struct(
        *alias_columns(begins=boundary(bucket_index), ends=boundary(bucket_index + 1))
    )

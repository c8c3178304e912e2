"""Operations on ordered series that avoid loading an entire series into a single task or array."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quayline.functions.columns import Expression, as_column, alias_columns
from quayline.functions.times import Duration, interval, time_bucket_index
from quayline.session import shuffle_partitions

# Maps each column to an aggregate function that can merge its own partial results: ``F.sum``, ``F.min`` or ``F.max``.
Aggregations = Mapping[str, Callable[[str], Column]]

EXPANSION_CHUNK = 1024


def aggregate_columns(aggregations: Aggregations) -> list[Column]:
    """Build an aggregate expression for each column, aliased to the original column name."""
    return [agg_func(column).alias(column) for column, agg_func in aggregations.items()]


def preceding_rows_window(keys: Sequence[str], order_col: str) -> WindowSpec:
    """Return a window over all preceding rows with the same key, excluding the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def repeat_rows(
    df: DataFrame, repeat_count: Expression, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Repeat each row ``repeat_count`` times, adding a zero-based ``step`` index.

    Steps are generated in chunks, so an outlier such as a date that is centuries off cannot create a huge array. If
    ``spread_by`` lists columns that identify a row, multi-chunk rows are repartitioned by those columns and chunk first.
    """
    chunk_offsets = F.sequence(F.lit(0), F.expr("_times - 1"), F.lit(EXPANSION_CHUNK))
    steps = F.sequence(
        "_chunk", F.least(F.col("_chunk") + EXPANSION_CHUNK, "_times") - 1
    )
    chunked = (
        df.withColumn("_times", as_column(repeat_count))
        .filter("_times > 0")
        .withColumn("_chunk", F.explode(chunk_offsets))
    )
    if spread_by:
        is_multi_chunk = F.col("_times") > EXPANSION_CHUNK
        repartitioned = chunked.filter(is_multi_chunk).repartition(
            shuffle_partitions(df.sparkSession), *spread_by, "_chunk"
        )
        chunked = chunked.filter(~is_multi_chunk).unionByName(repartitioned)
    return chunked.withColumn("step", F.explode(steps)).drop("_times", "_chunk")


def repeat_daily(df: DataFrame, date_col: str, end_date: Column) -> DataFrame:
    """Repeat each row for every day from ``date_col`` to ``end_date`` (exclusive), or once if ``end_date`` is null."""
    num_days = F.coalesce(F.datediff(end_date, date_col), F.lit(1))
    return repeat_rows(df, num_days).withColumn(date_col, F.date_add(date_col, "step"))


def with_adjacent_value(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: Expression,
    output_col: str,
    following: bool = False,
) -> DataFrame:
    """Add ``output_col`` with ``value`` from the key's previous (or following) row. Requires one row per key and time.

    This is a skew-resistant ``lag``/``lead``. Adjacent values are computed within hourly buckets, and only the
    first and last row of each bucket enter the window that spans all hours of a key.
    """
    sort_order = F.desc(time_col) if following else F.asc(time_col)
    hour_window = Window.partitionBy(*keys, "_hour").orderBy(sort_order)
    boundary_window = Window.partitionBy(
        *keys, F.expr("IF(_first OR _last, NULL, _hour)")
    ).orderBy(sort_order)
    lagged_value = F.lag(as_column(value))
    bucketed = df.withColumn(
        "_hour", time_bucket_index(time_col, "1 hour")
    ).withColumns(
        {
            "_neighbour": lagged_value.over(hour_window),
            "_first": F.isnull(F.lag(time_col).over(hour_window)),
            "_last": F.isnull(F.lead(time_col).over(hour_window)),
        }
    )
    adjacent_value = F.when(
        F.col("_first"), lagged_value.over(boundary_window)
    ).otherwise(F.col("_neighbour"))
    return bucketed.withColumn(output_col, adjacent_value).drop(
        "_hour", "_neighbour", "_first", "_last"
    )


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    bucket_expr: Expression,
    aggregations: Aggregations,
) -> DataFrame:
    """Add ``preceding_<column>``, a running aggregate over the key's earlier rows (null for the first row).

    Each bucket of a key is aggregated separately, seeded with a row that aggregates all earlier buckets,
    so a window partition contains either a single bucket or one row per bucket.

    Args:
        order_col: Sort column. Must be non-null and unique within each key.
        bucket_expr: Expression that splits ``order_col`` into ascending ranges.
    """

    def aggregate_over(window: WindowSpec, prefix: str = "") -> dict[str, Column]:
        return {
            prefix + column: agg_func(column).over(window)
            for column, agg_func in aggregations.items()
        }

    bucketed = df.withColumn("_block", as_column(bucket_expr))
    seed_rows = (
        bucketed.groupBy(*keys, "_block")
        .agg(*aggregate_columns(aggregations))
        .withColumns(aggregate_over(preceding_rows_window(keys, "_block")))
    )
    return (
        bucketed.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            aggregate_over(
                preceding_rows_window([*keys, "_block"], order_col), "preceding_"
            )
        )
        .filter(F.isnotnull(order_col))
        .drop("_block")
    )


def sessionize(spans: DataFrame, keys: Sequence[str], max_gap: Duration) -> DataFrame:
    """Group spans separated by at most ``max_gap`` into sessions, adding the session start time as ``episode``.

    Spans run from ``started_at`` to ``ended_at`` and may overlap. Callers pre-aggregate readings to one span
    per time bucket, so the number of spans per key is bounded by the time range.
    """
    max_previous_end = F.max("ended_at").over(preceding_rows_window(keys, "started_at"))
    session_start = F.max(F.expr("IF(_continues, NULL, started_at)"))
    return (
        spans.select(
            "*",
            *alias_columns(
                _continues=F.col("started_at") - max_previous_end <= interval(max_gap)
            )
        )
        .withColumn(
            "episode",
            session_start.over(Window.partitionBy(*keys).orderBy("started_at")),
        )
        .drop("_continues")
    )

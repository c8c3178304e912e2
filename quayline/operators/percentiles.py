"""Exact, scalable percentiles for durations in whole days.

Lead and transit times have low cardinality, so rows are counted per value before the shuffle and
percentiles are computed from the resulting histogram.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_cumulative_counts(
    histogram: DataFrame, group_keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add the cumulative and total counts required by :func:`percentile`, excluding null values.

    ``histogram`` must have one row per group and value.
    """
    non_null_count = F.sum(F.when(F.isnotnull(value_col), F.col(count_col)))
    window = Window.partitionBy(*group_keys)
    return histogram.withColumns(
        {
            "_at_or_below": non_null_count.over(window.orderBy(value_col)),
            "_in_group": non_null_count.over(window),
        }
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return a nearest-rank aggregate: the smallest value with at least ``percent`` percent of its group at or below it."""
    return F.min(
        F.when(
            F.col("_at_or_below") * 100 >= F.col("_in_group") * percent,
            F.col(value_col),
        )
    )

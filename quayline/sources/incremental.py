"""Filters for reading a source table incrementally by a date or timestamp watermark column."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.functions.times import utc_literal


def rows_since(df: DataFrame, column: str, since: date | datetime | None) -> DataFrame:
    """Return rows where ``column`` is on or after ``since``, or all rows if ``since`` is None.

    The bound is inclusive because new rows can share the last watermark value. The filter is pushed down to
    databases, and Parquet prunes row groups on dates; for timestamps, see :mod:`quayline.jobs.landed_files`.
    """
    return df if since is None else df.filter(F.col(column) >= utc_literal(since))


def rows_before(
    df: DataFrame, column: str, before: date | datetime | None
) -> DataFrame:
    """Return rows where ``column`` is earlier than ``before`` (all rows if None), for backfilling in batches."""
    return df if before is None else df.filter(F.col(column) < utc_literal(before))

"""Normalize the ``doc_id`` and ``text`` columns that all corpus operators read, and filter documents by key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.execution import materialize
from quayline.functions.columns import alias_columns


def text_or_empty(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def texts(documents: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and ``extra_columns``, dropping the rest to avoid name collisions."""
    return documents.select(
        *alias_columns(doc_id="bigint(doc_id)", text=text_or_empty()), *extra_columns
    )


def text_hash() -> Column:
    """Return a hash of the text, used with ``doc_id`` to distinguish rows with null or duplicate ids."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def exclude_documents(documents: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join ``documents`` against ``exclusions`` on ``doc_id`` and ``text_hash``, preserving all columns.

    The keys are materialized first so Spark knows their size and can broadcast them if small, avoiding a text shuffle.
    """
    excluded_keys = materialize(
        exclusions.select(
            *alias_columns(unwanted_id="doc_id", unwanted_hash="text_hash")
        ).distinct()
    )
    keyed_df = documents.select("doc_id", text_hash(), F.struct("*").alias("row"))
    join_condition = F.expr("doc_id <=> unwanted_id AND text_hash = unwanted_hash")
    return keyed_df.join(excluded_keys, join_condition, "left_anti").select("row.*")

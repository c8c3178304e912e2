"""Change detection for upserts: compare a batch with stored rows by primary key."""

from collections.abc import Sequence
from enum import Enum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.functions.columns import any_of
from quayline.operators.joins import null_safe_join
from quayline.operators.precedence import Precedence


class ConflictPolicy(Enum):
    """Which side takes precedence in a merge when rows have no version column."""

    STORED = auto()
    INCOMING = auto()


MergeRule = Precedence | ConflictPolicy


def classify_batch(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str], rule: MergeRule
) -> DataFrame:
    """Determine the merge action for each row of ``batch``. Both sides must have one row per key.

    Adds the stored values as ``stored_<column>``, and ``merge_action``: ``inserted`` for a new key, ``updated``
    if the row takes precedence and differs, otherwise ``ignored``. Ties keep the stored row, so replays are idempotent.
    """
    value_columns = stored.drop(*keys).columns
    prefixed_stored = stored.withColumnsRenamed(
        {column: f"stored_{column}" for column in value_columns}
    )
    should_update = _should_overwrite(
        rule, [column for column in batch.columns if column in value_columns]
    )
    action = (
        F.when(F.isnull("_is_stored"), "inserted")
        .when(should_update, "updated")
        .otherwise("ignored")
    )
    joined = null_safe_join(
        batch, prefixed_stored.withColumn("_is_stored", F.lit(True)), keys, "left"
    )
    return joined.withColumn("merge_action", action).drop("_is_stored")


def _should_overwrite(rule: MergeRule, columns: Sequence[str]) -> Column:
    if rule is ConflictPolicy.STORED:
        return F.lit(False)
    if rule is ConflictPolicy.INCOMING:
        return any_of(
            f"`{column}` IS DISTINCT FROM `stored_{column}`" for column in columns
        )
    # Structs compare field by field with nulls lowest. Swap operands for fields where the smaller value takes precedence.
    left_fields = [
        criterion.column if criterion.greatest_wins else f"stored_{criterion.column}"
        for criterion in rule
    ]
    right_fields = [
        f"stored_{criterion.column}" if criterion.greatest_wins else criterion.column
        for criterion in rule
    ]
    return F.struct(*left_fields) > F.struct(*right_fields)

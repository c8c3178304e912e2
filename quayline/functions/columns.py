"""Helpers for writing projections, filters and aggregations."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Column or a SQL expression string, such as a column name.
Expression = Column | str


def as_column(value: Expression) -> Column:
    """Convert an expression to a Column."""
    return F.expr(value) if isinstance(value, str) else value


def alias_columns(**expressions: Expression) -> list[Column]:
    """Alias each expression to its keyword name, for use in ``select`` and ``agg``."""
    return [
        F.expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]


def all_of(conditions: Iterable[Expression]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(
        operator.and_,
        [as_column(condition) for condition in conditions] or [F.lit(True)],
    )


def any_of(conditions: Iterable[Expression]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(
        operator.or_,
        [as_column(condition) for condition in conditions] or [F.lit(False)],
    )


def all_not_null(*columns: str) -> Column:
    """Return true where all columns are non-null. Unlike ``dropna``, this predicate is pushed down to the scan."""
    return all_of(F.isnotnull(column) for column in columns)


def explode_records(records: Iterable[Mapping[str, Expression]]) -> Column:
    """Explode each row into one row per record, with the record's fields as columns. Use in ``select``."""
    return F.inline(
        F.array(*[F.struct(*alias_columns(**record)) for record in records])
    )


def alias_without_pushdown(**expressions: Expression) -> Column:
    """Like :func:`alias_columns`, but block predicate pushdown for expensive expressions filtered on downstream.

    Spark pushes a filter below a projection by inlining the projected expression, which would
    parse a payload once per reference. Filters on a generator's output are not pushed down.
    """
    return explode_records([expressions])

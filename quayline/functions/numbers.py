"""Numeric helpers for sensor values, ratios and the cold-chain temperature range.

Spark orders NaN above every number, so an unguarded ``value > limit`` is true for a failed sensor's NaN reading.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayline.functions.columns import Expression, as_column


def nan_to_null(value: Expression) -> Column:
    """Replace NaN with null."""
    return F.nanvl(as_column(value), F.lit(None))


def is_finite(value: Expression) -> Column:
    """Return whether the value is finite: false for NaN and infinity, null for null input."""
    return F.abs(as_column(value)) < math.inf


def percentage(part: Expression, total: Expression) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero or null."""
    return F.try_divide(as_column(part) * 100.0, as_column(total))


@dataclass(frozen=True)
class TemperatureRange:
    """The allowed temperature range for goods in transit, in degrees Celsius. Both bounds are inclusive."""

    low: float = 2.0
    high: float = 8.0

    def __post_init__(self) -> None:
        if not self.low <= self.high:
            raise ValueError(
                f"the range from {self.low} to {self.high} degrees is empty"
            )

    def breached(self, temperature: Expression = "temperature_c") -> Column:
        """Return whether the temperature is out of range. Null and NaN return false."""
        value = as_column(temperature)
        return (
            F.isnotnull(value)
            & ~F.isnan(value)
            & ((value < self.low) | (value > self.high))
        )


COLD_CHAIN = TemperatureRange()

"""US federal holidays, computed from date rules because a lookup table could be missing years."""

from calendar import FRIDAY, MONDAY, THURSDAY

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayline.functions.columns import Expression, any_of, as_column

# Fixed-date holidays: (month, day).
FIXED_HOLIDAYS = {
    "New Year's Day": (1, 1),
    "Juneteenth": (6, 19),
    "Independence Day": (7, 4),
    "Veterans Day": (11, 11),
    "Christmas Day": (12, 25),
}

# Floating holidays: (month, earliest day of the month, weekday).
FLOATING_HOLIDAYS = {
    "Martin Luther King Jr. Day": (1, 15, MONDAY),
    "Washington's Birthday": (2, 15, MONDAY),
    "Memorial Day": (5, 25, MONDAY),
    "Labor Day": (9, 1, MONDAY),
    "Columbus Day": (10, 8, MONDAY),
    "Thanksgiving Day": (11, 22, THURSDAY),
}

# First year of observance for the more recently introduced holidays.
FIRST_YEARS = {"Martin Luther King Jr. Day": 1986, "Juneteenth": 2021}


def is_us_holiday(day: Expression) -> Column:
    """Return whether a date is a holiday, or the Friday or Monday on which a weekend holiday is observed."""
    day = as_column(day)
    weekday = F.weekday(day)
    weekend_offset = (
        F.when(weekday == int(FRIDAY), 1).when(weekday == int(MONDAY), -1).otherwise(0)
    )
    return (
        _is_floating_holiday(day)
        | _is_fixed_holiday(day)
        | _is_fixed_holiday(F.date_add(day, weekend_offset))
    )


def _is_fixed_holiday(day: Column) -> Column:
    month_and_day = _month_and_day(day)
    return any_of(
        _apply_first_year(name, day, month_and_day == month * 100 + day_of_month)
        for name, (month, day_of_month) in FIXED_HOLIDAYS.items()
    )


def _is_floating_holiday(day: Column) -> Column:
    month_and_day = _month_and_day(day)
    day_of_week = F.weekday(day)
    conditions = []
    for name, (month, earliest_day, weekday) in FLOATING_HOLIDAYS.items():
        range_start = month * 100 + earliest_day
        in_range = (month_and_day >= range_start) & (month_and_day < range_start + 7)
        conditions.append(
            _apply_first_year(name, day, in_range & (day_of_week == int(weekday)))
        )
    return any_of(conditions)


def _month_and_day(day: Column) -> Column:
    """Encode a date as an MMDD integer, e.g. 704 for July 4."""
    return F.month(day) * 100 + F.day(day)


def _apply_first_year(holiday: str, day: Column, condition: Column) -> Column:
    return (
        condition & (F.year(day) >= FIRST_YEARS[holiday])
        if holiday in FIRST_YEARS
        else condition
    )

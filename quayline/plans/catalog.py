"""Plan discovery by name and parsing of parameter overrides."""

import inspect
from collections.abc import Callable, Iterable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quayline.functions.numbers import TemperatureRange
from quayline.plans import (
    demand,
    dimensions,
    ingest,
    loads,
    orders,
    quality,
    shipments,
    streams,
    telemetry,
)

Plan = Callable[[SparkSession, str], DataFrame]


def get_available_plans() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    return {
        name: function
        for module in (
            ingest,
            quality,
            dimensions,
            loads,
            orders,
            shipments,
            telemetry,
            demand,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def defaults(plan: Plan) -> dict[str, object]:
    """Return a plan's optional parameters and their default values."""
    parameters = inspect.signature(plan).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not inspect.Parameter.empty
    }


def with_settings(plan: Plan, settings: Iterable[str]) -> Plan:
    """Return the plan with parameters bound from ``name=value`` strings. Lists and ranges are comma-separated."""
    default_values, overrides = defaults(plan), {}
    for setting in settings:
        name, _, raw_value = setting.partition("=")
        if name not in default_values:
            raise ValueError(
                f"{plan.__name__} has no parameter {name!r}; choose from {list(default_values)}"
            )
        overrides[name] = _parse_setting(default_values[name], raw_value)
    return partial(plan, **overrides)


def _parse_setting(default: object, raw_value: str) -> object:
    match default:
        case tuple():
            return tuple(
                _parse_setting(default[0], part)
                for part in raw_value.split(",")
                if part
            )
        case TemperatureRange():
            return TemperatureRange(*map(float, raw_value.split(",")))
        case date():
            return date.fromisoformat(raw_value)
        case timedelta():
            return raw_value
        case _:
            return type(default)(raw_value)

"""Decode raw weather API responses from the landing zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.execution import repartition_if_small
from quayline.functions import json_values
from quayline.functions.columns import alias_without_pushdown, alias_columns
from quayline.functions.numbers import nan_to_null
from quayline.operators.joins import lookup_join
from quayline.operators.precedence import deduplicate_by_key, prefer_greatest
from quayline.operators.validation import filter_valid_records

KMH_PER_METRE_PER_SECOND = 3.6

RESPONSE_KEY = ("location_id", "fetched_at")
REQUIRED_VALUES = ("temp_c", "humidity_pct", "wind_kmh", "condition")
SNAPSHOT_VALUES = (*REQUIRED_VALUES, "precip_mm")

# Parsed fields: temperature (Celsius), humidity (%), wind speed (m/s), condition and rainfall in the last hour (mm).
_BODY_SCHEMA = """
    main struct<temp string, humidity string>,
    wind struct<speed string>,
    weather array<struct<main string>>,
    rain struct<`1h` string>"""


def decode_responses(responses: DataFrame) -> DataFrame:
    """Parse each response into weather columns and add a rejection ``reason``, which is null for valid responses.

    The reason names the first failed check: ``http``, ``json``, or the name of a missing required field.
    The API omits rainfall on dry days, so it defaults to 0.
    """
    parsed_df = json_values.with_parsed_json(
        repartition_if_small(responses), "body", _BODY_SCHEMA, "_given"
    ).withColumns(
        {
            "temp_c": _parse_number("main.temp"),
            "humidity_pct": _parse_number("main.humidity"),
            "wind_kmh": _parse_number("wind.speed") * KMH_PER_METRE_PER_SECOND,
            "condition": _parse_condition(),
            "precip_mm": F.coalesce(_parse_number("rain.`1h`"), F.lit(0.0)),
        }
    )
    reason = F.when(
        F.expr("(http_status BETWEEN 200 AND 299) IS NOT TRUE"), "http"
    ).when(F.isnull("_given"), "json")
    for name in REQUIRED_VALUES:
        reason = reason.when(F.isnull(name), name)
    return parsed_df.select(
        *responses.columns,
        alias_without_pushdown(
            **{name: name for name in SNAPSHOT_VALUES}, reason=reason
        ),
    )


def clear_valid_response_bodies(decoded_df: DataFrame) -> DataFrame:
    """Set ``body`` to null for valid responses, keeping it on rejected ones for debugging."""
    return decoded_df.withColumn("body", F.expr("IF(reason IS NULL, NULL, body)"))


def to_snapshots(usable: DataFrame) -> DataFrame:
    """Convert valid decoded responses to snapshots in metric units, one per location and timestamp.

    Deduplication runs after decoding to avoid shuffling the response bodies.
    """
    deduplicated_df = deduplicate_by_key(
        usable, RESPONSE_KEY, prefer_greatest(*SNAPSHOT_VALUES)
    )
    return deduplicated_df.select(
        "location_id", *alias_columns(snapshot_timestamp="fetched_at"), *SNAPSHOT_VALUES
    )


def extract_weather_snapshots(responses: DataFrame) -> DataFrame:
    """Decode, validate and deduplicate raw ``responses`` into weather snapshots."""
    return to_snapshots(filter_valid_records(decode_responses(responses)))


def with_current_weather(locations: DataFrame, responses: DataFrame) -> DataFrame:
    """Enrich each location with the latest valid weather and its fetch time, joining on ``lat`` and ``lon``.

    Coordinates are matched to four decimal places (about ten metres).
    """
    join_key_cols = alias_columns(
        _lat="try_cast(lat AS DECIMAL(7, 4))", _lon="try_cast(lon AS DECIMAL(7, 4))"
    )
    snapshots = filter_valid_records(decode_responses(responses)).select(
        *join_key_cols,
        "location_id",
        *alias_columns(snapshot_timestamp="fetched_at"),
        *SNAPSHOT_VALUES,
    )
    latest_df = deduplicate_by_key(
        snapshots,
        ["_lat", "_lon"],
        prefer_greatest("snapshot_timestamp", "location_id"),
    )
    return lookup_join(
        locations.select("*", *join_key_cols), latest_df, ["_lat", "_lon"]
    ).drop("_lat", "_lon")


def _parse_condition() -> Column:
    """Extract the first weather condition, falling back to the raw JSON if a type mismatch nulls the parsed array."""
    json_args = ("body", "weather[0].main")
    return F.coalesce(
        json_values.to_string("get(_given.weather, 0).main", *json_args),
        json_values.get_json_string(*json_args),
    )


def _parse_number(path: str) -> Column:
    return nan_to_null(json_values.to_number(f"_given.{path}"))

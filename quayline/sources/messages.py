"""Filter and decode raw broker messages containing telemetry from live trackers.

The functions accept any batch or streaming DataFrame with a ``topic`` column and a binary ``payload`` column.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.execution import repartition_if_small
from quayline.functions import json_values
from quayline.functions.columns import any_of, alias_without_pushdown
from quayline.functions.numbers import nan_to_null
from quayline.functions.text import strip
from quayline.functions.times import parse_iso_time, to_extended_format
from quayline.operators.validation import filter_valid_records
from quayline.schemas import MEASURES, to_ddl

TELEMETRY_TOPICS = "fleet/telemetry/+"

_ID_COLUMNS = ("device_id", "shipment_id")
_PAYLOAD_SCHEMA = to_ddl(
    dict.fromkeys([*_ID_COLUMNS, "timestamp", *MEASURES], "string")
)


def filter_by_topic(
    messages: DataFrame, topic_filter: str = TELEMETRY_TOPICS
) -> DataFrame:
    """Return messages matching an MQTT topic filter: ``+`` matches one level, a trailing ``#`` all remaining levels."""
    levels = topic_filter.split("/")
    suffix_pattern = ""
    if levels[-1] == "#":
        levels.pop()
        suffix_pattern = "(/.*)?" if levels else ".*"
    pattern = "/".join(
        "[^/]*" if level == "+" else re.escape(level) for level in levels
    )
    return messages.filter(F.col("topic").rlike(rf"(?s)\A{pattern}{suffix_pattern}\z"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse each payload into reading columns and add a rejection ``reason``, which is null for valid messages.

    A payload is a single UTF-8 JSON object. A string ``device_id`` and an ISO 8601 ``timestamp`` are required;
    ``shipment_id`` and the measures, which may be quoted, are optional. The reason names the first failed
    check: ``encoding``, ``json``, ``device_id``, ``timestamp``, ``shipment_id`` or ``measure``.
    """
    text_df = repartition_if_small(messages).withColumn(
        "_text", F.expr("try_validate_utf8(string(payload))")
    )
    json_df = json_values.with_parsed_json(text_df, "_text", _PAYLOAD_SCHEMA, "_given")
    parsed_df = json_df.withColumn(
        "_time", to_extended_format("_given.timestamp")
    ).withColumns(
        {
            **{
                name: json_values.to_string(f"_given.{name}", "_text", name)
                for name in _ID_COLUMNS
            },
            **{name: json_values.to_number(f"_given.{name}") for name in MEASURES},
            "reading_timestamp": parse_iso_time("_time"),
        }
    )
    reason = (
        F.when(F.isnull("_text"), "encoding")
        .when(F.isnull("_given"), "json")
        .when(F.isnull("device_id"), "device_id")
        .when(F.isnull("reading_timestamp"), "timestamp")
        .when(_is_mistyped("shipment_id"), "shipment_id")
        .when(any_of(map(_is_mistyped, MEASURES)), "measure")
    )
    return parsed_df.select(
        *messages.columns,
        alias_without_pushdown(
            **{name: strip(name) for name in _ID_COLUMNS},
            reading_timestamp="reading_timestamp",
            **{name: nan_to_null(name) for name in MEASURES},
            reason=reason,
        ),
    )


def extract_valid_readings(
    messages: DataFrame, topic_filter: str = TELEMETRY_TOPICS
) -> DataFrame:
    """Return valid readings from messages matching ``topic_filter``, keeping the message ID and arrival time."""
    return filter_valid_records(
        decode_messages(filter_by_topic(messages, topic_filter))
    ).drop("topic", "payload")


def _is_mistyped(field: str) -> Column:
    return F.expr(f"_given.{field} IS NOT NULL AND {field} IS NULL")

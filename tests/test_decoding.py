"""Tests for decoding tracker messages and weather responses. The malformed payloads are synthetic."""

import json
import random

import pytest

from quayline import schemas
from quayline.sources.messages import (
    decode_messages,
    extract_valid_readings,
    filter_by_topic,
)
from quayline.sources.weather_responses import (
    with_current_weather,
    decode_responses,
    extract_weather_snapshots,
)
from tests.support.records import at, values

VALID_WEATHER = {
    "main": {"temp": 20.5, "humidity": 60},
    "wind": {"speed": 10},
    "weather": [{"main": "Rain"}, {}],
}


def payload(**fields):
    return json.dumps(
        {"device_id": "D1", "timestamp": "2026-05-01T08:00:00Z", **fields}
    )


def make_body(**fields):
    return json.dumps({**VALID_WEATHER, **fields})


def make_responses(make, *rows):
    timestamped_rows = [
        {"fetched_at": at(minute), **row} for minute, row in enumerate(rows)
    ]
    location = {"location_id": "10001", "lat": 1.5, "lon": 2.5}
    return make.rows(
        schemas.WEATHER_RESPONSE,
        *timestamped_rows,
        **location,
        http_status=200,
        body=make_body(),
    )


def invalid_json_variants(valid):
    """Return variants of ``valid`` that are not a single well-formed JSON object."""
    return [
        *("", " ", "null", "7", '""', "[]", f"[{valid}]", json.dumps(valid)),
        *(
            valid[:-1],
            valid[:20],
            valid + "x",
            valid + valid,
            f"{valid},{valid}",
            valid + "]",
            valid + "}",
            f"\ufeff{valid}",
        ),
        *(
            valid[:-1] + ",}",
            valid.replace('"', "'"),
            valid[:-1] + ',"x":01}',
            valid[:-1] + ',"x":"\\q"}',
        ),
        *(
            valid[:-1] + ',"x":"\n"}',
            valid[:-1] + ',"x":[1,]}',
            valid[:-1] + "/**/}",
            valid + ',{"_seal":1}]',
        ),
    ]


def test_message_rejection_reason_is_first_failed_check(make):
    cases = {
        "encoding": [b"\xff\xfe", payload().encode()[:-2] + b'\xc3"}'],
        "json": invalid_json_variants(payload()),
        "device_id": [
            "{}",
            *[
                payload(device_id=bad, timestamp=1)
                for bad in (None, 7, -1.5, True, False, [], {})
            ],
        ],
        "timestamp": [
            '{"device_id": ""}',
            *[
                payload(timestamp=bad)
                for bad in (None, 1650000000, "2022-02-30T00:00:00")
            ],
        ],
        "shipment_id": [
            payload(shipment_id=bad, shock_g="x") for bad in (5, False, ["S1"], {})
        ],
        "measure": [
            payload(battery_pct=bad)
            for bad in ("warm", "", "40F", "1d", "0x1p3", "4,5", [4], {"v": 4})
        ],
        None: [
            *[
                payload(device_id=value, shipment_id=value)
                for value in ("7", "true", "{}", "", "null", "dörr 📦")
            ],
            *[
                payload(latitude=value)
                for value in (None, "4.5", " 4.5 ", "-1e3", "NaN", "inf", 10**40)
            ],
            f"\n {payload(meta={'device_id': 7}, _seal='x')}\r\n",
        ],
    }
    expected = [
        (message, reason) for reason, messages in cases.items() for message in messages
    ]
    decoded = decode_messages(make.messages(*[message for message, _ in expected]))
    assert [
        (expected[index][0], reason)
        for index, reason in values(decoded, "message_id", "reason")
    ] == expected


def generate_mutations(valid, count):
    """Yield ``(text, is_json_object)`` pairs, each made by applying up to three random edits to ``valid``."""
    rng = random.Random(8)
    for _ in range(count):
        text = valid
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(["", *'{}[]",:\\-.e0 tn'])
                + text[offset + rng.randint(0, 1) :]
            )
        try:
            yield text, isinstance(json.loads(text), dict)
        except ValueError:
            yield text, False


def test_message_json_validation_matches_python_parser(make):
    is_object = dict(
        generate_mutations(
            payload(
                shipment_id="S1", shock_g=-1.5, latitude=[1, {"a": 2}], meta={"b": []}
            ),
            8000,
        )
    )
    decoded = (
        decode_messages(make.messages(*is_object)).select("payload", "reason").collect()
    )
    assert [
        (text, reason)
        for text, reason in decoded
        if is_object[text.decode()] == (reason == "json")
    ] == []


def test_response_json_validation_matches_python_parser(make):
    is_object = dict(
        generate_mutations(make_body(rain={"1h": 0.5}, coord={"lat": 1}), 8000)
    )
    decoded = decode_responses(
        make_responses(make, *[{"body": text} for text in is_object])
    ).select("body", "reason")
    assert [
        (text, reason)
        for text, reason in decoded.collect()
        if is_object[text] == (reason == "json")
    ] == []


def test_readings_are_trimmed_cast_and_converted_to_utc(make):
    message = payload(
        device_id="\u00a0D1\t",
        shipment_id=" S1",
        timestamp="2026-05-01 13:30:00+05:30",
        temperature_c="4.5",
        humidity_pct=60,
        latitude=0.1 + 0.2,
        shock_g="NaN",
    )
    readings = extract_valid_readings(make.messages(message, "broken"))
    assert values(readings, *schemas.READING) == [
        ("D1", "S1", at(0), 4.5, 60.0, 0.1 + 0.2, None, None, None)
    ]


@pytest.mark.parametrize(
    ("topics", "matches"),
    [
        ("a/b/+", ["a/b/", "a/b/c", "a/b/c\n"]),
        ("a/+/c", ["a/b/c", "a/x/c"]),
        ("a/b/#", ["a/b", "a/b/", "a/b/c", "a/b/c\n", "a/b/c/d"]),
        ("a.b", []),
    ],
)
def test_topic_filters(make, topics, matches):
    names = [
        "a/b",
        "a/b/",
        "a/b/c",
        "a/b/c\n",
        "a/b/c/d",
        "a/x/c",
        "A/b/c",
        "x/a/b/c",
        "a/bc",
    ]
    assert (
        values(
            filter_by_topic(
                make.table("topic string", [(name,) for name in names]), topics
            )
        )
        == matches
    )


def test_response_rejection_reason_is_first_failed_check(make):
    cases = {
        "json": [
            None,
            "<html></html>",
            *invalid_json_variants(make_body()),
            make_body().replace("60}", "60,}"),
        ],
        "temp_c": [
            make_body(main=bad)
            for bad in (
                None,
                5,
                "",
                "mild",
                [1],
                {"temp": None},
                {"temp": [1]},
                {"temp": True},
            )
        ],
        "humidity_pct": [make_body(main={"temp": 1}, wind=None)],
        "wind_kmh": [
            make_body(wind=bad) for bad in (3, [{"speed": 3}], {"speed": "calm"})
        ],
        "condition": [
            make_body(weather=bad)
            for bad in (
                [],
                [{"main": 5}],
                {"main": "Rain"},
                "Rain",
                ["x", {"main": "Rain"}],
            )
        ],
        None: [
            make_body(weather=[{"main": "fog"}, 5]),
            make_body(rain={"3h": 2}),
            make_body(rain=None),
            make_body(rain={"1h": None}),
        ],
    }
    expected = [
        ({"body": text}, reason) for reason, texts in cases.items() for text in texts
    ]
    expected += [({"http_status": status}, "http") for status in (None, 199, 300, 503)]
    reasons = values(
        decode_responses(make_responses(make, *[row for row, _ in expected])),
        "fetched_at",
        "reason",
    )
    assert [
        (row, reason) for (row, _), (_, reason) in zip(expected, reasons, strict=True)
    ] == expected


def test_snapshots_use_metric_units_and_are_deduplicated(make):
    responses = make_responses(
        make, {}, {"fetched_at": at(0)}, {"body": make_body(rain={"1h": 1.25})}
    )
    assert values(extract_weather_snapshots(responses)) == [
        ("10001", at(0), 20.5, 60.0, 36.0, "Rain", 0.0),
        ("10001", at(2), 20.5, 60.0, 36.0, "Rain", 1.25),
    ]


def test_current_weather_uses_latest_valid_response_per_location(make):
    locations = make.table(
        "name string, lat double, lon double",
        [("here", 1.50001, 2.5), ("elsewhere", 9.0, 2.5)],
    )
    weather = with_current_weather(
        locations, make_responses(make, {}, {}, {"http_status": 500})
    )
    assert values(weather, "name", "snapshot_timestamp") == [
        ("elsewhere", None),
        ("here", at(1)),
    ]

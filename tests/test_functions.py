"""Tests for text, timestamp, holiday and sensor value column expressions."""

import itertools
import math
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from quayline.functions import times
from quayline.functions.holidays import is_us_holiday
from quayline.functions.numbers import TemperatureRange, is_finite, percentage
from quayline.functions.text import WHITE_SPACE, strip
from tests.support.records import values


def test_strip_removes_only_unicode_whitespace(make):
    edge_chars = [
        *WHITE_SPACE,
        "",
        "!",
        "~",
        "a",
        "é",
        "\x00",
        "\x1f",
        "\x7f",
        "\u200b",
        "\ufeff",
        "📦",
    ]
    texts = [
        left + middle + right
        for left, middle, right in itertools.product(
            edge_chars, ["", "x y"], edge_chars
        )
    ]
    stripped = make.table("text string", [(text,) for text in [*texts, None]]).select(
        "text", strip("text")
    )
    assert dict(stripped.collect()) == {
        None: None,
        **{text: text.strip(WHITE_SPACE) for text in texts},
    }


def test_iso_timestamps_are_parsed_to_utc(make):
    local_times = [
        "2022-03-13T02:30:00",
        "2021-11-07 01:30:00.5",
        "2024-02-29T23:59:59.1234567",
        "1969-12-31T00:00:01",
    ]
    local_times += ["2022-01-01T10:15", "2022-01-01T10"]
    texts = [
        time + offset
        for time in local_times
        for offset in ["", "Z", "+00:00", "-00:30", "+0545", "-08", "+23:59"]
    ]
    parsed = make.table("text string", [(text,) for text in [*texts, "2022-01-01"]])
    parsed = parsed.select("text", times.parse_iso_time("text"))
    for text, actual in parsed.collect():
        reference = datetime.fromisoformat(text)
        assert actual == reference.replace(tzinfo=None) - (
            reference.utcoffset() or timedelta()
        )


def test_invalid_timestamps_parse_to_null(make):
    texts = [
        *(
            "2023-02-29T00:00:00",
            "2022-01-01T24:00:00",
            "2022-01-01T10:00:60",
            "0000-01-01T00:00:00",
        ),
        *(
            "2022-01-01T10:00:00+24:00",
            "2022-01-01T10:00:00 UTC",
            "2022-01-01T10:00:00\n",
            "2022-01-01T10:00:00+9e99",
        ),
        *("2022", "2022-01-01-05", "1650000000", "yesterday", "", None),
    ]
    parsed = make.table("text string", [(text,) for text in texts]).select(
        times.parse_iso_time("text")
    )
    assert values(parsed) == [None] * len(texts)


def test_iso_basic_format_and_week_dates_convert_to_extended_format(make):
    valid = [
        "20220313T023000",
        "20220501T133000.25+0530",
        "20220501T0800-05",
        "2022-W17-7T08:00:00Z",
        "2020W535T101500",
    ]
    valid += ["2019-W01-1", "2022-05-01T08:00:00+0530"]
    invalid = [
        "20230229T000000",
        "2021-W53-1T00:00:00",
        "2022-W00-1",
        "2022-W177",
        "20220501",
        "20220501T08000",
        "West",
    ]
    texts = make.table("text string", [(text,) for text in valid + invalid])
    parsed = dict(
        texts.select(
            "text", times.parse_iso_time(times.to_extended_format("text"))
        ).collect()
    )
    reference = {text: datetime.fromisoformat(text) for text in valid}
    expected = {
        text: time.replace(tzinfo=None) - (time.utcoffset() or timedelta())
        for text, time in reference.items()
    }
    assert parsed == {**expected, **dict.fromkeys(invalid)}


def test_timezone_aware_literals_are_converted_to_utc(spark):
    noon_in_delhi = datetime(
        2026, 5, 1, 12, tzinfo=timezone(timedelta(hours=5, minutes=30))
    )
    assert values(spark.range(1).select(times.utc_literal(noon_in_delhi))) == [
        datetime(2026, 5, 1, 6, 30)
    ]


@pytest.mark.parametrize(
    ("duration", "seconds"),
    [("5min", 300), ("1h", 3600), ("1 day", 86400), (timedelta(0, 9), 9)],
)
def test_converts_duration_to_seconds(duration, seconds):
    assert times.duration_seconds(duration) == seconds


@pytest.mark.parametrize(
    "duration", ["0min", "5", "1 month", "-1h", timedelta(milliseconds=1500)]
)
def test_invalid_duration_raises(duration):
    with pytest.raises(ValueError, match="not a positive number"):
        times.duration_seconds(duration)


def test_us_holidays_include_observed_dates_for_weekend_holidays(spark):
    days = spark.range(365).select(
        F.date_add(F.lit(date(2021, 1, 1)), F.col("id").cast("int")).alias("day")
    )
    actual = " ".join(
        f"{day:%m-%d}" for day in values(days.filter(is_us_holiday("day")))
    )
    assert (
        actual
        == "01-01 01-18 02-15 05-31 06-18 06-19 07-04 07-05 09-06 10-11 11-11 11-25 12-24 12-25 12-31"
    )


def test_us_holidays_handle_start_years_and_year_boundaries(make):
    expected = {
        date(1985, 1, 21): False,
        date(1986, 1, 20): True,
        date(1999, 12, 31): True,
        date(2000, 1, 1): True,
        date(2020, 6, 19): False,
    }
    days = make.table("day date", [(day,) for day in expected])
    assert dict(days.select("day", is_us_holiday("day")).collect()) == expected


def test_finite_values_and_percentages(make):
    numbers = make.table(
        "x double", [(0.0,), (4.0,), (math.inf,), (-math.inf,), (math.nan,), (None,)]
    )
    assert values(numbers.filter(is_finite("x")).select("x", percentage("1", "x"))) == [
        (0.0, None),
        (4.0, 25.0),
    ]


def test_empty_temperature_range_raises():
    with pytest.raises(ValueError, match="is empty"):
        TemperatureRange(8, 2)

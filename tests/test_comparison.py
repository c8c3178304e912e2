"""Tests for the table equality assertion used by the other tests."""

import math

import pyarrow as pa
import pytest

from tests.support.comparison import assert_same_table

TABLE = {"id": ["a", "a", None], "value": [0.3, None, math.nan]}


def test_ignores_ordering_and_floating_point_error():
    assert_same_table(
        pa.table({"value": [math.nan, None, 0.1 + 0.2], "id": [None, "a", "a"]}),
        pa.table(TABLE),
    )


@pytest.mark.parametrize(
    "change",
    [
        {"id": ["a", "a", ""]},
        {"id": ["a", "b", None]},
        {"id": [b"a", b"a", None]},
        {"value": [0.3000001, None, math.nan]},
        {"value": [0.3, math.nan, math.nan]},
        {"id": ["a", None], "value": [0.3, math.nan]},
    ],
)
def test_detects_value_type_and_row_count_mismatches(change):
    with pytest.raises(AssertionError):
        assert_same_table(pa.table({**TABLE, **change}), pa.table(TABLE))

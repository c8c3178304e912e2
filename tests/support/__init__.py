"""Shared test helpers."""

import pytest

pytest.register_assert_rewrite(
    "tests.support.comparison",
    "tests.support.expectations",
    "tests.support.model_checks",
)

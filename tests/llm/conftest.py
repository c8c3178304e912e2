"""Fixtures for the corpus operators."""

import os
import random

import pytest


@pytest.fixture
def chance() -> random.Random:
    return random.Random(7)


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

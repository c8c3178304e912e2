"""Tests for the FM-index and substring deduplication against brute-force references."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayline.llm import queries
from quayline.llm.fm_index import SEPARATOR, FmIndex
from quayline.llm.queries_sql import REPEATED_PASSAGES
from quayline.llm.substring_dedup import RoutingSettings, remove_repeats
from tests.llm.corpora import mutate_words, random_words, run_sql, split_words, table
from tests.support.comparison import assert_same_table


def mask_duplicate_windows(
    texts: dict[int, str | None], window: int
) -> dict[int, list[str | None]]:
    """Return each document's words, replacing those in a previously seen window with None."""
    seen, masked = set(), {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        masked[doc_id] = list(words)
        for start in range(len(words) - window + 1):
            if (key := tuple(words[start : start + window])) in seen:
                masked[doc_id][start : start + window] = [None] * window
            seen.add(key)
    return masked


def assert_matches_brute_force(result, texts, window):
    expected = mask_duplicate_windows(texts, window)
    assert sorted(row.doc_id for row in result) == sorted(texts)
    for row in result:
        words = expected[row.doc_id]
        assert (row.n_words, row.n_removed, row.text) == (
            len(words),
            words.count(None),
            " ".join(filter(None, words)),
        )
        removed_positions = [
            pos for start, end in row.removed for pos in range(start, end)
        ]
        assert removed_positions == [
            pos for pos, word in enumerate(words) if word is None
        ]


@settings(deadline=None, database=None, max_examples=60)
@given(st.integers(0, 2**32), st.integers(1, 12), st.integers(2, 6))
def test_matching_statistics_of_query_stream_match_brute_force(
    seed, depth, alphabet_size
):
    rng = np.random.default_rng(seed)
    text = np.append(rng.integers(alphabet_size, size=rng.integers(300)), SEPARATOR)
    stream = np.concatenate([rng.integers(alphabet_size + 2, size=100), text[10:150]])
    lengths, match_offsets = FmIndex(text, depth).matching_statistics(stream)
    haystack = bytes(text.tolist())
    for pos in range(len(stream)):
        needle = bytes(stream[pos : pos + depth].tolist()).split(b"\0")[0]
        longest = max(
            size for size in range(len(needle) + 1) if needle[:size] in haystack
        )
        assert (lengths[pos], match_offsets[pos]) == (
            longest,
            haystack.find(needle) if longest == depth else -1,
        )


@pytest.mark.parametrize(
    ("window", "routing"),
    [
        (20, RoutingSettings()),
        (20, RoutingSettings(shard_bytes=9000, common=3, ubiquitous=40)),
        (3, RoutingSettings(20000, 2, 9)),
    ],
)
def test_repeats_match_brute_force_for_any_routing(spark, chance, window, routing):
    originals = [random_words(chance, chance.randrange(10, 120)) for _ in range(15)]
    boilerplate = random_words(chance, 30)
    corpus = [
        mutate_words(chance, chance.choice(originals), chance.randrange(4))
        for _ in range(90)
    ]
    corpus += [
        [
            *random_words(chance, 25),
            *boilerplate[: chance.randrange(15, 31)],
            *random_words(chance, 9),
        ]
        for _ in range(70)
    ]
    corpus += [
        ["again"] * 100,
        ["tick", "tock"] * 30,
        random_words(chance, 300, vocabulary=2),
        originals[0] * 3,
    ]
    ids = chance.sample(range(-99, 999), len(corpus))
    texts = {
        doc_id: chance.choice(" \n\t").join(words)
        for doc_id, words in zip(ids, corpus, strict=True)
    }
    assert_matches_brute_force(
        remove_repeats(table(spark, texts.items()), window, routing).collect(),
        texts,
        window,
    )


def test_handles_edge_case_rows(spark, chance):
    passage = random_words(chance, 20)
    long_doc = random_words(chance, 60_000, vocabulary=9000)
    texts = {
        1: None,
        2: "",
        3: " \n",
        4: " ".join(passage),
        5: " ".join(passage[1:]),
        6: " ".join(passage).upper(),
    }
    texts |= {
        7: "\v".join(passage),
        8: " ".join(long_doc + long_doc[500:30_000]),
        2**62: "x" * 100_000,
    }
    rows = [*texts.items(), (4, texts[4]), (4, None), (None, texts[4])]
    assert_matches_brute_force(remove_repeats(table(spark, rows)).collect(), texts, 20)


def test_handles_empty_table(spark):
    assert remove_repeats(table(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_table(
        queries.repeated_passages(spark, sample_dir).toArrow(),
        run_sql(sample_dir, REPEATED_PASSAGES),
    )

"""Tests for the parity-sketch Jaccard join against a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from quayline.llm import jaccard_join, queries
from quayline.llm.jaccard_join import drop_near_duplicates, find_jaccard_components
from quayline.llm.parity_sketch import ShingleSets, split_into_segments
from quayline.llm.queries_sql import NEAR_DUPLICATES
from quayline.llm.support.tasks import map_groups
from tests.llm.corpora import (
    components,
    mutate_words,
    random_words,
    run_sql,
    split_words,
    table,
)
from tests.support.comparison import assert_same_table


def shingles(text: str | None, width: int) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_components(
    texts: dict[int, str | None], percent: int = 75, width: int = 5
) -> list[tuple]:
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    links = [
        (left, right)
        for left, right in combinations(sets, 2)
        if (overlap := len(sets[left] & sets[right]))
        and 100 * overlap >= percent * len(sets[left] | sets[right])
    ]
    return sorted(
        (doc_id, len(sets[doc_id]), *component)
        for doc_id, component in components(sets, links).items()
    )


def assert_components_match(result, expected: list[tuple]) -> None:
    """Assert that document IDs, shingle counts, component IDs and, if present, link counts match."""
    assert sorted(map(tuple, result.collect())) == [
        row[: len(result.columns)] for row in expected
    ]


def test_hamming_distance_never_exceeds_the_symmetric_difference(chance):
    original = random_words(chance, 80)
    texts = [" ".join(mutate_words(chance, original, edits)) for edits in range(40)]
    sketches = ShingleSets(pa.array(texts), 5).folded_sketches()
    for left, right in combinations(range(len(texts)), 2):
        difference = len(shingles(texts[left], 5) ^ shingles(texts[right], 5))
        assert (
            difference / 3 - 2
            <= np.bitwise_count(sketches[left] ^ sketches[right]).sum()
            <= difference
        )


@pytest.mark.parametrize(
    ("percent", "width", "count_links", "block"),
    [
        (75, 5, True, 384),
        (75, 5, True, 7),
        (75, 5, False, 7),
        (75, 5, False, 1),
        (20, 2, True, 30),
        (100, 5, True, 9),
    ],
)
def test_clusters_across_size_bands_match_brute_force(
    shuffling_spark, chance, percent, width, count_links, block
):
    words, boilerplate = [], random_words(chance, 60)
    for length in (3, 6, 9, 19, 22, 66, 70, 250, 265):
        original = random_words(chance, length)
        words += [
            mutate_words(chance, original, chance.randrange(length // 12 + 2))
            for _ in range(14)
        ]
        words += [
            original + random_words(chance, extra)
            for extra in range(max((length - 4) // 3 - 1, 0), length // 3 + 2)
        ]
    words += [
        boilerplate + random_words(chance, chance.randrange(40)) for _ in range(50)
    ]
    texts = dict(
        zip(
            chance.sample(range(-50, 5000), len(words)),
            map(" ".join, words),
            strict=True,
        )
    )
    result = find_jaccard_components(
        table(shuffling_spark, texts.items()),
        percent / 100,
        width,
        count_links,
        block,
        20_000,
    )
    assert result.columns == [
        "doc_id",
        "n_shingles",
        "component_id",
        *["n_links"] * count_links,
    ]
    assert_components_match(result, brute_force_components(texts, percent, width))


def test_tile_row_count_is_linear_for_large_near_duplicate_cluster(
    spark, chance, monkeypatch
):
    original = random_words(chance, 120)
    tile_row_counts = []
    texts = [" ".join(mutate_words(chance, original, 1)) for _ in range(4000)]

    def map_groups_spy(tiles, *args):
        tile_row_counts.append(tiles.count())
        return map_groups(tiles, *args)

    monkeypatch.setattr(jaccard_join, "map_groups", map_groups_spy)
    result = find_jaccard_components(table(spark, enumerate(texts)), block_documents=20)
    assert {row.component_id for row in result.collect()} == {0}
    assert sum(tile_row_counts) < 25 * len(texts)


def test_finds_sets_that_match_only_on_empty_segments(spark):
    sets = ShingleSets(pa.array([f"w0 w{number}" for number in range(1, 2000)]), 1)
    segment_counts = np.bincount(split_into_segments(sets, Fraction(3, 4)).sketch_of)
    colliding_words = [
        "w0",
        *(f"w{number + 1}" for number in np.flatnonzero(segment_counts == 1)[:3]),
    ]
    texts = {1: " ".join(colliding_words), 2: " ".join(colliding_words[:3])}
    assert_components_match(
        find_jaccard_components(table(spark, texts.items()), shingle_words=1),
        [(1, 4, 1), (2, 3, 1)],
    )


def test_handles_edge_case_rows(spark, chance):
    long_doc = random_words(chance, 70_000, vocabulary=9000)
    texts = {
        1: None,
        2: "",
        3: " ",
        4: "Hello  there",
        5: "hello\nTHERE",
        6: "École",
        7: "école",
        8: "a " * 99,
    }
    texts |= {
        9: "a a a a a",
        10: "a a a a",
        11: " ".join(long_doc),
        2**62: " ".join(mutate_words(chance, long_doc, 300)),
    }
    documents = table(
        spark, [*texts.items(), (4, texts[4]), (4, None), (None, texts[4])]
    )
    assert_components_match(
        find_jaccard_components(documents, count_links=True),
        brute_force_components(texts),
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.dtypes == documents.dtypes
    expected_ids = (1, 2, 3, 4, 6, 7, 8, 10, 11)
    assert sorted(row[:2] for row in deduplicated.collect()) == [
        (doc_id, texts[doc_id]) for doc_id in expected_ids
    ]


def test_handles_empty_table(spark):
    assert find_jaccard_components(table(spark, [])).collect() == []


def test_query_counts_links_within_a_cluster(spark, chance, tmp_path):
    words = random_words(chance, 100)
    texts = [" ".join([*words, suffix]) for suffix in "aabc"] + ["alone"]
    table(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.near_duplicates(spark, str(tmp_path)).sort("doc_id").collect()
    assert [(row.component_id, row.n_links) for row in rows] == [(0, 3)] * 4 + [(4, 0)]


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_table(
        queries.near_duplicates(spark, sample_dir).toArrow(),
        run_sql(sample_dir, NEAR_DUPLICATES),
    )

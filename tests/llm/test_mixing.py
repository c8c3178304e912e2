"""Tests for Pfair mixing: agreement with a sequential scheduler and bounded deviation from the source weights."""

import math
from collections import Counter
from fractions import Fraction

import pytest

from quayline.llm import queries
from quayline.llm.mixing import (
    Recipe,
    build_balanced_recipe,
    mix_sources,
    build_mix_schedule,
)
from tests.llm.corpora import table

SCHEMA = "doc_id bigint, text string, source string"


def earliest_deadline_first(shares: dict[str, Fraction], n_slots: int) -> list[tuple]:
    block_counts, schedule = Counter(), []
    for slot in range(n_slots):
        blocks = [
            (
                math.ceil((block_counts[source] + 1) / share),
                source,
                math.floor(block_counts[source] / share),
            )
            for source, share in shares.items()
        ]
        schedule.append(min(block for block in blocks if block[2] <= slot))
        block_counts[schedule[-1][1]] += 1
    return schedule


@pytest.mark.parametrize(
    "weights",
    [{"a": 3, "b": 2, "c": 1}, {"a": 88, **dict.fromkeys("bcdefg", 2), "h": 1}],
)
def test_every_prefix_is_within_one_block_of_target_shares(shuffling_spark, weights):
    sources = [source for source, weight in weights.items() for _ in range(5 * weight)]
    documents = table(
        shuffling_spark,
        [(doc_id, "x" * 9, source) for doc_id, source in enumerate(sources)],
        SCHEMA,
    )
    schedule = (
        build_mix_schedule(documents, Recipe(weights), block_size=9)
        .orderBy("position")
        .collect()
    )
    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
    }
    assert [row.slot for row in schedule] == list(range(len(sources)))
    assert [
        (row.deadline, row.source, row.release) for row in schedule
    ] == earliest_deadline_first(shares, len(sources))
    block_counts = Counter()
    for n_slots, row in enumerate(schedule, start=1):
        block_counts[row.source] += 1
        assert all(
            abs(block_counts[source] - share * n_slots) < 1
            for source, share in shares.items()
        )


def test_balanced_mix_downsamples_only_the_large_source(spark, chance):
    sources = ["large"] * 1400 + ["small", "other", None] * 200
    documents = table(
        spark,
        [(n, "x" * chance.randrange(99), source) for n, source in enumerate(sources)],
        SCHEMA,
    )
    recipe = build_balanced_recipe(documents, keep=0.5)
    mixed = mix_sources(documents, recipe, block_size=200)
    assert mixed.dtypes == documents.dtypes
    rows = mixed.collect()
    schedule = (
        build_mix_schedule(documents, recipe, block_size=200)
        .filter("selected")
        .orderBy("position")
    )
    assert [row.doc_id for row in rows] == [row.doc_id for row in schedule.collect()]
    for source, weight in recipe.weights.items():
        doc_sizes = [max(len(row.text), 1) for row in rows if row.source == source]
        assert abs(sum(doc_sizes) - recipe.budget * weight / recipe.period) < 50
        assert len(doc_sizes) < 450 if source == "large" else len(doc_sizes) >= 198


def test_many_small_sources_are_fully_retained_under_skew(spark):
    small_sources = [f"small-{number}" for number in range(1000)]
    documents = table(
        spark,
        [
            (n, "x" * 10, source)
            for n, source in enumerate(["hot"] * 2000 + small_sources * 4)
        ],
        SCHEMA,
    )
    source_counts = Counter(
        row.source
        for row in mix_sources(documents, build_balanced_recipe(documents)).collect()
    )
    assert (source_counts["hot"], source_counts.total()) == (800, 4800)
    assert all(source_counts[source] == 4 for source in small_sources)


@pytest.mark.parametrize("max_sources", [0, 2])
def test_pooling_preserves_per_source_quota_share_and_rate(
    shuffling_spark, max_sources
):
    counts = {"a": 500, "b": 400, "c": 300, None: 200, "d": 70, "e": 30}
    rows = [
        (n, "x" * 10, source) for n, source in enumerate(Counter(counts).elements())
    ]
    documents = table(shuffling_spark, rows, SCHEMA)
    recipe = build_balanced_recipe(documents, keep=0.4, max_sources=max_sources)
    schedule = (
        build_mix_schedule(documents, recipe, block_size=10)
        .orderBy("position")
        .collect()
    )
    assert len({row.position for row in schedule}) == len(rows)
    assert all(row.release <= row.slot < row.deadline for row in schedule)
    quotas = {source: min(count, 125) for source, count in counts.items()}
    selected_counts = Counter()
    for row in (row for row in schedule if row.selected):
        selected_counts[row.source] += 1
        assert row.target_share == pytest.approx(quotas[row.source] / 600, rel=0.001)
        assert all(
            abs(selected_counts[source] - quota / 600 * selected_counts.total()) < 2
            for source, quota in quotas.items()
        )
    assert selected_counts == quotas


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (3, "x" * 10**6, "a"),
        (4, "y", None),
        (4, "y", None),
        (None, "z", "b"),
    ]
    documents = table(spark, rows, SCHEMA)
    schedule = build_mix_schedule(documents, Recipe({"a": 1, None: 2})).collect()
    assert len({row.position for row in schedule if row.selected}) == len(rows)
    assert all(row.release <= row.slot < row.deadline for row in schedule)
    unweighted = [
        row
        for row in build_mix_schedule(documents, Recipe({"a": 1})).collect()
        if row.source != "a"
    ]
    assert [(row.selected, row.position) for row in unweighted] == [(False, None)] * 3


def test_handles_empty_table(spark):
    documents = table(spark, [], SCHEMA)
    assert mix_sources(documents, build_balanced_recipe(documents)).collect() == []


@pytest.mark.parametrize("weights", [{}, {"a": 0.5}, {"a": 0}, {"a": 10**6}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        Recipe(weights)


def test_query_meets_target_shares(spark, sample_dir):
    rows = queries.source_mix(spark, sample_dir).collect()
    assert (
        len({row.position for row in rows})
        == queries.read(spark, sample_dir, "documents").count()
    )
    sizes = Counter()
    for row in rows:
        sizes[row.source, row.target_share] += row.size * row.selected
    assert all(
        abs(size / sizes.total() - share) < 0.01 for (_, share), size in sizes.items()
    )

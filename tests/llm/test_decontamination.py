"""Tests for spaced-seed decontamination against a brute-force search over all alignments."""

import math
from itertools import combinations

from quayline.llm import queries
from quayline.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import random_words, table

ITEM_SCHEMA = "item_id bigint, text string"
RULE = OverlapRule()


def min_matching_words(size: int) -> int:
    return min(math.ceil(size * RULE.matches / RULE.window), RULE.matches)


def brute_force_overlaps(words: list[str], items: dict[int, list[str]]) -> list[tuple]:
    overlaps = []
    for item_id, item in items.items():
        min_matches = min_matching_words(len(item))
        for shift in range(-len(item), len(words)):
            matches = [
                pos
                for pos, word in enumerate(item, shift)
                if 0 <= pos < len(words) and words[pos] == word
            ]
            spans = [
                last - first + 1
                for first, last in zip(
                    matches, matches[min_matches - 1 :], strict=False
                )
            ]
            if (len(item) >= RULE.shortest_item or words == item) and any(
                span <= RULE.window for span in spans
            ):
                overlaps.append((matches[0], matches[-1] + 1, item_id, len(matches)))
    return sorted(overlaps)


def test_seed_masks_cover_all_allowed_substitution_patterns():
    placements = [
        {start + offset for offset, bit in enumerate(mask) if bit == "1"}
        for mask in RULE.masks
        for start in range(RULE.window - len(mask) + 1)
    ]
    for replaced in combinations(range(RULE.window), RULE.window - RULE.matches):
        assert any(placement.isdisjoint(replaced) for placement in placements)
    assert min(map(len, RULE.masks)) <= RULE.shortest_item


def test_overlaps_with_substitutions_match_brute_force(shuffling_spark, chance):
    items = {
        item_id: random_words(chance, length)
        for item_id, length in enumerate([5, 8, 12, 13, 17, 30, 60])
    }
    documents = {}
    for doc_id in range(300):
        quote, rate = chance.choice(items)[chance.choice([0, 0, 4]) :], chance.choice(
            [0, 0.15, 0.3, 0.45]
        )
        quote = ["other" if chance.random() < rate else word for word in quote]
        documents[doc_id] = (
            random_words(chance, chance.choice([0, 20]))
            + quote
            + random_words(chance, chance.choice([0, 20]))
        )
    rows, item_rows = (
        [(key, " ".join(words)) for key, words in corpus.items()]
        for corpus in (documents, items)
    )
    result = find_contamination(
        table(shuffling_spark, rows), table(shuffling_spark, item_rows, ITEM_SCHEMA)
    ).collect()
    assert {row.doc_id: list(map(tuple, row.overlaps)) for row in result} == {
        doc_id: brute_force_overlaps(words, items)
        for doc_id, words in documents.items()
    }
    assert 50 < sum(row.contaminated for row in result) < 250


def test_short_items_match_only_within_substitution_limit(spark):
    substitution_limits = {8: 1, 9: 2, 10: 2, 11: 2, 12: 2, 13: 3, 14: 3, 15: 3, 16: 3}
    items = {
        size: [f"item{size}word{pos}" for pos in range(size)]
        for size in substitution_limits
    }
    quotes = [
        (
            " ".join(
                "other" if pos in replaced else word
                for pos, word in enumerate(items[size])
            ),
            count <= limit,
        )
        for size, limit in substitution_limits.items()
        for count in range(limit + 2)
        for replaced in combinations(range(size), count)
    ]
    documents = table(spark, enumerate(text for text, _ in quotes))
    benchmark = table(
        spark, [(size, " ".join(words)) for size, words in items.items()], ITEM_SCHEMA
    )
    flagged_ids = {
        row.doc_id
        for row in find_contamination(documents, benchmark)
        .filter("contaminated")
        .collect()
    }
    expected_ids = {
        doc_id for doc_id, (_, should_match) in enumerate(quotes) if should_match
    }
    assert (len(flagged_ids), flagged_ids - expected_ids) == (len(expected_ids), set())


def test_very_short_items_require_a_full_document_match(spark):
    # The questions are synthetic test data.
    benchmark = table(
        spark, [(1, "Which ferry leaves first?"), (2, "Why?")], ITEM_SCHEMA
    )
    texts = [
        "which FERRY leaves first",
        "Why",
        "Ask which ferry leaves first",
        "Which ferry first leaves",
        "Which",
        "",
    ]
    decontaminated = drop_contaminated(table(spark, enumerate(texts)), benchmark)
    assert sorted(row.doc_id for row in decontaminated.collect()) == [2, 3, 4, 5]


def test_handles_edge_case_rows(spark, chance):
    item = random_words(chance, 20)
    leak = ",\n".join(item).upper()
    long_text = " ".join(random_words(chance, 150_000) + item)
    benchmark = table(
        spark,
        [(1, " ".join(item)), (1, " ".join(item)), (2, None), (3, ""), (None, leak)],
        ITEM_SCHEMA,
    )
    rows = [
        (1, None),
        (2, ""),
        (3, leak),
        (3, leak),
        (3, "fine"),
        (None, leak),
        (None, ""),
        (4, long_text),
    ]
    documents = table(spark, rows)
    overlap_counts = [
        (row.doc_id, len(row.overlaps))
        for row in find_contamination(documents, benchmark).collect()
    ]
    assert sorted(overlap_counts, key=str) == [
        (1, 0),
        (2, 0),
        (3, 0),
        (3, 2),
        (3, 2),
        (4, 2),
        (None, 0),
        (None, 2),
    ]
    decontaminated = drop_contaminated(documents, benchmark)
    assert decontaminated.dtypes == documents.dtypes
    assert sorted((row[:2] for row in decontaminated.collect()), key=str) == [
        (1, None),
        (2, ""),
        (3, "fine"),
        (None, ""),
    ]


def test_detects_typographic_variants_and_unsegmented_text(spark):
    # Both questions are synthetic test data.
    english = (
        "Which \"first\" ferry doesn't leave the north-west pier if it's five o'clock?"
    )
    chinese = "如果五点起了大雾，哪一班渡轮不会离开西北码头？"
    typeset = "Quiz: Which “ﬁrst” fer\u00adry doesn’t leave the north–west pier if it’s ﬁve\u00a0o’clock?"
    documents = table(
        spark,
        [
            (1, typeset),
            (2, f"请回答{chinese}谢谢"),
            (3, "It’s “ﬁne”."),
            (4, "渡轮五点离开码头。"),
        ],
    )
    decontaminated = drop_contaminated(
        documents, table(spark, [(1, english), (2, chinese)], ITEM_SCHEMA)
    )
    assert sorted(row.doc_id for row in decontaminated.collect()) == [3, 4]


def test_handles_empty_documents_or_benchmark_table(spark):
    assert (
        find_contamination(
            table(spark, []), table(spark, [(1, "a " * 20)], ITEM_SCHEMA)
        ).collect()
        == []
    )
    assert (
        not find_contamination(
            table(spark, [(1, "a " * 20)]), table(spark, [], ITEM_SCHEMA)
        )
        .first()
        .contaminated
    )


def test_query_flags_all_exact_matches_and_few_other_documents(spark, sample_dir):
    items = [row.text for row in queries.read(spark, sample_dir, "benchmark").collect()]
    documents = queries.read(spark, sample_dir, "documents").collect()
    exact_match_ids = {
        row.doc_id for row in documents if any(item in row.text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_overlaps(spark, sample_dir).collect()
        if row.contaminated
    }
    assert exact_match_ids <= flagged_ids
    assert 0 < len(flagged_ids) <= 1.5 * len(exact_match_ids)

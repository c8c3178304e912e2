"""Tests for PII detection: built-in formats against Python regexes, and bootstrapping on injected patterns.

All addresses, numbers and handles are synthetic test data.
"""

import hashlib
import re

from quayline.llm import queries
from quayline.llm.personal_data import DISCOVERED, BootstrapSettings, find_personal_data
from tests.llm.corpora import random_words, table


def digits(value: str) -> list[int]:
    return [int(digit) for digit in re.sub("[^0-9]", "", value)]


def is_card(value: str) -> bool:
    products = [
        digit * (1 + pos % 2) for pos, digit in enumerate(reversed(digits(value)))
    ]
    return (
        14 <= len(products) <= 19
        and sum(sum(divmod(product, 10)) for product in products) % 10 == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
}


def find_reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (regex, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(regex, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_builtin_formats_match_reference_regexes(spark, chance):
    parts = [
        "a@b.co",
        "_x",
        "@",
        ".",
        "-",
        " ",
        " ",
        "+",
        "(",
        "😀é",
        "4111 1111 1111 1111",
        "10.0.0.255",
        "0256",
        "7",
    ]
    parts += ["+1 (202) 555-0100", "1.02.003.0004", "\n", "378282246310005", "word"]
    texts = {
        doc_id: "".join(chance.choices(parts, k=chance.randrange(25)))
        for doc_id in range(600)
    }
    result = find_personal_data(table(spark, texts.items())).collect()
    seed_spans = {
        row.doc_id: [span[:3] for span in row.spans if span.kind != DISCOVERED]
        for row in result
    }
    assert seed_spans == {
        doc_id: find_reference_spans(text) for doc_id, text in texts.items()
    }
    assert {kind for spans in seed_spans.values() for kind, _, _ in spans} == set(
        REFERENCE_PATTERNS
    )


def test_bootstrap_iteratively_discovers_identifiers_and_patterns(
    shuffling_spark, chance
):
    sentences = [f"Reach me at: user{number}@example.org" for number in range(12)]
    sentences += [f"reach me at wren_{number}" for number in range(70, 78)]
    sentences += [f"my handle wren_{number}" for number in range(70, 78)] + [
        "my handle finch_5",
        "ask finch_5",
    ]
    sentences += (
        [f"the user{number}@example.org" for number in range(12)]
        + ["the model_2024"]
        + ["the", "at"] * 60
    )
    sentences += [f"part number zx-100{number}" for number in range(9)]
    texts = [
        " ".join([*random_words(chance, 5), sentence, *random_words(chance, 5)])
        for sentence in sentences
    ]

    def discover_identifiers(iterations: int) -> list[str]:
        result = find_personal_data(
            table(shuffling_spark, enumerate(texts)), BootstrapSettings(iterations)
        ).collect()
        spans = [
            (row.doc_id, span)
            for row in result
            for span in row.spans
            if span.kind == DISCOVERED
        ]
        assert all(0.7 <= span.confidence < 1 for _, span in spans)
        return sorted(texts[doc_id][span.start : span.end] for doc_id, span in spans)

    handles = sorted([f"wren_{number}" for number in range(70, 78)] * 2)
    assert discover_identifiers(1) == handles
    assert discover_identifiers(4) == ["finch_5", "finch_5", *handles]


def test_known_values_seed_new_patterns(spark):
    texts = [f"customer number KD-{number}" for number in range(5000, 5008)] + [
        "article KD-9999"
    ]
    known = table(
        spark,
        [(f"kd-{number}",) for number in range(5000, 5005)] + [(None,)],
        "number string",
    )
    result = find_personal_data(
        table(spark, enumerate(texts)), known=known.selectExpr("number AS value")
    )
    assert sorted(row.doc_id for row in result.collect() if row.spans) == list(range(8))


def test_handles_edge_case_rows(spark):
    repeats = 200_000
    long_text = " ; ".join(
        [
            "1" * repeats,
            "1 " * repeats,
            "a" * repeats + "@",
            "x@y" + ".z" * repeats,
            "+1" + "(" * repeats,
        ]
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "a@b.co"),
        (3, "a@b.co"),
        (3, "none"),
        (None, "1.2.3.4"),
        (4, long_text),
    ]
    result = find_personal_data(
        table(spark, [*rows, (5, "é a@b.co " * 20_000)])
    ).collect()
    span_counts = sorted(((row.doc_id, len(row.spans)) for row in result), key=str)
    assert span_counts == [
        (1, 0),
        (2, 0),
        (3, 0),
        (3, 1),
        (3, 1),
        (4, 1),
        (5, 20_000),
        (None, 1),
    ]


def test_handles_empty_table(spark):
    assert find_personal_data(table(spark, [])).collect() == []


def test_query_digests_and_counts_match_reference_spans(spark, sample_dir):
    texts = dict(
        queries.read(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    result = queries.personal_data_spans(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(texts)
    for row in result:
        spans = find_reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_PATTERNS
        )
        assert set(serialized_spans) <= set(row.spans.split(","))

"""Tests for the toxicity CNN and the quality SVM, including their accuracy on held-out data.

The toxic and low-quality texts are synthetic.
"""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quayline.execution import create_small_dataframe
from quayline.llm import queries, text_cnn
from quayline.llm.quality import Hyperplane, SvmSettings, score_quality
from quayline.llm.support.examples import Examples, SampleLimits, sample_examples
from quayline.llm.text_cnn import CnnSettings, TextCnn
from quayline.llm.toxicity import (
    drop_toxic,
    calibrate_language_thresholds,
    score_toxicity,
)
from tests.llm.corpora import random_words, table

DOCUMENTS = "doc_id bigint, text string, lang string"
LABELS = "doc_id bigint, label int"


def make_labelled_corpus(rng, count: int = 120) -> tuple[list[tuple], list[tuple]]:
    """Generate documents and labels. Every third document contains a marker word and is labelled 1."""
    texts = [
        " ".join(random_words(rng, 30) + ["nitwit"] * (doc_id % 3 == 0))
        for doc_id in range(count)
    ]
    return [(*row, "en") for row in enumerate(texts)], [
        (doc_id, int(doc_id % 3 == 0)) for doc_id in range(count)
    ]


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_predicts_both_classes_on_held_out_rows(spark, query, label):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores_df = query(spark, data_dir)
    assert (
        scores_df.filter("score BETWEEN 0 AND 1").count()
        == queries.read(spark, data_dir, "documents").count()
    )
    held_out_df = scores_df.filter("held_out").join(
        queries.read(spark, data_dir, "labels"), "doc_id"
    )
    positive_rates = dict(held_out_df.groupBy(label).agg(F.avg("predicted")).collect())
    assert positive_rates[1] >= 0.9
    assert positive_rates[0] <= 0.02


def test_cnn_learns_toxic_phrase_of_individually_benign_words(chance):
    def make_text(label: int) -> str:
        middle = (
            ["get", "lost", *random_words(chance, 3, 20)]
            if label
            else ["lost", *random_words(chance, 3, 20), "get"]
        )
        return " ".join(
            [*random_words(chance, 3, 20), *middle, *random_words(chance, 3, 20)]
        )

    labels = np.arange(600) % 2
    examples = Examples(pa.array(map(make_text, labels)), labels, np.bincount(labels))
    model = TextCnn(examples, CnnSettings())
    assert (
        np.mean((model.probabilities(pa.array(map(make_text, labels))) > 0.5) == labels)
        > 0.95
    )


def test_scores_are_independent_of_chunk_size(chance, monkeypatch):
    rows, labels = make_labelled_corpus(chance)
    texts = pa.array(text for _, text, _ in rows)
    labels = np.array(labels)[:, 1]
    model = TextCnn(Examples(texts, labels, np.bincount(labels)), CnnSettings(steps=30))
    expected = model.probabilities(texts)
    monkeypatch.setattr(text_cnn, "STRETCH_WORDS", 7)
    assert model.probabilities(texts) == pytest.approx(expected, abs=1e-6)


def test_detects_toxic_word_despite_unicode_variations(chance):
    rows, labels = make_labelled_corpus(chance)
    texts = pa.array(text for _, text, _ in rows)
    labels = np.array(labels)[:, 1]
    model = TextCnn(Examples(texts, labels, np.bincount(labels)))
    suffixes = ["“fine”", "“Nitwit”", "you—nitwit", "ni\u200btwit", "ｎｉｔｗｉｔ"]
    benign_score, *toxic_scores = model.probabilities(
        pa.array(f"{rows[1][1]} {suffix}" for suffix in suffixes)
    )
    assert benign_score < 0.7 <= min(toxic_scores)


def test_calibrated_thresholds_minimise_errors_per_language(spark):
    cases = [
        ("en", 0.1, 0.95, 10),
        ("de", 0.85, 0.95, 10),
        ("fr", 0.05, 0.41, 10),
        ("xx", 0.85, 0.95, 2),
    ]
    scored_rows = [
        (lang, class_scores[label], label)
        for lang, *class_scores, count in cases
        for label in (0, 1) * count
    ]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(scored_rows)]
    df = create_small_dataframe(
        spark, rows_with_ids, "doc_id bigint, lang string, score double, label int"
    )
    thresholds_df = calibrate_language_thresholds(
        df.drop("label"), df.select("doc_id", "label")
    )
    assert dict(thresholds_df.collect()) == {"en": 0.7, "de": 0.86, "fr": 0.4}


def test_dual_coordinate_descent_separates_classes_with_unit_margin(chance):
    labels = np.arange(80) % 2
    features = [
        np.unique([label, *chance.sample(range(2, 300), 10)]) for label in labels
    ]
    hyperplane = Hyperplane.fit(
        features, labels, SvmSettings(cost=1000, tolerance=1e-4, max_epochs=2000)
    )
    margins = np.array(
        [hyperplane.margins(np.zeros_like(row), row, 1)[0] for row in features]
    ) * (2 * labels - 1)
    assert margins.min() == pytest.approx(1, abs=0.01)


def test_sampling_respects_count_and_byte_limits(spark, chance):
    rows, labels = make_labelled_corpus(chance)
    documents = table(spark, rows, DOCUMENTS)
    labels = create_small_dataframe(spark, labels, LABELS)
    examples = sample_examples(documents, labels, SampleLimits(texts=7))
    assert (np.bincount(examples.labels).tolist(), examples.population.tolist()) == (
        [7, 7],
        [80, 40],
    )
    assert (
        0
        < len(
            "".join(
                sample_examples(
                    documents, labels, SampleLimits(bytes=900)
                ).texts.to_pylist()
            )
        )
        <= 1800
    )


@pytest.mark.parametrize("score", [score_toxicity, score_quality])
def test_scoring_handles_edge_case_documents_and_labels(spark, chance, score):
    rows, labels = make_labelled_corpus(chance)
    edge_cases = [
        (200, None, None),
        (201, "", "en"),
        (202, rows[0][1], "zz"),
        (202, rows[0][1], "zz"),
        (None, "a", "en"),
    ]
    edge_cases.append((203, " ".join(random_words(chance, 200_000)), "en"))
    labels = create_small_dataframe(
        spark,
        [*labels, (0, 1), (0, 0), (1, None), (None, 1), (999, 1), (201, 7)],
        LABELS,
    )
    result = score(table(spark, rows + edge_cases, DOCUMENTS), labels).collect()
    scores = {row.doc_id: row.score for row in result}
    assert len(result) == len(rows + edge_cases)
    assert all(0 <= value <= 1 for value in scores.values())
    assert scores[200] == pytest.approx(scores[201], abs=1e-5)
    assert scores[1] < 0.5 < scores[202] == pytest.approx(scores[0], abs=1e-5)


@pytest.mark.parametrize("score", [score_toxicity, score_quality])
def test_scoring_handles_empty_input_and_missing_classes(spark, score):
    documents = table(spark, [(1, "a", "en"), (2, "b", "en")], DOCUMENTS)
    labels = create_small_dataframe(spark, [(1, 0)], LABELS)
    assert score(table(spark, [], DOCUMENTS), labels).collect() == []
    assert [row.score for row in score(documents, labels).collect()] == pytest.approx(
        [1 / 3] * 2
    )
    assert [
        row.score for row in score(documents, labels.filter("false")).collect()
    ] == [0.5] * 2


def test_drops_long_document_ending_in_single_toxic_word(spark, chance):
    rows, labels = make_labelled_corpus(chance, 300)
    long_text = " ".join(random_words(chance, 100_000))
    documents = table(
        spark,
        [
            *rows,
            (500, long_text, None),
            (501, f"{long_text} NITWIT!", None),
            (None, None, None),
        ],
        DOCUMENTS,
    )
    filtered_df = drop_toxic(documents, create_small_dataframe(spark, labels, LABELS))
    assert filtered_df.dtypes == documents.dtypes
    assert {row.doc_id for row in filtered_df.collect()} == {
        500,
        None,
        *(doc_id for doc_id, label in labels if not label),
    }

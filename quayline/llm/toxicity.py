"""Score documents for toxicity with a convolutional network and filter them using per-language thresholds."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.execution import materialize
from quayline.functions.columns import alias_columns
from quayline.llm.support.documents import exclude_documents
from quayline.llm.support.examples import (
    SampleLimits,
    to_binary_labels,
    sample_examples,
    score_texts,
)
from quayline.llm.text_cnn import CnnSettings, TextCnn
from quayline.operators.joins import lookup_join

# Candidate thresholds are multiples of 1 / THRESHOLD_STEPS.
THRESHOLD_STEPS = 50


@dataclass(frozen=True)
class CalibrationSettings:
    """Languages with fewer than ``min_examples`` labelled texts in either class use the ``default`` threshold."""

    default: float = 0.7
    min_examples: int = 10


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample: SampleLimits = SampleLimits(),
    network: CnnSettings = CnnSettings(),
    calibration: CalibrationSettings = CalibrationSettings(),
) -> DataFrame:
    """Train the classifier on a bounded sample of ``labels`` (``doc_id``, ``label``) and score each text in full.

    Scores depend only on the text; ``lang`` selects the threshold, which is calibrated on all labelled rows.
    Null texts are scored as empty, and null languages use the default threshold. Every input row produces an output
    row, including duplicates and rows with a null id. If either class is missing from the labels, all texts get the
    smoothed fraction of toxic examples. Other columns are ignored, and empty input produces an empty result.

    Returns:
        ``doc_id``, ``text_hash``, ``lang``, ``score`` (0 to 1), ``threshold`` and ``rejected`` (score >= threshold).
    """
    model = TextCnn(sample_examples(documents, labels, sample), network)
    scores = materialize(
        score_texts(documents, model, *alias_columns(lang="string(lang)"))
    )
    thresholds = materialize(calibrate_language_thresholds(scores, labels, calibration))
    return (
        lookup_join(scores, thresholds, ["lang"], key_source=scores)
        .fillna({"threshold": calibration.default})
        .withColumn("rejected", F.expr("score >= threshold"))
    )


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Filter out the documents rejected by :func:`score_toxicity`, preserving all columns."""
    return exclude_documents(
        documents, score_toxicity(documents, labels).filter("rejected")
    )


def calibrate_language_thresholds(
    scores: DataFrame,
    labels: DataFrame,
    calibration: CalibrationSettings = CalibrationSettings(),
) -> DataFrame:
    """Return the ``threshold`` per ``lang`` that minimizes misclassifications, breaking ties toward the default."""
    histogram = (
        scores.join(to_binary_labels(labels), "doc_id")
        .groupBy("lang", *alias_columns(step=f"floor(score * {THRESHOLD_STEPS})"))
        .agg(
            *alias_columns(toxic="count_if(label = 1)", harmless="count_if(label = 0)")
        )
    )
    candidates = (
        histogram.select(
            "*", *alias_columns(cut=f"explode(sequence(1, {THRESHOLD_STEPS - 1}))")
        )
        .groupBy("lang", *alias_columns(threshold=f"cut / {THRESHOLD_STEPS}"))
        .agg(
            *alias_columns(
                wrong="sum(if(step < cut, toxic, harmless))",
                examples="least(sum(toxic), sum(harmless))",
            )
        )
    )
    best_threshold = f"min_by(threshold, struct(wrong, abs(threshold - {calibration.default}), threshold))"
    return (
        candidates.filter(F.col("examples") >= calibration.min_examples)
        .groupBy("lang")
        .agg(*alias_columns(threshold=best_threshold))
    )

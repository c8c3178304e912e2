"""Sample labelled training examples for a classifier and score the full corpus with it."""

from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.execution import repartition_if_small, staged
from quayline.functions.columns import alias_columns
from quayline.llm.support.documents import text_hash, texts
from quayline.llm.support.tasks import to_contiguous_array, map_texts
from quayline.llm.support.words import Texts
from quayline.operators.joins import union_all


class Classifier(Protocol):
    """A fitted model. Its size is bounded by its feature count or training sample, so it can be broadcast."""

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Return the probability of label 1 for each text."""


@dataclass(frozen=True)
class SampleLimits:
    """Per-class limits on the number and total bytes of labelled texts collected for training.

    Texts are deduplicated, sampled in hash order and never truncated.
    """

    texts: int = 3000
    bytes: int = 12 * 2**20


@dataclass(frozen=True)
class Examples:
    """Sampled texts, their labels, and the counts of classes 0 and 1 before sampling."""

    texts: pa.Array
    labels: np.ndarray
    population: np.ndarray

    @property
    def has_both_classes(self) -> bool:
        """Whether the sample contains both positive and negative examples."""
        return 0 < self.labels.sum() < len(self.labels)

    @property
    def prior_log_odds(self) -> float:
        """The prior log-odds of label 1, with add-one (Laplace) smoothing."""
        return float(np.log((self.population[1] + 1) / (self.population[0] + 1)))


def to_binary_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` per ``doc_id``, ignoring nulls and values other than 0 and 1. Conflicts resolve to 1."""
    typed_labels = labels.select(
        *alias_columns(doc_id="bigint(doc_id)", label="try_cast(label AS int)")
    )
    return (
        typed_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(*alias_columns(label="max(label)"))
    )


def sample_examples(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits
) -> Examples:
    """Collect a deduplicated sample within ``limits``. Sampling uses only keys and sizes to avoid shuffling text."""
    texts_df = texts(documents, text_hash())
    labelled = (
        texts_df.select(
            "doc_id", "text_hash", *alias_columns(size="octet_length(text)")
        )
        .join(to_binary_labels(labels), "doc_id")
        .groupBy("text_hash", "size")
        .agg(*alias_columns(doc_id="min(doc_id)", label="int(avg(label) >= 0.5)"))
    )
    with staged(labelled) as labelled:
        counts_by_label = dict(labelled.groupBy("label").count().collect())
        eligible = labelled.filter(F.col("size") <= limits.bytes)
        sampled_keys = union_all(
            eligible.filter(f"label = {label}").orderBy("text_hash").limit(limits.texts)
            for label in (0, 1)
        )
        sampled_keys = sampled_keys.withColumn(
            "so_far",
            F.sum("size").over(Window.partitionBy("label").orderBy("text_hash")),
        )
        sampled_texts = texts_df.join(
            F.broadcast(sampled_keys.filter(F.col("so_far") <= limits.bytes)),
            ["doc_id", "text_hash"],
        )
        table = (
            sampled_texts.select("text_hash", "text", "label")
            .distinct()
            .toArrow()
            .sort_by("text_hash")
        )
    class_counts = np.array([counts_by_label.get(0, 0), counts_by_label.get(1, 0)])
    return Examples(
        to_contiguous_array(table["text"]), table["label"].to_numpy(), class_counts
    )


def score_texts(
    documents: DataFrame, model: Classifier, *extra_columns: Column
) -> DataFrame:
    """Score each row's full text and return ``doc_id``, ``text_hash``, ``extra_columns`` and ``score``."""
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    texts_df = texts(documents, text_hash(), *extra_columns)
    passthrough_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in texts_df.drop("text").dtypes
    )
    return map_texts(
        repartition_if_small(texts_df),
        lambda batch: {"score": broadcast_model.value.probabilities(batch["text"])},
        f"{passthrough_schema}, score double",
    )

"""Score document quality with a support vector machine on naive Bayes features (Wang and Manning, 2012).

Each text is represented as a set of hashed word and word-shape n-grams. Shapes let the model detect all-caps text,
link lists and repeated words even when they are out of vocabulary. Each binary feature is scaled by the log-count
ratio of the two classes, a linear model with hinge loss is fitted by dual coordinate descent (Hsieh et al., 2008), and
its margins are calibrated to probabilities by Platt scaling on held-out examples (Platt, 1999).
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quayline.llm.support.arrays import distinct, mix64, sigmoid
from quayline.llm.support.examples import (
    Examples,
    SampleLimits,
    sample_examples,
    score_texts,
)
from quayline.llm.support.tasks import split_batches
from quayline.llm.support.words import Texts, Words, hash_ngrams

FEATURE_BITS = 20
NUM_FEATURES = 2**FEATURE_BITS
WORD_GRAMS, SHAPE_GRAMS = (1, 2), (1, 2, 4)

# Word shapes preserve punctuation and map other bytes to their character class.
_BYTE_CLASSES = np.frombuffer(
    bytes.maketrans(
        (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
        + bytes(range(128, 256)),
        b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
    ),
    np.uint8,
).astype(np.uint64)


@dataclass(frozen=True)
class SvmSettings:
    """Training hyperparameters.

    Attributes:
        cost: Weight of the hinge loss relative to the L2 penalty (the SVM's C parameter).
        smoothing: Pseudocount added to every n-gram, at the same rate in both classes.
        folds: Number of cross-validation folds used to compute out-of-fold margins for Platt scaling.
    """

    cost: float = 4.0
    smoothing: float = 8.0
    max_epochs: int = 30
    tolerance: float = 0.05
    folds: int = 3
    seed: int = 0


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    sample: SampleLimits = SampleLimits(),
    settings: SvmSettings = SvmSettings(),
) -> DataFrame:
    """Fit the model on a bounded sample of ``labels`` (``doc_id``, ``label``) and score each document's full text.

    Scores depend only on the text, and null text is treated as empty. Each input row produces one output row, including
    duplicates and rows with a null id. If either class has no labels, every text gets the smoothed positive class
    prior. Other columns are ignored, and empty input returns an empty result.

    Returns:
        ``doc_id``, ``text_hash`` and ``score``, the probability of label 1.
    """
    return score_texts(
        documents, NaiveBayesSvm(sample_examples(documents, labels, sample), settings)
    )


class NaiveBayesSvm:
    """NBSVM classifier fitted on ``examples``. Features are L2-normalized so that text length is not a signal."""

    def __init__(
        self, examples: Examples, settings: SvmSettings = SvmSettings()
    ) -> None:
        self._plane = Hyperplane(
            np.zeros(NUM_FEATURES, np.float32), np.zeros(NUM_FEATURES, np.float32), 0.0
        )
        self._slope = 0.0
        self._intercept = examples.prior_log_odds
        if not examples.has_both_classes:
            return
        labels, rows = examples.labels, []
        for batch in split_batches([pa.record_batch({"text": examples.texts})]):
            text_ids, features = _extract_binary_features(batch["text"])
            rows += np.split(
                features.astype(np.int32),
                np.searchsorted(text_ids, np.arange(1, len(batch))),
            )
        self._plane = Hyperplane.fit(rows, labels, settings)

        margins = np.zeros(len(rows))
        fold_ids = np.argsort(np.argsort(labels, kind="stable")) % settings.folds
        for fold in range(settings.folds):
            train_idx = np.flatnonzero(fold_ids != fold)
            has_both_classes = 0 < labels[train_idx].sum() < len(train_idx)
            plane = (
                Hyperplane.fit(
                    [rows[i] for i in train_idx], labels[train_idx], settings
                )
                if has_both_classes
                else self._plane
            )
            for i in np.flatnonzero(fold_ids == fold):
                margins[i] = plane.margins(np.zeros_like(rows[i]), rows[i], 1)[0]
        self._slope, self._intercept = _fit_sigmoid(margins, labels)
        # Correct the intercept for the difference in class balance between the sample and the corpus.
        self._intercept += float(
            np.diff(np.log(examples.population / np.bincount(labels)))[0]
        )

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        return sigmoid(
            self._slope
            * self._plane.margins(*_extract_binary_features(texts), len(texts))
            + self._intercept
        )


@dataclass(frozen=True)
class Hyperplane:
    """Linear model parameters: per-feature log-count ratios and weights, and a bias term."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, rows: list[np.ndarray], labels: np.ndarray, settings: SvmSettings
    ) -> "Hyperplane":
        """Fit by dual coordinate descent, solving for one example's multiplier at a time and updating the weights."""
        ratios = log_count_ratios(rows, labels, settings.smoothing)
        inverse_norms = [1 / (np.linalg.norm(ratios[row]) or 1) for row in rows]
        weights = np.zeros(NUM_FEATURES, np.float32)
        bias = 0.0
        multipliers = [0.0] * len(rows)
        rng = np.random.default_rng(settings.seed)
        for _ in range(settings.max_epochs):
            max_step = 0.0
            for i in rng.permutation(len(rows)):
                row, sign = rows[i], 1.0 if labels[i] else -1.0
                values = ratios.take(row) * inverse_norms[i]
                gradient = sign * (float(weights.take(row) @ values) + bias) - 1
                curvature = float(values @ values) + 1
                step = min(
                    max(-gradient / curvature, -multipliers[i]),
                    settings.cost - multipliers[i],
                )
                if step:
                    multipliers[i] += step
                    weights[row] += step * sign * values
                    bias += step * sign
                    max_step = max(max_step, abs(step) * curvature)
            if max_step < settings.tolerance:
                break
        return cls(ratios, weights, bias)

    def margins(
        self, text_ids: np.ndarray, features: np.ndarray, num_texts: int
    ) -> np.ndarray:
        """Compute the margins of ``num_texts`` texts from parallel arrays of text indices and feature indices."""
        values = self.ratios.take(features)
        norms = np.sqrt(np.bincount(text_ids, values**2, num_texts))
        return (
            np.bincount(text_ids, values * self.weights.take(features), num_texts)
            / np.where(norms, norms, 1)
            + self.bias
        )


def log_count_ratios(
    rows: list[np.ndarray], labels: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return each feature's log ratio of smoothed document frequency in class 1 to class 0, or zero if unseen."""
    counts = np.zeros((2, NUM_FEATURES), np.float32)
    for row, label in zip(rows, labels, strict=True):
        counts[label][row] += 1
    rates = counts / np.bincount(labels).astype(np.float32)[:, None] + smoothing / len(
        labels
    )
    return np.log(rates[1] / rates[0])


def _extract_binary_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature index) pairs in ascending order, as two parallel arrays."""
    words = Words(texts)
    hashes = words.hashes()
    data = np.frombuffer(words.data, np.uint8)
    shapes = (
        _BYTE_CLASSES[data[words.starts]] << np.uint64(8)
        | _BYTE_CLASSES[data[words.ends - 1]]
    )
    shapes[:-1][(hashes[:-1] == hashes[1:]) & (words.room[:-1] > 1)] += np.uint64(2**16)
    text_id_bits = words.text_of << FEATURE_BITS
    packed_keys = []
    for tokens, ngram_sizes in [(hashes, WORD_GRAMS), (mix64(shapes), SHAPE_GRAMS)]:
        for size in ngram_sizes:
            features = hash_ngrams(tokens, range(size)).view(np.int64) & (
                NUM_FEATURES - 1
            )
            packed_keys.append((text_id_bits | features)[words.room >= size])
    packed_keys = distinct(np.concatenate(packed_keys))
    return packed_keys >> FEATURE_BITS, packed_keys & (NUM_FEATURES - 1)


def _fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept by Newton's method. Label smoothing keeps them finite for separable classes."""
    class_counts = np.bincount(labels)
    targets = np.where(
        labels, (class_counts[1] + 1) / (class_counts[1] + 2), 1 / (class_counts[0] + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = sigmoid(inputs @ coefficients)
        hessian = (
            inputs.T * probabilities * (1 - probabilities)
        ) @ inputs + 1e-3 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, (probabilities - targets) @ inputs)
    return float(coefficients[0]), float(coefficients[1])

"""A convolutional text classifier (Kim, 2014) over hashed word embeddings, implemented in NumPy.

Each word is represented by the sum of the embeddings of its hash and its prefix hashes, so unseen inflections share
features with known forms. Filters of several widths are convolved over the text, followed by k-max pooling and a
logistic output layer. A toxic word therefore contributes equally regardless of text length, while the network can
still learn that one borderline word is weaker evidence than three.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from quayline.llm.support.arrays import lengths_to_bounds, distinct, run_bounds, sigmoid
from quayline.llm.support.examples import Examples
from quayline.llm.support.tasks import split_batches
from quayline.llm.support.words import Texts, Words

# With max pooling, one hash collision with a toxic word can cause a false positive, so the hash space is large.
# Only buckets that occur in at least two examples get an embedding. Bucket 0 is padding and never gets one.
NUM_BUCKETS = 2**31
STEM_BYTES = (4, 5, 6, 7)

# Additive smoothing: each word starts with this many assumed occurrences in negative examples.
PRIOR_PSEUDOCOUNT = 4
ATTRIBUTION_ITERATIONS = 25

# Noisy-OR leak rate: how often a text is labelled 1 without any of its words explaining the label.
UNEXPLAINED_RATE = 0.01

# Score texts in chunks of this many words to bound the memory used by the feature maps of very long texts.
STRETCH_WORDS = 2**15


@dataclass(frozen=True)
class CnnSettings:
    """Network architecture and training hyperparameters."""

    dimensions: int = 6
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 6
    pooled_maxima: int = 3
    steps: int = 400
    batch_texts: int = 24
    learning_rate: float = 0.02
    embedding_learning_rate: float = 1.0
    seed: int = 0


class TextCnn:
    """A binary text classifier trained on ``examples``. Predicts the prior if either class is missing."""

    def __init__(
        self, examples: Examples, settings: CnnSettings = CnnSettings()
    ) -> None:
        rng = np.random.default_rng(settings.seed)
        widths = np.repeat(settings.widths, settings.filters_per_width)
        self._span = max(settings.widths)
        # All filters are stored at the maximum width; the mask keeps the unused weights of narrower filters at zero.
        self._mask = (np.arange(self._span) < widths[:, None])[:, :, None]
        self._filters = (
            rng.normal(0, 0.2, (len(widths), self._span, settings.dimensions))
            * self._mask
        )
        self._filters[:, 0, :2] += 0.5
        self._offsets, self._weights = np.zeros(
            (2, settings.pooled_maxima, 1, len(widths))
        )
        self._bias = np.array([examples.prior_log_odds])
        self._buckets = pd.Index([], np.int32)
        self._embeddings = np.zeros((1, settings.dimensions), np.float32)
        if examples.has_both_classes:
            self._fit(examples, settings, rng)

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Return the predicted probability of label 1 for each text."""
        buckets, bounds = self._hashed(texts)
        top_k, _, num_filters = self._weights.shape
        pooled = np.full((top_k, len(texts), num_filters), -np.inf)
        for start, stop in pairwise([*range(0, bounds[-1], STRETCH_WORDS), bounds[-1]]):
            _, feature_maps = self._convolve(
                self._rows(buckets[:, start : stop + self._span])
            )
            first = np.searchsorted(bounds, start, "right") - 1
            last = np.searchsorted(bounds, stop)
            _, chunk_maxima = self._pool(
                feature_maps, bounds[first : last + 1].clip(start, stop) - start
            )
            pooled[:, first:last] = -np.sort(
                -np.concatenate([pooled[:, first:last], chunk_maxima]), axis=0
            )[:top_k]
        return self._output(np.maximum(pooled + self._offsets, 0))

    def _hashed(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's hash buckets and the text boundaries. Padding keeps filters from spanning two texts."""
        words = Words.normalized(texts)
        hashes = np.stack(
            [
                words.hashes(),
                *(words.hashes(size) + np.uint64(size) for size in STEM_BYTES),
            ]
        )
        buckets = (hashes & np.uint64(NUM_BUCKETS - 1)).astype(np.int32)
        return np.insert(
            buckets, np.repeat(words.bounds[:-1], self._span), 0, 1
        ), lengths_to_bounds(words.counts + self._span)

    def _rows(self, buckets: np.ndarray) -> np.ndarray:
        """Map buckets to embedding row indices. Unknown buckets map to the last row, which is all zeros."""
        return self._buckets.get_indexer(buckets.ravel()).reshape(buckets.shape)

    def _convolve(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding window at each position and the feature map of each filter."""
        rows = np.pad(rows, ((0, 0), (0, self._span - 1)), constant_values=-1)
        vectors = sum(self._embeddings.take(indices, axis=0) for indices in rows)
        kernels = self._filters.reshape(len(self._filters), -1).astype(np.float32)
        windows = np.lib.stride_tricks.sliding_window_view(
            vectors.ravel(), kernels.shape[1]
        )[:: vectors.shape[1]].copy()
        return windows, kernels @ windows.T

    def _pool(
        self, feature_maps: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply k-max pooling and return the positions and values of the maxima, indexed by (rank, text, filter)."""
        filter_indices = np.arange(len(feature_maps))
        max_indices = []
        pooled = []
        for _ in self._weights:
            max_indices.append(
                [
                    start + feature_maps[:, start:stop].argmax(axis=1)
                    for start, stop in pairwise(bounds)
                ]
            )
            pooled.append(feature_maps[filter_indices, max_indices[-1]])
            feature_maps[filter_indices, max_indices[-1]] = -np.inf
        return np.array(max_indices), np.array(pooled)

    def _output(self, hidden: np.ndarray) -> np.ndarray:
        return sigmoid((hidden * self._weights).sum(axis=(0, 2)) + self._bias)

    def _fit(
        self, examples: Examples, settings: CnnSettings, rng: np.random.Generator
    ) -> None:
        """Minimize cross-entropy, using Adam for the filters and output layer and SGD for the sparse embeddings."""
        hashed_batches = [
            self._hashed(chunk["text"])
            for chunk in split_batches([pa.record_batch({"text": examples.texts})])
        ]
        self._buckets, doc_freqs = _find_recurring_buckets(hashed_batches)
        texts = []
        for buckets, bounds in hashed_batches:
            buckets[:] = self._rows(buckets)
            texts += np.split(buckets, bounds[1:-1], axis=1)
        positives = [texts[i] for i in np.flatnonzero(examples.labels)]
        self._embeddings = _init_embeddings(
            positives, doc_freqs + PRIOR_PSEUDOCOUNT, settings.dimensions, rng
        )

        self._weights += 0.3 / settings.pooled_maxima
        dense_params = [self._filters, self._offsets, self._weights, self._bias]
        first_moments = [np.zeros_like(param) for param in dense_params]
        second_moments = [np.zeros_like(param) for param in dense_params]
        # Sample both classes with equal probability to correct for class imbalance.
        sampling_probs = 0.5 / np.bincount(examples.labels)[examples.labels]
        for step in range(1, settings.steps + 1):
            batch = rng.choice(len(texts), settings.batch_texts, p=sampling_probs)
            dense_grads, embedding_rows, embedding_grads = self._gradients(
                [texts[i] for i in batch], examples.labels[batch]
            )
            decay = 1 - (step - 1) / settings.steps
            for param, grad, first_moment, second_moment in zip(
                dense_params, dense_grads, first_moments, second_moments, strict=True
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.01 * (grad**2 - second_moment)
                direction = (
                    first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4)
                )
                param -= decay * settings.learning_rate * direction
            for indices in embedding_rows:
                np.subtract.at(
                    self._embeddings,
                    indices,
                    decay * settings.embedding_learning_rate * embedding_grads,
                )
            self._embeddings[-1] = 0

    def _gradients(
        self, texts: list[np.ndarray], labels: np.ndarray
    ) -> tuple[list, np.ndarray, np.ndarray]:
        """Backpropagate and return the dense gradients, the embedding rows selected by pooling, and their gradients."""
        rows = np.concatenate(texts, axis=1)
        windows, feature_maps = self._convolve(rows)
        max_indices, pooled = self._pool(
            feature_maps, lengths_to_bounds([text.shape[1] for text in texts])
        )
        hidden = np.maximum(pooled + self._offsets, 0)
        logit_grads = (self._output(hidden) - labels)[:, None] / len(labels)
        hidden_grads = logit_grads * self._weights * (hidden > 0)
        filter_grads = (
            np.einsum("rtf,rtfx->fx", hidden_grads, windows[max_indices]).reshape(
                self._filters.shape
            )
            * self._mask
        )
        offset_grads, weight_grads = (
            grad.sum(axis=1, keepdims=True)
            for grad in (hidden_grads, logit_grads * hidden)
        )
        embedding_rows = rows.take(
            max_indices[..., None] + np.arange(self._span), axis=1, mode="wrap"
        )
        embedding_grads = hidden_grads[..., None, None] * self._filters
        return (
            [filter_grads, offset_grads, weight_grads, logit_grads.sum(axis=0)],
            embedding_rows,
            embedding_grads.astype(np.float32),
        )


def _find_recurring_buckets(
    hashed_batches: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[pd.Index, np.ndarray]:
    """Return the buckets that occur in at least two texts, along with their document frequencies."""
    texts = (
        buckets[:, start:stop]
        for buckets, bounds in hashed_batches
        for start, stop in pairwise(bounds)
    )
    occurrences = np.concatenate([distinct(text.ravel()) for text in texts])
    occurrences.sort()
    runs = run_bounds(occurrences)
    buckets = occurrences[runs[:-1]]
    doc_freqs = np.diff(runs)
    keep_mask = (doc_freqs > 1) & (buckets > 0)
    return pd.Index(buckets[keep_mask]), doc_freqs[keep_mask]


def _init_embeddings(
    positives: list[np.ndarray],
    seen: np.ndarray,
    dimensions: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Initialize embeddings from label statistics, as max pooling would seldom train randomly initialized rare words.

    The first dimension is based on the fraction of a bucket's texts labelled 1. The second is the probability that the
    bucket alone causes that label, estimated with a noisy-OR model fitted by expectation-maximization.
    """
    rows = [distinct(text[text >= 0]) for text in positives]
    attribution = positive_score = (
        np.bincount(np.concatenate(rows), minlength=len(seen)) / seen
    ) ** 3
    for _ in range(ATTRIBUTION_ITERATIONS):
        log_negative_probs = np.log1p(-attribution)
        inverse_prob_sums = np.zeros(len(seen))
        for indices in rows:
            inverse_prob_sums[indices] -= 1 / np.expm1(
                log_negative_probs[indices].sum() - UNEXPLAINED_RATE
            )
        attribution = attribution * inverse_prob_sums / seen
    embeddings = np.column_stack(
        [positive_score, attribution, rng.normal(0, 0.01, (len(seen), dimensions - 2))]
    )
    return np.pad(embeddings, ((0, 1), (0, 0))).astype(np.float32)

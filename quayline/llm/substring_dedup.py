"""Exact substring deduplication using one FM-index per shard.

Querying every shard's index with every document would take quadratic time. Instead, the text is partitioned by
content so that identical word windows always land in the same shard:

1. A window's anchor is its minimizer: the minimum hash of the shorter n-grams it contains. Anchors are counted
   across the corpus, and a window with a unique anchor cannot be a duplicate.
2. Each remaining window gets a routing key (``route``) that depends only on its words. Adjacent windows with the same
   key are merged into one passage for the shuffle, which usually covers the entire duplicated span.
3. Passages are grouped into shards by routing key and matched against the shard's index. An interval is emitted
   wherever the matching statistic reaches the window length and the match is at an earlier position.
4. The intervals are joined back to their documents and removed from the text.

High-frequency text is first deduplicated within its input shard, so only one copy per shard is shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quayline.llm.fm_index import SEPARATOR, FmIndex
from quayline.llm.support.arrays import (
    lengths_to_bounds,
    concat_ranges,
    run_bounds,
    find_true_runs,
)
from quayline.llm.support.census import SHARD_BYTES, Counts, ShardedCorpus
from quayline.llm.support.tasks import (
    Batches,
    Columns,
    columns_of,
    to_contiguous_array,
    to_list_array,
    map_batches,
    split_batches,
)
from quayline.llm.support.words import Texts, Words, hash_ngrams

# Block size in words. Anchors that first occur in the same block share a first-occurrence location.
HOME_WORDS = 512


@dataclass(frozen=True)
class RoutingSettings:
    """Partitioning and skew settings. They do not affect the result.

    Attributes:
        shard_bytes: Target bytes of text per document shard. Each index covers half this amount.
        common: Anchor frequency above which windows are routed by anchor instead of its first-occurrence location.
        ubiquitous: Anchor frequency above which each window is routed by its own hash.
    """

    shard_bytes: int = SHARD_BYTES
    common: int = 256
    ubiquitous: int = 1024


def remove_repeats(
    documents: DataFrame, window: int = 20, routing: RoutingSettings = RoutingSettings()
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Occurrences are ordered by ``doc_id``,
    then by position in the document. Windows are matched against the original input, before any removal.

    Null text is treated as empty, texts shorter than the window keep all their words, and long texts are never
    truncated. Rows with a null id are dropped, and rows with the same id are deduplicated by keeping the
    lexicographically greatest text. Other columns are ignored, and empty input produces an empty result.

    Returns:
        One row per document with ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word intervals (zero-based,
        end exclusive) and the remaining words joined by single spaces as ``text``.
    """
    if window < 2:
        raise ValueError("a window has at least two words")
    corpus = ShardedCorpus(documents, routing.shard_bytes)
    passages = corpus.map_with_counts(
        partial(_find_anchor_occurrences, window=window),
        partial(_route_passages, window=window, routing=routing),
        "route bigint, doc_id bigint, start bigint, end bigint, text binary",
    )
    intervals = map_batches(
        passages.repartition("route").sortWithinPartitions("route", "doc_id", "start"),
        partial(_match_shards, window=window, index_bytes=routing.shard_bytes // 2),
        "doc_id bigint, start bigint, end bigint",
    )
    return corpus.map_with(
        intervals,
        _remove_intervals,
        "doc_id bigint, n_words bigint, n_removed bigint, removed array<struct<start bigint, end bigint>>, text string",
    )


def _compute_anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the anchor of the window starting at each word, the n-gram hashes, and the n-gram count per window."""
    ngram_size = max(2 * window // 5, 1)
    ngram_hashes = hash_ngrams(words.hashes(), range(ngram_size))
    ngrams_per_window = window - ngram_size + 1
    return (
        _sliding_extreme(np.minimum, ngram_hashes, ngrams_per_window)
        * (words.room >= window),
        ngram_hashes,
        ngrams_per_window,
    )


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    values, covered = values.copy(), 1
    while covered < width:
        step = min(covered, width - covered)
        values[:-step] = reducer(values[:-step], values[step:])
        covered += step
    return values


def _find_anchor_occurrences(
    documents: pa.Table, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and block index of each anchor n-gram. Identical windows yield separate occurrences."""
    anchors, ngram_hashes, ngrams_per_window = _compute_anchors(
        Words(documents["text"]), window
    )
    positions = np.flatnonzero(
        _sliding_extreme(np.maximum, anchors[::-1], ngrams_per_window)[::-1]
        == ngram_hashes
    )
    return ngram_hashes[positions], positions // HOME_WORDS


def _route_passages(
    documents: pa.Table, counts: Counts, window: int, routing: RoutingSettings
) -> Columns:
    """Return candidate duplicate passages with their routing keys. Confirmed duplicates have null text."""
    words = Words(documents["text"])
    anchors = _compute_anchors(words, window)[0]
    runs = run_bounds(anchors)
    anchor_counts, routes = (
        np.repeat(values, np.diff(runs))
        for values in counts.look_up(anchors[runs[:-1]])
    )
    anchor_counts[words.room < window] = 0

    is_duplicate = np.zeros(len(words), bool)
    if (is_common := anchor_counts > routing.common).any():
        starts, stops = find_true_runs(is_common)
        passage_indices, match_starts, match_ends = _find_repeats(
            words.passages(starts, stops + window - 1), window
        )
        is_duplicate[
            concat_ranges(
                starts[passage_indices] + match_starts,
                match_ends - match_starts - window + 1,
            )
        ] = True
        routes[is_common] = anchors[is_common].view(np.int64)
    if (is_ubiquitous := anchor_counts > routing.ubiquitous).any():
        routes[is_ubiquitous] = hash_ngrams(words.hashes(), range(window))[
            is_ubiquitous
        ].view(np.int64)
    doc_ids = documents["doc_id"].to_numpy()
    routes[is_duplicate] = doc_ids[words.text_of[is_duplicate]]

    runs = run_bounds(routes, is_duplicate, anchor_counts > 1)
    is_candidate = anchor_counts[runs[:-1]] > 1
    starts = runs[:-1][is_candidate]
    stops = runs[1:][is_candidate] + window - 1
    doc_indices = words.text_of[starts]
    return {
        "route": routes[starts],
        "doc_id": doc_ids[doc_indices],
        "start": starts - words.bounds[doc_indices],
        "end": stops - words.bounds[doc_indices],
        "text": pc.if_else(is_duplicate[starts], None, words.passages(starts, stops)),
    }


def _match_shards(batches: Batches, window: int, index_bytes: int) -> Iterator[Columns]:
    """Shard sorted passages and yield duplicate intervals. The last route's passages with unseen text carry over."""
    carryover = []
    for chunk in split_batches(batches, size=index_bytes):
        yield columns_of(chunk.filter(chunk["text"].is_null()))
        shard = pa.Table.from_batches(
            [*carryover, chunk.filter(chunk["text"].is_valid())]
        )
        if not len(shard):
            continue
        routes, doc_ids, starts, stops = (
            shard[name].to_numpy() for name in ("route", "doc_id", "start", "end")
        )
        passage_indices, match_starts, match_ends = _find_repeats(shard["text"], window)
        intervals = {
            "doc_id": doc_ids[passage_indices],
            "start": starts[passage_indices] + match_starts,
            "end": starts[passage_indices] + match_ends,
        }
        is_new = passage_indices >= sum(map(len, carryover))
        yield {name: values[is_new] for name, values in intervals.items()}
        carryover_mask = routes == routes[-1]
        carryover_mask[
            passage_indices[
                match_ends - match_starts == (stops - starts)[passage_indices]
            ]
        ] = False
        carryover = shard.filter(carryover_mask).to_batches()


def _find_repeats(
    passages: Texts, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the passage index and start and end word offsets of each run of windows seen earlier in ``passages``."""
    words = Words(passages)
    token_ids = np.insert(
        words.to_arrow().dictionary_encode().indices.to_numpy() + 1,
        words.bounds[1:],
        SEPARATOR,
    )
    bounds = lengths_to_bounds(words.counts + 1)
    _, first_occurrences = np.unique(
        to_contiguous_array(passages).dictionary_encode().indices, return_index=True
    )
    indexed_positions = concat_ranges(
        bounds[first_occurrences], words.counts[first_occurrences] + 1
    )

    match_lengths, match_positions = FmIndex(
        token_ids[indexed_positions], window
    ).matching_statistics(token_ids)
    starts, stops = find_true_runs(
        (match_lengths == window)
        & (indexed_positions[match_positions] < np.arange(len(token_ids)))
    )
    passage_indices = np.searchsorted(bounds, starts, "right") - 1
    return (
        passage_indices,
        starts - bounds[passage_indices],
        stops - bounds[passage_indices] + window - 1,
    )


def _remove_intervals(documents: pa.Table, intervals: pa.Table) -> Columns:
    words = Words(documents["text"])
    doc_offsets = words.bounds[
        np.searchsorted(documents["doc_id"].to_numpy(), intervals["doc_id"].to_numpy())
    ]
    starts, ends = (
        doc_offsets + intervals[name].to_numpy() for name in ("start", "end")
    )
    coverage_deltas = np.bincount(starts, minlength=len(words) + 1) - np.bincount(
        ends, minlength=len(words) + 1
    )
    is_removed = np.cumsum(coverage_deltas)[:-1] > 0

    runs = run_bounds(is_removed, words.text_of)
    run_starts = runs[:-1][is_removed[runs[:-1]]]
    run_stops = runs[1:][is_removed[runs[:-1]]]
    doc_offsets = words.bounds[words.text_of[run_starts]]
    removed = pa.StructArray.from_arrays(
        [run_starts - doc_offsets, run_stops - doc_offsets], ["start", "end"]
    )
    retained_bounds = lengths_to_bounds(~is_removed)[words.bounds]
    return {
        "doc_id": documents["doc_id"],
        "n_words": words.counts,
        "n_removed": words.counts - np.diff(retained_bounds),
        "removed": to_list_array(removed, np.searchsorted(run_starts, words.bounds)),
        "text": pc.binary_join(
            to_list_array(words.to_arrow().filter(~is_removed), retained_bounds), b" "
        ),
    }

"""Merge the sorted capture lists of many archives into one index without re-sorting.

Splitters sampled from the sorted runs partition the key space into ranges of roughly equal size. Each run is split at
these boundaries, the segments are shuffled by range, and a loser tree merges them. A splitter is a full sort key,
including the record's file and offset, so a hot URL with many captures is spread over several ranges.
"""

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayline.llm.support.arrays import run_bounds
from quayline.llm.support.tasks import (
    Batches,
    Columns,
    columns_of,
    to_contiguous_array,
    to_list_array,
    map_batches,
    map_groups,
)
from quayline.session import shuffle_partitions

CAPTURE_SCHEMA = (
    "url_key string, timestamp string, page_id bigint, file string, offset bigint, length bigint, "
    "record_type string, payload_digest string"
)
SORT_KEY = ["url_key", "timestamp", "page_id", "file", "offset"]

# The maximum number of splitters (capped because they are broadcast) and the number of sampled keys per splitter.
MAX_RANGES = 2**17
KEYS_PER_SPLITTER = 16


def merge_runs(runs_df: DataFrame, captures_per_range: int = 100_000) -> DataFrame:
    """Merge ``CAPTURE_SCHEMA`` rows that are stored as sorted runs.

    Returns:
        The captures with ``key_range`` and ``rank``. Ordering by these two is equivalent to ordering by ``SORT_KEY``.
    """
    splitters = runs_df.sparkSession.sparkContext.broadcast(
        _sample_splitters(runs_df, captures_per_range)
    )
    split_runs = partial(_split_runs, splitters=splitters)
    segments_df = map_batches(
        runs_df, split_runs, f"key_range int, captures array<struct<{CAPTURE_SCHEMA}>>"
    )
    return map_groups(
        segments_df,
        ["key_range"],
        _merge_range,
        f"key_range int, rank bigint, {CAPTURE_SCHEMA}",
    )


def loser_tree_merge[T](runs: Sequence[Iterable[T]]) -> Iterator[T]:
    """Merge k sorted runs with a loser tree, using one comparison per level, or about log2(k) per item.

    Each internal node stores the run that lost its comparison. When the winner is replaced by the next item of its
    run, that item is only compared with the losers on its path to the root.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)

    def precedes(run_a: int, run_b: int) -> bool:
        return heads[run_a] is not None and (
            heads[run_b] is None or heads[run_a] < heads[run_b]
        )

    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if precedes(right, left) else (left, right)
        )

    winner = winners[1] if num_runs else None
    while winner is not None and heads[winner] is not None:
        yield heads[winner]
        heads[winner], node = next(iterators[winner], None), num_runs + winner
        while node := node // 2:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner


def _sample_splitters(runs_df: DataFrame, captures_per_range: int) -> list[tuple]:
    row_count = runs_df.count()
    num_ranges = min(
        max(
            math.ceil(row_count / captures_per_range),
            shuffle_partitions(runs_df.sparkSession),
        ),
        MAX_RANGES,
    )
    stride = max(math.ceil(row_count / num_ranges / KEYS_PER_SPLITTER), 1)
    sample_df = runs_df.select(*SORT_KEY).filter(
        F.xxhash64("file", "offset") % stride == 0
    )
    numbered_df = sample_df.withColumn(
        "number", F.row_number().over(Window.orderBy(*SORT_KEY))
    )
    splitters_df = numbered_df.filter(F.col("number") % KEYS_PER_SPLITTER == 0).select(
        *SORT_KEY
    )
    return sorted(tuple(key) for key in splitters_df.take(num_ranges))


def _keys(captures: pa.RecordBatch) -> list[tuple]:
    """Return the sort key of each capture with its row index appended."""
    columns = [
        captures[name].to_numpy(zero_copy_only=False).tolist() for name in SORT_KEY
    ]
    return list(zip(*columns, range(len(captures)), strict=True))


def _split_runs(batches: Batches, splitters: Broadcast) -> Iterator[Columns]:
    """Split batches into sorted segments at each splitter and wherever a decreasing key marks a new run."""
    for batch in batches:
        keys = _keys(batch)
        key_ranges = np.array([bisect_right(splitters.value, key) for key in keys])
        bounds = run_bounds(
            key_ranges,
            np.cumsum(
                [0, *(next_key < prev_key for prev_key, next_key in pairwise(keys))]
            ),
        )
        yield {
            "key_range": key_ranges[bounds[:-1]],
            "captures": to_list_array(batch.to_struct_array(), bounds),
        }


def _merge_range(segments: pa.Table) -> Columns:
    capture_lists = to_contiguous_array(segments["captures"])
    captures = pa.RecordBatch.from_struct_array(capture_lists.values)
    keys = _keys(captures)
    merged_keys = loser_tree_merge(
        [
            keys[start:stop]
            for start, stop in pairwise(capture_lists.offsets.to_pylist())
        ]
    )
    sorted_captures = captures.take([key[-1] for key in merged_keys])
    key_range = np.full(len(sorted_captures), segments["key_range"][0].as_py())
    return {
        "key_range": key_range,
        "rank": np.arange(len(sorted_captures)),
        **columns_of(sorted_captures),
    }

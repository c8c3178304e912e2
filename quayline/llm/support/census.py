"""Distributed hash counting to find which of a document's hashes occur elsewhere in the corpus.

Documents are hash-partitioned by id into shards of a few megabytes. Each shard pre-aggregates its hash counts and
shuffles them, packed into arrays, to buckets determined by the hash. Each bucket sums the partial counts and returns
only the hashes that occur more than once. Every hash is counted, yet even one that appears in every document is
shuffled only once per shard. The arrays get shorter as the corpus grows; beyond a few terabytes this degrades to one
row per hash, as in a plain aggregation.

Within a bucket, hashes are identified by a 32-bit fingerprint (tag), so about one in ten thousand collides with
another. Collisions never cause undercounting, and equal hashes always get the same result.
"""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.llm.support.arrays import segment_ids, run_bounds
from quayline.llm.support.documents import texts
from quayline.llm.support.tasks import Columns, map_cogroups, map_groups, pack, unpack
from quayline.session import shuffle_partitions

SHARD_BYTES = 2**22

# Per-document overhead added to the text size when sizing shards.
ROW_BYTES = 64

# Returns the hashes of a shard's documents and, for each hash, a small integer giving its location in the shard.
HashFunction = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


class ShardedCorpus:
    """Documents partitioned into shards of bounded size. All steps of a query reuse a single shuffle of the texts.

    Rows with a null ``doc_id`` are dropped. For duplicate ids, the lexicographically greatest text is kept.
    """

    def __init__(self, documents: DataFrame, shard_bytes: int = SHARD_BYTES) -> None:
        texts_df = texts(documents).where("doc_id IS NOT NULL")
        total_bytes = (
            texts_df.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 1
        )
        self._buckets = math.ceil(total_bytes / shard_bytes)
        self._shards = max(self._buckets, shuffle_partitions(documents.sparkSession))
        self._rows = self._with_shard(texts_df)

    def map_with_counts(
        self,
        hash_func: HashFunction,
        func: Callable[[pa.Table, "Counts"], Columns],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each shard's documents, sorted by id, and the corpus-wide counts of their hashes."""
        num_buckets = self._buckets
        counts_schema = (
            "shard bigint, bucket bigint, tags binary, counts binary, places binary"
        )
        partial_counts = map_groups(
            self._rows,
            ["shard"],
            lambda shard: _count_shard_hashes(
                _deduplicate_by_doc_id(shard), hash_func, num_buckets
            ),
            counts_schema,
        )
        global_counts = map_groups(
            partial_counts, ["bucket"], _merge_hash_counts, counts_schema
        )
        return map_cogroups(
            self._rows,
            global_counts,
            "shard",
            lambda shard, counts: func(
                _deduplicate_by_doc_id(shard), Counts(counts, num_buckets)
            ),
            schema,
        )

    def map_with(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each shard's documents, sorted by id, and ``other_df`` co-partitioned by ``doc_id``."""
        other_df = self._with_shard(other_df)
        return map_cogroups(
            self._rows,
            other_df,
            "shard",
            lambda shard, other_rows: func(_deduplicate_by_doc_id(shard), other_rows),
            schema,
        )

    def _with_shard(self, df: DataFrame) -> DataFrame:
        return df.select(
            F.pmod(F.xxhash64("doc_id"), F.lit(self._shards)).alias("shard"), "*"
        )


class Counts:
    """Lookup table of corpus-wide counts for the hashes in one shard."""

    def __init__(self, global_counts: pa.Table, num_buckets: int) -> None:
        tags, bounds = unpack(global_counts["tags"], np.uint32)
        self._buckets = num_buckets
        self._keys = pd.Index(
            global_counts["bucket"].to_numpy()[segment_ids(bounds)] << 32 | tags
        )
        self._counts = np.append(unpack(global_counts["counts"], np.uint32)[0], 1)
        self._homes = np.append(unpack(global_counts["places"], np.int64)[0], -1)

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's count and encoded first-occurrence location. The location is -1 for unique hashes.

        Most hashes of a duplicated passage share a location, so callers can route the whole passage to one partition.
        """
        indices = self._keys.get_indexer(_keys(hashes, self._buckets))
        return self._counts[indices], self._homes[indices]


def _deduplicate_by_doc_id(table: pa.Table) -> pa.Table:
    order = pc.sort_indices(
        table, [("doc_id", "ascending"), ("text", "descending")]
    ).to_numpy()
    return table.take(order[run_bounds(table["doc_id"].to_numpy()[order])[:-1]])


def _keys(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each hash to a key with the bucket in the upper 32 bits and the tag in the lower 32 bits."""
    return (hashes % np.uint64(num_buckets << 32)).view(np.int64)


def _count_shard_hashes(
    shard: pa.Table, hash_func: HashFunction, num_buckets: int
) -> Columns:
    hashes, locations = hash_func(shard)
    keys = _keys(hashes, num_buckets)
    order = np.argsort(keys)
    runs = run_bounds(keys[order])
    keys = keys[order[runs[:-1]]]
    bounds = run_bounds(keys >> 32)
    return {
        "shard": np.full(len(bounds) - 1, shard["shard"][0].as_py()),
        "bucket": keys[bounds[:-1]] >> 32,
        "tags": pack(keys.astype(np.uint32), bounds),
        "counts": pack(_saturating_cast(np.diff(runs), np.uint16), bounds),
        "places": pack(
            np.minimum.reduceat(locations.astype(np.uint16)[order], runs[:-1]), bounds
        ),
    }


def _merge_hash_counts(tallies: pa.Table) -> Columns:
    tags, bounds = unpack(tallies["tags"], np.uint32)
    unique_tags, tag_indices = np.unique(tags, return_inverse=True)
    counts = np.bincount(tag_indices, unpack(tallies["counts"], np.uint16)[0])
    locations = (
        tallies["shard"].to_numpy()[segment_ids(bounds)] << 16
        | unpack(tallies["places"], np.uint16)[0]
    )
    first_locations = np.full(len(unique_tags), np.iinfo(np.int64).max)
    np.minimum.at(first_locations, tag_indices, locations)
    duplicate_indices = np.flatnonzero(counts[tag_indices] > 1)
    bounds = np.searchsorted(duplicate_indices, bounds)
    return {
        "shard": tallies["shard"],
        "bucket": tallies["bucket"],
        "tags": pack(tags[duplicate_indices], bounds),
        "counts": pack(
            _saturating_cast(counts[tag_indices[duplicate_indices]], np.uint32), bounds
        ),
        "places": pack(first_locations[tag_indices[duplicate_indices]], bounds),
    }


def _saturating_cast(counts: np.ndarray, dtype: type) -> np.ndarray:
    return np.minimum(counts, np.iinfo(dtype).max).astype(dtype)

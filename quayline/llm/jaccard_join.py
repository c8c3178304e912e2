"""Exact Jaccard similarity self-join of documents on word shingles, using parity sketches.

1. Split each document's sketch into segments, per size band, and count segment frequencies across the corpus.
2. If a match may differ by d shingles, keep the document's d + 1 rarest segments. By the pigeonhole principle, similar
   documents share at least one. Most documents keep only unique segments and need no further processing.
3. Assign documents to candidate groups by those segments. Segments first seen in the same document map to one group,
   so near-duplicates are compared a few times rather than once per segment. Identical sets use one representative.
4. Split large groups into tiles of bounded size. Within a tile, prune most pairs by sketch Hamming distance and verify
   the rest on their shingles. Each tile emits one row per linked document, never the pairs.
5. Compare a large group against just one of its blocks first. Documents that join that block's largest component are
   marked ``is_settled`` and never compared with each other, so a huge near-duplicate cluster takes linear time. The
   remaining documents are compared with the whole group.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayline.execution import materialize
from quayline.functions.columns import alias_columns
from quayline.llm.parity_sketch import (
    BAND_UPPER_BOUNDS,
    ShingleSets,
    split_into_segments,
    max_symmetric_difference,
)
from quayline.llm.support.arrays import lengths_to_bounds, concat_ranges, run_bounds
from quayline.llm.support.census import SHARD_BYTES, Counts, ShardedCorpus
from quayline.llm.support.components import (
    LINK_SUMMARY_SCHEMA,
    LinkSummary,
    label_members,
)
from quayline.llm.support.tasks import Columns, to_list_array, map_groups, flatten_lists
from quayline.operators.joins import lookup_join
from quayline.session import shuffle_partitions

# Approximate cap on the number of shingles on each side of a tile, regardless of document length.
BLOCK_SHINGLES = 2**19

# The first pass compares all documents with one block, which only needs to be large enough to represent its group.
FIRST_BLOCK_DOCUMENTS = 64

# A group id encodes the segment's home (the document it was first seen in) and its size band.
NUM_BANDS = len(BAND_UPPER_BOUNDS)

TILE_KEY = ["group", "low", "high"]


def find_jaccard_components(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    count_links: bool = False,
    block_documents: int = 384,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Find connected components of documents linked by shingle Jaccard similarity >= ``threshold``, with full recall.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text shorter than a shingle forms a single shingle.
    Null or blank texts have no shingles or links, and long texts are never truncated. Rows with a null id are dropped,
    and duplicate ids keep the maximum text. Other columns are ignored, and empty input gives an empty result.
    ``block_documents`` and ``shard_bytes`` only affect task size.

    Returns:
        One row per document with ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum id in its component).
        ``count_links`` adds ``n_links``, the number of other documents it is similar to, which requires also comparing
        documents already known to be connected.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle has at least one word"
        )
    match_params = {
        "width": shingle_words,
        "threshold": Fraction(threshold).limit_denominator(10**6),
    }
    profiles = materialize(
        ShardedCorpus(documents, shard_bytes).map_with_counts(
            partial(_compute_segment_hashes, **match_params),
            partial(_choose_groups, **match_params),
            "doc_id bigint, n_shingles bigint, digest binary, groups array<bigint>, text string",
        )
    )
    candidates = profiles.where("digest IS NOT NULL")
    nodes = materialize(
        candidates.groupBy("digest", "groups").agg(
            *alias_columns(node="min(doc_id)", copies="count(*)")
        )
    )

    def compare_blocks(seats: DataFrame) -> DataFrame:
        process_tile = partial(
            _count_links if count_links else _find_tile_components, **match_params
        )
        schema = (
            LINK_SUMMARY_SCHEMA
            if count_links
            else f"{LINK_SUMMARY_SCHEMA}, group bigint, is_settled boolean"
        )
        return materialize(
            map_groups(
                _assign_tiles(seats, nodes, candidates), TILE_KEY, process_tile, schema
            )
        )

    members = nodes.select(
        "node", *alias_columns(group="explode(groups)", is_settled="false")
    )
    if count_links:
        summaries = compare_blocks(_assign_blocks(members, block_documents))
    else:
        assignments = _assign_blocks(
            members, min(block_documents, FIRST_BLOCK_DOCUMENTS)
        )
        summaries = compare_blocks(assignments.withColumn("open_blocks", F.lit(1)))
        remaining_members = summaries.where("is_settled IS NOT NULL").select(
            *members.columns
        )
        if not remaining_members.where("NOT is_settled").isEmpty():
            summaries = summaries.union(
                compare_blocks(_assign_blocks(remaining_members, block_documents))
            )
    labelled = label_members(
        profiles.select("doc_id", "n_shingles", "digest"), nodes, summaries, "doc_id"
    )
    return labelled if count_links else labelled.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep the lowest-id document in each component from :func:`find_jaccard_components`, preserving all columns.

    Documents with no words are all kept. Duplicate ids keep one row with the maximum text, and null ids are dropped.
    """
    canonical_ids = (
        find_jaccard_components(documents, threshold, shingle_words)
        .where("doc_id = component_id")
        .select("doc_id")
    )
    rows = documents.select(
        *alias_columns(doc_id="bigint(doc_id)"), F.struct("*").alias("row")
    )
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("row.text")))
    return (
        rows.join(canonical_ids, "doc_id", "left_semi")
        .withColumn("rank", rank)
        .where("rank = 1")
        .select("row.*")
    )


def _compute_segment_hashes(
    documents: pa.Table, width: int, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    segments = split_into_segments(ShingleSets(documents["text"], width), threshold)
    return segments.hashes, segments.set_of[segments.sketch_of]


def _choose_groups(
    documents: pa.Table, counts: Counts, width: int, threshold: Fraction
) -> Columns:
    """Select each document's candidate groups. If it has none, its digest and text are unused and set to null."""
    shingle_sets = ShingleSets(documents["text"], width)
    segments = split_into_segments(shingle_sets, threshold)
    frequencies, home_docs = counts.look_up(segments.hashes)
    num_sketches = len(segments.slack)
    num_required = (
        segments.slack
        + 1
        - np.bincount(segments.sketch_of[frequencies == 1], minlength=num_sketches)
    )
    shared_idx = np.flatnonzero(
        (frequencies > 1) & (num_required[segments.sketch_of] > 0)
    )
    shared_idx = shared_idx[
        np.lexsort(
            (
                home_docs[shared_idx],
                frequencies[shared_idx],
                segments.sketch_of[shared_idx],
            )
        )
    ]
    num_available = np.bincount(segments.sketch_of[shared_idx], minlength=num_sketches)
    selected_idx = shared_idx[
        concat_ranges(
            lengths_to_bounds(num_available)[:-1],
            np.clip(num_required, 0, num_available),
        )
    ]
    # The rare sketches with too few non-empty segments may match only on an empty one, so group them under home -1.
    sparse_sketches = np.flatnonzero(num_required > num_available)
    sketch_idx = np.append(segments.sketch_of[selected_idx], sparse_sketches)
    groups = (
        np.append(home_docs[selected_idx], np.full(len(sparse_sketches), -1))
        * NUM_BANDS
        + segments.band[sketch_idx]
    )

    order = np.lexsort((groups, segments.set_of[sketch_idx]))
    groups = groups[order]
    doc_idx = segments.set_of[sketch_idx][order]
    run_starts = run_bounds(groups, doc_idx)[:-1]
    bounds = np.searchsorted(doc_idx[run_starts], np.arange(len(documents) + 1))
    has_groups = np.diff(bounds) > 0
    return {
        "doc_id": documents["doc_id"],
        "n_shingles": shingle_sets.sizes,
        "digest": [
            shingle_sets.digest(i) if is_candidate else None
            for i, is_candidate in enumerate(has_groups)
        ],
        "groups": to_list_array(groups[run_starts], bounds),
        "text": pc.if_else(has_groups, documents["text"], None),
    }


def _assign_blocks(members: DataFrame, block_documents: int) -> DataFrame:
    """Hash each member into a ``block`` of its group. The first ``open_blocks`` blocks hold the unsettled members."""
    capacities = F.lit(
        np.clip(BLOCK_SHINGLES // BAND_UPPER_BOUNDS, 1, block_documents).tolist()
    )
    capacity = F.get(capacities, F.pmod("group", F.lit(NUM_BANDS)).cast("int"))
    unsettled_blocks, settled_blocks = (
        F.ceil(F.count_if(F.col("is_settled") == state) / capacity)
        for state in (False, True)
    )
    groups = members.groupBy("group").agg(
        *alias_columns(
            open_blocks=unsettled_blocks,
            blocks=unsettled_blocks + settled_blocks,
            size="count(*)",
        )
    )
    member_hash = "xxhash64(node, group, blocks)"
    block_id = f"if(is_settled, open_blocks + pmod({member_hash}, blocks - open_blocks), pmod({member_hash}, open_blocks))"
    active_members = lookup_join(
        members,
        groups.where("size > 1 AND open_blocks > 0"),
        ["group"],
        "inner",
        key_source=members,
    )
    return active_members.withColumn("block", F.expr(block_id))


def _assign_tiles(seats: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Join block assignments to their text and replicate them per block pair, skipping pairs of two settled blocks."""
    assignment = "if(group IS NULL, NULL, struct(group, block, blocks, open_blocks))"
    return (
        seats.unionByName(nodes.select("node", "copies"), allowMissingColumns=True)
        .groupBy("node")
        .agg(*alias_columns(copies="max(copies)", seats=f"collect_list({assignment})"))
        .join(texts.select(F.col("doc_id").alias("node"), "text"), "node")
        .select(
            "node",
            "copies",
            "text",
            *alias_columns(groups="seats.group"),
            F.inline("seats"),
        )
        .select(
            "*",
            *alias_columns(
                other="explode(sequence(0, if(block < open_blocks, blocks, open_blocks) - 1))"
            ),
        )
        .select(
            "*",
            *alias_columns(low="least(block, other)", high="greatest(block, other)"),
        )
        .repartition(shuffle_partitions(seats.sparkSession), *TILE_KEY)
    )


class _Tile:
    """Documents from one block or a pair of blocks, addressed by row index."""

    def __init__(self, rows: pa.Table, width: int, threshold: Fraction) -> None:
        self.group, low, high = (rows[name][0].as_py() for name in TILE_KEY)
        self.left, self.right = (
            np.flatnonzero(rows["block"].to_numpy() == block) for block in (low, high)
        )
        self.is_diagonal = low == high
        self.links = LinkSummary(rows["node"].to_numpy(), rows["copies"].to_numpy())
        self._sets = ShingleSets(rows["text"], width)
        self._threshold = threshold
        self._sketches = self._sets.folded_sketches()
        self._shingles, unique_hashes = pd.factorize(self._sets.hashes)
        self._holder = np.full(len(unique_hashes), -1, np.int32)

    def pairs(self, within_left: bool) -> Iterator[tuple[int, np.ndarray]]:
        """Pair each left document with the earlier ones if ``within_left``, else each right one with the left block."""
        if within_left:
            return (
                (doc_idx, self.left[:i]) for i, doc_idx in enumerate(self.left) if i
            )
        return ((doc_idx, self.left) for doc_idx in self.right)

    def plausible(self, doc_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that pass the Hamming distance filter, most likely match first."""
        distances = np.bitwise_count(
            self._sketches[candidates] ^ self._sketches[doc_idx]
        ).sum(axis=1, dtype=np.int64)
        excess = distances - max_symmetric_difference(
            self._sets.sizes[doc_idx] + self._sets.sizes[candidates], self._threshold
        )
        return candidates[excess <= 0][np.argsort(excess[excess <= 0])]

    def verify(self, doc_idx: int, candidates: np.ndarray) -> None:
        """Record a link to each candidate whose exact Jaccard similarity meets the threshold."""
        if not len(candidates):
            return
        bounds = self._sets.bounds
        sizes = self._sets.sizes[candidates]
        self._holder[self._shingles[bounds[doc_idx] : bounds[doc_idx + 1]]] = doc_idx
        is_shared = (
            self._holder[self._shingles[concat_ranges(bounds[candidates], sizes)]]
            == doc_idx
        )
        intersection_sizes = np.add.reduceat(is_shared, lengths_to_bounds(sizes)[:-1])
        total_sizes = self._sets.sizes[doc_idx] + sizes
        matches = candidates[
            total_sizes - 2 * intersection_sizes
            <= max_symmetric_difference(total_sizes, self._threshold)
        ]
        self.links.add(np.full(len(matches), doc_idx), matches)

    def connect(self, within_left: bool) -> None:
        """Verify each document's best candidate, then only those not yet connected to it (usually none)."""
        for doc_idx, candidates in self.pairs(within_left):
            candidates = self.plausible(doc_idx, candidates)
            self.verify(doc_idx, candidates[:1])
            self.verify(
                doc_idx,
                candidates[1:][
                    self.links.roots(candidates[1:]) != self.links.roots(doc_idx)
                ],
            )


def _find_tile_components(rows: pa.Table, width: int, threshold: Fraction) -> Columns:
    """Find each document's root in the tile. Mark right-block documents in the left's largest component as settled."""
    tile = _Tile(rows, width, threshold)
    is_settled = np.full(len(rows), None)
    tile.connect(within_left=True)
    if not tile.is_diagonal:
        is_settled[tile.right] = False
        if len(tile.left):
            _, first_indices, component_sizes = np.unique(
                tile.links.roots(tile.left), return_index=True, return_counts=True
            )
            largest_component_doc = tile.left[first_indices[component_sizes.argmax()]]
            tile.connect(within_left=False)
            is_settled[tile.right] = tile.links.roots(tile.right) == tile.links.roots(
                largest_component_doc
            )
    return {
        "node": rows["node"],
        "root": tile.links.roots(np.arange(len(rows))),
        "links": pa.nulls(len(rows)),
        "group": rows["group"],
        "is_settled": is_settled,
    }


def _count_links(rows: pa.Table, width: int, threshold: Fraction) -> Columns:
    """Count all links within one block or between two. Each pair is counted only in its lowest shared group."""
    tile = _Tile(rows, width, threshold)
    shares_earlier_group = _share_earlier_group(rows["groups"], tile.group)
    for doc_idx, candidates in tile.pairs(within_left=tile.is_diagonal):
        tile.verify(
            doc_idx,
            tile.plausible(
                doc_idx, candidates[~shares_earlier_group[doc_idx, candidates]]
            ),
        )
    return tile.links.rows()


def _share_earlier_group(groups: pa.ChunkedArray, group: int) -> np.ndarray:
    """Return a boolean matrix marking the tile's document pairs that share a group id below ``group``."""
    group_ids, doc_idx = flatten_lists(groups)
    is_earlier = group_ids < group
    group_idx, earlier_groups = pd.factorize(group_ids[is_earlier])
    membership = np.zeros((len(groups), len(earlier_groups)), np.float32)
    membership[doc_idx[is_earlier], group_idx] = 1
    return membership @ membership.T > 0

"""Benchmark contamination detection using spaced seeds, tolerant of word substitutions.

A mask such as ``1101001011`` hashes the words at its 1 positions and skips those at its 0 positions. A substitution
changes every contiguous n-gram containing the word, but only some spaced seeds (Ma, Tromp and Li, 2002). Document seeds
are joined to benchmark seeds, and each hit gives a candidate alignment that is verified word by word.

A size-capped Bloom filter of the benchmark seeds discards nearly all corpus seeds before the join.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.execution import materialize
from quayline.functions.columns import alias_columns
from quayline.llm.support.arrays import lengths_to_bounds, mix64
from quayline.llm.support.documents import (
    text_hash,
    text_or_empty,
    texts,
    exclude_documents,
)
from quayline.llm.support.tasks import (
    Batches,
    Columns,
    to_list_array,
    map_batches,
    map_texts,
)
from quayline.llm.support.words import Words, hash_ngrams
from quayline.operators.joins import lookup_join

FILTER_BITS_PER_SEED = 256
MAX_FILTER_BITS = 2**28
FILTER_PROBES = 4

# The Bloom filter is built in slices, each the size of one Spark bitmap.
SLICE_BITS = 2**15

SHORT_ITEM_MASKS = (
    "10011111",
    "11111001",
    "111001011",
    "101101101",
    "111010101",
    "110111001",
    "101011011",
)

SEEDED_SCHEMA = "words array<bigint>, seeds array<struct<seed bigint, position int>>"


@dataclass(frozen=True)
class OverlapRule:
    """Overlap criteria: at least ``matches`` matching words in a window of ``window`` aligned words.

    Items shorter than the window require the same match ratio, rounded up: 7 of 8, or 10 of 13. Items with fewer than
    ``shortest_item`` words may be common phrases, so they only match texts consisting of exactly the same words.

    With up to 4 substitutions in 17 words, at least one of the default ``masks`` still matches. ``short_masks`` extends
    this to shorter items, so there are no false negatives. Other thresholds need their own masks for that guarantee.
    """

    window: int = 17
    matches: int = 13
    shortest_item: int = 8
    masks: Sequence[str] = ("1110111", "110100111", "1101001011", "1101000000111")
    short_masks: Sequence[str] = SHORT_ITEM_MASKS


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Find overlaps between each document's full text and the ``benchmark`` items (``item_id``, ``text``).

    Matching ignores case, punctuation and typography (e.g. curly quotes, ligatures, soft hyphens), and treats each
    Chinese character as a word. Null or empty texts on either side never match. The output has one row per row of
    ``documents``, including duplicates and null ids; benchmark items are deduplicated. Other columns are ignored, and
    either input may be empty.

    Returns:
        ``doc_id``, ``text_hash``, ``contaminated`` and ``overlaps``. Each overlap is one alignment with an item: the
        word offsets of the match (``start`` inclusive, ``end`` exclusive), ``item_id`` and ``matched_words``.
    """
    items = benchmark.select(
        *alias_columns(item_id="bigint(item_id)", text=text_or_empty())
    ).distinct()
    items = map_texts(
        items.withColumn("item", F.xxhash64("item_id", "text")),
        partial(_extract_item_seeds, rule=rule),
        f"item bigint, item_id bigint, {SEEDED_SCHEMA}",
    )
    items = materialize(items)
    if items.filter(
        F.size("words").between(rule.shortest_item, rule.window - 1)
    ).isEmpty():
        rule = replace(rule, short_masks=())
    item_seeds = items.select("item", F.inline("seeds")).withColumnRenamed(
        "position", "item_position"
    )
    seed_filter = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds.select("seed"))
    )

    scanned_docs = map_texts(
        texts(documents, text_hash()),
        partial(_extract_candidate_seeds, rule=rule, seed_filter=seed_filter),
        f"doc_id bigint, text_hash bigint, {SEEDED_SCHEMA}",
    )
    scanned_docs = materialize(scanned_docs)
    candidates = (
        scanned_docs.filter("size(seeds) > 0")
        .drop("doc_id")
        .dropDuplicates(["text_hash"])
    )
    alignments = (
        lookup_join(
            candidates.select("text_hash", F.inline("seeds")),
            item_seeds,
            ["seed"],
            "inner",
        )
        .select("text_hash", "item", *alias_columns(shift="position - item_position"))
        .distinct()
    )
    overlaps = (
        _verify_alignments(alignments, candidates, items, rule)
        .groupBy("text_hash")
        .agg(
            *alias_columns(
                overlaps="array_sort(collect_list(struct(start, end, item_id, matched_words)))"
            )
        )
    )
    doc_keys = scanned_docs.select("doc_id", "text_hash")
    return lookup_join(
        doc_keys, materialize(overlaps), ["text_hash"], key_source=doc_keys
    ).select(
        "doc_id",
        "text_hash",
        *alias_columns(
            contaminated="overlaps IS NOT NULL", overlaps="coalesce(overlaps, array())"
        ),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, preserving all columns."""
    return exclude_documents(
        documents, find_contamination(documents, benchmark, rule).filter("contaminated")
    )


def _verify_alignments(
    alignments: DataFrame, candidates: DataFrame, items: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return the alignments that satisfy ``rule``. ``shift`` is the document offset of the item's first word."""
    item_sizes = items.select("item", *alias_columns(item_size="size(words)"))
    excerpts = (
        lookup_join(alignments, item_sizes, ["item"], "inner")
        .join(candidates.select("text_hash", "words"), "text_hash")
        .withColumn(
            "words",
            F.expr("slice(words, greatest(shift, 0) + 1, item_size + least(shift, 0))"),
        )
    )
    match_positions = """filter(sequence(greatest(shift, 0), greatest(shift, 0) + size(words) - 1),
                      word -> words[word - greatest(shift, 0)] = item_words[word - shift])"""
    scaled_matches = f"int((least(item_size, {rule.window}) * {rule.matches} + {rule.window - 1}) div {rule.window})"
    min_matches = f"if(item_size < {rule.shortest_item}, item_size, {scaled_matches})"
    return (
        lookup_join(
            excerpts,
            items.select("item", "item_id", *alias_columns(item_words="words")),
            ["item"],
            "inner",
        )
        .select(
            "*",
            *alias_columns(
                equal=f"explode(array({match_positions}))", needed=min_matches
            ),
        )
        .filter(
            f"size(filter(equal, (word, rank) -> get(equal, rank + needed - 1) < word + {rule.window})) > 0"
        )
        .select(
            "*",
            *alias_columns(
                start="equal[0]",
                end="array_max(equal) + 1",
                matched_words="size(equal)",
            ),
        )
    )


def _extract_item_seeds(items: pa.RecordBatch, rule: OverlapRule) -> Columns:
    words = Words.normalized(items["text"])
    hashes = words.hashes()
    item_sizes = words.counts[words.text_of]
    is_long = item_sizes >= rule.shortest_item
    selected_seeds = []
    for masks, is_eligible in (
        (rule.masks, is_long),
        (rule.short_masks, is_long & (item_sizes < rule.window)),
    ):
        selected_seeds += [
            (seeds, np.flatnonzero(is_valid & is_eligible))
            for seeds, is_valid in _generate_spaced_seeds(words, hashes, masks)
        ]
    seeds, is_valid = _compute_whole_text_seeds(words, hashes, rule)
    return _build_seed_columns(
        words, hashes, [*selected_seeds, (seeds, np.flatnonzero(is_valid))]
    )


def _extract_candidate_seeds(
    documents: pa.RecordBatch, rule: OverlapRule, seed_filter: Broadcast
) -> Columns:
    words = Words.normalized(documents["text"])
    bits = seed_filter.value
    hashes, selected_seeds = words.hashes(), []
    spaced_seeds = _generate_spaced_seeds(
        words, hashes, [*rule.masks, *rule.short_masks]
    )
    for seeds, is_valid in chain(
        spaced_seeds, [_compute_whole_text_seeds(words, hashes, rule)]
    ):
        positions = np.flatnonzero(is_valid & _is_set(bits, seeds))
        probes = seeds[positions]
        for _ in range(1, FILTER_PROBES):
            probes = mix64(probes)
            is_hit = _is_set(bits, probes)
            positions = positions[is_hit]
            probes = probes[is_hit]
        selected_seeds.append((seeds, positions))
    return _build_seed_columns(words, hashes, selected_seeds)


def _generate_spaced_seeds(
    words: Words, hashes: np.ndarray, masks: Sequence[str]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask, yield the seed at every word position and whether the mask fits within that word's text."""
    for mask in masks:
        yield hash_ngrams(
            hashes, [offset for offset, bit in enumerate(mask) if bit == "1"]
        ), words.room >= len(mask)


def _compute_whole_text_seeds(
    words: Words, hashes: np.ndarray, rule: OverlapRule
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text under ``shortest_item`` words into a seed at its first word. Return seeds and a validity mask."""
    short_texts = np.flatnonzero(
        (words.counts > 0) & (words.counts < rule.shortest_item)
    )
    starts = words.bounds[short_texts]
    word_counts = words.counts[short_texts]
    seeds = np.zeros_like(hashes)
    is_valid = np.zeros(len(hashes), bool)
    for offset in range(word_counts.max(initial=0)):
        active_starts = starts[word_counts > offset]
        seeds[active_starts] = mix64(
            seeds[active_starts] + hashes[active_starts + offset]
        )
    is_valid[starts] = True
    return seeds, is_valid


def _build_seed_columns(
    words: Words,
    hashes: np.ndarray,
    selected_seeds: list[tuple[np.ndarray, np.ndarray]],
) -> Columns:
    """Group the selected seeds by text, including word hashes only for texts with at least one seed."""
    positions = np.concatenate([positions for _, positions in selected_seeds])
    order = np.argsort(positions)
    seeds, positions = (
        np.concatenate([seeds[positions] for seeds, positions in selected_seeds])[
            order
        ],
        positions[order],
    )
    bounds = np.searchsorted(positions, words.bounds)
    positions -= np.repeat(words.bounds[:-1], np.diff(bounds))
    has_seeds = np.diff(bounds) > 0
    return {
        "words": to_list_array(
            hashes[np.repeat(has_seeds, words.counts)].view(np.int64),
            lengths_to_bounds(words.counts * has_seeds),
        ),
        "seeds": to_list_array(
            pa.StructArray.from_arrays(
                [seeds.view(np.int64), positions], ["seed", "position"]
            ),
            bounds,
        ),
    }


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a bit-packed Bloom filter. Hitting the size cap adds false positives but never false negatives."""
    num_bits = min(
        max(1 << (FILTER_BITS_PER_SEED * seeds.count()).bit_length(), SLICE_BITS),
        MAX_FILTER_BITS,
    )
    bit_positions = map_batches(
        seeds, partial(_compute_bloom_positions, size=num_bits), "bit bigint"
    )
    slices = bit_positions.groupBy(*alias_columns(slice=f"bit div {SLICE_BITS}")).agg(
        F.bitmap_construct_agg(F.col("bit") % SLICE_BITS)
    )
    bits = np.zeros((num_bits // SLICE_BITS, SLICE_BITS // 8), np.uint8)
    for slice_idx, bitmap in slices.collect():
        bits[slice_idx] = np.frombuffer(bitmap, np.uint8)
    return bits.ravel()


def _compute_bloom_positions(batches: Batches, size: int) -> Iterator[Columns]:
    for batch in batches:
        probes = batch["seed"].to_numpy().view(np.uint64)
        for _ in range(FILTER_PROBES):
            yield {"bit": probes.view(np.int64) & (size - 1)}
            probes = mix64(probes)


def _is_set(bits: np.ndarray, probes: np.ndarray) -> np.ndarray:
    byte = bits[probes.view(np.int64) >> 3 & (len(bits) - 1)]
    return (byte >> (probes.astype(np.uint8) & 7) & 1).view(bool)

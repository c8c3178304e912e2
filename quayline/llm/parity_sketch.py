"""Shingle sets and their parity sketches.

Every shingle flips one bit of a very long sketch. Shingles that two sets share cancel out, so the Hamming distance of
their sketches is at most the size of their symmetric difference. The full sketch is never materialized. Instead it is

- folded to a few bits per shingle, which preserves that bound, to prune candidate pairs cheaply, and
- split into segments, each identified by the XOR of its shingle hashes. If two sets differ in at most d shingles,
  they match on at least one of any d + 1 segments.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import xxhash

from quayline.llm.support.arrays import (
    lengths_to_bounds,
    segment_ids,
    concat_ranges,
    run_bounds,
    mix64,
)
from quayline.llm.support.words import ASCII_LOWER, Texts, Words, hash_ngrams

# Maximum set size per band. All sketches in a band are split into the same number of segments.
BAND_UPPER_BOUNDS = 4 ** np.arange(2, 17)

# A band gets this many segments per shingle in which its largest sets may differ, plus a fixed number of extras.
SEGMENTS_PER_DIFFERENCE = Fraction(3, 2)
SPARE_SEGMENTS = 64

FOLDED_BITS_PER_SHINGLE = 4


class ShingleSets:
    """The distinct shingles of each text, as sorted 64-bit hashes.

    A text with fewer than ``width`` words has a single shingle containing all of them; a text with no words has none.
    """

    def __init__(self, texts: Texts, width: int) -> None:
        words = Words(texts, ASCII_LOWER)
        word_hashes = words.hashes()
        ngrams = hash_ngrams(word_hashes, range(width))
        is_shingle = words.room >= width
        for start, stop in pairwise(words.bounds.tolist()):
            if stop - start >= width:
                ngrams[start : stop - width + 1].sort()
            elif stop > start:
                ngrams[start], is_shingle[start] = (
                    xxhash.xxh3_64_intdigest(word_hashes[start:stop]),
                    True,
                )
        ngrams = ngrams[is_shingle]
        text_ids = words.text_of[is_shingle]
        unique_idx = run_bounds(ngrams, text_ids)[:-1]
        self.hashes = ngrams[unique_idx]
        self.set_of = text_ids[unique_idx]
        self.bounds = np.searchsorted(self.set_of, np.arange(len(texts) + 1))
        self.sizes = np.diff(self.bounds)

    def digest(self, set_id: int) -> bytes:
        """Return a 128-bit fingerprint of the set at index ``set_id``."""
        return xxhash.xxh3_128_digest(
            self.hashes[self.bounds[set_id] : self.bounds[set_id + 1]]
        )

    def folded_sketches(self) -> np.ndarray:
        """Return the sketches folded to a common length, as one row of 64-bit words per set."""
        num_words = FOLDED_BITS_PER_SHINGLE * int(self.sizes.max()) // 64 + 1
        sketches = np.zeros(len(self.sizes) * num_words, np.uint64)
        word_idx = self.set_of * num_words + _hash_to_bucket(self.hashes, num_words)
        np.bitwise_xor.at(
            sketches, word_idx, np.uint64(1) << (self.hashes & np.uint64(63))
        )
        return sketches.reshape(-1, num_words)


@dataclass(frozen=True)
class Segments:
    """Segmented sketches for a batch of sets, one for each band in which a set can be part of a similar pair.

    A pair belongs to the band of its smaller set.

    Attributes:
        set_of, band, slack: Per sketch: its set index, its band, and the maximum symmetric difference of a match there.
        sketch_of, hashes: Per nonzero segment: its sketch index, and a hash of its band and content.
    """

    set_of: np.ndarray
    band: np.ndarray
    slack: np.ndarray
    sketch_of: np.ndarray
    hashes: np.ndarray


def split_into_segments(sets: ShingleSets, threshold: Fraction) -> Segments:
    """Build the segments used as blocking keys for sets with a Jaccard similarity of at least ``threshold``."""
    numerator, denominator = threshold.as_integer_ratio()
    min_band = np.searchsorted(
        BAND_UPPER_BOUNDS, -(-sets.sizes * numerator // denominator)
    )
    band_counts = (np.searchsorted(BAND_UPPER_BOUNDS, sets.sizes) - min_band + 1) * (
        sets.sizes > 0
    )
    set_ids = segment_ids(lengths_to_bounds(band_counts))
    band = concat_ranges(min_band, band_counts)
    sizes = sets.sizes[set_ids]
    max_match_size = np.where(
        sizes <= BAND_UPPER_BOUNDS[band],
        sizes * denominator // numerator,
        BAND_UPPER_BOUNDS[band],
    )

    segments_per_band = [
        math.ceil(SEGMENTS_PER_DIFFERENCE * max_size * (1 / threshold - 1))
        for max_size in BAND_UPPER_BOUNDS.tolist()
    ]
    segment_counts = np.array(segments_per_band)[band] + SPARE_SEGMENTS
    bounds = lengths_to_bounds(segment_counts)
    shingles = sets.hashes[concat_ranges(sets.bounds[set_ids], sizes)]
    segment_xors = np.zeros(bounds[-1], np.uint64)
    np.bitwise_xor.at(
        segment_xors,
        np.repeat(bounds[:-1], sizes)
        + _hash_to_bucket(shingles, np.repeat(segment_counts, sizes)),
        shingles,
    )
    nonzero_idx = np.flatnonzero(segment_xors)
    sketch_ids = segment_ids(np.searchsorted(nonzero_idx, bounds))
    hashes = mix64(segment_xors[nonzero_idx] + band[sketch_ids].astype(np.uint64))
    return Segments(
        set_ids,
        band,
        max_symmetric_difference(sizes + max_match_size, threshold),
        sketch_ids,
        hashes,
    )


def max_symmetric_difference(total_size: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the largest symmetric difference at which two sets with sizes summing to ``total_size`` meet ``threshold``."""
    numerator, denominator = threshold.as_integer_ratio()
    return total_size * (denominator - numerator) // (denominator + numerator)


def _hash_to_bucket(hashes: np.ndarray, num_buckets: np.ndarray | int) -> np.ndarray:
    """Map the high bits of each hash to a bucket index in ``[0, num_buckets)``."""
    return (hashes >> np.uint64(33)).view(np.int64) * num_buckets >> 31

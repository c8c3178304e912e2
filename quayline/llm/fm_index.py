"""A compressed full-text index (FM-index) over a single shard, with vectorized search.

The Burrows-Wheeler transform is stored in a wavelet tree (Ferragina and Manzini, 2000). Matching statistics are
computed by backward search, falling back to a shorter match on a mismatch (Ohlebusch, Gog and Kügel, 2010).
"""

import numpy as np

# Delimiter between texts. Never part of a match.
SEPARATOR = 0

# Symbols per lane. The query stream is split into lanes that are searched in lockstep.
LANE = 96

_LOW_BITS = np.array([2**count - 1 for count in range(64)], np.uint64)


class FmIndex:
    """Index for matches of up to ``depth`` symbols in a ``SEPARATOR``-terminated array of small integers.

    Suffixes are sorted by their first ``depth`` symbols only, which is sufficient for these matches. The index stores
    the first occurrence of each distinct substring of that length rather than the text or its full suffix array.
    """

    def __init__(self, text: np.ndarray, depth: int) -> None:
        suffix_array = _build_suffix_array(text, depth)
        self._size, self._depth = len(text), depth
        self._occurs = np.append(np.bincount(text) > 0, False)
        self._occurs[SEPARATOR] = False
        self._transform = WaveletTree(text[suffix_array - 1])
        self._shared = _build_lcp_array(text, suffix_array, depth)
        self._rightwards, self._leftwards = MinTree(self._shared), MinTree(
            self._shared[::-1]
        )
        is_first = self._shared[:-1] < depth
        self._firsts = BitVector(is_first)
        self._origins = suffix_array[is_first].astype(np.int32)

    def matching_statistics(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the length of the longest match starting at each position of ``stream``, capped at ``depth``.

        Returns the lengths and each match's first position in the indexed text, or -1 if it is shorter than ``depth``.
        """
        match_lengths = np.zeros(len(stream), np.int32)
        match_positions = np.full(len(stream), -1)
        lane_starts = np.arange(0, len(stream), LANE)
        cursors = np.minimum(lane_starts + LANE + self._depth - 1, len(stream)) - 1
        intervals = np.tile([[0], [self._size]], len(lane_starts))
        lengths = np.zeros(len(lane_starts), np.int64)
        while len(cursors):
            in_alphabet = self._occurs.take(stream[cursors], mode="clip")
            next_intervals = self._transform.sorted_position(stream[cursors], intervals)
            is_match = in_alphabet & (next_intervals[0] < next_intervals[1])
            lengths = np.where(
                is_match, lengths + 1, self._shared[intervals].max(axis=0) * in_alphabet
            )
            intervals = np.where(is_match, next_intervals, intervals)
            is_lane_match = is_match & (cursors < lane_starts + LANE)
            match_lengths[cursors[is_lane_match]] = lengths[is_lane_match]
            is_full_match = is_lane_match & (lengths == self._depth)
            match_positions[cursors[is_full_match]] = self._origins[
                self._firsts.rank(intervals[0, is_full_match])
            ]
            cursors = cursors - (is_match | ~in_alphabet)
            is_active = cursors >= lane_starts
            cursors = cursors[is_active]
            lane_starts = lane_starts[is_active]
            lengths = np.minimum(lengths[is_active], self._depth - 1)
            intervals = self._widen(intervals[:, is_active], lengths)
        return match_lengths, match_positions

    def _widen(self, intervals: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Expand each suffix array interval to cover all suffixes sharing its prefix of the given length."""
        intervals[:, lengths == 0] = [[0], [self._size]]
        expand_left, expand_right = self._shared[intervals] >= lengths
        intervals[0, expand_left] = self._size - self._leftwards.next_below(
            self._size - intervals[0, expand_left], lengths[expand_left]
        )
        intervals[1, expand_right] = self._rightwards.next_below(
            intervals[1, expand_right], lengths[expand_right]
        )
        return intervals


class BitVector:
    """Packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        self._words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._before = np.cumsum(popcounts, dtype=np.int32) - popcounts

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        return self._before[word_idx] + np.bitwise_count(
            self._words[word_idx] & _LOW_BITS[positions & 63]
        )


class WaveletTree:
    """Pointerless wavelet tree with one bit vector per symbol bit. Each level's nodes are stored contiguously."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_one = (symbols >> bit & 1).astype(bool)
            self._levels.append(
                (BitVector(is_one), len(symbols) - np.count_nonzero(is_one))
            )
            symbols = symbols[np.argsort(is_one, kind="stable")]

    def sorted_position(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the LF mapping: the count of all smaller symbols plus equal symbols before each position."""
        for bit, (level, num_zeros) in enumerate(self._levels):
            ranks = level.rank(positions)
            positions = np.where(
                symbols >> bit & 1, num_zeros + ranks, positions - ranks
            )
        return positions


class MinTree:
    """Min segment tree for O(log n) next-smaller-value queries. The last value must be below every threshold."""

    def __init__(self, values: np.ndarray) -> None:
        self._leaves = 1 << (len(values) - 1).bit_length()
        levels = [np.pad(values, (0, self._leaves - len(values)), "edge")]
        while len(levels[-1]) > 1:
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        self._heap = np.concatenate([levels[-1], *reversed(levels)])

    def next_below(self, positions: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return the first index at or after each position whose value is below the corresponding threshold."""
        node = positions + self._leaves
        while (should_skip := self._heap[node] >= thresholds).any():
            next_node = node + 1
            node = np.where(should_skip, next_node // (next_node & -next_node), node)
        while (is_internal := node < self._leaves).any():
            node = np.where(
                is_internal,
                2 * node + (self._heap.take(2 * node, mode="clip") >= thresholds),
                node,
            )
        return node - self._leaves


def _build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first ``depth`` symbols using prefix doubling, breaking ties by position."""
    keys, prefix_length = text.astype(np.int64), 1
    while prefix_length < depth:
        ranks = np.unique(keys, return_inverse=True)[1]
        step = min(prefix_length, depth - prefix_length)
        keys = ranks * len(text)
        keys[:-step] += ranks[step:]
        prefix_length += step
    return np.argsort(keys, kind="stable")


def _build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix lengths of adjacent sorted suffixes, with a -1 sentinel at each end."""
    padded = np.pad(text, (0, depth))
    lcp = np.zeros(len(text) - 1, np.min_scalar_type(-depth - 1))
    prefix_matches = np.ones(len(lcp), bool)
    for offset in range(depth):
        symbols = padded[offset:][suffix_array]
        prefix_matches &= symbols[1:] == symbols[:-1]
        lcp += prefix_matches
    return np.pad(lcp, 1, constant_values=-1)

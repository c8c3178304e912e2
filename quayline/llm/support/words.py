"""Vectorized word splitting and hashing for batches of texts, without allocating a Python object per word."""

import string
import unicodedata
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from quayline.llm.support.arrays import segment_ids, mix64, find_true_runs
from quayline.llm.support.tasks import to_contiguous_array

Texts = pa.Array | pa.ChunkedArray

# Byte translation tables that map word delimiters to spaces.
VERBATIM = bytes.maketrans(b"\t\n\v\f\r", b"     ")
ASCII_LOWER = VERBATIM.lower()
UNPUNCTUATED = bytes(
    32 if byte < 32 or chr(byte) in string.punctuation else byte for byte in range(256)
)

# Texts containing only ASCII and accented Latin-1 letters can skip Unicode normalization.
UNUSUAL_CHARACTER = r"[^\x00-\x7fÀ-ÖØ-öø-ÿ]"

# Strip invisible characters, split on non-ASCII punctuation and symbols, and treat each Han character as a word.
NORMALIZATION_RULES = {
    r"\p{Cf}": "",
    r"[^\x00-\x7f\p{L}\p{M}\p{N}]": " ",
    r"\p{Han}": r" \0 ",
}

# Hashing is vectorized in 8-byte chunks for words up to this size. Longer words are rare and hashed individually.
SHORT_WORD_BYTES = 32

_LOW_BYTES = np.array([2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The words in a batch of texts, indexed consecutively across the batch. Null texts have no words.

    Attributes:
        data: The concatenated bytes of all texts, after applying the translation table.
        starts, ends: The byte offsets of each word in ``data``.
        bounds: Text ``i`` contains the words from ``bounds[i]`` up to, but excluding, ``bounds[i + 1]``.
    """

    def __init__(self, texts: Texts, translation_table: bytes = VERBATIM) -> None:
        delimited = pc.binary_join_element_wise(
            to_contiguous_array(texts).cast(pa.binary()).fill_null(b""), b"", b" "
        )
        offsets = np.frombuffer(delimited.buffers()[1], np.int32, len(delimited) + 1)
        self.data = (
            delimited.buffers()[2][: offsets[-1]]
            .to_pybytes()
            .translate(translation_table)
            + b" " * 8
        )
        self.starts, self.ends = find_true_runs(
            np.frombuffer(self.data, np.uint8) != ord(" ")
        )
        self.bounds = np.searchsorted(self.starts, offsets)

    @classmethod
    def normalized(cls, texts: Texts) -> "Words":
        """Normalize Unicode, lowercase, and split the texts on whitespace and punctuation."""
        return cls(
            pc.utf8_lower(_normalize_unicode(to_contiguous_array(texts))), UNPUNCTUATED
        )

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text containing each word."""
        return segment_ids(self.bounds)

    @cached_property
    def room(self) -> np.ndarray:
        """The number of words remaining in the text at each position, including the current word."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, optionally using only its first ``max_bytes`` bytes."""
        lengths = self.ends - self.starts
        if max_bytes:
            lengths = np.minimum(lengths, max_bytes)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        first_chunks = uint64_view[self.starts] & _LOW_BYTES.take(lengths, mode="clip")
        hashes = mix64(first_chunks + lengths.view(np.uint64) * _GOLDEN_RATIO)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, SHORT_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            chunks = uint64_view[self.starts[pending] + offset] & _LOW_BYTES.take(
                remaining_bytes, mode="clip"
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[remaining_bytes > 8]
        for word_idx, start in zip(pending, self.starts[pending], strict=True):
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[start : start + lengths[word_idx]]
            )
        return hashes

    def to_arrow(self) -> pa.BinaryArray:
        """Return the words as an Arrow binary array."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_delimiters = pa.Array.from_buffers(
            pa.binary(), 2 * len(self), buffers
        )
        return words_and_delimiters.take(np.arange(0, 2 * len(self), 2))

    def passages(
        self, start_indices: np.ndarray, stop_indices: np.ndarray
    ) -> pa.BinaryArray:
        """Return the text of each word range ``[start_indices[i], stop_indices[i])``."""
        spans = zip(
            self.starts[start_indices].tolist(),
            self.ends[stop_indices - 1].tolist(),
            strict=True,
        )
        return pa.array([self.data[start:end] for start, end in spans], pa.binary())


def hash_ngrams(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the n-gram at each position, formed from the words at the given ascending ``offsets``.

    Hashes of n-grams that extend past the end of a text are invalid. Use ``Words.room`` to identify them.
    """
    ngram_hashes = np.full(
        len(hashes), sum(2**offset for offset in offsets) % 2**61, np.uint64
    )
    for offset in offsets:
        ngram_hashes *= _GOLDEN_RATIO
        ngram_hashes[: max(len(hashes) - offset, 0)] += hashes[offset:]
    return mix64(ngram_hashes)


def _normalize_unicode(texts: pa.Array) -> pa.Array:
    """Apply NFKC normalization, which replaces ligatures and full-width letters, then ``NORMALIZATION_RULES``."""
    needs_normalization = pc.match_substring_regex(texts, UNUSUAL_CHARACTER).fill_null(
        False
    )
    normalized = pa.array(
        [
            unicodedata.normalize("NFKC", text)
            for text in texts.filter(needs_normalization).to_pylist()
        ],
        texts.type,
    )
    for pattern, replacement in NORMALIZATION_RULES.items():
        normalized = pc.replace_substring_regex(normalized, pattern, replacement)
    return pc.replace_with_mask(texts, needs_normalization, normalized)

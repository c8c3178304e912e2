"""Encode texts as token ids with the tokenizers library, deduplicating words before encoding."""

import string
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from quayline.llm.support.arrays import lengths_to_bounds
from quayline.llm.support.tasks import pack, split_batches
from quayline.llm.support.words import Words

LATIN_LETTERS = "".join(
    letter for letter in map(chr, [*range(128), *range(192, 256)]) if letter.isalpha()
)

# Word-level encoding is enabled only if it matches full-text encoding on these synthetic texts.
PROBE_TEXTS = [
    " Two  words,\tthen\nTHREE!!\r\n\v\fNew York isn't 1,234.5 km. (Away?) ",
    " ".join(f"{letter} {letter}the an{letter}d" for letter in LATIN_LETTERS),
    " ".join(f"End{mark} end.{mark}{mark} {mark} a" for mark in string.punctuation),
]

# The tokenizer returns several lists per text, so cap the batch size to limit memory use.
TEXTS_PER_CALL = 4096


class TokenEncoder:
    """Produce the same ids as the underlying tokenizer, without special tokens, padding or truncation.

    An uncased tokenizer that splits on whitespace encodes each word independently of its context. In that case, each
    distinct word in a batch is encoded once, and words made up of Latin letters go directly to the tokenizer's model,
    which is over ten times faster. Other tokenizers fall back to full-text encoding.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._spelling = self._letter_spelling()
        probes = pa.record_batch({"text": PROBE_TEXTS})
        self.by_word = bool(self._spelling) and list(
            self._by_word(probes, "<u4")
        ) == list(self._by_text(probes, "<u4"))

    def encode(self, batch: pa.RecordBatch, dtype: str) -> Iterator[bytes]:
        """Yield the token ids of each ``text`` as the bytes of a NumPy array with the given ``dtype``."""
        return (
            self._by_word(batch, dtype) if self.by_word else self._by_text(batch, dtype)
        )

    def _by_text(self, batch: pa.RecordBatch, dtype: str) -> Iterator[bytes]:
        for chunk in split_batches([batch]):
            yield from (
                np.array(ids, dtype).tobytes()
                for ids in self._ids(chunk["text"].to_pylist())
            )

    def _by_word(self, batch: pa.RecordBatch, dtype: str) -> Iterator[bytes]:
        word_batches = [
            (words.to_arrow(), words.bounds)
            for words in (Words(chunk["text"]) for chunk in split_batches([batch]))
        ]
        dict_encoded = pa.concat_arrays(
            [words for words, _ in word_batches]
        ).dictionary_encode()
        vocabulary = dict_encoded.dictionary.cast(pa.string())
        stripped = pc.ascii_rtrim(vocabulary, string.punctuation)
        is_latin_word = pc.match_substring_regex(stripped, f"^[{LATIN_LETTERS}]+$")
        latin_words = pc.if_else(is_latin_word, pc.utf8_lower(stripped), "")
        remainders = pc.if_else(
            is_latin_word, pc.utf8_ltrim(vocabulary, LATIN_LETTERS), vocabulary
        )
        ids = pc.binary_join_element_wise(
            _encode_with_dedup(latin_words, self._ids_of_plain_words, dtype),
            _encode_with_dedup(remainders, self._ids, dtype),
            b"",
        )
        offset = 0
        for words, bounds in word_batches:
            encoded_words = pa.ListArray.from_arrays(
                bounds, ids.take(dict_encoded.indices.slice(offset, len(words)))
            )
            yield from pc.binary_join(encoded_words, b"").to_numpy(zero_copy_only=False)
            offset += len(words)

    def _ids(self, texts: list[str]) -> Iterator[list[int]]:
        for start in range(0, len(texts), TEXTS_PER_CALL):
            batch = texts[start : start + TEXTS_PER_CALL]
            yield from (
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            )

    def _ids_of_plain_words(self, words: list[str]) -> Iterator[list[int]]:
        tokenize = self._tokenizer.model.tokenize
        return (
            [token.id for token in tokenize(word.translate(self._spelling))]
            for word in words
        )

    def _letter_spelling(self) -> dict[int, str]:
        """Map letters to their normalized, pre-tokenized forms, or return ``{}`` if word-level encoding is unsafe."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if (
            normalizer is None
            or pre_tokenizer is None
            or any(text[0].isalpha() or text.split() != [text] for text in added_tokens)
        ):
            return {}
        return {
            ord(letter): "".join(
                part
                for part, _ in pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(letter)
                )
            )
            for letter in LATIN_LETTERS
        }


@lru_cache(maxsize=1)
def load_encoder(definition: str) -> TokenEncoder:
    """Load an encoder from a tokenizer's JSON definition, cached per process."""
    return TokenEncoder(definition)


def _encode_with_dedup(
    texts: pa.Array, encode: Callable[[list[str]], Iterable[list[int]]], dtype: str
) -> pa.BinaryArray:
    dict_encoded = texts.dictionary_encode()
    ids, counts = [], []
    for token_ids in encode(
        dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    ):
        ids += token_ids
        counts.append(len(token_ids))
    return pack(np.array(ids, dtype), lengths_to_bounds(counts)).take(
        dict_encoded.indices
    )

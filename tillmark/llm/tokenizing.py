"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from functools import cached_property

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillmark.llm import arrays
from tillmark.llm.words import Words, byte_class

# Maximum words cached per worker. On overflow, only the oldest CACHED_WORDS // 2 are kept.
CACHED_WORDS = 1 << 20

_LETTER_THEN_PUNCTUATION = (byte_class(rb"[A-Za-z]"), byte_class(rb"[.,;:!?#$%&*]"))
_TEXTS_AT_ONCE = 1 << 17
_IDS = pa.list_(pa.uint32())

# Sample text used to check that word-by-word encoding matches whole-text encoding.
_PROBE = "It's  the end.\n\tThe End, they said: 1,024 naïve café-goers!? (Yes; no.) #a$b%c&d*e "


class Encoder:
    """Batch-encodes texts without adding special tokens or truncating.

    ``by_word`` is several times faster: each distinct word is tokenized once, and texts are
    assembled from the cached ids. The output is identical if the tokenizer drops whitespace and
    never merges a letter with the punctuation after it. Other tokenizers raise ``ValueError``.
    """

    def __init__(self, tokenizer_json: str, by_word: bool = False):
        self._definition = tokenizer_json
        self._by_word = by_word
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], _IDS)
        probe = pa.array([_PROBE])
        if (
            by_word
            and self.encode(probe)[1].tolist() != self._ask(probe).flatten().to_pylist()
        ):
            raise ValueError("This tokenizer cannot be applied word by word")

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_tokenizer"
        }

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Avoid oversubscribing the CPU: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize a text column and return (offsets, ids)."""
        if not self._by_word:
            encoded = self._ask(texts)
            return (
                encoded.offsets.to_numpy().astype(np.int64),
                encoded.values.to_numpy(),
            )

        cache_indices, offsets = self._number_words(texts)
        encoded = self._ids.take(cache_indices)
        if len(self._words) > CACHED_WORDS:
            retained = slice(CACHED_WORDS // 2)
            self._words, self._ids = self._words[retained], self._ids[retained]
        return (
            encoded.offsets.to_numpy()[offsets].astype(np.int64),
            encoded.values.to_numpy(),
        )

    def _number_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cache any new words, then return each word's cache index and the per-text offsets."""
        words = Words(texts, cut_between=_LETTER_THEN_PUNCTUATION)
        codes, unique_words = arrays.factorize(words.strings())
        # Build the hash table on this batch's words rather than the cache, to keep it small.
        matches = arrays.lookup_indices(self._words, unique_words)
        cache_indices = np.full(len(unique_words), -1, np.int32)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)

        new_words = unique_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._ids, self._ask(new_words.cast(pa.string()))])
        self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return cache_indices[codes], words.offsets

    def _ask(self, texts: pa.Array) -> pa.Array:
        batches = [pa.array([], _IDS)]
        for batch_slice in arrays.slices(
            np.diff(arrays.unpack(texts)[0]) + 16, _TEXTS_AT_ONCE
        ):
            encodings = self._tokenizer.encode_batch_fast(
                texts[batch_slice].to_pylist(), add_special_tokens=False
            )
            batches.append(pa.array([encoding.ids for encoding in encodings], _IDS))
        return pa.concat_arrays(batches)

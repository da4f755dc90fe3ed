"""Tokenized texts stored as flat arrays, with 64-bit fingerprints of word n-grams."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tidemill.llm.corpus import sizes_to_bounds, concat_ranges

# The two multipliers of the SplitMix64 generator.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def combine_fingerprints(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine the fingerprints of two consecutive sequences. The result is order-dependent."""
    mixed = (first ^ (first >> 30)) * _HASH_MULTIPLIERS[0] + second
    mixed = (mixed ^ (mixed >> 27)) * _HASH_MULTIPLIERS[1]
    return mixed ^ (mixed >> 31)


class Words:
    """Dictionary-encoded words, built from one token list per text. Empty tokens are dropped.

    ``codes`` holds the ``vocabulary`` index of every word, concatenated across texts.
    The words of text ``i`` are ``codes[bounds[i]:bounds[i + 1]]``.
    """

    def __init__(self, token_lists: pa.ListArray) -> None:
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()[is_word]
        self.bounds = sizes_to_bounds(is_word)[
            sizes_to_bounds(token_lists.value_lengths().to_numpy())
        ]
        self.counts = np.diff(self.bounds)

    @classmethod
    def between_blanks(cls, texts: pa.Array) -> Words:
        """Tokenize ``texts`` on ASCII whitespace."""
        return cls(pc.ascii_split_whitespace(texts))

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
            self.codes
        ]

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of ``length`` words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def fingerprints(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return the fingerprint of the n-gram of ``length`` words at each index in ``starts``."""
        ngram_hashes = self.hashes[starts]
        for offset in range(1, length):
            ngram_hashes = combine_fingerprints(
                ngram_hashes, self.hashes[starts + offset]
            )
        return ngram_hashes

"""Batch byte-level BPE tokenization that encodes each distinct word once and caches its ids."""

from __future__ import annotations

import json
from functools import cache
from itertools import batched, chain, islice

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tidemill.llm.corpus import (
    sizes_to_bounds,
    buffer_to_binary_array,
    strings_to_buffer,
)

_MAX_CACHED_WORDS = 400_000
_WORDS_PER_CALL = 200


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_LETTER = _build_byte_mask(bytes([*range(0x41, 0x5B), *range(0x61, 0x7B)]))
_IS_PUNCTUATION = _build_byte_mask(b".,;:!?")
# Leading UTF-8 bytes of all Unicode whitespace, plus the other control characters.
_MAY_BE_SPACE = _build_byte_mask(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")


class CachingEncoder:
    """Tokenizer wrapper that produces identical ids much faster by caching them per word.

    Byte-level BPE pre-tokenizes text into words and never merges across word boundaries. Text can
    therefore be split at any guaranteed boundary, and each word's token ids can be reused.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # A byte-level vocabulary represents each byte as a single character.
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._token_bytes = np.fromiter(map(len, tokens), np.int64)
        self._known: dict[bytes, bytes] = {}

    @staticmethod
    def check(definition: str) -> None:
        """Raise ``ValueError`` if the tokenizer is incompatible with this word splitting."""
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = pa.array(
            [token["content"] for token in config["added_tokens"]], pa.string()
        )
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True)
            or len(_word_bounds(*strings_to_buffer(added_tokens)))
            > len(added_tokens) + 1
        ):
            raise ValueError(
                "the tokenizer must be a plain byte-level BPE without a normalizer"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and the offsets delimiting each text."""
        buffer, text_bounds = strings_to_buffer(texts)
        word_bounds = _word_bounds(buffer, text_bounds)
        words = buffer_to_binary_array(buffer, word_bounds).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        new_entries = self._encode_words(
            [word for word in distinct_words if word not in self._known]
        )
        encoded = pa.array(
            [new_entries.get(word) or self._known[word] for word in distinct_words],
            pa.binary(),
        )
        self._known.update(
            islice(new_entries.items(), _MAX_CACHED_WORDS - len(self._known))
        )
        ids, id_bounds = strings_to_buffer(encoded.take(words.indices))
        return (
            ids.view("<u4"),
            id_bounds[np.searchsorted(word_bounds, text_bounds)] // 4,
        )

    def _encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Map each word to its packed token ids, batching space-prefixed alphabetic words."""
        batchable, others = [], []
        for word in words:
            (
                batchable if word[0] == 0x20 and word[1:].decode().isalpha() else others
            ).append(word)
        words = batchable + others
        texts = map(
            bytes.decode, [*map(b"".join, batched(batchable, _WORDS_PER_CALL)), *others]
        )
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
        )
        word_bounds = sizes_to_bounds(np.fromiter(map(len, words), np.int64))
        id_bounds = np.searchsorted(
            sizes_to_bounds(self._token_bytes[ids]), word_bounds
        )
        packed = buffer_to_binary_array(ids.view(np.uint8), id_bounds * 4)
        return dict(zip(words, packed.to_numpy(zero_copy_only=False)))


@cache
def encoder(definition: str) -> CachingEncoder:
    """Return the worker's shared encoder, so its word cache is reused across tasks."""
    return CachingEncoder(definition)


def _word_bounds(buffer: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries.

    Texts are split before the last space or newline in a run, and between a letter and punctuation.
    """
    is_boundary = np.zeros(len(buffer) + 1, bool)
    current_bytes = buffer[:-1]
    next_bytes = buffer[1:]
    is_boundary[:-2] = (
        (current_bytes == 0x20) | (current_bytes == 0x0A)
    ) & ~_MAY_BE_SPACE[next_bytes]
    is_boundary[1:-1] |= _IS_LETTER[current_bytes] & _IS_PUNCTUATION[next_bytes]
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)

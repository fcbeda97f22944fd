"""Byte-level BPE encoding with a per-task cache of distinct text segments.

A byte-level tokenizer always starts a new token at whitespace that follows non-whitespace, and at
punctuation that follows a letter. Texts are split at these boundaries, and only uncached segments
are passed to the ``tokenizers`` library.
"""

import re
import string
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from gangway.llm.ragged import is_in, as_lists, to_bytes, from_bytes, lengths_to_offsets
from gangway.llm.tokenizer_files import load_tokenizer
from gangway.llm.words import Words, lookup_indices

_MAX_CACHE_BYTES = 32 << 20
_SEGMENTS_PER_CALL = 256

_WHITESPACE_BYTES = string.whitespace.encode()
_PUNCTUATION = b".,;:!?#$%&*"
# In UTF-8, every non-ASCII whitespace character ends in one of these bytes.
_UNICODE_SPACE_LAST_BYTES = bytes([*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])
# U+00C0 to U+00FF share this lead byte, and all except these two symbols are letters.
_LATIN_START = 0xC3
_LATIN_SIGN_ENDS = "×÷".encode()[1::2]


class TextEncoder:
    """Encodes texts to token ids without adding special tokens, caching results per segment.

    Falls back to encoding whole texts if the tokenizer is not a plain byte-level one.
    """

    def __init__(self, definition: str):
        self._tokenizer = load_tokenizer(definition)
        self._can_cut = _is_plain_byte_level(self._tokenizer)
        vocabulary = self._tokenizer.get_vocab()
        # A byte-level token has one character per input byte.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._seen = pa.array([], pa.string())
        self._seen_ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if not self._can_cut:
            encoded = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return pa.array(
                [encoding.ids for encoding in encoded], pa.list_(pa.int32())
            )

        segments = Words.of(_split_segments(texts))
        positions = lookup_indices(self._seen, segments.distinct)
        uncached = segments.distinct.filter(positions < 0)
        positions[positions < 0] = len(self._seen) + np.arange(len(uncached))
        ids = pa.concat_arrays([self._seen_ids, self._encode(uncached)])
        if self._seen.nbytes + uncached.nbytes + ids.nbytes <= _MAX_CACHE_BYTES:
            self._seen, self._seen_ids = pa.concat_arrays([self._seen, uncached]), ids
        return segments.expand(ids.take(positions))

    def _encode(self, segments: pa.Array) -> pa.ListArray:
        """Encode segments in concatenated chunks, then split the ids by segment byte offsets.

        Adjacent segments are only concatenated where a token boundary is guaranteed.
        """
        data, offsets = to_bytes(segments)
        is_chunk_boundary = ~_find_safe_boundaries(data)[offsets]
        is_chunk_boundary[::_SEGMENTS_PER_CALL] = is_chunk_boundary[-1] = True
        chunks = from_bytes(data, offsets[is_chunk_boundary], pa.string()).to_pylist()
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encode([chunk])[0].ids for chunk in chunks), np.int32
        )
        return as_lists(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets), ids
        )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer preserves all bytes and splits at ``_find_safe_boundaries``."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
        and all(
            re.fullmatch(r"[\w<|/>]+", token.content, re.ASCII)
            and not (token.lstrip or token.rstrip or token.single_word)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _split_segments(texts: pa.Array) -> pa.ListArray:
    data, offsets = to_bytes(texts)
    is_boundary = _find_safe_boundaries(data)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return as_lists(
        np.searchsorted(bounds, offsets), from_bytes(data, bounds, pa.string())
    )


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets that are guaranteed token boundaries."""
    candidates = np.flatnonzero(is_in(data[2:], _WHITESPACE_BYTES + _PUNCTUATION)) + 2
    prev_bytes = data[candidates - 1]
    is_latin = (data[candidates - 2] == _LATIN_START) & ~is_in(
        prev_bytes, _LATIN_SIGN_ENDS
    )
    is_after_letter = is_latin | is_in(prev_bytes, string.ascii_letters.encode())
    is_first_space = is_in(data[candidates], _WHITESPACE_BYTES) & ~is_in(
        prev_bytes, _WHITESPACE_BYTES + _UNICODE_SPACE_LAST_BYTES
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = is_after_letter | is_first_space
    return is_boundary

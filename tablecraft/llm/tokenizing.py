"""Byte-level BPE tokenization with a cache that avoids re-encoding repeated words."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tablecraft.llm.words import to_utf8_bytes

TOKEN_BYTES = 4

FRAGMENT_CACHE_SIZE = 1_000_000
FRAGMENTS_PER_CALL = 10_000


def _byte_mask(chars: str) -> np.ndarray:
    return np.isin(np.arange(256), list(chars.encode()))


IS_DELIMITER = _byte_mask(" \n,.")
IS_ALPHANUMERIC = _byte_mask(string.ascii_letters + string.digits)
IS_PUNCTUATION = _byte_mask(string.punctuation)


class TokenEncoder:
    """Produces the same ids as the tokenizer, several times faster than encoding each text.

    A byte-level tokenizer never merges across word boundaries, so texts can be split there and the
    fragments encoded independently. Fragments repeat heavily in a corpus, so their ids are cached.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if not _splits_at_word_ends(self._tokenizer):
            raise ValueError(
                "expected a plain byte-level tokenizer without a normalizer"
            )
        self._widths = _token_byte_lengths(self._tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids packed as little-endian uint32. Nulls produce no tokens."""
        data, text_offsets = to_utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[_find_word_ends(data)] = is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = pa.py_buffer(offsets), pa.py_buffer(data)
        fragments = pa.StringArray.from_buffers(
            len(offsets) - 1, *buffers
        ).dictionary_encode()
        ids = self._ids_of(fragments.dictionary).take(fragments.indices)
        ids_by_text = pa.ListArray.from_arrays(
            np.searchsorted(offsets, text_offsets).astype(np.int32), ids
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()

    def _ids_of(self, fragments: pa.Array) -> pa.Array:
        if (
            len(self._fragments) > FRAGMENT_CACHE_SIZE
            or self._ids.nbytes > 64 * FRAGMENT_CACHE_SIZE
        ):
            self._forget()
        cache_indices = (
            pc.index_in(fragments, self._fragments).fill_null(-1).to_numpy().copy()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._fragments) + np.arange(
            len(cache_misses)
        )
        uncached = fragments.take(cache_misses)
        id_chunks = [self._ids]
        for start in range(0, len(uncached), FRAGMENTS_PER_CALL):
            id_chunks.append(
                self._encode_each(uncached[start : start + FRAGMENTS_PER_CALL])
            )
        self._fragments = pa.concat_arrays([self._fragments, uncached])
        self._ids = pa.concat_arrays(id_chunks)
        return self._ids.take(cache_indices)

    def _encode_each(self, fragments: pa.Array) -> pa.Array:
        """Encode fragments as one sequence, then split the ids at the fragments' byte offsets."""
        words = fragments.to_numpy(zero_copy_only=False).tolist()
        (encoding,) = self._tokenizer.encode_batch_fast(
            [words], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, "<u4")
        fragment_ends = np.cumsum(pc.binary_length(fragments).to_numpy())
        offsets = np.searchsorted(
            np.cumsum(self._widths[ids]), np.append(0, fragment_ends), "right"
        )
        buffers = [
            None,
            pa.py_buffer((offsets * TOKEN_BYTES).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        return pa.Array.from_buffers(pa.binary(), len(fragments), buffers)

    def _forget(self) -> None:
        self._fragments, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.binary()
        )


def _splits_at_word_ends(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
        and not any(token.lstrip or token.rstrip for token in added_tokens)
        and not any(
            IS_DELIMITER[list(token.content.encode())].any() for token in added_tokens
        )
    )


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length by id. Byte-level vocabularies use one character per byte."""
    lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
        lengths[token_id] = len(added_token.content.encode())
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Find commas and periods after an ASCII alphanumeric, and whitespace after known non-whitespace.

    Two-byte UTF-8 characters with a lead byte from 0xC3 to 0xDF are never whitespace.
    """
    delimiter_offsets = np.flatnonzero(IS_DELIMITER[data[2:]]) + 2
    prev_bytes = data[delimiter_offsets - 1]
    lead_bytes = data[delimiter_offsets - 2]
    follows_non_space = IS_PUNCTUATION[prev_bytes] | (
        (lead_bytes >= 0xC3) & (lead_bytes <= 0xDF)
    )
    return delimiter_offsets[
        IS_ALPHANUMERIC[prev_bytes]
        | (follows_non_space & (data[delimiter_offsets] <= ord(" ")))
    ]

"""Vectorized tokenization and hashing of Arrow text batches, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablecraft.llm.arrays import RaggedArray, mix64, ranges, run_starts

# Bytes of text per slice, sized so the intermediate arrays (about 20x larger) fit in CPU cache.
SLICE_BYTES = 2**19

# Word separators beyond ASCII and the Latin-1 letters, and scripts written without spaces.
UNICODE_SEPARATOR_PATTERN = r"[^\pL\pN\pM\x00-\x7F\xC0-\xFF]"
CJK_CHAR_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}]"


class Words(NamedTuple):
    """Tokenized texts: each word's hash, 8-byte prefix and byte length, plus per-text offsets."""

    hashes: np.ndarray
    heads: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of whole texts, each exceeding ``max_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = run_starts((np.cumsum(sizes) - sizes) // max_bytes).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches by applying ``slice_by_bytes`` to their ``text`` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], max_bytes)
    )


def to_utf8_bytes(texts: pa.Array, prefix: bytes = b"") -> RaggedArray:
    """Return each text's UTF-8 bytes with ``prefix`` prepended. Nulls are treated as empty."""
    binary = texts.cast(pa.binary()).fill_null(b"")
    prefixed = pc.binary_join_element_wise(prefix, binary, b"")
    _, offsets_buffer, data_buffer = prefixed.buffers()
    bounds = np.frombuffer(offsets_buffer, np.int32, len(prefixed) + 1).astype(np.int64)
    return RaggedArray(np.frombuffer(data_buffer, np.uint8, bounds[-1]), bounds)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """View the eight bytes at each offset as a big-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,))


def split_on_whitespace(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and tokenize on ASCII whitespace, preserving punctuation."""
    data, bounds = to_utf8_bytes(pc.ascii_lower(texts), b" ")
    return _hash_words(data, bounds, (data != 32) & ~_between(data, "\t", "\r"))


def split_alphanumeric(texts: pa.Array) -> Words:
    """Tokenize into lowercase alphanumeric words. Each Chinese or Japanese character is a word."""
    lowered = pc.utf8_lower(texts)
    data, bounds = to_utf8_bytes(lowered, b" ")
    if ((data == 0xC2) | (data > 0xC3)).any():
        lowered = pc.replace_substring_regex(lowered, UNICODE_SEPARATOR_PATTERN, " ")
        data, bounds = to_utf8_bytes(
            pc.replace_substring_regex(lowered, CJK_CHAR_PATTERN, r" \0 "), b" "
        )
    word_mask = (data > 127) | _between(data, "a", "z") | _between(data, "0", "9")
    return _hash_words(data, bounds, word_mask)


def sliding_window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Combine word hashes over each full sliding window of ``window_size`` words."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, window_size):
        combined *= 0xD6E8FEB86659FD93
        combined += hashes[offset : offset + num_windows]
    return combined


def ngrams(words: Words, n: int) -> RaggedArray:
    """Return the hashes of each text's word n-grams, in order of occurrence."""
    counts = np.maximum(np.diff(words.bounds) - n + 1, 0)
    hashes = sliding_window_hashes(words.hashes, n)[ranges(words.bounds[:-1], counts)]
    return RaggedArray.of_sizes(hashes, counts)


def _between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    return (data >= ord(low)) & (data <= ord(high))


def _hash_words(data: np.ndarray, bounds: np.ndarray, word_mask: np.ndarray) -> Words:
    edges = np.flatnonzero(np.diff(word_mask, prepend=False, append=False))
    starts = edges[::2]
    lengths = edges[1::2] - edges[::2]
    uint64_view = sliding_uint64_view(data)

    def read_chunks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        excess_bits = (np.maximum(8 - bytes_left, 0) * 8).view(np.uint64)
        return uint64_view[positions] >> excess_bits << excess_bits

    heads = read_chunks(starts, lengths)
    hashes = mix64(heads) + lengths.view(np.uint64)
    long_word_idx = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, tail_counts)
    offsets = ranges(1, tail_counts) * 8
    tails = read_chunks(starts[word_idx] + offsets, lengths[word_idx] - offsets)
    hashes[long_word_idx] += RaggedArray.of_sizes(
        mix64(tails ^ mix64(offsets.view(np.uint64))), tail_counts
    ).sums()
    return Words(mix64(hashes), heads, lengths, np.searchsorted(starts, bounds))

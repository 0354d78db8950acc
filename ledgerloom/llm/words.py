"""Vectorized word splitting and hashing for batches of texts.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. This matches `\\S+` in Spark's regular expressions and the output of `bytes.split()`.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgerloom.llm.batches import counts_to_offsets, concat_ranges, to_utf8_buffers

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class WordSpans(NamedTuple):
    """Word i is `data[starts[i]:ends[i]]`; text j consists of the words from `offsets[j]` to `offsets[j + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> WordSpans:
    """Split `texts` into word spans. Null texts produce no words."""
    data, bounds = to_utf8_buffers(texts)
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[bounds] = True
    starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
    return WordSpans(
        data,
        starts,
        np.flatnonzero(is_boundary[1:] & is_word_byte) + 1,
        np.searchsorted(starts, bounds),
    )


def hash_words(words: WordSpans) -> np.ndarray:
    """Return a 64-bit hash of each word, computed in 8-byte blocks."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(words.data) + 1, "<u8", padded, strides=(1,))

    def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            mix64(uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64)
        )

    lengths = words.ends - words.starts
    hashes = hash_blocks(words.starts, lengths)
    long_word_indices = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_word_indices] - 1) // 8
    word_indices = np.repeat(long_word_indices, tail_block_counts)
    byte_offsets = 8 * concat_ranges(1, tail_block_counts)
    tail_hashes = hash_blocks(
        words.starts[word_indices] + byte_offsets, lengths[word_indices] - byte_offsets
    )
    hashes[long_word_indices] += np.add.reduceat(
        tail_hashes, counts_to_offsets(tail_block_counts)[:-1]
    )
    return hashes


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each word. Callers must skip n-grams that run past the end of their text."""
    ngram_hashes = word_hashes.copy()
    for shift in range(1, n):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes[:-shift] += word_hashes[shift:]
    return mix64(ngram_hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)

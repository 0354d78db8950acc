"""Term features for latent semantic analysis, hashed into a fixed number of columns.

Word features capture topic and language. To separate prose from lists, spam and markup, each word
contributes three more kinds of feature: its shape, its length, and the distance to its previous occurrence.
"""

from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa

from ledgerloom.llm.batches import to_binary_array, to_utf8_buffers
from ledgerloom.llm.words import hash_ngrams, split_words, hash_words

# Number of columns in each feature group.
NUM_WORD_FEATURES = 512
NUM_SHAPE_FEATURES = 448
NUM_LENGTH_FEATURES = 32
NUM_DISTANCE_FEATURES = 16
NUM_FEATURES = (
    NUM_WORD_FEATURES
    + NUM_SHAPE_FEATURES
    + NUM_LENGTH_FEATURES
    + 2 * NUM_DISTANCE_FEATURES
)

# In a word shape, a run of letters or digits collapses to one symbol. Non-ASCII bytes count as lowercase letters.
CHAR_SHAPE_TABLE = np.arange(256, dtype=np.uint8)
CHAR_SHAPE_TABLE[[*ascii_lowercase.encode(), *range(0x80, 0x100)]] = ord("a")
CHAR_SHAPE_TABLE[[*ascii_uppercase.encode()]] = ord("A")
CHAR_SHAPE_TABLE[[*digits.encode()]] = ord("0")


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return one row of sqrt(term count / word count) weights per full text. A text without words is all zeros."""
    words = split_words(texts)
    hashes = hash_words(words)
    word_counts = np.diff(words.offsets)
    row_ids = np.repeat(np.arange(len(texts)), word_counts)
    feature_groups = [
        (hashes % NUM_WORD_FEATURES, NUM_WORD_FEATURES),
        (
            hash_words(split_words(_to_word_shapes(texts))) % NUM_SHAPE_FEATURES,
            NUM_SHAPE_FEATURES,
        ),
        (
            np.minimum(words.ends - words.starts, NUM_LENGTH_FEATURES) - 1,
            NUM_LENGTH_FEATURES,
        ),
        *(
            (
                _compute_repeat_distances(hashes, row_ids, ngram_size),
                NUM_DISTANCE_FEATURES,
            )
            for ngram_size in (1, 3)
        ),
    ]
    term_counts = [
        np.bincount(
            row_ids * width + columns.astype(np.int64), minlength=len(texts) * width
        ).reshape(-1, width)
        for columns, width in feature_groups
    ]
    return np.sqrt(
        np.hstack(term_counts, dtype=np.float32)
        / np.maximum(word_counts, 1, dtype=np.float32)[:, None]
    )


def _to_word_shapes(texts: pa.Array) -> pa.Array:
    """Replace every word with its shape: "Hello," becomes "Aa," and "USA!!" becomes "A!"."""
    data, offsets = to_utf8_buffers(texts)
    symbols = CHAR_SHAPE_TABLE[data]
    is_run_start = np.ones(len(data) + 1, bool)
    is_run_start[1:-1] = symbols[1:] != symbols[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return to_binary_array(
        symbols[run_starts[:-1]], np.searchsorted(run_starts, offsets)
    )


def _compute_repeat_distances(
    hashes: np.ndarray, row_ids: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return the bit length of the distance from each word's n-gram to its previous occurrence in the text, or 0 if none."""
    starts = np.flatnonzero(
        row_ids[: max(len(row_ids) - ngram_size + 1, 0)] == row_ids[ngram_size - 1 :]
    )
    # Sorting by (upper 32 hash bits, position) places each n-gram right after its previous occurrence.
    sorted_keys = np.sort(
        hash_ngrams(hashes, ngram_size)[starts] >> 32 << 32 | starts.astype(np.uint64)
    )
    ngram_hashes = sorted_keys >> 32
    positions = (sorted_keys & 0xFFFFFFFF).astype(np.int64)
    is_repeat = (ngram_hashes[1:] == ngram_hashes[:-1]) & (
        row_ids[positions[1:]] == row_ids[positions[:-1]]
    )
    bit_lengths = np.zeros(len(hashes), np.int64)
    bit_lengths[positions[1:][is_repeat]] = np.frexp(np.diff(positions)[is_repeat])[1]
    return np.minimum(bit_lengths, NUM_DISTANCE_FEATURES - 1)

"""Circulant MinHash (C-MinHash; Li and Li, ICML 2022) signatures and LSH banding.

Shingles are hashed to positions in a circular array, which an initial permutation then shuffles.
Element k of a signature is the minimum, over the set's positions, of a second permutation
circularly shifted by k. All hash values for a shingle are therefore one contiguous slice of a
lookup table, whereas standard MinHash evaluates a separate hash function for each.
"""

from collections.abc import Iterator
from itertools import pairwise
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from ledgerloom.llm.batches import to_list_array, split_batches
from ledgerloom.llm.corpus import select_id_and_text
from ledgerloom.llm.words import hash_ngrams, mix64, split_words, hash_words

PERMUTATION_SIZE = 1 << 20
SHINGLES_PER_STEP = 2048

DEFAULT_NUM_BANDS = 32
MAX_BAND_ROWS = 8

# Maximum probability that two sets exactly at the threshold share no band. It drops steeply at higher similarity.
MAX_FALSE_NEGATIVE_RATE = 1e-5


class Banding(NamedTuple):
    """LSH parameters. Two sets are a candidate pair if all `rows` signature values match in any of the `bands`."""

    bands: int
    rows: int

    @classmethod
    def for_threshold(
        cls, threshold: float, max_false_negative_rate: float = MAX_FALSE_NEGATIVE_RATE
    ) -> "Banding":
        """Return the most selective banding that meets the false negative rate at `threshold`. Low thresholds need more bands."""
        for rows in range(MAX_BAND_ROWS, 0, -1):
            if (1 - threshold**rows) ** DEFAULT_NUM_BANDS <= max_false_negative_rate:
                return cls(DEFAULT_NUM_BANDS, rows)
        return cls(ceil(log(max_false_negative_rate) / log(1 - threshold)), 1)


def compute_minhash_signatures(
    docs: DataFrame, shingle_words: int, banding: Banding, seed: int = 0
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, 128-bit shingle set `digest`, and `bands` (one LSH bucket key per band)."""
    broadcast_permutations = docs.sparkSession.sparkContext.broadcast(
        generate_permutations(seed)
    )
    num_hashes = banding.bands * banding.rows

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hasher = MinHasher(*broadcast_permutations.value, num_hashes)
        salts = np.arange(num_hashes, dtype=np.uint64) * PERMUTATION_SIZE
        for batch in split_batches(batches):
            shingle_sets = list(iter_shingle_sets(batch["text"], shingle_words))
            signatures = np.array(
                [hasher.signature(shingles) for shingles in shingle_sets], np.uint64
            )
            band_keys = (
                mix64(signatures + salts)
                .reshape(-1, banding.rows)
                .sum(axis=1)
                .view(np.int64)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "bands": to_list_array(
                        band_keys, np.arange(len(shingle_sets) + 1) * banding.bands
                    ),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        compute_signatures,
        "doc_id long, n_shingles long, digest binary, bands array<long>",
    )


def generate_permutations(seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate the initial and circulant permutations (4 MB each)."""
    rng = np.random.default_rng(seed)
    return rng.permutation(PERMUTATION_SIZE).astype(np.int32), rng.permutation(
        PERMUTATION_SIZE
    ).astype(np.int32)


class MinHasher:
    """Computes MinHash signatures from sets of shingle hashes."""

    def __init__(
        self,
        initial_permutation: np.ndarray,
        circulant_permutation: np.ndarray,
        num_hashes: int,
    ):
        self._places = initial_permutation
        self._turns = sliding_window_view(
            np.concatenate(
                [circulant_permutation, circulant_permutation[: num_hashes - 1]]
            ),
            num_hashes,
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        positions = self._places[shingles % PERMUTATION_SIZE]
        min_hashes = np.full(self._turns.shape[1], PERMUTATION_SIZE, np.int32)
        for start in range(0, len(positions), SHINGLES_PER_STEP):
            np.minimum(
                min_hashes,
                self._turns[positions[start : start + SHINGLES_PER_STEP]].min(axis=0),
                out=min_hashes,
            )
        return min_hashes


def iter_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's word n-grams, after ASCII lowercasing.

    A text with fewer than `shingle_words` words yields a single shingle, and one with no words yields an empty set.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = hash_words(words)
    ngram_hashes = hash_ngrams(word_hashes, shingle_words)
    for start, end in pairwise(words.offsets.tolist()):
        if end - start < shingle_words:
            yield hash_ngrams(word_hashes[start:end], end - start)[:1]
        else:
            sorted_hashes = np.sort(ngram_hashes[start : end - shingle_words + 1])
            yield sorted_hashes[
                np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
            ]

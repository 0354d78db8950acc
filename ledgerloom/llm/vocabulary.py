"""Byte-level BPE vocabulary and batch encoding within a Spark task.

A pre-token never spans a non-whitespace character and the space after it, so text can be split
there into *chunks* that encode independently. Chunks are highly repetitive, so each batch is
deduplicated: only distinct chunks are encoded, and the rest are resolved by array lookups.
"""

import json
import os
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ledgerloom.llm.batches import (
    to_binary_array,
    counts_to_offsets,
    concat_ranges,
    to_utf8_buffers,
)

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Bytes of text per encoder call. Larger batches have a higher share of duplicate chunks.
ENCODER_BATCH_BYTES = 4 << 20

# Longer chunks fall back to the Hugging Face tokenizer, whose run time and stack usage stay low at any length.
SHORT_CHUNK_BYTES = 256

# Regex that a byte-level tokenizer uses to split text into pre-tokens.
PRE_TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes that a byte-level vocabulary maps to themselves; the others map to U+0100, U+0101 and so on.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast the tokenizer file at `path` for use by `Encoder`.

    Defaults to `byte_bpe_50k.json` in `TOKENIZER_DIR`. Raises `ValueError` unless the tokenizer
    is a plain byte-level BPE, which guarantees that chunks encode independently.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    with open(path, "rb") as file:
        tokenizer_json = file.read()
    if not _is_plain_byte_level(json.loads(tokenizer_json)):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    return spark.sparkContext.broadcast({"definition": tokenizer_json})


class TokenizedChunks(NamedTuple):
    """Chunks of a batch of texts and their token ids.

    Chunk i is `data[bounds[i]:bounds[i + 1]]` and has `counts[i]` tokens, starting at `ids[firsts[i]]`.
    Text j consists of the chunks from `offsets[j]` to `offsets[j + 1]`.
    """

    data: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray
    ids: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray


class Encoder:
    """Batch encoder and decoder that matches the underlying tokenizer, without adding or skipping special tokens."""

    def __init__(self, vocabulary: Broadcast):
        # Python workers reuse a broadcast value across tasks, so cache the tokenizers in it to build them only once.
        if "built" not in vocabulary.value:
            vocabulary.value["built"] = _build_tokenizers(
                vocabulary.value["definition"]
            )
        self.tokenizer, self._by_rank, self.token_bytes = vocabulary.value["built"]
        self.added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of `texts` and the per-text offsets. Null texts are treated as empty."""
        chunks = self.chunks(texts)
        return (
            chunks.ids[concat_ranges(chunks.firsts, chunks.counts)],
            counts_to_offsets(chunks.counts)[chunks.offsets],
        )

    def encode_one(self, text: bytes) -> np.ndarray:
        """Return the token ids of a single UTF-8 text."""
        return np.array(
            self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, np.int32
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        data, bounds = to_utf8_buffers(
            self.token_bytes.take(
                pa.array(
                    flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.token_bytes))
                )
            )
        )
        text_bytes = to_binary_array(
            data, bounds[counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())]
        )
        return pa.array(
            [text.decode(errors="replace") for text in text_bytes.to_pylist()],
            pa.string(),
        )

    def chunks(self, texts: pa.Array) -> TokenizedChunks:
        """Split `texts` into chunks and encode each distinct chunk once.

        A chunk takes the fast path if it is short, contains no added token and lies between two split points.
        Such chunks still encode independently when concatenated, so a single tiktoken call handles them all.
        """
        data, text_bounds = to_utf8_buffers(texts)
        split_mask = _find_split_points(data, text_bounds)
        bounds = np.flatnonzero(_mark_text_boundaries(split_mask, text_bounds))
        dict_encoded = to_binary_array(data, bounds).dictionary_encode()
        distinct_chunks = dict_encoded.dictionary
        dict_indices = dict_encoded.indices.to_numpy()
        chunk_sizes = pc.binary_length(distinct_chunks).to_numpy()

        is_fast_path = np.zeros(len(distinct_chunks), bool)
        is_fast_path[dict_indices[split_mask[bounds[:-1]] & split_mask[bounds[1:]]]] = (
            True
        )
        is_fast_path &= chunk_sizes <= SHORT_CHUNK_BYTES
        for token in self.added_tokens:
            is_fast_path &= ~np.asarray(pc.match_substring(distinct_chunks, token))
        fast_path_text = (
            to_utf8_buffers(distinct_chunks.filter(is_fast_path))[0].tobytes().decode()
        )
        fallback_ids = map(
            self.encode_one, distinct_chunks.filter(~is_fast_path).to_pylist()
        )
        ids = np.concatenate(
            [
                self._by_rank.encode_to_numpy(
                    fast_path_text, disallowed_special=()
                ).view(np.int32),
                *fallback_ids,
            ]
        )

        encode_order = np.argsort(~is_fast_path, kind="stable")
        token_bounds = counts_to_offsets(
            pc.binary_length(self.token_bytes).to_numpy()[ids]
        )
        id_offsets = np.searchsorted(
            token_bounds, counts_to_offsets(chunk_sizes[encode_order])
        )
        encoded_indices = np.argsort(encode_order, kind="stable")[dict_indices]
        offsets = np.searchsorted(bounds, text_bounds)
        return TokenizedChunks(
            data,
            bounds,
            offsets,
            ids,
            id_offsets[encoded_indices],
            np.diff(id_offsets)[encoded_indices],
        )


def _find_split_points(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces that follow a definitely non-whitespace character in the same text.

    In UTF-8, all non-ASCII whitespace is either C2 followed by one byte, or E1 to E3 followed by two.
    """
    split_mask = np.append(data == 0x20, False)
    split_mask[1:-1] &= data[:-1] > 0x20
    split_mask[2:-1] &= data[:-2] != 0xC2
    split_mask[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    split_mask[text_bounds] = False
    return split_mask


def _mark_text_boundaries(
    split_mask: np.ndarray, text_bounds: np.ndarray
) -> np.ndarray:
    boundary_mask = split_mask.copy()
    boundary_mask[text_bounds] = True
    return boundary_mask


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    merged_ids = (
        model["vocab"]["".join(pair).replace(" ", "")]
        for pair in model.get("merges", ())
    )
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        )
        and all(prev_id < next_id for prev_id, next_id in pairwise(merged_ids))
    )


def _build_tokenizers(
    tokenizer_json: bytes,
) -> tuple[Tokenizer, tiktoken.Encoding, pa.LargeBinaryArray]:
    """Build the Hugging Face tokenizer, an equivalent tiktoken encoding and an id-to-bytes lookup table.

    tiktoken merges whichever pair gives the lowest id. This is equivalent to following the merge list
    if ids increase in merge order and every token encodes to itself, as in any trained vocabulary.
    """
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = {
        token_id: token.content.encode()
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    codepoint_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)), start=0x100)
    )
    ranks = {}
    for token, token_id in tokenizer.get_vocab().items():
        if token_id not in added_tokens:
            if len(tokenizer.model.tokenize(token)) != 1:
                raise ValueError(
                    f"The merges of this tokenizer do not lead to its token {token!r}."
                )
            ranks[token.translate(codepoint_to_byte).encode("latin-1")] = token_id
    id_to_bytes = {token_id: token for token, token_id in ranks.items()} | added_tokens
    return (
        tokenizer,
        tiktoken.Encoding(
            "ranks",
            pat_str=PRE_TOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        ),
        pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.large_binary(),
        ),
    )

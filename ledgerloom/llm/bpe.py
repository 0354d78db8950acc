"""Distributed divide-and-conquer BPE encoding, and decoding.

A long text is recursively split at its midpoint until the resulting chunks (*leaves*) are
short. The leaves are distributed across the cluster and encoded independently. When merging back up the
tree, the tokens around each boundary are re-encoded in a window that doubles until its first and
last tokens match those of the two halves. As a result, splits need not fall on whitespace.

A match guarantees correctness: a token sequence is the encoding of its text if and only if every
adjacent pair is, and pre-token boundaries depend only on a few nearby characters.
"""

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, explode, lit, octet_length, sequence

from ledgerloom.llm.batches import to_list_array, split_batches, to_utf8_buffers
from ledgerloom.llm.corpus import select_id_and_text
from ledgerloom.llm.vocabulary import ENCODER_BATCH_BYTES, Encoder

LEAF_BYTES = 16_384

# Number of surrounding bytes that can affect a pre-token boundary, ignoring added tokens.
CONTEXT_BYTES = 8

LEAF_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "digest": pa.binary(),
        "leaf": pa.int32(),
        "text": pa.string(),
    }
)


def encode(
    docs_df: DataFrame, vocabulary: Broadcast, leaf_bytes: int = LEAF_BYTES
) -> DataFrame:
    """Return `doc_id` and the token `ids` of each row's full text, exactly matching the tokenizer's output.

    Texts of up to `leaf_bytes` form a single leaf and are encoded without a shuffle. Null or
    empty text produces no ids, a null `doc_id` stays null, and duplicate rows are preserved. Other
    columns are ignored, and empty input produces empty output.
    """
    if leaf_bytes < 8:
        raise ValueError("A leaf must have room for two characters, which is 8 bytes.")
    texts_df = select_id_and_text(docs_df)
    is_long = octet_length("text") > leaf_bytes

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Salt the key with the partition ID so a group never has more duplicates of a row than one task read.
        partition_salt = TaskContext.get().partitionId().to_bytes(4)
        for batch in split_batches(batches):
            leaf_rows = []
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(),
                batch["text"].cast("binary").to_pylist(),
                strict=True,
            ):
                key = {
                    "doc_id": doc_id,
                    "digest": hashlib.sha256(text).digest() + partition_salt,
                }
                leaf_rows += [
                    key | {"leaf": index, "text": leaf}
                    for index, leaf in enumerate(split_into_leaves(text, leaf_bytes))
                ]
            yield pa.RecordBatch.from_pylist(leaf_rows, LEAF_SCHEMA)

    def merge_leaves(leaves: pa.Table) -> pa.Table:
        leaf_tokens = [ids.values.to_numpy() for ids in leaves.sort_by("leaf")["ids"]]
        ids = merge_leaf_tokens(Encoder(vocabulary), leaf_tokens)
        return (
            leaves.select(["doc_id", "count"])
            .slice(0, 1)
            .append_column("ids", to_list_array(ids, [0, len(ids)]))
        )

    leaves_df = texts_df.where(is_long).mapInArrow(
        split_documents, "doc_id long, digest binary, leaf int, text string"
    )
    # The groupBy that counts duplicate rows also shuffles the leaves across tasks.
    merged_df = (
        _tokenize_rows(leaves_df.groupBy(leaves_df.columns).count(), vocabulary)
        .groupBy("doc_id", "digest")
        .applyInArrow(merge_leaves, "doc_id long, count long, ids array<int>")
        .select("doc_id", "ids", explode(sequence(lit(1), "count")))
    )
    return _tokenize_rows(texts_df.where(~is_long), vocabulary).union(
        merged_df.select("doc_id", "ids")
    )


def decode(encoded_df: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Decode each row's `ids` into a `text` column, replacing any existing column of that name.

    Null `ids` produce an empty string, null or unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """

    @arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return Encoder(vocabulary).decode(ids)

    return encoded_df.withColumn("text", decode_udf("ids"))


def split_into_leaves(text: bytes, leaf_bytes: int) -> list[bytes]:
    """Recursively split UTF-8 text on character boundaries into ordered leaves of at most `leaf_bytes`."""
    if len(text) <= leaf_bytes:
        return [text]
    middle = len(text) // 2
    while _is_continuation_byte(text[middle]):
        middle -= 1
    return split_into_leaves(text[:middle], leaf_bytes) + split_into_leaves(
        text[middle:], leaf_bytes
    )


def merge_leaf_tokens(encoder: Encoder, leaves: Sequence[np.ndarray]) -> np.ndarray:
    """Merge the token ids of consecutive leaves into the token ids of the full text."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    return _merge_token_ids(
        encoder,
        merge_leaf_tokens(encoder, leaves[:middle]),
        merge_leaf_tokens(encoder, leaves[middle:]),
    )


def _merge_token_ids(
    encoder: Encoder, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    # Compare enough tokens that their midpoint is unaffected by both the window edge and the split boundary.
    overlap = 2 * (
        CONTEXT_BYTES
        + max((len(token.encode()) for token in encoder.added_tokens), default=0)
    )
    left_width = right_width = 2 * overlap
    while True:
        start = max(len(left) - left_width, 0)
        end = min(right_width, len(right))
        while start > 0 and _is_continuation_byte(
            encoder.token_bytes[left[start]].as_py()[0]
        ):
            start -= 1
        while end < len(right) and _is_continuation_byte(
            encoder.token_bytes[right[end]].as_py()[0]
        ):
            end += 1
        window_bytes, _ = to_utf8_buffers(
            encoder.token_bytes.take(np.concatenate([left[start:], right[:end]]))
        )
        window_ids = encoder.encode_one(window_bytes.tobytes())
        left_matches = start == 0 or np.array_equal(
            window_ids[:overlap], left[start : start + overlap]
        )
        right_matches = end == len(right) or np.array_equal(
            window_ids[-overlap:], right[end - overlap : end]
        )
        if left_matches and right_matches:
            return np.concatenate([left[:start], window_ids, right[end:]])
        left_width = left_width if left_matches else 2 * left_width
        right_width = right_width if right_matches else 2 * right_width


def _is_continuation_byte(byte: int) -> bool:
    return byte & 0xC0 == 0x80


def _tokenize_rows(df: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Replace the `text` column with its token `ids`."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, ENCODER_BATCH_BYTES):
            yield batch.drop_columns("text").append_column(
                "ids", to_list_array(*Encoder(vocabulary).encode(batch["text"]))
            )

    return df.mapInArrow(
        encode_batches, f"{df.drop('text').schema.toDDL()}, ids array<int>"
    )

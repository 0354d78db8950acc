"""Incremental token counts that are updated after edits without re-encoding the whole text.

A document is split at guaranteed pre-token boundaries into *segments* of a few hundred bytes.
Two segment trees, stored as array columns alongside the text, hold the sums of their character and
token counts. The character tree locates the segments affected by an edit. Only those are re-encoded,
and the delta is propagated up the token tree, whose root is the document's token count.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from ledgerloom.llm.batches import split_batches, counts_to_offsets
from ledgerloom.llm.corpus import select_id_and_text
from ledgerloom.llm.vocabulary import ENCODER_BATCH_BYTES, Encoder

SEGMENT_BYTES = 256

# When edits grow a segment past this multiple of the target size, it is split and the trees are rebuilt.
MAX_SEGMENT_GROWTH = 8

INDEX_SCHEMA = "doc_id long, text string, n_tokens long, char_sums array<int>, token_sums array<int>"


def build_token_index(
    docs: DataFrame, vocabulary: Broadcast, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Return each row's `doc_id`, `text` and exact `n_tokens`, with the segment trees `char_sums` and `token_sums`.

    Null text is treated as empty and has no tokens. Rows are processed independently without a shuffle, so
    null ids and duplicate rows are preserved. Other columns are ignored. Empty input gives empty output.
    """

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, ENCODER_BATCH_BYTES):
            trees = [
                Trees.over(*counts)
                for counts in _measure_segments(
                    Encoder(vocabulary), batch["text"], segment_bytes
                )
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": batch["text"]}
                | _trees_to_columns(trees)
            )

    return select_id_and_text(docs).mapInArrow(index_batches, INDEX_SCHEMA)


def apply_edits(
    index: DataFrame,
    edits: Column | str,
    vocabulary: Broadcast,
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Apply each row's `edits` to `index`, and add the counts `n_tokens_before` and `reencoded_chars`.

    `edits` is an array of structs (`start`, `length`, `replacement`), with zero-based code point offsets.
    Edits apply in order, each to the result of the previous one. Ranges are clamped to the text.
    A null length is treated as 0 and a null replacement as empty; a null array, edit or start is a no-op.
    The result is itself a valid index. Other columns of `index` are ignored.
    """

    def update_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            texts, trees, dirty_segments = [], [], []
            for row in batch.to_pylist():
                trees.append(Trees(row["char_sums"], row["token_sums"]))
                text, dirty_leaves = _apply_text_edits(
                    row["text"], trees[-1], row["edits"] or []
                )
                dirty_segments += [
                    (len(texts), leaf, text[trees[-1].span(leaf)])
                    for leaf in dirty_leaves
                ]
                texts.append(text)

            reencoded_chars = np.zeros(len(batch), np.int64)
            oversized = {}
            counts = _measure_segments(
                Encoder(vocabulary),
                pa.array([text for *_, text in dirty_segments], "string"),
                segment_bytes,
            )
            for (row, leaf, text), (chars, tokens) in zip(
                dirty_segments, counts, strict=True
            ):
                trees[row].put(leaf, len(text), sum(tokens))
                reencoded_chars[row] += len(text)
                if len(chars) > MAX_SEGMENT_GROWTH:
                    oversized.setdefault(row, {})[leaf] = chars, tokens
            for row, splits in oversized.items():
                trees[row] = trees[row].divided(splits)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string())}
                | _trees_to_columns(trees)
                | {
                    "n_tokens_before": batch["n_tokens"],
                    "reencoded_chars": reencoded_chars,
                }
            )

    edits = col(edits) if isinstance(edits, str) else edits
    inputs = index.select(
        "doc_id", "text", "n_tokens", "char_sums", "token_sums", edits.alias("edits")
    )
    return inputs.mapInArrow(
        update_batches, f"{INDEX_SCHEMA}, n_tokens_before long, reencoded_chars long"
    )


class Trees:
    """Segment trees of a document's character and token counts. Node 1 is the root; node n has children 2n and 2n + 1."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens
        self.first_leaf = len(chars) // 2

    @classmethod
    def over(cls, chars: Sequence[int], tokens: Sequence[int]) -> "Trees":
        """Build the trees from per-segment counts, padding with empty leaves up to a power of two."""
        num_leaves = 1 << max(len(chars) - 1, 0).bit_length()

        def build_tree(values: Sequence[int]) -> list[int]:
            nodes = [0] * num_leaves + list(values) + [0] * (num_leaves - len(values))
            for node in range(num_leaves - 1, 0, -1):
                nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
            return nodes

        return cls(build_tree(chars), build_tree(tokens))

    def leaf_at(self, position: int) -> int:
        """Return the leaf containing the character at `position`, clamped to the bounds of the text."""
        node = 1
        position = max(min(position, self.chars[1] - 1), 0)
        while node < self.first_leaf:
            node *= 2
            if position >= self.chars[node]:
                position -= self.chars[node]
                node += 1
        return node

    def span(self, leaf: int) -> slice:
        """Return the character range that a leaf covers in the text."""
        start, node = 0, leaf
        while node > 1:
            start += self.chars[node - 1] if node % 2 else 0
            node //= 2
        return slice(start, start + self.chars[leaf])

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        """Set a leaf's counts and update the sums of its ancestors."""
        node = leaf
        char_delta = chars - self.chars[leaf]
        token_delta = tokens - self.tokens[leaf]
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2

    def divided(self, splits: dict[int, tuple[list[int], list[int]]]) -> "Trees":
        """Return new trees with each leaf in `splits` replaced by its sub-segments and empty leaves dropped."""
        chars, tokens = [], []
        for leaf in range(self.first_leaf, len(self.chars)):
            if self.chars[leaf]:
                leaf_chars, leaf_tokens = splits.get(
                    leaf, ([self.chars[leaf]], [self.tokens[leaf]])
                )
                chars += leaf_chars
                tokens += leaf_tokens
        return Trees.over(chars, tokens)


def _apply_text_edits(
    text: str, trees: Trees, edits: list[dict | None]
) -> tuple[str, set[int]]:
    """Apply edits to a text and its character sums. Return the new text and the leaves that need re-encoding.

    A segment boundary depends on the characters on both sides of it, so each edit's range is widened
    by one character in each direction. All affected segments are merged into the first of them.
    """
    dirty_leaves = set()
    for edit in edits:
        if edit is None or edit["start"] is None:
            continue
        start = min(max(edit["start"], 0), len(text))
        end = min(max(edit["start"] + (edit["length"] or 0), start), len(text))
        replacement = edit["replacement"] or ""
        first = trees.leaf_at(start - 1)
        last = trees.leaf_at(end)
        merged_length = (
            sum(trees.chars[first : last + 1]) + len(replacement) - (end - start)
        )
        for leaf in range(first + 1, last + 1):
            trees.put(leaf, 0, 0)
        trees.put(first, merged_length, 0)
        dirty_leaves.add(first)
        text = text[:start] + replacement + text[end:]
    return text, dirty_leaves


def _measure_segments(
    encoder: Encoder, texts: pa.Array, segment_bytes: int
) -> list[tuple[list[int], list[int]]]:
    """Split each text into segments and return their character and token counts."""
    chunks = encoder.chunks(texts)
    offsets_in_text = chunks.bounds[:-1] - np.repeat(
        chunks.bounds[chunks.offsets[:-1]], np.diff(chunks.offsets)
    )
    is_segment_start = (offsets_in_text == 0) | (
        np.diff(offsets_in_text // segment_bytes, prepend=0) > 0
    )
    segment_starts = np.flatnonzero(np.append(is_segment_start, True))
    byte_bounds = chunks.bounds[segment_starts]
    continuation_bytes = np.flatnonzero(chunks.data & 0xC0 == 0x80)
    chars = np.diff(
        byte_bounds - np.searchsorted(continuation_bytes, byte_bounds)
    ).tolist()
    tokens = np.diff(counts_to_offsets(chunks.counts)[segment_starts]).tolist()
    return [
        (chars[start:end], tokens[start:end])
        for start, end in pairwise(
            np.searchsorted(segment_starts, chunks.offsets).tolist()
        )
    ]


def _trees_to_columns(trees: list[Trees]) -> dict[str, pa.Array]:
    return {
        "n_tokens": pa.array([tree.tokens[1] for tree in trees], pa.int64()),
        "char_sums": pa.array([tree.chars for tree in trees], pa.list_(pa.int32())),
        "token_sums": pa.array([tree.tokens for tree in trees], pa.list_(pa.int32())),
    }

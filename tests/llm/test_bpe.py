"""Tests that BPE encoding and decoding match the reference tokenizer, wherever the text is split."""

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import bpe, jobs
from ledgerloom.llm.batches import to_list_array
from ledgerloom.llm.vocabulary import broadcast_vocabulary
from tests.comparing import sort_rows, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def encode_with_tree(encoder, text: str, leaf_bytes: int) -> list[int]:
    leaf_tokens = [
        encoder.encode_one(leaf)
        for leaf in bpe.split_into_leaves(text.encode(), leaf_bytes)
    ]
    return bpe.merge_leaf_tokens(encoder, leaf_tokens).tolist()


def test_job_matches_reference_tokenizer(spark, medium_dir, ids_of):
    encoded = (
        (doc_id, ids_of(text), text) for doc_id, text in read_sample_rows(medium_dir)
    )
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, ids, text in encoded
    ]
    assert collect_sorted(jobs.encode_and_decode(spark, medium_dir)) == sort_rows(
        expected
    )


def test_edge_case_rows_round_trip(spark, vocabulary, ids_of):
    rows = [
        *make_edge_case_rows(),
        (1, generate_text(1, 3000).replace(" ", "")),
        (2, " " * 5001),
        (3, "a" * 20_001),
    ]
    encoded_df = bpe.encode(
        with_conflicting_columns(make_documents(spark, rows)),
        vocabulary,
        leaf_bytes=300,
    )
    expected = sort_rows((doc_id, ids_of(text), text or "") for doc_id, text in rows)
    assert collect_sorted(bpe.decode(encoded_df, vocabulary)) == expected


def test_handles_empty_input(spark, vocabulary):
    assert (
        bpe.decode(
            bpe.encode(make_documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_replaces_invalid_utf8_bytes(spark, vocabulary, ids_of):
    # Synthetic text that is deliberately invalid UTF-8.
    docs_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    assert collect_sorted(bpe.encode(docs_df, vocabulary)) == [(1, ids_of("a�b"))]


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.none() | EDGE_CASE_TEXTS, max_size=5))
def test_chunks_encode_independently(encoder, ids_of, texts):
    assert to_list_array(*encoder.encode(pa.array(texts, pa.string()))).to_pylist() == [
        ids_of(text) for text in texts
    ]


def test_pretokenization_matches_reference_for_every_character(encoder, ids_of):
    characters = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"{char}'s {char}  " for char in characters[offset::64])
        for offset in range(64)
    ]
    assert to_list_array(*encoder.encode(pa.array(texts))).to_pylist() == [
        ids_of(text) for text in texts
    ]


@settings(max_examples=150, deadline=None)
@given(
    parts=st.lists(st.tuples(EDGE_CASE_TEXTS, st.integers(1, 60)), max_size=4),
    leaf_bytes=st.integers(8, 900),
)
def test_merged_leaves_match_reference_for_any_leaf_boundary(
    encoder, ids_of, parts, leaf_bytes
):
    text = "".join(part * repeats for part, repeats in parts)
    assert encode_with_tree(encoder, text, leaf_bytes) == ids_of(text)


@pytest.mark.parametrize("unit", ["a", "-", "0", "\n", "ab", "😀", "'s"])
def test_merge_window_expands_to_cover_token_mismatch(encoder, ids_of, unit):
    text = "x" + unit * 30_002 + " end"
    assert encode_with_tree(encoder, text, 9000) == ids_of(text)


def test_merge_reencodes_small_fraction_of_text_without_spaces(encoder, monkeypatch):
    text = generate_text(2, 20_000).replace(" ", "").encode()
    window_sizes = []
    leaf_tokens = [
        encoder.encode_one(leaf) for leaf in bpe.split_into_leaves(text, bpe.LEAF_BYTES)
    ]
    encode_one = encoder.encode_one
    monkeypatch.setattr(
        encoder,
        "encode_one",
        lambda window: window_sizes.append(len(window)) or encode_one(window),
    )
    assert np.array_equal(bpe.merge_leaf_tokens(encoder, leaf_tokens), encode_one(text))
    assert sum(window_sizes) < 0.1 * len(text)


@settings(deadline=None)
@given(ids=st.lists(st.integers(0, 300) | st.integers(50_250, 50_260)))
def test_decode_matches_reference_for_arbitrary_ids(encoder, tokenizer, ids):
    decoded = encoder.decode(pa.array([ids, None, [None, -1]], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        tokenizer.decode(ids, skip_special_tokens=False),
        "",
        "",
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        broadcast_vocabulary(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )

"""Tests that incrementally updated token counts match a full recount."""

import random

from pyspark.sql.functions import expr, lit

from ledgerloom.llm.token_counts import Trees, apply_edits, build_token_index
from tests.comparing import sort_rows, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_FRAGMENTS,
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

EDITS_TYPE = "array<struct<start: long, length: long, replacement: string>>"


def apply_text_edits(text: str, edits: list[tuple]) -> str:
    for start, length, replacement in edits:
        text = text[:start] + replacement + text[start + length :]
    return text


def with_edits(index_df, edits: dict[int, list]):
    return index_df.join(
        index_df.sparkSession.createDataFrame(
            edits.items(), f"doc_id long, edits {EDITS_TYPE}"
        ),
        "doc_id",
    )


def test_counts_tokens_in_edge_case_rows(spark, vocabulary, ids_of):
    index_df = build_token_index(
        with_conflicting_columns(make_documents(spark, make_edge_case_rows())),
        vocabulary,
    )
    assert collect_sorted(index_df, "doc_id", "n_tokens") == sort_rows(
        (doc_id, len(ids_of(text))) for doc_id, text in make_edge_case_rows()
    )
    edited_df = apply_edits(
        with_conflicting_columns(index_df),
        expr(f"CAST(array((1, 2, 'X ')) AS {EDITS_TYPE})"),
        vocabulary,
    )
    expected = (
        (doc_id, len(ids_of(apply_text_edits(text or "", [(1, 2, "X ")]))))
        for doc_id, text in make_edge_case_rows()
    )
    assert collect_sorted(edited_df, "doc_id", "n_tokens") == sort_rows(expected)


def test_persisted_index_stays_correct_across_random_edit_batches(
    spark, vocabulary, ids_of, tmp_path
):
    rng = random.Random(0)

    def generate_edge_case_text(fragment_limit: int) -> str:
        return "".join(
            rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(fragment_limit))
        )

    def generate_edits(text: str) -> list[tuple]:
        lengths = rng.choices(
            [0, 1, 3, 30, 1000], weights=[5, 5, 5, 2, 1], k=rng.randrange(5)
        )
        return [
            (
                rng.randint(0, len(text)),
                length,
                generate_edge_case_text(rng.choice([1, 3, 90])),
            )
            for length in lengths
        ]

    texts = {doc_id: generate_edge_case_text(120) for doc_id in range(500)}
    index_df = build_token_index(
        make_documents(spark, list(texts.items())), vocabulary, segment_bytes=4
    )
    for batch_id in map(str, range(3)):
        edits = {doc_id: generate_edits(text) for doc_id, text in texts.items()}
        apply_edits(with_edits(index_df, edits), "edits", vocabulary, 4).write.parquet(
            str(tmp_path / batch_id)
        )
        index_df = spark.read.parquet(str(tmp_path / batch_id))
        texts = {
            doc_id: apply_text_edits(text, edits[doc_id])
            for doc_id, text in texts.items()
        }
        expected = [(doc_id, text, len(ids_of(text))) for doc_id, text in texts.items()]
        assert collect_sorted(index_df, "doc_id", "text", "n_tokens") == expected


def test_reencodes_only_edited_region_and_splits_large_insertions(spark, vocabulary):
    index_df = build_token_index(
        make_documents(spark, [(1, generate_text(1, 50_000)), (2, "short")]), vocabulary
    )
    edits = {1: [(100_000, 3, "new")], 2: [(2, 0, generate_text(2, 5000))]}
    small_edit_row, large_edit_row = (
        apply_edits(with_edits(index_df, edits), "edits", vocabulary)
        .orderBy("doc_id")
        .collect()
    )
    assert 0 < small_edit_row.reencoded_chars < 600
    assert max(large_edit_row.char_sums[len(large_edit_row.char_sums) // 2 :]) < 300


def test_handles_null_and_out_of_range_edits(spark, vocabulary):
    edits = {1: None, 2: [None, (None, 1, "x")], 3: [(1, None, None)]}
    edits |= {4: [(-2, 3, "")], 5: [(99, 5, "!")], 6: [(1, -4, "-")]}
    index_df = build_token_index(
        make_documents(spark, [(doc_id, "abc") for doc_id in edits]), vocabulary
    )
    edited_rows = collect_sorted(
        apply_edits(with_edits(index_df, edits), "edits", vocabulary), "doc_id", "text"
    )
    assert [text for _, text in edited_rows] == [
        "abc",
        "abc",
        "abc",
        "bc",
        "abc!",
        "a-bc",
    ]


def test_handles_empty_input(spark, vocabulary):
    index_df = build_token_index(make_documents(spark, []), vocabulary)
    assert apply_edits(index_df, lit(None).cast(EDITS_TYPE), vocabulary).collect() == []


def test_segment_trees_skip_empty_leaves_and_update_sums():
    trees = Trees.over([3, 0, 4], [1, 0, 2])
    assert [trees.span(trees.leaf_at(position)) for position in (-1, 2, 3, 7)] == [
        slice(0, 3)
    ] * 2 + [slice(3, 7)] * 2
    trees.put(trees.leaf_at(3), 10, 5)
    assert (trees.chars[1:4], trees.tokens[1:4]) == ([13, 3, 10], [6, 1, 5])

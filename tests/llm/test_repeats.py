"""Tests that seed-and-extend span deduplication removes the same words as a brute-force sliding window."""

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import transform

from ledgerloom.llm import jobs, repeats
from ledgerloom.llm.repeats import remove_duplicate_spans, find_duplicate_spans
from ledgerloom.llm.seeds import compress_periodic_seeds, expand_periodic_seeds, winnow
from tests.comparing import sort_rows, collect_sorted
from tests.llm.corpora import (
    assert_job_matches_its_sql,
    replace_words,
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def brute_force_remove_repeats(rows: list[tuple], window_size: int) -> list[tuple]:
    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    min_doc_id_by_window = {}
    for doc_id, words in sorted(
        (doc for doc in tokenized_docs if doc[0] is not None), reverse=True
    ):
        min_doc_id_by_window |= {
            tuple(words[start : start + window_size]): doc_id
            for start in range(len(words) - window_size + 1)
        }
    results = []
    for doc_id, words in tokenized_docs:
        starts = range(len(words) - window_size + 1) if doc_id is not None else []
        duplicate_starts = (
            start
            for start in starts
            if min_doc_id_by_window[tuple(words[start : start + window_size])] < doc_id
        )
        removed_positions = {
            position
            for start in duplicate_starts
            for position in range(start, start + window_size)
        }
        results.append(
            (
                doc_id,
                [
                    word
                    for position, word in enumerate(words)
                    if position not in removed_positions
                ],
                len(removed_positions),
            )
        )
    return sort_rows(results)


def get_remaining_words(cleaned_df) -> list[tuple]:
    rows = collect_sorted(cleaned_df, "doc_id", "text", "n_removed")
    return sort_rows(
        (doc_id, (text or "").encode().split(), n_removed)
        for doc_id, text, n_removed in rows
    )


def test_job_matches_reference_sql(spark, medium_dir):
    assert_job_matches_its_sql(spark, jobs.remove_repeated_passages, medium_dir)


def test_handles_edge_case_rows_long_duplicates_and_window_size_boundary(spark):
    passage = generate_text(1, 50)
    long_text = generate_text(908, 40_000)
    rows = [
        *make_edge_case_rows(),
        (1, f"{generate_text(2, 30)} {passage} {generate_text(3, 30)}"),
        (2, f"{passage} {generate_text(4, 5)}"),
        (3, replace_words(passage, 49)),
        (4, f"{generate_text(5, 60)} and again {generate_text(5, 60)}"),
        (5, "same " * 30_000),
        (6, "other " + "same " * 30_000),
        (1000, replace_words(long_text, 511, 20_000, 20_030)),
        (1001, generate_text(907, 65)),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    cleaned_df = remove_duplicate_spans(docs)
    assert cleaned_df.columns == [*docs.columns, "n_removed"]
    assert get_remaining_words(cleaned_df) == brute_force_remove_repeats(rows, 50)


@pytest.mark.parametrize(("window", "anchor", "block"), [(9, 2, 16), (12, 12, 5)])
def test_small_vocabulary_with_shared_anchors_matches_brute_force(
    spark, as_if_large, window, anchor, block
):
    rng = random.Random(window)
    rows = [
        (n // 2, " ".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(50)
    ]
    assert get_remaining_words(
        remove_duplicate_spans(make_documents(spark, rows), window, anchor, block)
    ) == brute_force_remove_repeats(rows, window)


def test_periodic_text_of_varying_length_matches_brute_force(spark):
    rng = random.Random(0)
    patterns = ["a ", "a b ", "b a ", "a a b ", "c "]
    rows = [
        (n, "".join(rng.choice(patterns) * rng.randrange(14) for _ in range(6)))
        for n in range(80)
    ]
    assert get_remaining_words(
        remove_duplicate_spans(make_documents(spark, rows), 14, 3, 32)
    ) == brute_force_remove_repeats(rows, 14)


def test_anchor_hash_collisions_do_not_affect_results(spark, monkeypatch):
    original_anchors = repeats._anchors
    colliding_seeds = transform(
        "seeds", lambda seed: seed.withField("hash", seed["hash"] % 3)
    )
    monkeypatch.setattr(
        repeats,
        "_anchors",
        lambda *args: original_anchors(*args).withColumn("seeds", colliding_seeds),
    )
    rows = [
        (n, f"{generate_text(n, 40)} {generate_text(n % 3 + 100, 70)}")
        for n in range(9)
    ]
    assert get_remaining_words(
        remove_duplicate_spans(make_documents(spark, rows))
    ) == brute_force_remove_repeats(rows, 50)


def test_spans_are_maximal_and_remaining_whitespace_is_preserved(spark):
    rows = [
        (1, "a b c d"),
        (2, "c d e f"),
        (3, "\n x\ty\n\na b c d e f\nz  "),
        (4, None),
        (5, " a b c"),
    ]
    docs = make_documents(spark, rows)
    assert collect_sorted(find_duplicate_spans(docs, 3, 2)) == [
        (3, 2, 8, 1),
        (5, 0, 3, 1),
    ]
    cleaned_rows = collect_sorted(remove_duplicate_spans(docs, 3, 2), "doc_id", "text")
    assert cleaned_rows == [*rows[:2], (3, "\n x\ty\n\nz  "), (4, None), (5, " ")]


def test_handles_empty_input(spark):
    assert remove_duplicate_spans(make_documents(spark, [])).collect() == []


@given(
    st.lists(st.lists(st.sampled_from("abc"), max_size=30), min_size=1, max_size=4),
    st.integers(1, 6),
)
def test_winnow_selects_one_consistent_seed_per_window(tokenized_docs, anchor_size):
    fingerprint_by_window = {}
    for words, seeds in zip(
        tokenized_docs,
        winnow(pa.array(map(" ".join, tokenized_docs)), 6, anchor_size).to_pylist(),
        strict=True,
    ):
        window_seeds = [
            (start, seed)
            for seed in seeds
            for start in range(seed["first"], seed["last"] + 1)
        ]
        assert [start for start, _ in window_seeds] == list(range(len(words) - 5))
        for start, seed in window_seeds:
            fingerprint = seed["hash"], seed["position"] - start
            assert 0 <= fingerprint[1] <= 6 - anchor_size
            assert (
                fingerprint_by_window.setdefault(
                    tuple(words[start : start + 6]), fingerprint
                )
                == fingerprint
            )


@given(
    st.lists(
        st.lists(st.sampled_from(["a", "b", "a b a b a b"]), max_size=20).map(" ".join)
    ),
    st.integers(1, 7),
)
def test_periodic_seed_compression_round_trips(texts, window_size):
    seeds = winnow(pa.array(texts, pa.string()), window_size, min(window_size, 2))
    assert [
        list(expand_periodic_seeds(compressed))
        for compressed in compress_periodic_seeds(seeds, 16).to_pylist()
    ] == seeds.to_pylist()


def test_repeated_bigram_compresses_to_one_seed_per_block():
    assert (
        len(
            compress_periodic_seeds(winnow(pa.array(["so on " * 1000]), 50, 20), 512)[0]
        )
        == 4
    )

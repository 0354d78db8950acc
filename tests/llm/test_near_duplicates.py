"""Tests that near-duplicate clusters match a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import jobs, minhash, near_duplicates
from ledgerloom.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_components,
)
from tests.comparing import sort_rows, collect_sorted
from tests.llm.corpora import (
    replace_words,
    make_documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)


def shingles(text: str | None, shingle_size: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_near_duplicates(
    rows: list[tuple], shingle_size: int = 5, threshold: Fraction = Fraction(4, 5)
) -> list[tuple]:
    shingled_docs = [(doc_id, shingles(text, shingle_size)) for doc_id, text in rows]
    labels = {doc_id: doc_id for doc_id, _ in rows}
    for (id_a, shingles_a), (id_b, shingles_b) in combinations(
        [doc for doc in shingled_docs if doc[0] is not None and doc[1]], 2
    ):
        overlap = len(shingles_a & shingles_b)
        if overlap and overlap >= threshold * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            min_label, max_label = sorted((labels[id_a], labels[id_b]))
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return sort_rows(
        (doc_id, len(shingle_set), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, shingle_set in shingled_docs
    )


def test_job_matches_brute_force(spark, medium_dir):
    expected = brute_force_near_duplicates(
        read_sample_rows(medium_dir), 3, Fraction(85, 100)
    )
    assert collect_sorted(jobs.group_near_duplicates(spark, medium_dir)) == expected


def test_handles_edge_case_rows_transitive_matches_and_exact_threshold(spark):
    base_text = generate_text(1, 104)
    boundary_words = generate_text(2, 104).split()
    rows = [
        *make_edge_case_rows(),
        *[
            (10 + n, replace_words(base_text, *range(10, 10 + 20 * n, 10)))
            for n in range(4)
        ],
        (20, " ".join(boundary_words)),
        (21, " ".join(boundary_words[:84])),
        (22, " ".join(boundary_words[21:])),
        (30, "Two WORDS"),
        (31, " two\nwords "),
        (32, "É"),
        (33, "é"),
    ]
    actual = collect_sorted(
        near_duplicate_components(with_conflicting_columns(make_documents(spark, rows)))
    )
    assert actual == brute_force_near_duplicates(rows)
    labels = {doc_id: label for doc_id, _, label, _ in actual}
    assert [labels[doc_id] for doc_id in (13, 21, 22, 31, 33, 903)] == [
        10,
        20,
        22,
        30,
        33,
        903,
    ]


def test_finds_matches_across_blocks_of_large_candidate_group(spark, as_if_large):
    rng = random.Random(0)
    base_text = generate_text(3, 120)
    rows = [
        (n, replace_words(base_text, *rng.sample(range(5, 115, 6), 3)))
        for n in range(60)
    ]
    expected = brute_force_near_duplicates(rows)
    assert 1 < len({label for _, _, label, _ in expected}) < 30
    assert (
        collect_sorted(
            near_duplicate_components(make_documents(spark, rows), block_docs=4)
        )
        == expected
    )


def test_comparisons_scale_linearly_for_near_duplicates_and_template_pages(
    spark, monkeypatch
):
    tile_sizes = []
    original_compare = near_duplicates._compare

    def compare_spy(tiles_df, *args):
        tile_sizes.append(
            [count for *_, count in tiles_df.groupBy("pivot", "tile").count().collect()]
        )
        return original_compare(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    duplicate_rows = [
        (n, replace_words(generate_text(4, 200), n % 200, to=f"own{n}"))
        for n in range(300)
    ]
    template_rows = [
        (n, f"{generate_text(5, 150)} {generate_text(n, 30)}") for n in range(300, 600)
    ]
    components_df = near_duplicate_components(
        make_documents(spark, duplicate_rows + template_rows), block_docs=20
    )
    assert collect_sorted(components_df.where("kept"), "doc_id") == [
        (0,),
        *((n,) for n in range(300, 600)),
    ]
    within_block_sizes, cross_block_sizes = tile_sizes
    assert max(within_block_sizes) < 45
    assert cross_block_sizes == []


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (3, generate_text(6, 50)),
        (2, generate_text(6, 50)),
        (2, generate_text(6, 50)),
        (4, None),
        (5, None),
        (None, generate_text(6, 50)),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df, "doc_id") == [(None,), (2,), (4,), (5,)]


def test_handles_empty_input(spark):
    assert near_duplicate_components(make_documents(spark, [])).collect() == []


def test_signature_values_are_minima_under_circulant_permutations():
    initial_permutation, circulant_permutation = minhash.generate_permutations(seed=1)
    (hashes,) = minhash.iter_shingle_sets(pa.array([generate_text(7, 5000)]), 3)
    expected = [
        np.roll(circulant_permutation, -shift)[
            initial_permutation[hashes % minhash.PERMUTATION_SIZE]
        ].min()
        for shift in range(16)
    ]
    assert (
        minhash.MinHasher(initial_permutation, circulant_permutation, 16)
        .signature(hashes)
        .tolist()
        == expected
    )


def test_signature_match_rate_approximates_jaccard_similarity():
    hasher = minhash.MinHasher(*minhash.generate_permutations(seed=0), 192)
    rng = np.random.default_rng(0)
    unions = rng.integers(0, 2**63, (300, 200), np.uint64)
    matches = np.array(
        [
            hasher.signature(union[:185]) == hasher.signature(union[15:])
            for union in unions
        ]
    )
    assert matches.mean() == pytest.approx(0.85, abs=0.01)
    assert matches.reshape(300, 32, 6).all(axis=2).mean() == pytest.approx(
        0.85**6, abs=0.02
    )


@pytest.mark.parametrize("threshold", [0.1, 0.5, 0.8, 0.85, 1])
def test_lsh_banding_bounds_false_negative_rate(threshold):
    num_bands, rows_per_band = minhash.Banding.for_threshold(threshold)
    assert (
        1 - threshold**rows_per_band
    ) ** num_bands <= minhash.MAX_FALSE_NEGATIVE_RATE

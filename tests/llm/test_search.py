"""Tests that tiled top-k search matches brute-force scoring and sorting of all pairs."""

import random
from operator import mul

import pytest

from ledgerloom.llm import jobs
from ledgerloom.llm.search import quantize, search_top_k
from tests.comparing import collect_sorted
from tests.llm.corpora import assert_job_matches_its_sql, with_conflicting_columns
from tests.plan_facts import get_executed_plan


def vectors(spark, rows, element_type="long"):
    return spark.createDataFrame(rows, f"vec_id long, embedding array<{element_type}>")


def brute_force_top_k(queries, candidates, k: int) -> list[tuple]:
    results = []
    for query_id, query in sorted(queries):
        scores = [
            (-sum(map(mul, query, candidate)), vec_id)
            for vec_id, candidate in candidates
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return results


def test_job_matches_reference_sql(spark, medium_dir):
    assert_job_matches_its_sql(spark, jobs.search_embeddings, medium_dir)


def test_sharded_multilevel_merge_handles_ties_and_duplicate_rows(spark):
    rng = random.Random(0)
    rows = [
        (n, [rng.randint(-1, 1) for _ in range(rng.choice([0, 2, 4, 4, 4]))])
        for n in range(150)
    ]
    queries = rows[::5]
    candidates = rows + rows[:3] * 9
    input_dfs = (
        with_conflicting_columns(vectors(spark, input_rows))
        for input_rows in (queries * 2, candidates)
    )
    result_df = search_top_k(*input_dfs, k=7, side_components=60, fan_in=3)
    assert collect_sorted(result_df) == brute_force_top_k(queries, candidates, 7)
    assert "Broadcast" not in get_executed_plan(result_df)


def test_skips_invalid_rows_and_allows_fewer_than_k_results(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, [0.5, -0.001]),
        (2, [1.0, 1.0]),
        (3, None),
        (4, [None, 1.0]),
        (5, [nan, 1.0]),
        (6, [-inf, 0.0]),
    ]
    quantized_df = vectors(spark, [*rows, (None, [1.0, 1.0])], "float").withColumn(
        "embedding", quantize("embedding", 256)
    )
    assert collect_sorted(search_top_k(quantized_df, quantized_df, 5)) == [
        (1, 1, 2, 127 * 256),
        (2, 1, 1, 127 * 256),
    ]


def test_integer_scores_stay_exact_beyond_double_precision(spark):
    queries = [(0, [2**31, 1])]
    candidates = [(1, [2**30, 1]), (2, [2**30, 2]), (3, [2**40, 0])]
    actual = collect_sorted(
        search_top_k(vectors(spark, queries), vectors(spark, candidates), 3)
    )
    assert actual == [(0, 1, 3, 2**63 - 1), (0, 2, 2, 2**61 + 2), (0, 3, 1, 2**61 + 1)]


def test_supports_float_scores_and_self_matches(spark):
    vectors_df = vectors(spark, [(1, [0.5, 0.25]), (2, [0.25, 0.0])], "float")
    assert collect_sorted(
        search_top_k(vectors_df, vectors_df, 1, exclude_own=False)
    ) == [(1, 1, 1, 0.3125), (2, 1, 1, 0.125)]


@pytest.mark.parametrize(
    ("queries", "candidates"), [([], [(1, [1])]), ([(1, [1])], []), ([], [])]
)
def test_handles_empty_queries_or_candidates(spark, queries, candidates):
    assert (
        search_top_k(vectors(spark, queries), vectors(spark, candidates), 3).collect()
        == []
    )

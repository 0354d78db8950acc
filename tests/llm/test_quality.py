"""Tests for the quality classifier's holdout accuracy and weighted k-nearest-neighbor scoring."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import jobs, quality
from ledgerloom.llm.quality import fit_quality_model, filter_by_quality, score_quality
from ledgerloom.llm.terms import compute_term_weights
from tests.comparing import collect_sorted
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def spam(seed: int) -> str:
    """Generate synthetic, deliberately corrupted text for these tests."""
    return "!! ".join(generate_text(seed, 10).upper().split() * 8)


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents(
        spark, [(n, generate_text(n, 80) if n % 4 else spam(n)) for n in range(60)]
    )
    return fit_quality_model(
        with_conflicting_columns(docs),
        make_labels(spark, [(n, int(n % 4 > 0)) for n in range(60)]),
    )


@pytest.mark.parametrize("size", ["small_dir", "medium_dir"])
def test_holdout_recall_is_high_for_both_classes(spark, request, size):
    data_dir = request.getfixturevalue(size)
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored_rows = (
        jobs.classify_quality(spark, data_dir).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored_rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in scored_rows
                    if row.held_out and row.quality == label
                ]
            )
            >= 0.97
        )


def test_holdout_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{small_dir}/labels.parquet")
    flipped_df = labels_df.withColumn(
        "quality", labels_df.quality.bitwiseXOR(quality.is_held_out().cast("int"))
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert collect_sorted(
        jobs.classify_quality(spark, str(tmp_path))
    ) == collect_sorted(jobs.classify_quality(spark, small_dir))


def test_scores_match_brute_force_knn(spark, model):
    rows = [(n, f"{generate_text(n, n % 150)} {spam(n)}") for n in range(100, 400)]
    expected = []
    for _, text in rows:
        similarities = (
            model.vectors.astype(float)
            @ model.embed(compute_term_weights(pa.array([text])))[0]
        )
        neighbor_mask = (similarities >= np.sort(similarities)[-20]) & (
            similarities >= quality.QUANTIZATION_STEP
        )
        expected.append(
            np.average(
                model.labels[neighbor_mask],
                weights=similarities[neighbor_mask] ** quality.SIMILARITY_EXPONENT,
            )
        )
    actual = collect_sorted(
        score_quality(make_documents(spark, rows).coalesce(1), model, 20),
        "doc_id",
        "score",
    )
    assert [score for _, score in actual] == pytest.approx(expected)


def test_scores_edge_case_rows_and_uses_mean_label_for_blank_text(spark, model):
    scored_rows = collect_sorted(
        score_quality(
            with_conflicting_columns(make_documents(spark, make_edge_case_rows())),
            model,
        ),
        "text",
        "score",
    )
    assert len(scored_rows) == len(make_edge_case_rows())
    assert all(0 <= score <= 1 for _, score in scored_rows)
    assert {score for text, score in scored_rows if not (text or "").strip()} == {0.75}


def test_filter_scores_full_text_and_leaves_retained_rows_unchanged(spark, model):
    rows = [
        (1, generate_text(1, 2000)),
        (2, f"{generate_text(1, 2000)} {' '.join(map(spam, range(500)))}"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows)).withColumnRenamed(
        "source", "score"
    )
    assert collect_sorted(filter_by_quality(docs, model)) == collect_sorted(
        docs.where("doc_id = 1")
    )


def test_fit_caps_sample_size_and_skips_invalid_labels(spark):
    docs = make_documents(
        spark,
        [
            *((n, generate_text(n, 20)) for n in range(30)),
            (1, generate_text(1, 20)),
            (None, "x"),
            (40, None),
        ],
    )
    labels_df = make_labels(
        spark, [(0, None), (1, 0), (1, 1), (2, 7), (None, 1), (99, 1), (40, 0)]
    )
    assert sorted(fit_quality_model(docs, labels_df).labels) == [0, 0.5]
    assert (
        len(
            fit_quality_model(
                docs, make_labels(spark, [(n, 1) for n in range(99)]), max_labelled=9
            ).labels
        )
        == 9
    )


def test_handles_empty_input(spark):
    docs = make_documents(spark, [(1, "some text")])
    empty_docs = make_documents(spark, [])
    empty_model = fit_quality_model(empty_docs, make_labels(spark, []))
    assert collect_sorted(score_quality(docs, empty_model), "score") == [(0.5,)]
    assert filter_by_quality(docs, empty_model).count() == 1
    assert score_quality(empty_docs, empty_model).collect() == []

"""Tests that anchors are the closed syncmers of the full text, regardless of surrounding context."""

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from ledgerloom.llm import fingerprints
from ledgerloom.llm.fingerprints import (
    align_documents,
    format_anchors,
    fingerprint_documents,
    jaccard_similarity,
    extract_syncmers,
)
from tests.comparing import sort_rows, collect_sorted
from tests.llm.corpora import (
    replace_words,
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.plan_facts import get_executed_plan

SPARK_HASH_SEED = 42


def closed_syncmer_positions(symbols: list[bytes], k: int, s: int) -> list[int]:
    def hash_s_mer(s_mer: list[bytes]) -> int:
        value = SPARK_HASH_SEED
        for symbol in s_mer:
            value = xxhash.xxh64_intdigest(
                xxhash.xxh64_intdigest(symbol, SPARK_HASH_SEED).to_bytes(8, "little"),
                value,
            )
        return value - (value >> 63 << 64)

    hashes = [
        hash_s_mer(symbols[start : start + s]) for start in range(len(symbols) - s + 1)
    ]
    k_mers = enumerate(
        hashes[start : start + k - s + 1] for start in range(len(symbols) - k + 1)
    )
    return [
        start
        for start, s_mer_hashes in k_mers
        if min(s_mer_hashes) in (s_mer_hashes[0], s_mer_hashes[-1])
    ] or [0]


def test_anchor_positions_match_reference_on_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "tie " * 12),
        *((10 + n, generate_text(n, n)) for n in range(6, 14)),
    ]
    fingerprints_df = fingerprint_documents(
        with_conflicting_columns(make_documents(spark, rows))
    )
    expected = (
        (doc_id, closed_syncmer_positions((text or "").encode().split(), 8, 2))
        for doc_id, text in rows
    )
    assert collect_sorted(fingerprints_df, "doc_id", "anchors.position") == sort_rows(
        expected
    )


def test_supports_character_level_syncmers(spark):
    text = generate_text(1, 40).replace(" ", "日😀")
    (row,) = fingerprint_documents(
        make_documents(spark, [(1, text)]), 12, 4, fingerprints.CHAR_SEPARATOR
    ).collect()
    assert [anchor.position for anchor in row.anchors] == closed_syncmer_positions(
        [char.encode() for char in text], 12, 4
    )


def test_aligns_shared_passage_by_context_independent_anchors(spark):
    passage = generate_text(1, 200)
    rows = [
        (1, passage),
        (2, f"{generate_text(2, 37)} {passage} {generate_text(3, 9)}"),
        (3, generate_text(4, 200)),
        (1, passage),
    ]
    fingerprints_df = fingerprint_documents(make_documents(spark, rows))
    pairs_df = spark.createDataFrame(
        [(1, 2), (1, 2), (1, 3), (1, 9), (None, 1)], "doc_id long, other_id long"
    )
    positions = closed_syncmer_positions(passage.encode().split(), 8, 2)
    assert collect_sorted(align_documents(pairs_df, fingerprints_df)) == [
        (1, 2, 37, len(positions), positions[0], positions[-1])
    ]


def test_similarity_decreases_with_fraction_of_words_changed(spark):
    text = generate_text(1, 1000)
    variants = [
        text,
        replace_words(text, 500),
        replace_words(text, *range(500, 1000)),
        generate_text(2, 1000),
        None,
    ]
    base_anchors = extract_syncmers(lit(text))
    variant_anchors = extract_syncmers(col("text"))
    similarity_df = make_documents(spark, list(enumerate(variants))).select(
        "doc_id",
        jaccard_similarity(base_anchors, variant_anchors).alias("likeness"),
        (format_anchors(base_anchors) == format_anchors(variant_anchors)).alias(
            "equal"
        ),
    )
    _, similarities, exact_matches = zip(*collect_sorted(similarity_df), strict=True)
    assert similarities == (
        1,
        pytest.approx(0.98, abs=0.015),
        pytest.approx(0.5, abs=0.06),
        0,
        0,
    )
    assert exact_matches == (True, False, False, False, False)


def test_plan_has_no_python_udf_or_shuffle(spark, small_dir):
    plan = get_executed_plan(
        fingerprint_documents(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))


def test_handles_empty_input(spark):
    assert fingerprint_documents(make_documents(spark, [])).collect() == []

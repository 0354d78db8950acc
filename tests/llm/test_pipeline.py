"""End-to-end tests that each stage's output feeds the next and that edge-case rows do not fail any stage."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.comparing import collect_sorted
from tests.llm.corpora import (
    replace_words,
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def run_pipeline_stages(
    spark, data_dir, rows: list[tuple], labels: dict[int, int]
) -> list:
    """Run the pipeline and return the input DataFrame followed by the output of each stage."""
    docs = with_conflicting_columns(make_documents(spark, rows)).withColumns(
        {
            "n_chars": length("text").cast("long"),
            "n_lines": lit("extra"),
            "n_removed": lit("extra"),
        }
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    label_columns = {
        "doc_id": pa.array(labels.keys(), pa.int64()),
        "quality": pa.array(labels.values(), pa.int32()),
    }
    pq.write_table(pa.table(label_columns), data_dir / "labels.parquet")
    packed_df = corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))
    return [
        docs,
        *(
            spark.read.parquet(str(data_dir / "out" / name))
            for name, _ in corpus_pipeline.STAGES[:-1]
        ),
        packed_df,
    ]


def test_each_stage_removes_expected_content(spark, tmp_path, ids_of):
    clean_rows = [
        (n, f"Accept our terms\n{generate_text(n, 120)}", "site") for n in range(30)
    ]
    # Synthetic text, deliberately corrupted for this test.
    spam_rows = [
        (n, "!! ".join(generate_text(n, 9).upper().split() * 9), "site")
        for n in range(30, 42)
    ]
    near_duplicate_row = (50, replace_words(generate_text(0, 120), 60), "mirror")
    duplicate_span_row = (
        51,
        f"{generate_text(51, 100)} {generate_text(1, 60)} {generate_text(52, 100)}",
        "mirror",
    )
    labels = dict.fromkeys(range(30), 1) | dict.fromkeys(range(30, 40), 0)
    *stage_dfs, packed_df = run_pipeline_stages(
        spark,
        tmp_path,
        [*clean_rows, *spam_rows, near_duplicate_row, duplicate_span_row],
        labels,
    )

    original, filtered, trimmed, deduplicated, final = (
        dict(collect_sorted(docs, "doc_id", "text")) for docs in stage_dfs
    )
    assert original.keys() - filtered.keys() == set(range(30, 42))
    assert trimmed == filtered | {n: generate_text(n, 120) for n in range(30)}
    assert deduplicated == {
        doc_id: text for doc_id, text in trimmed.items() if doc_id != 50
    }
    assert final == deduplicated | {
        51: f"{generate_text(51, 100)} {generate_text(52, 100)}"
    }
    token_counts = dict(collect_sorted(packed_df.groupBy("doc_id").sum("length")))
    assert token_counts == {
        doc_id: len(ids_of(text)) + 1 for doc_id, text in final.items()
    }
    for docs in stage_dfs:
        assert docs.dtypes == stage_dfs[0].dtypes
        assert docs.where("n_chars <> length(text)").isEmpty()


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), []], ids=["odd rows", "no rows"]
)
def test_pipeline_handles_unlabeled_edge_case_and_empty_input(spark, tmp_path, rows):
    *_, final_df, packed_df = run_pipeline_stages(spark, tmp_path, rows, {})
    expected_ids = [None, None, -(2**63), *range(901, 909)] if rows else []
    assert (
        collect_sorted(final_df, "doc_id")
        == collect_sorted(packed_df.where("piece = 0"), "doc_id")
        == [(n,) for n in expected_ids]
    )

"""Tests that lines are dropped as boilerplate only on hosts where they are frequent."""

from ledgerloom.llm import jobs
from ledgerloom.llm.boilerplate import drop_boilerplate_lines, extract_host
from tests.comparing import sort_rows, collect_sorted
from tests.llm.corpora import (
    assert_job_matches_its_sql,
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.plan_facts import get_executed_plan


def test_job_matches_reference_sql(spark, medium_dir):
    assert_job_matches_its_sql(spark, jobs.remove_boilerplate_lines, medium_dir)
    assert (
        jobs.remove_boilerplate_lines(spark, medium_dir).where("n_dropped > 0").count()
        > 0
    )


def test_ratio_threshold_is_strict_and_counts_pages_per_host(spark, as_if_large):
    rows = [
        (1, "menu\nfirst\n\nhalf", "a"),
        (2, " menu\r\nsecond\n\nhalf\nmenu", "a"),
        (3, "menu", "a"),
        (4, "again\n\nagain\nagain", "a"),
        (5, "menu\nother", "b"),
        (6, "menu", "b"),
        *[(7, None, "b")] * 2,
        (8, "alone", "c"),
        (9, "note\nx", None),
        (None, "note\ny", None),
    ]
    cleaned_df = drop_boilerplate_lines(
        make_documents(spark, rows), max_ratio=0.5, min_pages=2
    )
    assert collect_sorted(cleaned_df, "doc_id", "text", "n_lines", "n_dropped") == [
        (None, "y", 2, 1),
        (1, "first\n\nhalf", 4, 1),
        (2, "second\n\nhalf", 5, 2),
        (3, "", 1, 1),
        (4, "again\n\nagain\nagain", 4, 0),
        (5, "menu\nother", 2, 0),
        (6, "menu", 1, 0),
        *[(7, None, 0, 0)] * 2,
        (8, "alone", 1, 0),
        (9, "x", 2, 1),
    ]


def test_preserves_edge_case_rows_and_extra_columns(spark):
    docs_df = with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
    cleaned_df = drop_boilerplate_lines(docs_df)
    assert cleaned_df.columns == [*docs_df.columns, "n_lines", "n_dropped"]
    assert collect_sorted(cleaned_df, "doc_id", "text", "line") == sort_rows(
        (*row, "extra") for row in make_edge_case_rows()
    )


def test_drops_boilerplate_from_very_long_pages(spark):
    boilerplate = "\n".join(f"line {n}" for n in range(50_000))
    cleaned_df = drop_boilerplate_lines(
        make_documents(spark, [(n, f"{boilerplate}\nown {n}", "a") for n in range(5)])
    )
    assert collect_sorted(cleaned_df, "text", "n_dropped") == [
        (f"own {n}", 50_000) for n in range(5)
    ]


def test_groups_by_host_extracted_from_url(spark):
    urls = [
        "http://Example.org/a",
        "https://example.org:8/b?c",
        "http://example.net",
        "not a url",
    ]
    pages_df = spark.createDataFrame(
        [(url, "menu") for url in urls], "url string, text string"
    )
    cleaned_df = drop_boilerplate_lines(pages_df, extract_host("url"), min_pages=2)
    assert collect_sorted(cleaned_df.where("text = ''"), "url") == [
        (url,) for url in urls[:2]
    ]


def test_avoids_shuffle_when_boilerplate_is_small(spark, medium_dir):
    assert "hashpartitioning" not in get_executed_plan(
        jobs.remove_boilerplate_lines(spark, medium_dir)
    )


def test_uses_skew_join_for_hot_host_when_boilerplate_is_large(
    spark, as_if_large, configure
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"})
    docs_df = spark.range(6000).selectExpr(
        "concat('menu\n', uuid()) AS text", "if(id % 3 = 0, -1, id % 200) AS source"
    )
    assert "skew=true" in get_executed_plan(drop_boilerplate_lines(docs_df))


def test_handles_empty_input(spark):
    assert drop_boilerplate_lines(make_documents(spark, [])).collect() == []

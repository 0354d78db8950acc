"""Tests for account versioning, fraud case files, and the published database and its data dictionary."""

from datetime import datetime, timedelta

import pyarrow.dataset as ds
import pytest

from ledgerloom import Warehouse, open_bank, schema
from ledgerloom.fraud import cases
from ledgerloom.fraud.jobs import build_fraud_case_files
from ledgerloom.plans import dictionary
from ledgerloom.plans.jobs import publish_data_dictionary
from ledgerloom.postings import versions
from ledgerloom.postings.jobs import build_account_versions, post_transfers
from ledgerloom.reports.jobs import report_views
from ledgerloom.session import new_session
from ledgerloom.sources.warehouse import Replace
from tests.builders import (
    make_account,
    make_entry,
    make_request,
    make_account_feed_row,
    write_data_folder,
)
from tests.comparing import collect_sorted
from tests.plan_facts import max_rows_per_task, get_scan_metric


def make_review(review_no: int, tno: int, is_fraud: bool | None = True) -> dict:
    return dict(
        review_no=review_no, tno=tno, reviewed_at="2025-01-01", is_fraud=is_fraud
    )


def test_late_arriving_change_turns_noop_update_into_version_and_rerun_is_idempotent(
    spark, tmp_path
):
    accounts = [make_account(1), make_account(2)]
    noop_update = make_account_feed_row(20, 1)
    initial_dir = write_data_folder(
        tmp_path / "early",
        accounts=accounts,
        account_feed=[noop_update, make_account_feed_row(30, 1, status="?")],
    )
    late_dir = write_data_folder(
        tmp_path / "late",
        accounts=accounts,
        account_feed=[noop_update, make_account_feed_row(10, 1, status="C")],
    )
    columns = ("acid", "version_no", "feed_no", "status")
    out_dir = tmp_path / "out"
    assert collect_sorted(
        build_account_versions(spark, initial_dir, out_dir), *columns
    ) == [(1, 1, None, "O"), (2, 1, None, "O")]
    for _ in range(2):
        actual = collect_sorted(
            build_account_versions(spark, late_dir, out_dir), *columns
        )
        assert actual == [
            (1, 1, None, "O"),
            (1, 2, 10, "C"),
            (1, 3, 20, "O"),
            (2, 1, None, "O"),
        ]
    warehouse = Warehouse(spark, out_dir)
    assert (
        warehouse.version,
        collect_sorted(warehouse.read(versions.QUARANTINE_TABLE), "reasons"),
    ) == (2, [("domain:status",)])


def test_intervals_sharing_an_endpoint_merge_into_one_case_and_lookup_prunes_by_date(
    spark, tmp_path
):
    start = datetime(2015, 1, 1)
    txns = [
        make_entry(hour, 1, "CW", 1, start + timedelta(hours=hour))
        for hour in range(20_000)
    ]
    reviews = [
        make_review(1, 1000),
        make_review(2, 2440),
        make_review(3, 3881),
        make_review(4, 9000),
        make_review(5, 9000, False),
    ]
    data_dir = write_data_folder(
        tmp_path / "in",
        txns=txns,
        fraud_reviews=[*reviews, make_review(6, 1000, None), make_review(7, -1)],
    )
    for _ in range(2):
        case_files_df = build_fraud_case_files(spark, data_dir, tmp_path / "out")
    assert collect_sorted(case_files_df.groupBy("case_id").count()) == [
        (1000, 2881),
        (3881, 1441),
    ]
    case_txns_df = cases.get_case_transactions(Warehouse(spark, tmp_path / "out"), 3881)
    assert get_scan_metric(case_txns_df, "numOutputRows") <= 3000
    assert collect_sorted(case_txns_df, "tno") == collect_sorted(
        case_files_df.where("case_id = 3881"), "tno"
    )


def test_distinct_counts_use_bounded_task_sizes(
    spark, configure, monkeypatch, tmp_path
):
    configure({"spark.sql.shuffle.partitions": 1})
    monkeypatch.setattr(dictionary, "TASK_VALUES", 1000)
    monkeypatch.setattr(dictionary, "ROW_GROUP_BYTES", 16 << 10)
    data_dir = write_data_folder(
        tmp_path / "in",
        txns=[make_entry(tno, tno // 2, "CD", tno) for tno in range(4000)],
    )
    warehouse = Warehouse(spark, tmp_path / "out")
    changes = []
    monkeypatch.setattr(warehouse, "commit", changes.extend)
    dictionary.publish_database(warehouse, open_bank(spark, data_dir))

    (dictionary_df,) = (
        change.rows for change in changes if isinstance(change, Replace)
    )
    dictionary_df.sparkSession.conf.set("spark.sql.adaptive.enabled", False)
    assert max_rows_per_task(dictionary_df) <= 1000
    row_groups = [
        group
        for fragment in ds.dataset(tmp_path / "out" / "txns").get_fragments()
        for group in fragment.row_groups
    ]
    assert max(group.num_rows for group in row_groups) <= 1000
    distinct_counts = {
        row.column_name: row.distinct_count
        for row in dictionary_df.collect()
        if row.table_name == "txns"
    }
    assert distinct_counts == dict(
        tno=4000,
        dot=1,
        acid=2000,
        brid=1,
        txn_type=1,
        chq_no=0,
        chq_date=0,
        txn_amount=4000,
        user_id=1,
    )


def test_session_with_empty_catalog_connects_and_sees_later_postings(
    spark, small_dir, tmp_path
):
    data_dir = write_data_folder(
        tmp_path / "in",
        accounts=[make_account(1), make_account(2)],
        transfer_requests=[make_request(1, 1, 2, 10)],
    )
    publish_data_dictionary(spark, data_dir, tmp_path / "out", database="published")
    spark.sql("DROP DATABASE published CASCADE")
    reader_session = dictionary.connect(new_session(spark), tmp_path / "out")
    report_views(spark, small_dir)
    post_transfers(spark, data_dir, tmp_path / "out")
    assert reader_session.table("txns").count() == 2
    assert (
        reader_session.sql(
            "SELECT sum(total_txn_volume) FROM branch_level_report"
        ).first()[0]
        == 40
    )
    with pytest.raises(FileNotFoundError):
        dictionary.connect(reader_session, data_dir)

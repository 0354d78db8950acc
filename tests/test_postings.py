"""Tests for posting jobs: idempotency and their effect on published views."""

from pathlib import Path

import pytest

from ledgerloom import Warehouse
from ledgerloom.plans import jobs as plans
from ledgerloom.postings import jobs
from ledgerloom.reports.jobs import report_views
from ledgerloom.reports.views import join_branch_views
from tests.builders import make_account, make_request, write_data_folder
from tests.comparing import collect_sorted


def snapshot_tables(warehouse: Warehouse) -> dict:
    return {
        table: collect_sorted(warehouse.read(table))
        for table in warehouse.tables
        if table != "merged_accounts"
    }


@pytest.mark.parametrize(
    "job",
    [
        jobs.append_transactions,
        jobs.upsert_accounts,
        jobs.adjust_balances,
        jobs.apply_guarded_updates,
        jobs.post_transfers,
        jobs.post_transfers_guarded,
    ],
)
def test_job_is_idempotent_and_does_not_modify_input(spark, awkward_dir, tmp_path, job):
    input_snapshot = {path: path.read_bytes() for path in Path(awkward_dir).iterdir()}
    job(spark, awkward_dir, str(tmp_path))
    first_run_snapshot = snapshot_tables(Warehouse(spark, tmp_path))
    job(spark, awkward_dir, str(tmp_path))
    assert snapshot_tables(Warehouse(spark, tmp_path)) == first_run_snapshot
    assert {
        path: path.read_bytes() for path in Path(awkward_dir).iterdir()
    } == input_snapshot


def test_published_views_reflect_new_postings(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path / "in",
        accounts=[make_account(1), make_account(2)],
        transfer_requests=[make_request(1, 1, 2, 10)],
    )

    def query_volumes() -> set:
        templates = [
            "total_volume FROM {}vw_branch_performance",
            "total_txn_volume FROM {}branch_level_report",
        ]
        fragments = [
            template.format(db_prefix)
            for template in templates
            for db_prefix in ("", "lasting.")
        ]
        return {
            spark.sql(f"SELECT {fragment} WHERE branch_name = 'Harbour'").first()[0]
            for fragment in fragments
        }

    for _ in range(2):
        report_views(spark, data_dir, tmp_path / "out", database="lasting")
    assert query_volumes() == {None}
    jobs.post_transfers(spark, data_dir, tmp_path / "out")
    assert query_volumes() == {40}


def test_views_stay_current_across_jobs_and_are_visible_in_new_session(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path / "in",
        accounts=[make_account(1), make_account(2)],
        transfer_requests=[make_request(1, 1, 2, 10)],
    )
    for job in (report_views, plans.run_fraud_case_study, jobs.post_transfers):
        job(spark, data_dir, tmp_path / "out")
    for session in (spark, spark.newSession()):
        harbour_df = join_branch_views(session).where("branch_name = 'Harbour'")
        metrics = collect_sorted(
            harbour_df,
            "total_transactions",
            "total_volume",
            "total_txn_count",
            "total_txn_volume",
        )
        assert metrics == [(4, 40, 4, 40)]


def test_posting_to_another_warehouse_does_not_affect_views(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path / "in",
        accounts=[make_account(1), make_account(2)],
        transfer_requests=[make_request(1, 1, 2, 10)],
    )
    for out_dir in ("earlier", "later"):
        report_views(spark, data_dir, tmp_path / out_dir)
    jobs.post_transfers(spark, data_dir, tmp_path / "earlier")
    assert set(collect_sorted(join_branch_views(spark), "total_transactions")) == {(0,)}

"""Tests for multi-stage pipelines: published outputs and resuming after an interruption."""

import pytest

from ledgerloom import Warehouse, open_bank
from ledgerloom.plans import dashboard, end_to_end, jobs, stages, weekly_posting
from ledgerloom.plans.publications import (
    REPORT_OUTPUTS,
    build_fraud_outputs,
    publish_outputs,
)
from ledgerloom.reports.branches import branch_totals, rank_branches
from ledgerloom.sources.warehouse import Append
from tests import brute_force
from tests.builders import (
    DEFAULT_DIMENSIONS,
    make_account,
    make_entry,
    make_dataframe,
    make_bank,
    make_warehouse,
    make_request,
    make_account_feed_row,
    make_txn_feed_row,
    write_data_folder,
)
from tests.comparing import collect_sorted
from tests.plan_facts import (
    with_row_counter,
    largest_partition_share,
    max_rows_per_task,
    count_shuffled_rows,
)


def test_load_cascades_rejections_to_child_rows_and_is_idempotent(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path / "in",
        products=[
            *DEFAULT_DIMENSIONS["products"],
            dict(pid="fd", product_name="Lower case"),
        ],
        branches=[
            *DEFAULT_DIMENSIONS["branches"],
            dict(brid="BR3", branch_name="Lost", branch_address="", rid=9),
        ],
        accounts=[
            make_account(1, 5),
            make_account(2, brid="BR3"),
            make_account(3),
            make_account(3),
        ],
        txns=[
            make_entry(1, 1, "CD", 7),
            make_entry(2, 2, "CD", 7),
            make_entry(None, 1, "CD", 7),
        ],
        account_feed=[
            make_account_feed_row(1, 1),
            make_account_feed_row(2, 4, status="?"),
            make_account_feed_row(3, 4),
            make_account_feed_row(4, 4),
        ],
        txn_feed=[make_txn_feed_row(1, 4), make_txn_feed_row(2, 2)],
    )
    for _ in range(2):
        assert collect_sorted(
            jobs.load_bank_database(
                spark, data_dir, tmp_path / "out", database="loaded"
            )
        ) == [
            ("accounts", 2, 6, 5, 4),
            ("branches", 2, 1, None, None),
            ("products", 2, 1, None, None),
            ("regions", 1, 0, None, 1),
            ("staff", 1, 0, None, 1),
            ("txns", 2, 3, 17, 2),
        ]
    quarantined = collect_sorted(
        spark.table("loaded.txns_quarantine"), "tno", "reasons"
    )
    assert quarantined == [(None, "not_null:tno"), (2, "foreign_key:acid")]


def test_pipeline_stops_at_failed_stage_and_resumes_from_it(
    spark, as_if_large, awkward_dir, tmp_path
):
    source_bank = open_bank(spark, awkward_dir)
    failing_df = source_bank.balance_deltas.where(
        "boolean(raise_error('made-up failure'))"
    )
    with pytest.raises(Exception, match="made-up failure"):
        end_to_end.run_pipeline(
            Warehouse(spark, tmp_path),
            source_bank.with_tables(balance_deltas=failing_df),
        )
    after_failure = Warehouse(spark, tmp_path)
    assert stages.is_stage_complete(after_failure, end_to_end.TRANSFER_STAGE)
    assert "fraud_flags" not in after_failure

    assert collect_sorted(
        jobs.run_bank_end_to_end(spark, awkward_dir, tmp_path)
    ) == brute_force.compute_account_trail(awkward_dir)
    assert Warehouse(spark, tmp_path).changed_in("txns") == after_failure.changed_in(
        "txns"
    )


def test_pipeline_reuses_aggregates_for_each_ledger_version(
    spark, monkeypatch, tmp_path
):
    txns = [make_entry(tno, 1 + tno % 2, "CD", tno) for tno in range(1, 101)]
    requests = [make_request(1, 1, 2, 5000, brid="BR2")]
    data_dir = write_data_folder(
        tmp_path / "in",
        accounts=[make_account(1), make_account(2)],
        txns=txns,
        transfer_requests=requests,
    )
    warehouse = Warehouse(spark)
    entries_read = spark.sparkContext.accumulator(0)
    original_read = Warehouse.read

    def read_with_counter(warehouse, table):
        return (
            with_row_counter(original_read(warehouse, table), entries_read)
            if table.endswith("txns")
            else original_read(warehouse, table)
        )

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "read", read_with_counter)
        end_to_end.run_pipeline(warehouse, open_bank(spark, data_dir))
    assert entries_read.value <= 5 * 100 + 7 * 102
    assert collect_sorted(warehouse.read("transfer_entries"), "tno") == [(101,), (102,)]
    assert collect_sorted(warehouse.read("rank_branches")) == collect_sorted(
        rank_branches(warehouse.bank())
    )
    for output in build_fraud_outputs():
        assert collect_sorted(warehouse.read(output.name)) == collect_sorted(
            output.build(warehouse.bank())
        )


# Synthetic rows that violate table constraints: a duplicate entry, null keys and types, and a branch with only null amounts.
EDGE_CASE_ENTRIES = [
    *[make_entry(1, 1, "CW", 90)] * 2,
    make_entry(2, 1, "COD", 90),
    make_entry(3, 1, None, -200),
    *(make_entry(tno, None, "CD", tno, brid=None) for tno in (4, 5, 6)),
    make_entry(7, 2, "CD", None, brid="BR3"),
    make_entry(8, 2, "CW", None, dot=None, brid="BR3"),
    make_entry(9, 2, "CD", 4, brid="???"),
]


@pytest.mark.parametrize(
    "txns", [EDGE_CASE_ENTRIES, []], ids=["odd entries", "no entries"]
)
def test_shared_aggregates_preserve_rows_and_schema(spark, txns):
    duplicate_branch = dict(brid="BR3", branch_name="Valley", branch_address="", rid=1)
    bank = make_bank(
        spark,
        branches=[*DEFAULT_DIMENSIONS["branches"], duplicate_branch, duplicate_branch],
        accounts=[make_account(1)] * 2,
        txns=txns,
    )
    outputs = [
        output for output in (*REPORT_OUTPUTS, *build_fraud_outputs()) if output.summary
    ]
    totals_df = branch_totals(bank)
    changes = publish_outputs(bank, outputs, {branch_totals: totals_df})
    pairs = [
        (change.rows, output.build(bank))
        for change, output in zip(changes, outputs, strict=True)
    ]
    for shared_df, standalone_df in (
        *pairs,
        (rank_branches(bank, totals=totals_df), rank_branches(bank)),
    ):
        assert shared_df.dtypes == standalone_df.dtypes
        assert collect_sorted(shared_df) == collect_sorted(standalone_df)


def test_uncommitted_week_is_not_visible_and_is_posted_exactly_once(spark, tmp_path):
    warehouse = make_warehouse(
        spark, tmp_path, accounts=[make_account(1, 10), make_account(2)]
    )
    sunday = "2025-07-06 23:59:59"
    monday = "2025-07-07"
    rows = [
        make_request(2, 1, 2, 4, requested_at=sunday),
        make_request(1, 1, 2, 7, requested_at=monday),
    ]
    requests_df = make_dataframe(spark, "transfer_requests", rows)

    assert not weekly_posting.post_weekly(
        warehouse, requests_df, stop=lambda weeks_left: weeks_left == 0
    )
    restarted = Warehouse(spark, warehouse.root)
    assert len(list(tmp_path.glob("warehouse/accounts/*"))) == 2
    assert collect_sorted(restarted.read("accounts"), "acid", "cbalance") == [
        (1, 6),
        (2, 4),
    ]

    for _ in range(2):
        assert weekly_posting.post_weekly(restarted, requests_df)
        assert collect_sorted(restarted.read("txns"), "tno", "txn_amount") == [
            (1, 4),
            (2, 4),
            (3, 7),
            (4, 7),
        ]
    assert collect_sorted(
        weekly_posting.read_posted_weeks(restarted), "first_tno", "overdrawn_accounts"
    ) == [(1, 0), (3, 1)]


def test_incremental_refresh_writes_only_months_with_new_entries(spark, tmp_path):
    txns = [
        make_entry(1, 1, "CD", 5, "2019-01-05"),
        make_entry(2, 1, "CD", 5, "2019-02-05"),
    ]
    warehouse = make_warehouse(spark, tmp_path, accounts=[make_account(1)], txns=txns)
    warehouse.commit(dashboard.refresh_dashboard(warehouse))
    warehouse.commit(
        [
            Append(
                "txns",
                make_dataframe(
                    spark, "txns", [make_entry(3, 1, "CW", 2, "2019-01-31")]
                ),
            )
        ]
    )
    warehouse.commit(dashboard.refresh_dashboard(warehouse))

    assert collect_sorted(
        warehouse.read(dashboard.DASHBOARD_TABLE), "txn_count", "active_accounts"
    ) == [(1, 1), (2, 1)]
    written_df = spark.read.parquet(
        warehouse.files_of(dashboard.DASHBOARD_TABLE)[-1].path
    )
    assert [period.month for (period,) in collect_sorted(written_df, "period")] == [1]
    assert dashboard.refresh_dashboard(warehouse) == []


def test_dashboard_parallelism_scales_with_row_count(
    spark, configure, monkeypatch, tmp_path
):
    configure({"spark.sql.shuffle.partitions": 1, "spark.sql.adaptive.enabled": False})
    monkeypatch.setattr(dashboard, "TASK_ROWS", 200)
    txns = [make_entry(tno, tno, "CD", 1) for tno in range(2000)]
    warehouse = make_warehouse(
        spark,
        tmp_path,
        accounts=[make_account(acid) for acid in range(2000)],
        txns=txns,
    )
    activity, metrics, marker = dashboard.refresh_dashboard(warehouse)
    assert largest_partition_share(activity.rows) < 0.15
    assert max_rows_per_task(metrics.rows) <= 200
    warehouse.commit(
        [
            activity,
            metrics,
            marker,
            Append(
                "txns", make_dataframe(spark, "txns", [make_entry(2000, 7, "CW", 3)])
            ),
        ]
    )

    activity, metrics, marker = dashboard.refresh_dashboard(warehouse)
    assert max_rows_per_task(metrics.rows) <= 200
    assert collect_sorted(
        metrics.rows, "txn_count", "deposits", "withdrawals", "active_accounts"
    ) == [(2001, 2000, 3, 2000)]


def test_hot_key_is_aggregated_before_shuffle_without_losing_entries(
    spark, as_if_large, configure
):
    configure({"spark.sql.adaptive.enabled": False})
    acids = [1] * 1800 + [2] * 5 + [None] * 195
    activity_df = dashboard._aggregate_monthly_activity(
        make_dataframe(
            spark,
            "txns",
            [make_entry(tno, acid, "CD", 1) for tno, acid in enumerate(acids)],
        )
    )
    assert count_shuffled_rows(activity_df) < 400
    assert collect_sorted(activity_df, "acid", "entries") == [
        (None, 195),
        (1, 1800),
        (2, 5),
    ]

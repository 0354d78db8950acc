"""End-to-end batch pipeline. Each stage reads the state committed by the previous stage."""

from functools import cache

from pyspark.sql import DataFrame

from ledgerloom.fraud.screens import FLAGGED_STATUS
from ledgerloom.functions import named_exprs
from ledgerloom.plans.loading import LOAD_STAGE, load_stored_tables
from ledgerloom.plans.publications import (
    REPORT_OUTPUTS,
    build_fraud_outputs,
    publish_outputs,
)
from ledgerloom.plans.stages import run_stage_once, read_stage_snapshot
from ledgerloom.postings.balances import REFUSED_UPDATES, apply_guarded_updates
from ledgerloom.postings.entries import note_last_entry
from ledgerloom.postings.transfers import Posting
from ledgerloom.reports.branches import branch_totals, rank_branches
from ledgerloom.reports.totals import account_totals, ledger_totals
from ledgerloom.reports.views import publish_views
from ledgerloom.sources.bank import Bank
from ledgerloom.sources.layouts import CLUSTERED_TXNS, write_clustered
from ledgerloom.sources.locations import open_for_lookups
from ledgerloom.sources.warehouse import (
    Change,
    DataFiles,
    Replace,
    Warehouse,
    get_schema_ddl,
)

TRANSFER_STAGE = "post_transfers"


def run_pipeline(
    warehouse: Warehouse, source: Bank, database: str | None = None
) -> None:
    """Run the load, report, transfer, guarded update, ranking, clustering and fraud screening stages.

    A failure aborts the run, and the next run resumes from the failed stage.
    """
    read_bank = warehouse.bank
    run_stage_once(warehouse, LOAD_STAGE, lambda: load_stored_tables(source))
    run_stage_once(warehouse, "report_sheet", lambda: _run_reports_stage(warehouse))
    run_stage_once(
        warehouse,
        TRANSFER_STAGE,
        lambda: Posting.decide(warehouse, source.transfer_requests).changes(),
    )
    run_stage_once(
        warehouse,
        "guarded_updates",
        lambda: apply_guarded_updates(warehouse, source.balance_deltas),
    )
    # Without a metastore the catalog does not outlive the application, so views are republished on restart.
    publish_views(warehouse, database)
    # The accounts and ledger no longer change, so the ranking and the management report can share branch totals.
    get_branch_totals = cache(lambda: branch_totals(read_bank()))
    run_stage_once(
        warehouse,
        "rank_branches",
        lambda: [
            Replace(
                "rank_branches", rank_branches(read_bank(), totals=get_branch_totals())
            )
        ],
    )
    run_stage_once(
        warehouse, "clustered_layout", lambda: [_write_clustered_txns(warehouse)]
    )
    run_stage_once(
        warehouse,
        "fraud_case_study",
        lambda: _run_fraud_stage(warehouse, get_branch_totals()),
    )


def build_account_audit_trail(warehouse: Warehouse) -> DataFrame:
    """Return each account's balance after every balance-changing stage, with counts of refused updates, entries and flags."""
    opening_balances = read_stage_snapshot(warehouse, LOAD_STAGE).accounts.selectExpr(
        "acid", "cbalance AS opening_balance"
    )
    posted_balances = read_stage_snapshot(
        warehouse, TRANSFER_STAGE
    ).accounts.selectExpr("acid", "cbalance AS balance_after_transfers")
    final_balances = warehouse.read("accounts").selectExpr(
        "acid", "cbalance AS final_balance"
    )
    refused_counts = (
        warehouse.read(REFUSED_UPDATES)
        .groupBy("acid")
        .agg(*named_exprs(refused_updates="count(*)"))
    )
    entry_counts = (
        warehouse.read("fraud_flags")
        .groupBy("acid")
        .agg(
            *named_exprs(
                txn_count="count(*)",
                flagged_entries=f"count_if(security_status = '{FLAGGED_STATUS}')",
            )
        )
    )
    return (
        opening_balances.join(posted_balances, "acid")
        .join(final_balances, "acid")
        .join(refused_counts, "acid", "left")
        .join(entry_counts, "acid", "left")
        .fillna(0, ["refused_updates", "txn_count", "flagged_entries"])
    )


def _run_reports_stage(warehouse: Warehouse) -> list[Change]:
    """Build the reports and record the last entry number from their totals, which the transfer stage needs."""
    bank = warehouse.bank()
    totals = ledger_totals(bank)
    return [
        *publish_outputs(bank, REPORT_OUTPUTS, {ledger_totals: totals}),
        note_last_entry(warehouse, totals.last_tno),
    ]


def _run_fraud_stage(warehouse: Warehouse, totals_by_branch: DataFrame) -> list[Change]:
    """Build the fraud outputs. Account totals use the clustered ledger, where co-located entries minimize the shuffle."""
    totals_by_account = account_totals(
        open_for_lookups(warehouse.spark, warehouse.root)
    )
    return publish_outputs(
        warehouse.bank(),
        build_fraud_outputs(),
        {branch_totals: totals_by_branch, account_totals: totals_by_account},
    )


def _write_clustered_txns(warehouse: Warehouse) -> DataFiles:
    path = warehouse.new_folder(CLUSTERED_TXNS)
    return DataFiles(
        CLUSTERED_TXNS,
        path,
        get_schema_ddl(write_clustered(warehouse.read("txns"), path)),
    )

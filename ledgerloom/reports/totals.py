"""Ledger aggregates shared by several reports.

A standalone report scans the transactions itself. A multi-report run computes these aggregates once
and passes them to each report as `totals`, which must come from the same bank as the report.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgerloom.functions import named_exprs
from ledgerloom.operators.lineage import materialize, materialize_measured
from ledgerloom.sources.bank import Bank


class LedgerTotals(NamedTuple):
    """Ledger aggregates. `groups` holds the sum (`txn_amount`) and max (`largest`) per branch and transaction type."""

    groups: DataFrame
    group_count: int
    entry_count: int
    last_tno: int


def ledger_totals(bank: Bank) -> LedgerTotals:
    """Aggregate the ledger and collect its metrics in a single scan."""
    aggregates = bank.txns.groupBy("brid", "txn_type").agg(
        *named_exprs(
            txn_amount="sum(txn_amount)",
            largest="max(txn_amount)",
            entries="count(*)",
            tno="max(tno)",
        )
    )
    groups, metrics = materialize_measured(
        aggregates,
        group_count="count(*)",
        entry_count="coalesce(sum(entries), 0)",
        last_tno="coalesce(max(tno), 0)",
    )
    return LedgerTotals(groups, **metrics)


def aggregate_by_account(txns: DataFrame) -> DataFrame:
    """Return the transaction count (`entries`) and `total` amount for each account with transactions."""
    return txns.groupBy("acid").agg(
        *named_exprs(total="sum(txn_amount)", entries="count(*)")
    )


def account_totals(bank: Bank) -> DataFrame:
    """Materialize `aggregate_by_account` over the ledger for reuse across reports."""
    return materialize(aggregate_by_account(bank.txns))

"""Reports on branches and regions.

Accounts are attributed to their home branch and transactions to the branch where they occurred.
Volume is the sum of amounts across all transaction types, including withdrawals and cheques.

The performance summary and the management report have two modes. `paired=True` reproduces
the join fan-out of the bank's legacy views, which join branches to both accounts and
transactions: each transaction is counted once per home account, and each open account
once per transaction. `paired=False` returns the correct totals. Neither mode runs the fan-out
join; each side is aggregated separately and, in paired mode, multiplied by the other's row count.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from ledgerloom.functions import named_exprs
from ledgerloom.functions.money import (
    SUM_DEPOSITS,
    GRAND_TOTAL_TYPE,
    TOTAL_TYPE,
    SUM_WITHDRAWALS,
    cast_total,
)
from ledgerloom.operators.joins import broadcast_if_small, lookup_join
from ledgerloom.operators.lineage import materialize
from ledgerloom.reports.totals import LedgerTotals
from ledgerloom.sources.bank import Bank

# Tables referenced by placeholders in the two summary queries.
SUMMARY_INPUTS = ("branches", "accounts", "txns")

# FROM clause shared by both summaries: branches joined to their account and transaction aggregates.
_BRANCH_TOTALS_SQL = f"""
    {{branches}}
    LEFT JOIN (
        SELECT brid, count(*) AS held, count_if(status = 'O') AS still_open
        FROM {{accounts}} GROUP BY brid
    ) USING (brid)
    LEFT JOIN (
        SELECT brid, count(*) AS entries, sum(txn_amount) AS amount,
               {SUM_DEPOSITS} AS deposits, {SUM_WITHDRAWALS} AS withdrawals
        FROM {{txns}} GROUP BY brid
    ) USING (brid)
"""


def accounts_per_branch(bank: Bank) -> DataFrame:
    """Count accounts by branch name, returning 0 for branches with no accounts."""
    counts_df = bank.accounts.groupBy("brid").agg(*named_exprs(accounts="count(*)"))
    return (
        bank.branches.join(counts_df, "brid", "left")
        .groupBy("branch_name")
        .agg(*named_exprs(total_accounts="coalesce(sum(accounts), 0)"))
    )


def deposits_by_region(bank: Bank, totals: LedgerTotals | None = None) -> DataFrame:
    """Sum cash deposits by region name, excluding cheques and branches without a region."""
    amounts_df = bank.txns if totals is None else totals.groups
    return (
        amounts_df.where("txn_type = 'CD'")
        .join(bank.branches, "brid")
        .join(bank.regions, "rid")
        .groupBy("region_name")
        .agg(*named_exprs(total_deposits=cast_total("sum(txn_amount)")))
    )


def top_branches(
    bank: Bank, count: int = 3, totals: LedgerTotals | None = None
) -> DataFrame:
    """Return the top `count` branch names by descending volume, breaking ties by name."""
    amounts_df = bank.txns if totals is None else totals.groups
    return (
        amounts_df.join(bank.branches, "brid")
        .groupBy("branch_name")
        .agg(*named_exprs(total_volume=cast_total("sum(txn_amount)")))
        .orderBy(desc("total_volume"), "branch_name")
        .limit(count)
    )


def highest_txn_per_branch(bank: Bank, totals: LedgerTotals | None = None) -> DataFrame:
    """Return the largest transaction per branch, including ties.

    Spark also applies the rank filter before the shuffle, so each task emits only its local maxima.
    With `totals`, only transactions matching a precomputed maximum need to be sorted.
    """
    txns_df = bank.txns
    if totals is not None:
        max_amounts_df = broadcast_if_small(
            totals.groups.selectExpr("brid", "largest AS txn_amount"),
            totals.group_count,
        )
        txns_df = lookup_join(
            txns_df, max_amounts_df, "brid", "txn_amount", how="left_semi"
        )
    rank_expr = "rank() OVER (PARTITION BY brid ORDER BY txn_amount DESC) AS place"
    top_txns_df = txns_df.selectExpr("brid", "txn_amount", rank_expr).where("place = 1")
    return top_txns_df.join(bank.branches, "brid").selectExpr(
        "branch_name", "txn_amount AS max_txn_amount"
    )


def branch_totals(bank: Bank) -> DataFrame:
    """Materialize per-branch aggregates for reuse as `totals` in both summaries and the ranking."""
    return materialize(_run_summary_sql(bank, f"SELECT * FROM {_BRANCH_TOTALS_SQL}"))


def branch_performance(
    bank: Bank, paired: bool = True, totals: DataFrame | None = None
) -> DataFrame:
    """Return the transaction count, volume and home account count (any status) per branch.

    Volume is null for branches with no transactions.
    """
    if totals is not None:
        return bank.spark.sql(performance_sql(paired, "{totals}"), totals=totals)
    return _run_summary_sql(bank, performance_sql(paired))


def branch_report(
    bank: Bank, paired: bool = True, totals: DataFrame | None = None
) -> DataFrame:
    """Build the management report: accounts, volume, deposits and withdrawals per branch name."""
    if totals is not None:
        return bank.spark.sql(management_report_sql(paired, "{totals}"), totals=totals)
    return _run_summary_sql(bank, management_report_sql(paired))


def rank_branches(
    bank: Bank, paired: bool = True, totals: DataFrame | None = None
) -> DataFrame:
    """Rank all branches by performance summary volume. Branches with no transactions tie for last.

    The unpartitioned window is safe: it has one row per branch, and three-character codes limit the branch count.
    """
    return branch_performance(bank, paired, totals).selectExpr(
        "branch_name",
        "total_volume",
        "bigint(rank() OVER (ORDER BY total_volume DESC NULLS LAST)) AS performance_rank",
    )


def interbranch_flows(bank: Bank) -> DataFrame:
    """Aggregate transaction activity by the account's home branch and the transacting branch."""
    account_branch_totals_df = (
        bank.txns.withColumnRenamed("brid", "txn_brid")
        .groupBy("acid", "txn_brid")
        .agg(
            *named_exprs(
                entries="count(*)", paid_in=SUM_DEPOSITS, paid_out=SUM_WITHDRAWALS
            )
        )
    )
    return (
        account_branch_totals_df.join(
            bank.accounts.selectExpr("acid", "brid AS home_brid"), "acid"
        )
        .groupBy("home_brid", "txn_brid")
        .agg(
            *named_exprs(
                txn_count="sum(entries)",
                account_count="count(*)",
                deposits=cast_total("sum(paid_in)"),
                withdrawals=cast_total("sum(paid_out)"),
                net_cash=cast_total("sum(paid_in) - sum(paid_out)"),
            )
        )
    )


def performance_sql(paired: bool = True, from_clause: str = _BRANCH_TOTALS_SQL) -> str:
    """Build the performance summary query, shared by the report and its published view."""
    return f"""
        SELECT branch_name, entry_count AS total_transactions,
               CAST(volume AS {GRAND_TOTAL_TYPE if paired else TOTAL_TYPE}) AS total_volume,
               home_accounts AS active_customers
        FROM ({_branch_metrics_sql(paired, from_clause)})
    """


def management_report_sql(
    paired: bool = True, from_clause: str = _BRANCH_TOTALS_SQL
) -> str:
    """Build the management report query, shared by the report and its published view."""
    amount_type = GRAND_TOTAL_TYPE if paired else TOTAL_TYPE
    return f"""
        SELECT branch_name, sum(home_accounts) AS total_accounts, sum(open_accounts) AS active_accounts,
               CAST(sum(volume) AS {amount_type}) AS total_txn_volume, sum(entry_count) AS total_txn_count,
               CAST(sum(paid_in) AS {amount_type}) AS total_deposits,
               CAST(sum(paid_out) AS {amount_type}) AS total_withdrawals
        FROM ({_branch_metrics_sql(paired, from_clause)})
        GROUP BY branch_name
    """


def _branch_metrics_sql(paired: bool, from_clause: str) -> str:
    """Build the subquery that returns one row per branch with the metrics used by both summaries."""
    account_multiplier, txn_multiplier = (
        ("coalesce(held, 1)", "coalesce(entries, 1)") if paired else ("1", "1")
    )
    return f"""
        SELECT branch_name,
               coalesce(held, 0) AS home_accounts,
               coalesce(still_open, 0) * {txn_multiplier} AS open_accounts,
               coalesce(entries, 0) * {account_multiplier} AS entry_count,
               amount * {account_multiplier} AS volume,
               coalesce(deposits, 0) * {account_multiplier} AS paid_in,
               coalesce(withdrawals, 0) * {account_multiplier} AS paid_out
        FROM {from_clause}
    """


def _run_summary_sql(bank: Bank, sql: str) -> DataFrame:
    return bank.spark.sql(sql, **{name: bank[name] for name in SUMMARY_INPUTS})

"""Report sets that are computed from a single snapshot of the bank and published together."""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame

from ledgerloom.fraud import screens
from ledgerloom.functions import named_exprs
from ledgerloom.functions.money import GRAND_TOTAL_TYPE, Number
from ledgerloom.reports import accounts, branches, ledger
from ledgerloom.reports.totals import LedgerTotals, account_totals, ledger_totals
from ledgerloom.session import run_concurrently
from ledgerloom.sources.bank import Bank
from ledgerloom.sources.warehouse import Change, Replace, Warehouse

type Totals = DataFrame | LedgerTotals
type Summary = Callable[[Bank], Totals]


@dataclass(frozen=True)
class OutputSpec:
    """Specification of a published table.

    `control` is the expression summed for the control total, and `alert` is the predicate for alert rows.
    `build` takes a bank and, optionally, the precomputed result of `summary` as `totals`.
    """

    name: str
    build: Callable[..., DataFrame]
    control: str | None
    alert: str = "false"
    summary: Summary | None = None


REPORT_OUTPUTS = (
    OutputSpec("account_details", accounts.account_details, "cbalance"),
    OutputSpec("accounts_per_branch", branches.accounts_per_branch, "total_accounts"),
    OutputSpec(
        "balance_by_product", accounts.balance_by_product, "total_product_balance"
    ),
    OutputSpec("inactive_accounts", accounts.accounts_in_status, None),
    OutputSpec("transactions_with_users", ledger.transactions_with_users, "txn_amount"),
    OutputSpec(
        "top_branches", branches.top_branches, "total_volume", summary=ledger_totals
    ),
    OutputSpec("above_branch_average", accounts.above_branch_average, "cbalance"),
    OutputSpec(
        "deposits_by_region",
        branches.deposits_by_region,
        "total_deposits",
        summary=ledger_totals,
    ),
    OutputSpec("frequent_customers", accounts.frequent_customers, "transaction_count"),
    OutputSpec(
        "running_balance",
        ledger.running_balance,
        "running_balance",
        summary=ledger_totals,
    ),
    OutputSpec(
        "highest_txn_per_branch",
        branches.highest_txn_per_branch,
        "max_txn_amount",
        summary=ledger_totals,
    ),
)


def build_fraud_outputs(
    more_than: int = screens.TXN_COUNT_THRESHOLD,
    above: Number = screens.WITHDRAWAL_THRESHOLD,
    factor: Number = screens.SPIKE_FACTOR,
) -> tuple[OutputSpec, ...]:
    """Return output specs for the four fraud screens, using the given thresholds, and the management report."""
    is_flagged = f"security_status <> '{screens.NORMAL_STATUS}'"
    build_high_frequency = partial(screens.high_frequency_accounts, more_than=more_than)
    build_flags = partial(screens.fraud_flags, factor=factor)
    return (
        OutputSpec(
            "high_frequency_accounts",
            build_high_frequency,
            "txn_count",
            alert="true",
            summary=account_totals,
        ),
        OutputSpec(
            "large_withdrawals",
            partial(screens.large_withdrawals, above=above),
            "txn_amount",
            alert="true",
        ),
        OutputSpec(
            "branch_daily_spikes",
            partial(screens.branch_daily_spikes, factor=factor),
            "daily_total",
            alert="true",
        ),
        OutputSpec(
            "fraud_flags",
            build_flags,
            f"if({is_flagged}, txn_amount, 0)",
            is_flagged,
            summary=account_totals,
        ),
        OutputSpec(
            "branch_report",
            branches.branch_report,
            "total_txn_volume",
            summary=branches.branch_totals,
        ),
    )


def publish_outputs(
    bank: Bank,
    outputs: Sequence[OutputSpec],
    precomputed: Mapping[Summary, Totals] | None = None,
) -> list[Change]:
    """Return a `Replace` for each output table. Shared summaries are computed once, or reused from `precomputed`."""
    totals = dict(precomputed or {})
    for summary, use_count in Counter(
        output.summary for output in outputs if output.summary
    ).items():
        if use_count > 1 and summary not in totals:
            totals[summary] = summary(bank)

    def build_change(output: OutputSpec) -> Replace:
        build_kwargs = (
            {"totals": totals[output.summary]} if output.summary in totals else {}
        )
        return Replace(output.name, output.build(bank, **build_kwargs))

    return run_concurrently(bank.spark, build_change, outputs)


def compute_control_totals(
    warehouse: Warehouse, outputs: Sequence[OutputSpec]
) -> DataFrame:
    """Compute the row count, alert count and control total of each output from its published table."""
    output_stats = []
    for output in outputs:
        total_expr = f"coalesce(sum({output.control}), 0)" if output.control else "NULL"
        output_stats.append(
            warehouse.read(output.name).agg(
                *named_exprs(
                    output_name=f"'{output.name}'",
                    row_count="count(*)",
                    alert_count=f"count_if({output.alert})",
                    control_total=f"CAST({total_expr} AS {GRAND_TOTAL_TYPE})",
                )
            )
        )
    return reduce(DataFrame.union, output_stats)

"""Rule-based fraud detection. All thresholds are exclusive, and means are compared without rounding.

The optional `totals` argument takes the ledger's precomputed `account_totals`.
"""

from datetime import timedelta

from pyspark.sql import DataFrame

from ledgerloom.functions import named_exprs
from ledgerloom.functions.money import (
    Number,
    is_above_mean,
    cast_total,
    decimal_literal,
    mean,
)
from ledgerloom.operators.joins import broadcast_if_small, lookup_join
from ledgerloom.operators.timeline import add_rolling_sums
from ledgerloom.reports.accounts import entry_counts
from ledgerloom.reports.totals import aggregate_by_account
from ledgerloom.sources.bank import Bank

# Downstream investigation tools expect these exact labels.
FLAGGED_STATUS = "FLAG: Potential Fraud (High Spike)"
NORMAL_STATUS = "Normal"

# Default thresholds: transactions per account, withdrawal amount and multiple of the mean.
TXN_COUNT_THRESHOLD = 2
WITHDRAWAL_THRESHOLD = 2000
SPIKE_FACTOR = 2


def security_status_expr(condition: str) -> str:
    """Return a SQL expression that yields the flagged status if `condition` is true, else the normal status."""
    return f"if({condition}, '{FLAGGED_STATUS}', '{NORMAL_STATUS}')"


def is_large_withdrawal(above: Number) -> str:
    """Return a SQL predicate matching cash withdrawals greater than `above`."""
    return f"txn_type = 'CW' AND txn_amount > {decimal_literal(above)}"


def high_frequency_accounts(
    bank: Bank, more_than: int = TXN_COUNT_THRESHOLD, totals: DataFrame | None = None
) -> DataFrame:
    """Return accounts whose transaction count across the whole ledger exceeds `more_than`."""
    return entry_counts(bank, totals).where(f"txn_count > {more_than:d}")


def withdrawal_alerts(bank: Bank, above: Number = WITHDRAWAL_THRESHOLD) -> DataFrame:
    """Return cash withdrawals over `above`, with account holder and paying branch. Supports streaming input."""
    return (
        bank.txns.where(is_large_withdrawal(above))
        .join(bank.accounts.select("acid", "name"), "acid")
        .join(bank.branches, "brid")
        .select("tno", "acid", "name", "txn_amount", "dot", "branch_name")
    )


def large_withdrawals(bank: Bank, above: Number = WITHDRAWAL_THRESHOLD) -> DataFrame:
    """Return withdrawal alerts as a report, without transaction and account IDs."""
    return withdrawal_alerts(bank, above).drop("tno", "acid")


def branch_days(txns: DataFrame) -> DataFrame:
    """Aggregate transaction count and volume by branch and active date. Supports streaming input."""
    return txns.groupBy("brid", *named_exprs(txn_date="to_date(dot)")).agg(
        *named_exprs(txn_count="count(*)", daily_total="sum(txn_amount)")
    )


def flag_volume_spikes(days: DataFrame, factor: Number = SPIKE_FACTOR) -> DataFrame:
    """Add each branch's mean daily volume and flag days that exceed `factor` times that mean.

    Each window partition has one row per date, so its size is bounded by the date range.
    """
    return days.selectExpr(
        "*",
        "sum(daily_total) OVER (PARTITION BY brid) AS _total",
        "count(*) OVER (PARTITION BY brid) AS _days",
    ).select(
        *days.columns,
        *named_exprs(
            avg_daily_total=mean("_total", "_days", precision=26),
            is_spike=is_above_mean("daily_total", "_total", "_days", factor),
        ),
    )


def branch_daily_spikes(bank: Bank, factor: Number = SPIKE_FACTOR) -> DataFrame:
    """Return dates on which a branch's volume exceeds `factor` times its mean over all its active dates."""
    return (
        _get_spike_days(bank, factor)
        .join(bank.branches, "brid")
        .select("branch_name", "txn_date", "daily_total", "avg_daily_total")
    )


def fraud_flags(
    bank: Bank, factor: Number = SPIKE_FACTOR, totals: DataFrame | None = None
) -> DataFrame:
    """Label each transaction by whether it exceeds `factor` times its account's mean amount.

    The mean includes the transaction itself and later ones, so labels can change as the ledger grows.
    """
    return _flag_transactions(bank.txns, factor, totals).select(
        "acid",
        "dot",
        "txn_amount",
        "avg_account_txn",
        *named_exprs(security_status=security_status_expr("flagged")),
    )


def detect_high_frequency_txns(
    bank: Bank, hours: float = 24, more_than: int = TXN_COUNT_THRESHOLD
) -> DataFrame:
    """Return transactions at which the account's count over a trailing window of under `hours` exceeds `more_than`."""
    rolling_totals = add_rolling_sums(
        bank.txns.select("tno", "acid", "dot", "txn_amount"),
        "acid",
        "dot",
        timedelta(hours=hours),
        row_id="tno",
        inclusive=True,
        window_count="1",
        volume="txn_amount",
    )
    return rolling_totals.where(f"window_count > {more_than:d}").select(
        "tno",
        "acid",
        "dot",
        "window_count",
        *named_exprs(window_volume=cast_total("volume")),
    )


def detect_withdrawal_spikes(
    bank: Bank,
    above: Number = WITHDRAWAL_THRESHOLD,
    factor: Number = SPIKE_FACTOR,
    days: float = 90,
) -> DataFrame:
    """Return large withdrawals that exceed `factor` times the account's mean withdrawal over the preceding `days`."""
    rolling_totals = add_rolling_sums(
        bank.txns.where("txn_type = 'CW'").select("tno", "acid", "dot", "txn_amount"),
        "acid",
        "dot",
        timedelta(days=days),
        row_id="tno",
        inclusive=False,
        prior_count="1",
        prior_total="txn_amount",
    )
    is_spike = is_above_mean("txn_amount", "prior_total", "prior_count", factor)
    return rolling_totals.where(
        f"txn_amount > {decimal_literal(above)} AND {is_spike}"
    ).select(
        "tno",
        "acid",
        "dot",
        "txn_amount",
        "prior_count",
        *named_exprs(prior_avg=mean("prior_total", "prior_count")),
    )


def account_risk_summary(
    bank: Bank,
    more_than: int = TXN_COUNT_THRESHOLD,
    above: Number = WITHDRAWAL_THRESHOLD,
    factor: Number = SPIKE_FACTOR,
) -> DataFrame:
    """Return per-account transaction counts for each of the four main rules, and the number of rules triggered."""
    txns = _flag_transactions(bank.txns, factor).selectExpr(
        "*", "to_date(dot) AS txn_date"
    )
    spike_days = _get_spike_days(bank, factor).select("brid", "txn_date", "is_spike")
    counts = (
        txns.join(broadcast_if_small(spike_days), ["brid", "txn_date"], "left")
        .groupBy("acid")
        .agg(
            *named_exprs(
                txn_count="count(*)",
                large_withdrawal_count=f"count_if({is_large_withdrawal(above)})",
                flagged_count="count_if(flagged)",
                spike_day_count="count(is_spike)",
            )
        )
    )
    rule_conditions = (
        f"txn_count > {more_than:d}",
        "large_withdrawal_count > 0",
        "flagged_count > 0",
        "spike_day_count > 0",
    )
    return (
        bank.accounts.select("acid")
        .join(counts, "acid", "left")
        .fillna(0, counts.columns[1:])
        .select(
            "*",
            *named_exprs(
                screens_hit=" + ".join(
                    f"int({condition})" for condition in rule_conditions
                )
            ),
        )
    )


def staff_activity(bank: Bank, factor: Number = SPIKE_FACTOR) -> DataFrame:
    """Summarize each employee's workload and flagged transactions, ranked by volume within their role."""
    workloads = (
        _flag_transactions(bank.txns, factor)
        .groupBy("user_id")
        .agg(
            *named_exprs(
                txn_count="count(*)",
                txn_volume="sum(txn_amount)",
                accounts_served="count(DISTINCT acid)",
                flagged_count="count_if(flagged)",
            )
        )
    )
    rank_expr = "bigint(rank() OVER (PARTITION BY designation ORDER BY txn_volume DESC NULLS LAST))"
    return (
        bank.staff.join(workloads, "user_id", "left")
        .fillna(0, ["txn_count", "accounts_served", "flagged_count"])
        .select("*", *named_exprs(volume_rank=rank_expr))
    )


def _get_spike_days(bank: Bank, factor: Number) -> DataFrame:
    return flag_volume_spikes(branch_days(bank.txns), factor).where("is_spike")


def _flag_transactions(
    txns: DataFrame, factor: Number, totals: DataFrame | None = None
) -> DataFrame:
    """Add the account's mean amount and a `flagged` column marking transactions above `factor` times that mean."""
    totals = aggregate_by_account(txns) if totals is None else totals
    account_stats = totals.select(
        "*", *named_exprs(avg_account_txn=mean("total", "entries"))
    )
    is_flagged = is_above_mean("txn_amount", "total", "entries", factor)
    return lookup_join(txns, account_stats, "acid").select(
        "*", *named_exprs(flagged=is_flagged)
    )

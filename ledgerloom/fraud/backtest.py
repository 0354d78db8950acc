"""Backtest the four main fraud rules against investigator verdicts at several thresholds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.fraud import screens
from ledgerloom.fraud.verdicts import get_latest_verdicts
from ledgerloom.functions import named_exprs
from ledgerloom.functions.money import is_above_mean
from ledgerloom.operators.joins import broadcast_if_small, lookup_join
from ledgerloom.sources.bank import Bank

THRESHOLD_MULTIPLIERS = (1, 2, 5, 10, 50)


def backtest_fraud_rules(
    bank: Bank, multiples: Sequence[int] = THRESHOLD_MULTIPLIERS
) -> DataFrame:
    """Compute alert counts, precision and recall for each rule at the given `multiples` of its default threshold.

    All rules and thresholds are evaluated in one pass: transactions are counted by verdict and
    combination of alerts, and the metrics are derived from that small aggregate.
    """
    rules = [
        rule for multiplier in multiples for rule in _build_rule_conditions(multiplier)
    ]
    alert_columns = named_exprs(
        **{f"alert_{i}": condition for i, (_, _, condition) in enumerate(rules)}
    )
    alert_counts = (
        _enrich_transactions(bank).groupBy("is_fraud", *alert_columns).count()
    )

    def count_where(condition: str) -> str:
        return f"coalesce(sum(count) FILTER (WHERE {condition}), 0)"

    metric_structs = (
        f"""struct('{rule_name}' AS screen, {threshold:d}L AS threshold, {count_where(f"alert_{i}")} AS alert_count,
            {count_where(f"alert_{i} AND is_fraud")} AS true_alerts,
            {count_where(f"alert_{i} AND NOT is_fraud")} AS false_alerts,
            {count_where(f"NOT alert_{i} AND is_fraud")} AS missed_frauds)"""
        for i, (rule_name, threshold, _) in enumerate(rules)
    )
    return alert_counts.selectExpr(
        f"inline(array({', '.join(metric_structs)}))"
    ).selectExpr(
        "*",
        "try_divide(true_alerts, true_alerts + false_alerts) AS alert_precision",
        "try_divide(true_alerts, true_alerts + missed_frauds) AS alert_recall",
    )


def _build_rule_conditions(multiplier: int) -> list[tuple[str, int, str]]:
    """Return (rule name, threshold, SQL alert condition) for each rule, scaling its threshold by `multiplier`."""
    defaults = (
        screens.TXN_COUNT_THRESHOLD,
        screens.WITHDRAWAL_THRESHOLD,
        screens.SPIKE_FACTOR,
    )
    count, amount, factor = (multiplier * default for default in defaults)
    return [
        ("high_frequency_accounts", count, f"account_entries > {count:d}"),
        ("large_withdrawals", amount, screens.is_large_withdrawal(amount)),
        (
            "branch_daily_spikes",
            factor,
            is_above_mean("daily_total", "branch_total", "branch_days", factor),
        ),
        (
            "fraud_flags",
            factor,
            is_above_mean("txn_amount", "account_total", "account_entries", factor),
        ),
    ]


def _enrich_transactions(bank: Bank) -> DataFrame:
    """Join each transaction to its verdict and its account, branch and daily branch totals."""
    account_totals = bank.txns.groupBy("acid").agg(
        *named_exprs(account_total="sum(txn_amount)", account_entries="count(*)")
    )
    branch_totals = screens.branch_days(bank.txns).selectExpr(
        "* EXCEPT (txn_count)",
        "sum(daily_total) OVER (PARTITION BY brid) AS branch_total",
        "count(*) OVER (PARTITION BY brid) AS branch_days",
    )
    labeled_txns = bank.txns.join(
        broadcast_if_small(get_latest_verdicts(bank.fraud_reviews)), "tno", "left"
    )
    enriched_txns = lookup_join(
        labeled_txns.selectExpr("*", "to_date(dot) AS txn_date"), account_totals, "acid"
    )
    return lookup_join(
        enriched_txns, broadcast_if_small(branch_totals), "brid", "txn_date"
    )

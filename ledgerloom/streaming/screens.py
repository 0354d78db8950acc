"""Apply the fraud screening rules to streaming transactions."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.fraud import screens
from ledgerloom.functions import named_exprs
from ledgerloom.functions.money import Number, is_above_mean, mean
from ledgerloom.operators.timeline import RunningAggregate
from ledgerloom.sources.bank import Bank
from ledgerloom.sources.warehouse import Append, Change, Upsert, Warehouse
from ledgerloom.streaming.history import AccountHistory
from ledgerloom.streaming.sinks import commit_batches

WITHDRAWAL_ALERTS = "withdrawal_alerts"
BRANCH_DAYS = "branch_days"
ENTRY_LABELS = "entry_labels"

AMOUNT_HISTORY = AccountHistory(
    "amount_history",
    {
        "prior_count": RunningAggregate("sum", "1", inclusive=False),
        "prior_total": RunningAggregate("sum", "txn_amount", inclusive=False),
    },
)


def alert_withdrawals(
    txns_df: DataFrame,
    warehouse: Warehouse,
    bank: Bank,
    above: Number = screens.WITHDRAWAL_THRESHOLD,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append large cash withdrawals to `withdrawal_alerts`, enriched with the account holder and branch from `bank`."""
    alerts_df = screens.withdrawal_alerts(bank.with_tables(txns=txns_df), above)
    return commit_batches(
        alerts_df,
        warehouse,
        WITHDRAWAL_ALERTS,
        lambda batch_df: [Append(WITHDRAWAL_ALERTS, batch_df)],
        trigger_interval,
    )


def track_spikes(
    txns_df: DataFrame,
    warehouse: Warehouse,
    factor: Number = screens.SPIKE_FACTOR,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain each branch's daily totals and spike flags in `branch_days`.

    New totals shift a branch's mean, so a batch also upserts any other days whose flag changes.
    """

    def build_changes(new_totals_df: DataFrame) -> list[Change]:
        versions_df = new_totals_df.selectExpr(
            "*", "boolean(NULL) AS is_spike", "true AS new"
        )
        if BRANCH_DAYS in warehouse:
            versions_df = versions_df.unionByName(
                warehouse.read(BRANCH_DAYS).selectExpr("*", "false AS new")
            )
        daily_df = versions_df.groupBy("brid", "txn_date").agg(
            *named_exprs(
                txn_count="max_by(txn_count, new)",
                daily_total="max_by(daily_total, new)",
                stored_mark="max_by(is_spike, new)",
            )
        )
        changed_df = screens.flag_volume_spikes(daily_df, factor).where(
            "NOT (is_spike <=> stored_mark)"
        )
        return [
            Upsert(
                BRANCH_DAYS,
                changed_df.drop("stored_mark", "avg_daily_total"),
                ("brid", "txn_date"),
            )
        ]

    return commit_batches(
        screens.branch_days(txns_df),
        warehouse,
        BRANCH_DAYS,
        build_changes,
        trigger_interval,
        output_mode="update",
    )


def label_entries(
    txns_df: DataFrame,
    warehouse: Warehouse,
    factor: Number = screens.SPIKE_FACTOR,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Label each transaction against its account's prior mean amount and append it to `entry_labels`.

    Transactions must arrive in `tno` order. Labels are never revised, and an account's first
    transaction is labelled normal.
    """
    is_suspicious = is_above_mean("txn_amount", "prior_total", "prior_count", factor)
    label_exprs = {
        "prior_avg": mean("prior_total", "prior_count"),
        "security_status": screens.security_status_expr(is_suspicious),
    }

    def build_changes(batch_df: DataFrame) -> list[Change]:
        enriched_df, history_changes = AMOUNT_HISTORY.advance(warehouse, batch_df)
        labels_df = enriched_df.select(
            "tno", "acid", "txn_amount", "prior_count", *named_exprs(**label_exprs)
        )
        return [Append(ENTRY_LABELS, labels_df), *history_changes]

    return commit_batches(
        txns_df.select("tno", "acid", "txn_amount"),
        warehouse,
        ENTRY_LABELS,
        build_changes,
        trigger_interval,
    )

"""Account history, running balance and trend reports computed from the ledger."""

from datetime import date, datetime

from pyspark.sql import DataFrame

from ledgerloom.functions import named_exprs
from ledgerloom.functions.clock import timestamp_literal, period_start
from ledgerloom.functions.money import (
    SUM_DEPOSITS,
    SIGNED_AMOUNT,
    SUM_WITHDRAWALS,
    cast_total,
)
from ledgerloom.operators.lineage import materialize_and_count
from ledgerloom.operators.timeline import RunningAggregate, Timeline
from ledgerloom.reports.totals import LedgerTotals
from ledgerloom.schema import TXNS
from ledgerloom.sources.bank import Bank
from ledgerloom.sources.layouts import prune_by_date

type Moment = str | date | datetime


def account_history_after(bank: Bank, acid: int, after: Moment) -> DataFrame:
    """Return an account's transactions strictly after the given timestamp."""
    txns = prune_by_date(bank.txns, after, datetime.max)
    return txns.where(f"acid = {acid:d} AND dot > {timestamp_literal(after)}").select(
        TXNS.columns
    )


def account_history_between(
    bank: Bank, acid: int, start: Moment, end: Moment
) -> DataFrame:
    """Return an account's transactions from `start` to `end`, inclusive. A date without a time means midnight."""
    range_filter = (
        f"dot BETWEEN {timestamp_literal(start)} AND {timestamp_literal(end)}"
    )
    txns = prune_by_date(bank.txns, start, end)
    return txns.where(f"acid = {acid:d} AND {range_filter}").select(TXNS.columns)


def transactions_with_users(bank: Bank) -> DataFrame:
    """Return each transaction with the name of the employee who processed it."""
    return bank.txns.join(bank.staff, "user_id").select(
        "tno", "dot", "txn_amount", "user_name"
    )


def running_balance(bank: Bank, totals: LedgerTotals | None = None) -> DataFrame:
    """Return each transaction with its account's cumulative deposits minus withdrawals, starting from zero.

    Transactions with the same timestamp get the same balance. Pass `totals` to avoid counting the ledger's rows.
    """
    row_count = None if totals is None else totals.entry_count
    balances = (
        _account_timeline(bank, row_count)
        .running(balance=RunningAggregate("sum", SIGNED_AMOUNT))
        .result()
    )
    return balances.select(
        "acid",
        "dot",
        "txn_type",
        "txn_amount",
        *named_exprs(running_balance=cast_total("balance")),
    )


def overdraft_periods(bank: Bank) -> DataFrame:
    """The periods in which an account's running balance stayed below zero.

    A spell ends at the next instant with a balance of zero or more, if there is one. It is summed
    up slice by slice first, and its parts are then united under the latest start before them.
    """
    partial_aggs, row_count = materialize_and_count(spell_parts(bank))
    return (
        Timeline.of(partial_aggs, "acid", "first_dot", row_count=row_count)
        .running(started_at=RunningAggregate("max", "start"))
        .result()
        .groupBy("acid", "started_at")
        .agg(
            *named_exprs(
                ended_at="min(end)",
                lowest_balance=cast_total("min(lowest)"),
                txn_count="sum(entries)",
            )
        )
    )


def spell_parts(bank: Bank) -> DataFrame:
    """Aggregate overdraft periods per account and slice. `start` is null if the period began in an earlier slice."""
    return (
        _account_timeline(bank)
        .running(
            balance=RunningAggregate("sum", SIGNED_AMOUNT),
            previous=RunningAggregate("sum", SIGNED_AMOUNT, inclusive=False),
        )
        .max_within_slices("start", "if(balance < 0 AND previous >= 0, dot, NULL)")
        .where("balance < 0 OR previous < 0")
        .groupBy("acid", "slice", "start")
        .agg(
            *named_exprs(
                first_dot="min(dot)",
                end="min(if(balance >= 0, dot, NULL))",
                lowest="min(balance)",
                entries="count_if(balance < 0)",
            )
        )
    )


def monthly_account_statements(bank: Bank) -> DataFrame:
    """Return one statement row per account and month, from the account's first active month to its last.

    The window runs over one row per active month. Each row is then exploded to fill the inactive
    months that follow it, which avoids a join to a calendar table.
    """
    over_clause = "OVER (PARTITION BY acid ORDER BY active_month)"
    return (
        bank.txns.groupBy(
            "acid", *named_exprs(active_month=period_start("dot", "month"))
        )
        .agg(
            *named_exprs(
                paid_in=SUM_DEPOSITS, paid_out=SUM_WITHDRAWALS, entries="count(*)"
            )
        )
        .selectExpr(
            "*",
            f"sum(paid_in - paid_out) {over_clause} AS closing",
            f"coalesce(int(months_between(lead(active_month) {over_clause}, active_month)), 1) AS months",
        )
        .selectExpr("*", "explode(sequence(0, months - 1)) AS later")
        .select(
            "acid",
            *named_exprs(
                period="add_months(active_month, later)",
                opening_balance=cast_total(
                    "if(later = 0, closing - paid_in + paid_out, closing)"
                ),
                deposits=cast_total("if(later = 0, paid_in, 0)"),
                withdrawals=cast_total("if(later = 0, paid_out, 0)"),
                closing_balance=cast_total("closing"),
                txn_count="if(later = 0, entries, 0)",
            ),
        )
    )


def credit_debit_trend(
    bank: Bank, grain: str = "month", by: tuple[str, ...] = ()
) -> DataFrame:
    """Return credits, debits and net amount per period, with the change from the previous active period.

    `by` lists ledger columns, such as `acid` or `brid`, to compute a separate trend per group.
    The window runs over one row per period, so the number of periods bounds its partition size.
    """
    previous_net = f"lag(credits - debits) OVER (PARTITION BY {', '.join(by) or 'NULL'} ORDER BY period)"
    return (
        bank.txns.groupBy(*by, *named_exprs(period=period_start("dot", grain)))
        .agg(
            *named_exprs(
                credits=cast_total(SUM_DEPOSITS), debits=cast_total(SUM_WITHDRAWALS)
            )
        )
        .select(
            "*",
            *named_exprs(
                net=cast_total("credits - debits"),
                net_change=cast_total(f"credits - debits - {previous_net}"),
            ),
        )
    )


def peak_periods(bank: Bank, grain: str = "day", count: int = 10) -> DataFrame:
    """Return the top `count` periods by transaction count, breaking ties by higher volume, then earlier period."""
    return (
        bank.txns.groupBy(*named_exprs(period=period_start("dot", grain)))
        .agg(*named_exprs(txn_count="count(*)", txn_volume="sum(txn_amount)"))
        .orderBy(["txn_count", "txn_volume", "period"], ascending=[False, False, True])
        .limit(count)
    )


def _account_timeline(bank: Bank, row_count: int | None = None) -> Timeline:
    return Timeline.of(bank.txns, "acid", "dot", row_id="tno", row_count=row_count)

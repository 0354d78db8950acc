"""Streaming aggregates: account balances and hourly activity."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions import named_exprs
from ledgerloom.functions.clock import hour_start, interval_literal
from ledgerloom.functions.money import SIGNED_AMOUNT, cast_total
from ledgerloom.functions.text import parse_value
from ledgerloom.operators.lineage import materialize
from ledgerloom.postings.receipts import unseen
from ledgerloom.schema import MONEY, TIME
from ledgerloom.sources.warehouse import Append, Change, Upsert, Warehouse
from ledgerloom.streaming.sinks import commit_batches

LEDGER_BALANCES = "ledger_balances"
HOURLY_ACTIVITY = "hourly_activity"
COUNTED_ROWS = "hourly_counted_rows"
LATE_ROWS = "hourly_late_rows"


def track_balances(
    txns_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain each account's balance, transaction count and latest transaction by event time in `ledger_balances`."""
    balances_df = (
        txns_df.groupBy("acid")
        .agg(
            *named_exprs(
                ledger_balance=cast_total(f"sum({SIGNED_AMOUNT})"),
                txn_count="count(*)",
                latest="max(struct(dot AS last_dot, tno AS last_tno, brid AS last_brid))",
            )
        )
        .select("acid", "ledger_balance", "txn_count", "latest.*")
    )

    def build_changes(updated_df: DataFrame) -> list[Change]:
        return [Upsert(LEDGER_BALANCES, updated_df, ("acid",))]

    return commit_batches(
        balances_df,
        warehouse,
        LEDGER_BALANCES,
        build_changes,
        trigger_interval,
        output_mode="update",
    )


def track_hourly_activity(
    feed_df: DataFrame,
    warehouse: Warehouse,
    late_hours: float = 24,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the feed's transaction count and volume per clock hour in `hourly_activity`.

    A row sent more than `late_hours` after its event time goes to `hourly_late_rows` instead.
    Unlike a watermark, this depends only on the row and not on batch boundaries. Rows with
    an unparseable timestamp or amount are ignored, and duplicates are counted once.
    """
    parsed_df = feed_df.select(
        "*",
        *named_exprs(
            took_place=parse_value("dot", TIME), amount=parse_value("txn_amount", MONEY)
        ),
    ).where("took_place IS NOT NULL AND amount IS NOT NULL")
    is_late = f"sent_at - took_place > {interval_literal(timedelta(hours=late_hours))}"

    def build_changes(batch_df: DataFrame) -> list[Change]:
        new_df = materialize(
            unseen(batch_df.distinct(), "feed_no", warehouse, COUNTED_ROWS, LATE_ROWS)
        )
        on_time_df = new_df.where(f"NOT ({is_late})")
        return [
            Upsert(
                HOURLY_ACTIVITY,
                _compute_hourly_updates(warehouse, on_time_df),
                ("hour_start",),
            ),
            Append(COUNTED_ROWS, on_time_df.select("feed_no")),
            Append(LATE_ROWS, new_df.where(is_late).select(feed_df.columns)),
        ]

    return commit_batches(
        parsed_df, warehouse, HOURLY_ACTIVITY, build_changes, trigger_interval
    )


def _compute_hourly_updates(warehouse: Warehouse, on_time_df: DataFrame) -> DataFrame:
    """Return updated totals for the hours that have rows in `on_time_df`."""
    partials_df = on_time_df.select(
        *named_exprs(
            hour_start=hour_start("took_place"),
            txn_count="1L",
            txn_volume="amount",
            new="true",
        )
    )
    if HOURLY_ACTIVITY in warehouse:
        partials_df = partials_df.unionByName(
            warehouse.read(HOURLY_ACTIVITY), allowMissingColumns=True
        )
    return (
        partials_df.groupBy("hour_start")
        .agg(
            *named_exprs(
                txn_count="sum(txn_count)",
                txn_volume=cast_total("sum(txn_volume)"),
                changed="bool_or(new)",
            )
        )
        .where("changed")
        .drop("changed")
    )

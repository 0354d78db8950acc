"""Post transfers in weekly batches, so that an interrupted run loses at most one batch."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from ledgerloom.functions import named_exprs
from ledgerloom.functions.clock import period_start
from ledgerloom.functions.money import cast_total
from ledgerloom.operators.lineage import store_measured
from ledgerloom.postings.transfers import TRANSFER_OUTCOMES, Posting, pending_requests
from ledgerloom.sources.warehouse import Append, Warehouse

# Batch log with one row per committed batch.
POSTED_WEEKS = "posted_weeks"
POSTED_WEEKS_SCHEMA = """week_start date, request_count bigint, accepted_count bigint, amount_moved decimal(22,2),
    first_tno bigint, last_tno bigint, total_balance decimal(22,2), overdrawn_accounts bigint"""

WEEK_START = period_start("requested_at", "week")


def post_weekly(
    warehouse: Warehouse,
    requests: DataFrame,
    stop: Callable[[int], bool] = lambda weeks_left: False,
) -> bool:
    """Post pending requests in chronological order, with one commit per week (starting on Monday).

    `stop` is called with the number of remaining weeks after a week's files are staged and
    before they are committed. If it returns True, the run exits as if it had crashed.
    Returns whether all weeks were posted. A request with a null timestamp belongs to no
    week and is only recorded as invalid.
    """
    pending = pending_requests(warehouse, requests).select(
        "*", *named_exprs(week=WEEK_START)
    )
    requests_by_week, metrics = store_measured(
        pending, ["week"], weeks="collect_set(week)", undated="count_if(week IS NULL)"
    )
    if metrics["undated"]:
        undated_posting = Posting.decide(
            warehouse, requests_by_week.where("week IS NULL").drop("week")
        )
        warehouse.commit([Append(TRANSFER_OUTCOMES, undated_posting.outcomes)])
    weeks = sorted(metrics["weeks"])
    for batch_no, week in enumerate(weeks, start=1):
        posting = Posting.decide(
            warehouse, requests_by_week.where(f"week = DATE '{week}'").drop("week")
        )
        batch_record = Append(POSTED_WEEKS, _build_batch_record(week, posting))
        staged_changes = warehouse.stage(
            [*posting.changes(changed_accounts_only=True), batch_record]
        )
        if stop(len(weeks) - batch_no):
            return False
        warehouse.commit(staged_changes)
    return True


def read_posted_weeks(warehouse: Warehouse) -> DataFrame:
    """Return the log of committed batches, or an empty DataFrame if there are none."""
    if POSTED_WEEKS not in warehouse:
        return warehouse.spark.createDataFrame([], POSTED_WEEKS_SCHEMA)
    return warehouse.read(POSTED_WEEKS)


def _build_batch_record(week: date, posting: Posting) -> DataFrame:
    """Build a batch log row with the batch's transfer totals and the resulting balance statistics for all accounts."""
    amount_moved = (
        posting.posted().selectExpr(cast_total("coalesce(sum(amount), 0)")).scalar()
    )
    first_tno, last_tno = (
        (posting.previous_tno + 1, posting.last_tno)
        if posting.posted_count
        else ("NULL", "NULL")
    )
    balance_stats = posting.accounts().agg(
        *named_exprs(
            total_balance="sum(cbalance)", overdrawn_accounts="count_if(cbalance < 0)"
        )
    )
    return balance_stats.select(
        *named_exprs(
            week_start=f"DATE '{week}'",
            request_count=f"bigint({posting.request_count})",
            accepted_count=f"bigint({posting.posted_count})",
        ),
        amount_moved.alias("amount_moved"),
        *named_exprs(first_tno=f"bigint({first_tno})", last_tno=f"bigint({last_tno})"),
        "*",
    )

"""Sessionize each account's transactions into activity runs, which late data may extend or merge.

All runs are stored, however short, since any of them can still grow into a burst. Each batch
merges its transactions with nearby stored runs and writes only the runs that changed.
Runs are clustered by start date, so a batch can skip unrelated dates; the few that last more
than a day have a null date and are always read. Within a file, runs that are too short to be
a burst are sorted last, so that burst queries can skip their Parquet pages.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.fraud.screens import TXN_COUNT_THRESHOLD
from ledgerloom.functions import named_exprs
from ledgerloom.functions.clock import interval_literal
from ledgerloom.functions.money import cast_total
from ledgerloom.operators.lineage import materialize_and_count
from ledgerloom.operators.timeline import RunningAggregate, Timeline
from ledgerloom.sources.warehouse import Change, Upsert, Warehouse
from ledgerloom.streaming.dates import nearby_date_filter_sql
from ledgerloom.streaming.sinks import commit_batches

ACTIVITY_RUNS = "activity_runs"
LONG_RUN_THRESHOLD = timedelta(days=1)


def track_activity_runs(
    txns_df: DataFrame,
    warehouse: Warehouse,
    gap_minutes: float = 30,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain in `activity_runs` the maximal runs whose consecutive transactions are at most `gap_minutes` apart."""
    gap = timedelta(minutes=gap_minutes)
    single_txn_runs_df = txns_df.select(
        "acid",
        *named_exprs(
            first_dot="dot",
            last_dot="dot",
            txn_count="1L",
            txn_volume=cast_total("txn_amount"),
        ),
        "tno",
    )

    def build_changes(batch_df: DataFrame) -> list[Change]:
        runs_df, row_count = materialize_and_count(batch_df)
        if ACTIVITY_RUNS in warehouse:
            nearby_df, nearby_count = materialize_and_count(
                _read_nearby_runs(warehouse, runs_df, gap)
            )
            runs_df = runs_df.unionByName(nearby_df, allowMissingColumns=True)
            row_count = row_count + nearby_count
        return [
            Upsert(
                ACTIVITY_RUNS,
                _merge_runs(runs_df, row_count, gap),
                ("acid", "first_dot"),
                removed="txn_count = 0",
            )
        ]

    return commit_batches(
        single_txn_runs_df, warehouse, ACTIVITY_RUNS, build_changes, trigger_interval
    )


def get_bursts(warehouse: Warehouse, more_than: int = TXN_COUNT_THRESHOLD) -> DataFrame:
    """Return the current runs with more than `more_than` transactions.

    A run only grows until it is deleted, so a short run never supersedes a burst and can be filtered out
    before upserts are merged. Runs with a null account or timestamp do not grow, so they are never prefiltered.
    """
    is_burst = f"txn_count > {more_than:d}"
    prefilter = f"{is_burst} OR txn_count = 0 OR acid IS NULL OR filed_under IS NULL"
    return (
        warehouse.read(ACTIVITY_RUNS, narrow=lambda df: df.where(prefilter))
        .where(is_burst)
        .drop("filed_under")
    )


def _read_nearby_runs(
    warehouse: Warehouse, batch_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Read the stored runs within `gap` of the batch's time range for the same account."""
    ranges_df = batch_df.groupBy(*named_exprs(active="acid")).agg(
        *named_exprs(
            earliest=f"min(first_dot) - {interval_literal(gap)}",
            latest=f"max(last_dot) + {interval_literal(gap)}",
        )
    )
    overlaps = expr("acid = active AND last_dot >= earliest AND first_dot <= latest")
    date_filter = f"filed_under IS NULL OR {nearby_date_filter_sql('filed_under', batch_df, 'first_dot', gap + LONG_RUN_THRESHOLD, gap)}"
    return warehouse.read(
        ACTIVITY_RUNS,
        narrow=lambda df: df.where(date_filter).join(ranges_df, overlaps, "left_semi"),
    )


def _merge_runs(runs_df: DataFrame, row_count: int | None, gap: timedelta) -> DataFrame:
    """Merge stored runs with new transactions (rows that have a `tno`) and return the runs that changed.

    A stored run that now starts earlier leaves a tombstone (`txn_count = 0`) at its old start time.
    """
    is_run_start = f"reach IS NULL OR first_dot > reach + {interval_literal(gap)}"
    sessionized_df = (
        Timeline.of(runs_df, "acid", "first_dot", row_id="tno", row_count=row_count)
        .running(reach=RunningAggregate("max", "last_dot", inclusive=False))
        .running(
            run_start=RunningAggregate("max", f"if({is_run_start}, first_dot, NULL)")
        )
        .result()
    )
    tombstone_expr = "explode(if(tno IS NULL AND first_dot <> run_start, array(false, true), array(false))) AS vacated"
    return (
        sessionized_df.selectExpr("*", tombstone_expr)
        .groupBy("acid", *named_exprs(first_dot="if(vacated, first_dot, run_start)"))
        .agg(
            *named_exprs(
                last_dot="max(last_dot)",
                txn_count="sum(if(vacated, 0, txn_count))",
                txn_volume=cast_total("sum(if(vacated, 0, txn_volume))"),
                changed="bool_or(vacated OR tno IS NOT NULL)",
            )
        )
        .where("changed")
        .drop("changed")
        .selectExpr(
            "*",
            f"if(last_dot - first_dot > {interval_literal(LONG_RUN_THRESHOLD)}, NULL, to_date(first_dot)) AS filed_under",
        )
        .sortWithinPartitions(
            col("txn_count").between(1, TXN_COUNT_THRESHOLD), "filed_under"
        )
    )

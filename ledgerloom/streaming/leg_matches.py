"""Match the withdrawal and deposit legs of each transfer, which the ledger does not link.

A leg may arrive any time after its counterpart. To avoid holding the entire ledger in
stream-stream join state, past legs are stored in one table per month, sorted by type and date.
A batch lists and reads only the months near its own dates, so its cost does not grow with the history.

Each batch is read from its source once and written to Parquet. The joins read those files,
and each side skips the pages of the other transaction type.
"""

import math
import re
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.clock import interval_literal, time_bucket
from ledgerloom.sources.files import Folder
from ledgerloom.sources.layouts import MAX_PAGE_ROWS
from ledgerloom.sources.warehouse import (
    Append,
    Change,
    DataFiles,
    Warehouse,
    get_schema_ddl,
)
from ledgerloom.streaming.dates import date_filter_sql, get_nearby_dates
from ledgerloom.streaming.sinks import commit_batches

LEG_MATCHES = "leg_matches"
PAST_LEGS = "past_legs"

# Columns that are equal on both legs of a transfer.
LEG_JOIN_KEYS = ("brid", "user_id", "txn_amount")


def match_legs(
    debits_df: DataFrame, credits_df: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Join each withdrawal in `debits_df` to every matching deposit in `credits_df` at most `max_delay` later.

    Timestamps are bucketed by that interval to turn the range join into an equi-join: a deposit
    falls in the same bucket as its withdrawal or in the next one.
    """
    bucket_expr = time_bucket("dot", max(1, math.ceil(max_delay.total_seconds())))
    withdrawals_df = debits_df.where("txn_type = 'CW'").selectExpr(
        *LEG_JOIN_KEYS,
        "tno AS debit_tno",
        "acid AS from_acid",
        "dot",
        f"explode(array({bucket_expr}, {bucket_expr} + 1)) AS slot",
    )
    deposits_df = credits_df.where("txn_type = 'CD'").selectExpr(
        *LEG_JOIN_KEYS,
        "tno AS credit_tno",
        "acid AS to_acid",
        "dot AS credited_at",
        f"{bucket_expr} AS slot",
    )
    return (
        withdrawals_df.join(deposits_df, [*LEG_JOIN_KEYS, "slot"])
        .where(f"credited_at BETWEEN dot AND dot + {interval_literal(max_delay)}")
        .select("debit_tno", "credit_tno", "from_acid", "to_acid", "dot", "txn_amount")
    )


def track_leg_matches(
    txns_df: DataFrame,
    warehouse: Warehouse,
    max_delay_seconds: float = 1,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each matched pair of legs to `leg_matches` in the batch that completes the pair."""
    max_delay = timedelta(seconds=max_delay_seconds)
    legs_df = txns_df.where("txn_type IN ('CW', 'CD')").selectExpr(
        "tno", "acid", "dot", "txn_type", *LEG_JOIN_KEYS, "to_date(dot) AS txn_date"
    )

    def read_legs(data_files: list[DataFiles]) -> DataFrame:
        return warehouse.spark.read.schema(legs_df.schema).parquet(
            *(files.path for files in data_files)
        )

    def build_changes(batch_df: DataFrame) -> list[Change]:
        new_files = _write_legs_by_month(warehouse, batch_df)
        new_df = read_legs(new_files)
        dates = get_nearby_dates(
            new_df.where(_stored_months_filter_sql(warehouse, max_delay)),
            "dot",
            max_delay,
            max_delay,
        )
        tables = sorted(
            {_month_table_name(100 * day.year + day.month) for day in dates}
        )
        stored_files = [
            files
            for table in tables
            if table in warehouse
            for files in warehouse.files_of(table)
        ]
        if stored_files:
            past_df = read_legs(stored_files).where(date_filter_sql("txn_date", dates))
            matches_df = match_legs(new_df, new_df.union(past_df), max_delay).union(
                match_legs(past_df, new_df, max_delay)
            )
        else:
            matches_df = match_legs(new_df, new_df, max_delay)
        return [Append(LEG_MATCHES, matches_df), *new_files]

    return commit_batches(
        legs_df, warehouse, LEG_MATCHES, build_changes, trigger_interval
    )


def _stored_months_filter_sql(warehouse: Warehouse, max_delay: timedelta) -> str:
    """Build a SQL predicate for legs early enough to have a match in or before the last stored month."""
    months = [
        int(match[1])
        for table in warehouse.tables
        if (match := re.fullmatch(_month_table_name(r"(\d+)"), table))
    ]
    if not months:
        return "false"
    year, month = divmod(max(months), 100)
    return f"txn_date <= last_day(make_date({year}, {month}, 1)) + {max_delay.days + 1}"


def _write_legs_by_month(warehouse: Warehouse, legs_df: DataFrame) -> list[DataFiles]:
    """Write `legs_df` partitioned by month in a single pass, and return the files to append to each monthly table."""
    folder = Folder(warehouse.spark, warehouse.new_folder(PAST_LEGS))
    rebalanced_df = legs_df.selectExpr(
        "*", "100 * year(txn_date) + month(txn_date) AS month"
    ).hint("rebalance", "month")
    sorted_df = rebalanced_df.sortWithinPartitions("month", "txn_type", "txn_date")
    sorted_df.write.option("parquet.page.row.count.limit", MAX_PAGE_ROWS).partitionBy(
        "month"
    ).parquet(folder.path)
    return [
        DataFiles(
            _month_table_name(partition.removeprefix("month=")),
            f"{folder.path}/{partition}",
            get_schema_ddl(legs_df),
            replaces=False,
        )
        for partition in folder.subfolders("")
    ]


def _month_table_name(month: int | str) -> str:
    return f"{PAST_LEGS}_{month}"

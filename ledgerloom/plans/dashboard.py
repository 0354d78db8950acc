"""Incrementally refreshed dashboard table of activity by month, branch and product.

Distinct account counts are not additive, so the table is derived from an intermediate table of
monthly activity per account and branch, sorted by month. A refresh reads only the new entries and
the stored activity for the affected months; it never rescans the historical ledger.

The activity table has nearly as many rows as the ledger, so map-side aggregation barely reduces the
data and causes memory pressure. Rows are repartitioned first, with a partition count based on row count.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ledgerloom.functions import named_exprs
from ledgerloom.functions.clock import period_start
from ledgerloom.functions.money import SUM_DEPOSITS, SUM_WITHDRAWALS, cast_total
from ledgerloom.operators.lineage import materialize_measured
from ledgerloom.operators.timeline import Timeline
from ledgerloom.sources.bank import Bank
from ledgerloom.sources.warehouse import Append, Change, CommitMarker, Upsert, Warehouse

DASHBOARD_TABLE = "monthly_dashboard"
ACTIVITY_TABLE = "monthly_account_activity"
WATERMARK_KEY = "dashboard_covers_tno"

# Target rows per task. Tasks shrink toward the minimum if cores would otherwise be idle.
TASK_ROWS = 250_000
MIN_TASK_ROWS = 25_000
MAX_TASKS = 100_000


def refresh_dashboard(warehouse: Warehouse) -> list[Change]:
    """Recompute every month that has received entries since the last refresh, including backdated entries.

    The first refresh builds the full table.
    """
    bank = warehouse.bank()
    watermark = warehouse.mark(WATERMARK_KEY)
    entries = (
        bank.txns if watermark is None else bank.txns.where(f"tno > {watermark:d}")
    )
    new_activity, metrics = materialize_measured(
        _aggregate_monthly_activity(entries),
        months="collect_set(period)",
        last_tno="max(last_tno)",
        row_count="count(*)",
    )
    if not metrics["months"] and DASHBOARD_TABLE in warehouse:
        return []
    activity = new_activity
    row_count = metrics["row_count"]
    if ACTIVITY_TABLE in warehouse:
        stored_activity = warehouse.read(ACTIVITY_TABLE).where(
            col("period").isin(metrics["months"])
        )
        activity = new_activity.union(stored_activity)
        row_count = row_count + stored_activity.count()
    return [
        Append(ACTIVITY_TABLE, new_activity.sortWithinPartitions("period")),
        Upsert(
            DASHBOARD_TABLE,
            _build_dashboard_rows(bank, activity, row_count),
            ("period",),
        ),
        CommitMarker(WATERMARK_KEY, metrics["last_tno"]),
    ]


def _compute_num_tasks(spark: SparkSession, row_count: int) -> int:
    usable_cores = min(
        spark.sparkContext.defaultParallelism, row_count // MIN_TASK_ROWS
    )
    return max(usable_cores, min(row_count // TASK_ROWS + 1, MAX_TASKS))


def _aggregate_monthly_activity(entries: DataFrame) -> DataFrame:
    """Aggregate entries by month, branch and account. Hot accounts are pre-aggregated map-side to avoid skew."""
    row_count = entries.count()
    group_keys = ("period", "brid", "acid")
    agg_exprs = named_exprs(
        entries="count(*)",
        volume="sum(txn_amount)",
        paid_in=SUM_DEPOSITS,
        paid_out=SUM_WITHDRAWALS,
        last_tno="max(tno)",
    )
    is_hot_key = Timeline.of(
        entries.dropna(subset="acid"), "acid", "tno", row_count=row_count
    ).is_busy
    with_period = entries.withColumn("period", expr(period_start("dot", "month")))
    unskewed = with_period.where(f"({is_hot_key}) IS NOT TRUE").repartition(
        _compute_num_tasks(entries.sparkSession, row_count), *group_keys
    )
    return (
        unskewed.groupBy(*group_keys)
        .agg(*agg_exprs)
        .union(with_period.where(is_hot_key).groupBy(*group_keys).agg(*agg_exprs))
    )


def _build_dashboard_rows(bank: Bank, activity: DataFrame, row_count: int) -> DataFrame:
    """Aggregate activity by month, branch and product.

    Partitioning by account lets one task look up an account's product and count it once per month and branch.
    """
    num_partitions = _compute_num_tasks(bank.spark, row_count + bank.accounts.count())
    accounts = bank.accounts.select("acid", "pid").repartition(num_partitions, "acid")
    agg_exprs = {
        "txn_count": "sum(entries)",
        "txn_volume": cast_total("sum(volume)"),
        "deposits": cast_total("sum(paid_in)"),
        "withdrawals": cast_total("sum(paid_out)"),
        "active_accounts": "count(DISTINCT acid)",
    }
    return (
        activity.repartition(num_partitions, "acid")
        .join(accounts.hint("shuffle_hash"), "acid")
        .groupBy("period", "brid", "pid")
        .agg(*named_exprs(**agg_exprs))
        .join(bank.products, "pid")
        .join(bank.branches, "brid")
        .join(bank.regions, "rid", "left")
        .select(
            "period",
            "brid",
            "pid",
            "branch_name",
            "region_name",
            "product_name",
            *agg_exprs,
        )
    )

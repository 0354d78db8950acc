"""Approximate aggregations using mergeable sketches. The ledger is scanned once and only sketches are shuffled.

Each scan task builds its own partial sketches. These are merged in two stages, so even with
a million scan tasks no single task merges more than about a thousand sketches per group.
"""

import math

from pyspark.sql import DataFrame

from ledgerloom.functions import named_exprs
from ledgerloom.functions.money import to_cents, decimal_literal
from ledgerloom.schema import MONEY
from ledgerloom.sources.bank import Bank

MERGE_FAN_IN = 1_000


def active_customers(bank: Bank, precision_bits: int = 14) -> DataFrame:
    """Return the transaction count and approximate distinct account count per branch and year.

    Subtotals use year 0 for all years and branch code 'TOTAL' for all branches, and are computed
    by merging the underlying HyperLogLog sketches. The default standard error is 0.8 percent.
    """
    return (
        _build_partial_sketches(
            bank.txns,
            f"hll_sketch_agg(acid, {precision_bits:d})",
            branch="brid",
            year="year(dot)",
        )
        .cube("branch", "year")
        .agg(
            *named_exprs(
                txn_count="sum(entries)",
                active_accounts="hll_sketch_estimate(hll_union_agg(sketch))",
            )
        )
        .selectExpr(
            "coalesce(branch, 'TOTAL') AS brid",
            "coalesce(year, 0) AS txn_year",
            "txn_count",
            "active_accounts",
        )
    )


def amount_percentiles(bank: Bank, sketch_size: int = 4_096) -> DataFrame:
    """Estimate the median, 95th and 99th percentile amounts per branch and transaction type.

    Each percentile is an observed amount, not an interpolated one. With the default KLL sketch
    size, the normalized rank error is below 0.07 percent with 99 percent confidence.
    """
    sketch_expr = f"kll_sketch_agg_bigint({to_cents('txn_amount')}, {sketch_size:d})"
    merge_expr = f"kll_merge_agg_bigint(sketch, {sketch_size:d})"
    percentiles_expr = (
        f"kll_sketch_get_quantile_bigint({merge_expr}, array(0.5D, 0.95D, 0.99D))"
    )
    amount_exprs = {
        name: f"CAST(found[{i}] * 0.01 AS {MONEY})"
        for i, name in enumerate(("p50", "p95", "p99"))
    }
    return (
        _build_partial_sketches(
            bank.txns, sketch_expr, brid="brid", txn_type="txn_type"
        )
        .groupBy("brid", "txn_type")
        .agg(*named_exprs(txn_count="sum(entries)", found=percentiles_expr))
        .select("brid", "txn_type", "txn_count", *named_exprs(**amount_exprs))
    )


def busiest_accounts(bank: Bank, share: float = 0.001) -> DataFrame:
    """Find heavy hitters: every account with more than `share` of all transactions, and none below `share` / 2.

    A frequent-items sketch tracking k accounts has an error of at most 3.5 / k of the total count.
    It is sized for an error of `share` / 4, and accounts estimated above 0.75 * `share` are returned.
    """
    max_items_tracked = math.ceil(4 * 3.5 / share)
    top_k = math.ceil(2 / share)
    return (
        _build_partial_sketches(
            bank.txns, f"approx_top_k_accumulate(acid, {max_items_tracked})"
        )
        .groupBy(*named_exprs(whole_ledger="true"))
        .agg(
            *named_exprs(
                ledger_count="sum(entries)",
                merged=f"approx_top_k_combine(sketch, {max_items_tracked})",
            )
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(merged, {top_k})) AS (acid, estimated_count)",
            "ledger_count",
        )
        .where(f"estimated_count > 0.75 * {decimal_literal(share)} * ledger_count")
    )


def _build_partial_sketches(
    txns_df: DataFrame, sketch_expr: str, **group_exprs: str
) -> DataFrame:
    """Run the first aggregation stage: `entries` and a `sketch` per group and batch of `MERGE_FAN_IN` partitions."""
    return (
        txns_df.selectExpr(
            "*", f"spark_partition_id() div {MERGE_FAN_IN} AS scan_tasks"
        )
        .groupBy("scan_tasks", *named_exprs(**group_exprs))
        .agg(*named_exprs(entries="count(*)", sketch=sketch_expr))
    )

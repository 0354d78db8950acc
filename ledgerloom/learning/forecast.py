"""Forecast daily transaction counts per branch.

Daily counts for a single branch are mostly noise, so the forecast is top-down. The bank-wide
count is its recent level times seasonal factors for the weekday and the part of the month.
It is then allocated to branches by their historical share, weighted toward recent months.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerloom.fraud.screens import branch_days
from ledgerloom.functions import named_exprs
from ledgerloom.operators.lineage import materialize_measured
from ledgerloom.sources.bank import Bank

SEASONALITY_WINDOW_DAYS = 728
LEVEL_HALF_LIFE_DAYS = 14
SHARE_HALF_LIFE_DAYS = 180

# Pseudo-count that shrinks seasonal factors toward 1 when history is sparse.
PRIOR_TXN_COUNT = 5


def forecast_branch_activity(bank: Bank, days: int = 28) -> DataFrame:
    """Backtest the branch forecast on the ledger's last `days` dates, using only earlier dates as history."""
    daily_counts, date_range = materialize_measured(
        branch_days(bank.txns).drop("daily_total"),
        first="unix_date(min(txn_date))",
        last="unix_date(max(txn_date))",
    )
    if date_range["last"] is None:
        return daily_counts.selectExpr(
            "brid", "txn_date", "txn_count AS actual_count", "0D AS forecast_count"
        )
    start_day = date_range["last"] - days + 1
    history = daily_counts.selectExpr(
        "*", f"{start_day} - unix_date(txn_date) AS age"
    ).where("age > 0")
    bank_forecast = _forecast_bank_activity(
        history,
        start_day,
        days,
        max(0, min(SEASONALITY_WINDOW_DAYS, start_day - date_range["first"])),
    )
    return (
        bank.branches.join(_compute_branch_shares(history), "brid", "left")
        .withColumn(
            "outlook",
            bank_forecast.agg(
                expr("collect_list(struct(txn_date, expected))")
            ).scalar(),
        )
        .selectExpr("brid", "share", "inline(outlook)")
        .join(daily_counts, ["brid", "txn_date"], "left")
        .select(
            "brid",
            "txn_date",
            *named_exprs(
                actual_count="coalesce(txn_count, 0)",
                forecast_count="coalesce(share * expected, 0)",
            ),
        )
    )


def _compute_branch_shares(history: DataFrame) -> DataFrame:
    """Compute each branch's recency-weighted transaction share. The global window has only one row per branch."""
    weights = history.groupBy("brid").agg(
        *named_exprs(weight=f"sum(txn_count * pow(0.5, age / {SHARE_HALF_LIFE_DAYS}))")
    )
    return weights.selectExpr(
        "brid", "try_divide(weight, sum(weight) OVER ()) AS share"
    )


def _forecast_bank_activity(
    history: DataFrame, start_day: int, days: int, history_days: int
) -> DataFrame:
    """Compute the bank-wide `expected` count for each forecast date. The windows have only one row per date."""

    def seasonal_factor(baseline: str, partition_by: str) -> str:
        window = f"OVER (PARTITION BY {partition_by})"
        observed = f"sum(seen) {window}"
        predicted = f"sum(nvl2(seen, {baseline}, NULL)) {window}"
        return f"coalesce(({observed} + {PRIOR_TXN_COUNT}) / ({predicted} + {PRIOR_TXN_COUNT}), 1)"

    recency_weight = f"nvl2(seen, pow(0.5, age / {LEVEL_HALF_LIFE_DAYS}), NULL)"
    level = f"try_divide(sum(seen * {recency_weight}) OVER (), sum(pattern * {recency_weight}) OVER ())"
    date_spine = history.sparkSession.range(
        1 - days, history_days + 1, numPartitions=1
    ).selectExpr("int(id) AS age")
    return (
        date_spine.join(
            history.groupBy("age").agg(*named_exprs(entries="sum(txn_count)")),
            "age",
            "left",
        )
        .selectExpr("age", "if(age > 0, coalesce(entries, 0), NULL) AS seen")
        .selectExpr(
            "*",
            f"date_from_unix_date({start_day} - age) AS txn_date",
            "avg(seen) OVER () AS average",
        )
        .selectExpr(
            "*",
            f"average * {seasonal_factor('average', 'weekday(txn_date)')} AS weekly",
        )
        .selectExpr(
            "*",
            f"weekly * {seasonal_factor('weekly', 'least((day(txn_date) - 1) div 5, 5)')} AS pattern",
        )
        .selectExpr("age", "txn_date", f"pattern * {level} AS expected")
        .where("age <= 0")
    )

"""Date filters that prune a long history to the dates a batch can affect."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from ledgerloom.functions import named_exprs
from ledgerloom.functions.clock import interval_literal


def get_nearby_dates(
    batch_df: DataFrame, time_col: str, lookback: timedelta, lookahead: timedelta
) -> list[date]:
    """Return the sorted dates from `lookback` before to `lookahead` after any `time_col` value in the batch.

    The collected result is bounded by the number of calendar days rather than by the batch size.
    """
    dates_expr = f"explode(sequence(to_date(earliest - {interval_literal(lookback)}), to_date(latest + {interval_literal(lookahead)})))"
    by_day = batch_df.selectExpr(
        f"to_date({time_col}) AS day", f"{time_col} AS time"
    ).groupBy("day")
    ranges_df = by_day.agg(*named_exprs(earliest="min(time)", latest="max(time)"))
    return sorted({day for (day,) in ranges_df.selectExpr(dates_expr).collect()})


def date_filter_sql(column: str, dates: list[date]) -> str:
    """Build a SQL predicate matching `column` to `dates`, listed as literals so that Parquet can skip other dates."""
    return (
        f"{column} IN ({', '.join(f"DATE '{day}'" for day in dates)})"
        if dates
        else "false"
    )


def nearby_date_filter_sql(
    column: str,
    batch_df: DataFrame,
    time_col: str,
    lookback: timedelta,
    lookahead: timedelta,
) -> str:
    """Build a SQL predicate matching the date `column` to dates near any `time_col` value in the batch."""
    return date_filter_sql(
        column, get_nearby_dates(batch_df, time_col, lookback, lookahead)
    )

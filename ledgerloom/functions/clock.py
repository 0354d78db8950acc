"""SQL expressions for timestamps without a time zone (TIMESTAMP_NTZ).

Spark's `date_trunc` and `unix_timestamp` apply the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These expressions are independent of it.
"""

from datetime import date, datetime, timedelta

from ledgerloom.schema import TIME


def timestamp_literal(value: str | date | datetime) -> str:
    """Return a TIMESTAMP_NTZ literal. A date without a time is treated as midnight."""
    return f"TIMESTAMP_NTZ '{datetime.fromisoformat(str(value)).isoformat(' ')}'"


def interval_literal(duration: timedelta) -> str:
    """Return a SQL interval literal for `duration`."""
    return f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS"


def time_bucket(timestamp: str, bucket_seconds: int) -> str:
    """Return the index of the fixed-width bucket of `bucket_seconds` that contains `timestamp`."""
    return f"bigint({timestamp} - {timestamp_literal(datetime.min)}) div {bucket_seconds:d}"


def hour_start(timestamp: str) -> str:
    """Truncate `timestamp` to the hour."""
    return (
        f"CAST(to_date({timestamp}) AS {TIME}) + make_dt_interval(0, hour({timestamp}))"
    )


def period_start(timestamp: str, grain: str) -> str:
    """Truncate `timestamp` to the first date of its day, week (starting Monday), month, quarter or year."""
    if grain == "day":
        return f"to_date({timestamp})"
    if grain not in ("week", "month", "quarter", "year"):
        raise ValueError(
            f"Unknown grain {grain!r}: use day, week, month, quarter or year."
        )
    return f"trunc(to_date({timestamp}), '{grain}')"

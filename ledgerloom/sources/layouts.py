"""Clustered and partitioned Parquet layouts that speed up lookups through data skipping."""

from datetime import date, datetime

from pyspark.sql import DataFrame

from ledgerloom.functions.clock import timestamp_literal
from ledgerloom.sources.files import Folder

# Parquet predicate pushdown works on dates but not on timestamp_ntz, so the clustered ledger stores both.
DATE_COLUMN = "txn_date"

# The clustered ledger's table name in a warehouse, and the empty marker file that identifies its directory.
CLUSTERED_TXNS = "clustered_txns"
CLUSTERED_MARKER = "_CLUSTERED"

MAX_FILE_ROWS = 10_000_000
# Lookups skip whole pages within a file, so smaller pages mean fewer irrelevant rows are read.
MAX_PAGE_ROWS = 1000


def cluster_by_account(txns: DataFrame, num_files: int | None = None) -> DataFrame:
    """Range-partition and sort the ledger by account and timestamp, so history lookups can skip files.

    The transaction number is part of the range key, so even rows with the same account and timestamp
    can be spread over several files. By default, the number of files depends on the data size.
    """
    sort_keys = ("acid", "dot", "tno")
    partitioned_df = (
        txns.repartitionByRange(num_files, *sort_keys)
        if num_files
        else txns.repartitionByRange(*sort_keys)
    )
    return (
        partitioned_df.sortWithinPartitions(*sort_keys)
        .drop(DATE_COLUMN)
        .selectExpr("*", f"to_date(dot) AS {DATE_COLUMN}")
    )


def prune_by_date(
    txns: DataFrame, start: str | date | datetime, end: str | date | datetime
) -> DataFrame:
    """Filter a clustered ledger by date range to enable data skipping; return any other ledger unchanged."""
    if DATE_COLUMN not in txns.columns:
        return txns
    return txns.where(
        f"{DATE_COLUMN} BETWEEN to_date({timestamp_literal(start)}) AND to_date({timestamp_literal(end)})"
    )


def write_clustered(
    txns: DataFrame, path: str, num_files: int | None = None
) -> DataFrame:
    """Write the clustered ledger to a new directory and read it back."""
    clustered_df = cluster_by_account(txns, num_files)
    write_options = {
        "maxRecordsPerFile": MAX_FILE_ROWS,
        "parquet.page.row.count.limit": MAX_PAGE_ROWS,
    }
    clustered_df.write.options(**write_options).parquet(path)
    Folder(txns.sparkSession, path).create_text(CLUSTERED_MARKER, "")
    return txns.sparkSession.read.schema(clustered_df.schema).parquet(path)


def write_partitioned(df: DataFrame, partition_column: str, path: str) -> DataFrame:
    """Write `df` to a new directory, partitioned by `partition_column`, and read it back.

    Each task writes its own rows, so there is no shuffle for a frequent value to skew.
    """
    df.write.partitionBy(partition_column).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)

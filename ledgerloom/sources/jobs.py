"""Jobs that scan the stored tables, rewrite their file layout or load them via CSV."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions import named_exprs
from ledgerloom.schema import TXNS
from ledgerloom.session import run_concurrently, job, resolve_output_dir
from ledgerloom.sources import csv_extracts, layouts
from ledgerloom.sources.bank import table_path
from ledgerloom.sources.locations import open_bank
from ledgerloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@job
def ledger_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all transactions in the ledger."""
    return open_bank(spark, data_dir).txns


@job
def clustered_layout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Write a copy of the ledger clustered by account and timestamp, and return the copy."""
    path = table_path(resolve_output_dir(spark, out_dir), "txns")
    return layouts.write_clustered(open_bank(spark, data_dir).txns, path, files).select(
        TXNS.columns
    )


@job
def partitioned_layout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write transactions partitioned by type and branches by region; return the transactions with their region."""
    bank = open_bank(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir)
    partition_columns = {"txns": "txn_type", "branches": "rid"}

    def write_table(table: str) -> DataFrame:
        return layouts.write_partitioned(
            bank[table], partition_columns[table], table_path(output_dir, table)
        )

    txns, branches = run_concurrently(spark, write_table, list(partition_columns))
    return txns.join(branches, "brid", "left").select(*TXNS.columns, "rid")


@job
def load_csv_extracts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the stored tables into a warehouse via CSV; return the accounts with control totals.

    `data_dir` contains either the extracts, as `<table>.csv`, or the source tables to export first.
    """
    extracts_dir = data_dir
    if not csv_extracts.has_extracts(spark, data_dir):
        extracts_dir = resolve_output_dir(spark)
        csv_extracts.write_extracts(open_bank(spark, data_dir), extracts_dir)
    warehouse = Warehouse(spark, out_dir)
    corrupt_counts = csv_extracts.load_extracts(warehouse, extracts_dir)
    if any(corrupt_counts.values()):
        log.warning(
            "Records per table set aside in %s: %s",
            csv_extracts.UNREADABLE_RECORDS,
            corrupt_counts,
        )
    bank = warehouse.bank()
    control_totals = bank.txns.groupBy("acid").agg(
        *named_exprs(
            txn_count="count(*)", txn_volume="sum(txn_amount)", last_dot="max(dot)"
        )
    )
    return bank.accounts.join(control_totals, "acid", "left").fillna(0, ["txn_count"])

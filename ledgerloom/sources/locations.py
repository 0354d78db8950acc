"""Resolve a job's input and output paths to source tables and a target warehouse."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from ledgerloom.schema import STORED_TABLES, TXNS
from ledgerloom.sources.bank import Bank, table_path
from ledgerloom.sources.files import Folder
from ledgerloom.sources.layouts import CLUSTERED_MARKER, CLUSTERED_TXNS, DATE_COLUMN
from ledgerloom.sources.warehouse import MANIFEST_DIR, DataFiles, Warehouse


def open_bank(spark: SparkSession, location: str) -> Bank:
    """Open a directory of `<table>.parquet` files, or the latest snapshot of a warehouse."""
    if Folder(spark, location).has(MANIFEST_DIR):
        return Warehouse(spark, location).bank()
    return Bank.from_folder(spark, location)


def open_for_lookups(spark: SparkSession, location: str) -> Bank:
    """Like `open_bank`, but use the clustered ledger, including its date column, if an up-to-date copy exists."""
    if Folder(spark, location).has(MANIFEST_DIR):
        warehouse = Warehouse(spark, location)
        if CLUSTERED_TXNS in warehouse and warehouse.changed_in(
            CLUSTERED_TXNS
        ) >= warehouse.changed_in(TXNS.name):
            return warehouse.bank().with_tables(txns=warehouse.read(CLUSTERED_TXNS))
        return warehouse.bank()
    bank = Bank.from_folder(spark, location)
    path = table_path(location, TXNS.name)
    if Folder(spark, path).has(CLUSTERED_MARKER):
        return bank.with_tables(
            txns=spark.read.schema(f"{TXNS.ddl}, {DATE_COLUMN} date").parquet(path)
        )
    return bank


def get_sql_table_refs(
    spark: SparkSession, location: str, tables: Sequence[str]
) -> dict[str, str]:
    """Map each of `tables` to a SQL reference that selects its current rows when used in a FROM clause."""
    folder = Folder(spark, location)
    if folder.has(MANIFEST_DIR):
        return Warehouse(spark, location).expose(*tables)
    return {table: f"parquet.`{table_path(folder.path, table)}`" for table in tables}


def working_copy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> Warehouse:
    """Open the warehouse at `out_dir`, initializing any missing stored tables from `data_dir`.

    This is a shallow clone: it references the source files instead of copying them, and writes only
    the changes. The source is never modified, and must remain in place while the clone is in use.
    """
    warehouse = Warehouse(spark, out_dir)
    source = Folder(spark, data_dir)
    missing_tables = [table for table in STORED_TABLES if table.name not in warehouse]
    if source.has(MANIFEST_DIR):
        source_warehouse = Warehouse(spark, data_dir)
        warehouse.commit(
            [
                files
                for table in missing_tables
                for files in source_warehouse.files_of(table.name)
            ]
        )
    else:
        warehouse.commit(
            [
                DataFiles(table.name, table_path(source.path, table.name), table.ddl)
                for table in missing_tables
            ]
        )
    return warehouse

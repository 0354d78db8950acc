"""Lossless CSV export and import of the stored tables.

The dialect is RFC 4180 in UTF-8 with a header and `\\n` line endings. Null is an empty field
and the empty string is `""`. Whitespace is preserved, and timestamps have no time zone.
"""

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession

from ledgerloom.functions import named_exprs
from ledgerloom.schema import STORED_TABLES, TEXT, Table
from ledgerloom.session import run_concurrently
from ledgerloom.sources.bank import Bank
from ledgerloom.sources.files import Folder
from ledgerloom.sources.warehouse import Change, Replace, Warehouse

UNREADABLE_RECORDS = "unreadable_records"

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # The default is NUL, which the reader would then drop from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# Spark's reader parses `nullValue` as null even when quoted. This sentinel exceeds every
# column's maximum length, so no value matches it and only an unquoted empty field reads as null.
NULL_MARKER = "null" * 16


def extract_path(extracts_dir: str, table: Table) -> str:
    return f"{extracts_dir}/{table.name}.csv"


def has_extracts(spark: SparkSession, extracts_dir: str) -> bool:
    """Return whether the directory contains an extract for every stored table."""
    folder = Folder(spark, extracts_dir)
    return all(folder.has(f"{table.name}.csv") for table in STORED_TABLES)


def write_extracts(bank: Bank, extracts_dir: str) -> None:
    """Write the six stored tables to new directories named `<table>.csv`."""

    def write_table(table: Table) -> None:
        bank[table.name].select(table.columns).write.options(**CSV_OPTIONS).csv(
            extract_path(extracts_dir, table)
        )

    run_concurrently(bank.spark, write_table, STORED_TABLES)


def read_extract(spark: SparkSession, table: Table, extracts_dir: str) -> DataFrame:
    """Read a table's extract with its declared schema, plus the corrupt record column `_unreadable`.

    Only tables with free-text columns can have line breaks in a value and need `multiLine`.
    The ledger has no such columns, so its files remain splittable regardless of size.
    """
    has_free_text = any(field.type == TEXT and not field.code for field in table.fields)
    return (
        spark.read.schema(f"{table.ddl}, _unreadable string")
        .options(
            **CSV_OPTIONS,
            nullValue=NULL_MARKER,
            multiLine=has_free_text,
            enforceSchema=False,
        )
        .csv(
            extract_path(extracts_dir, table),
            mode="PERMISSIVE",
            columnNameOfCorruptRecord="_unreadable",
        )
    )


def load_extracts(warehouse: Warehouse, extracts_dir: str) -> dict[str, int]:
    """Load the six tables in a single commit and return the corrupt record count per table.

    Corrupt records overwrite the `unreadable_records` table. They are counted while the valid
    records are written, so a clean extract is parsed only once.
    """
    extracts = {
        table.name: read_extract(warehouse.spark, table, extracts_dir)
        for table in STORED_TABLES
    }
    observations = {name: Observation() for name in extracts}
    changes: list[Change] = []
    for name, df in extracts.items():
        observed_df = df.observe(
            observations[name], *named_exprs(unreadable="count(_unreadable)")
        )
        changes.append(
            Replace(name, observed_df.where("_unreadable IS NULL").drop("_unreadable"))
        )
    changes = warehouse.stage(changes)
    corrupt_counts = {
        name: observation.get["unreadable"]
        for name, observation in observations.items()
    }
    empty_df = warehouse.spark.createDataFrame(
        [], "table_name string, record string, readable string"
    ).limit(0)
    corrupt_dfs = (
        _get_unreadable_records(name, extracts[name])
        for name in extracts
        if corrupt_counts[name]
    )
    warehouse.commit(
        [
            *changes,
            Replace(UNREADABLE_RECORDS, reduce(DataFrame.union, corrupt_dfs, empty_df)),
        ]
    )
    return corrupt_counts


def _get_unreadable_records(table_name: str, df: DataFrame) -> DataFrame:
    """Return corrupt records with their parseable fields. Spark validates only the columns that are selected."""
    return df.where("_unreadable IS NOT NULL").selectExpr(
        f"'{table_name}' AS table_name",
        "_unreadable AS record",
        "to_json(struct(* EXCEPT (_unreadable))) AS readable",
    )

"""A snapshot of the bank's tables, used as the input to every report and screening check."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collate

from ledgerloom.functions.text import CI_AI_COLLATION
from ledgerloom.schema import TABLES

# The name column of each table that reports use as a grouping key.
NAME_COLUMNS = {
    "products": "product_name",
    "regions": "region_name",
    "branches": "branch_name",
    "accounts": "name",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in a data directory. It may be a single Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


class Bank:
    """Provides tables by name, as in `bank.txns` or `bank["txns"]`. Each is loaded lazily on first access."""

    def __init__(self, spark: SparkSession, open_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._open_table = cache(open_table)

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Bank":
        """Create a bank that reads each `<table>.parquet` in `data_dir` with its declared schema."""
        return cls(
            spark,
            lambda name: spark.read.schema(TABLES[name].ddl).parquet(
                table_path(data_dir, name)
            ),
        )

    @classmethod
    def from_frames(cls, spark: SparkSession, **tables: DataFrame) -> "Bank":
        """Create a bank from existing DataFrames. Only the tables that a job reads are required."""
        return cls(spark, tables.__getitem__)

    def with_tables(self, **tables: DataFrame) -> "Bank":
        """Return a copy of this bank with the given tables overridden."""
        return Bank(
            self.spark, lambda name: tables[name] if name in tables else self[name]
        )

    def with_loose_names(self) -> "Bank":
        """Return a copy whose name columns use a case- and accent-insensitive collation, as many databases do."""
        collated = {
            table: self[table].withColumn(column, collate(column, CI_AI_COLLATION))
            for table, column in NAME_COLUMNS.items()
        }
        return self.with_tables(**collated)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return self[name]

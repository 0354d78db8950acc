"""Jobs that run data quality checks on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.quality import feeds, violations
from ledgerloom.schema import TABLES, TEXT
from ledgerloom.session import job
from ledgerloom.sources.bank import table_path
from ledgerloom.sources.locations import open_bank
from ledgerloom.sources.warehouse import Warehouse


@job
def typed_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str = "account_feed",
) -> DataFrame:
    """Cast raw strings to a table's schema, write the result to `<source>_typed` and quarantine invalid rows.

    `source` is a feed, or a stored table whose file in `data_dir` contains only string columns.
    """
    table = TABLES[source]
    warehouse = Warehouse(spark, out_dir)
    read_schema = (
        table.ddl
        if table.into
        else ", ".join(f"{column} {TEXT}" for column in table.columns)
    )
    raw_df = (
        spark.read.schema(read_schema)
        .parquet(table_path(data_dir, source))
        .drop("sent_at")
    )
    warehouse.commit(feeds.load_typed(raw_df, table.target, f"{source}_typed"))
    return warehouse.read(f"{source}_typed")


@job
def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing required values in the stored tables and feeds."""
    return violations.not_null_violations(open_bank(spark, data_dir))


@job
def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate primary keys in stored tables, including those that inserting the account feed would create."""
    return violations.primary_key_violations(open_bank(spark, data_dir))


@job
def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows in the stored tables and feeds whose foreign key has no matching parent row."""
    return violations.foreign_key_violations(open_bank(spark, data_dir))


@job
def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid roles, statuses and transaction types in the stored tables and feeds."""
    return violations.domain_violations(open_bank(spark, data_dir))


@job
def type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed values that are too long or cannot be parsed as their column's type."""
    return violations.type_violations(open_bank(spark, data_dir))

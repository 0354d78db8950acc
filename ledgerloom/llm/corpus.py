"""Helpers for document tables, which operators expect to have an integer `doc_id` and a `text` column."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select only `doc_id` and sanitized `text`, to avoid name collisions with an operator's own columns."""
    return docs_df.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )


def wrap_row_struct(docs_df: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in a `row` struct so that working `columns` can be added without name collisions."""
    return docs_df.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items()),
    )


def unwrap_row_struct(wrapped_df: DataFrame, **updates: Column) -> DataFrame:
    """Flatten the `row` struct. Each of `updates` replaces the column of the same name or is appended."""
    row = col("row")
    for name, value in updates.items():
        row = row.withField(name, value)
    return wrapped_df.select(row.alias("row")).select("row.*")

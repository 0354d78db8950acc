"""Helpers for comparing results regardless of row order."""

from collections import Counter

import duckdb

from ledgerloom import schema


def collect_sorted(df, *columns: str) -> list[tuple]:
    """Collect the rows of a DataFrame as sorted tuples, nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def query_duckdb(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in a data folder and return its column names and rows."""
    with duckdb.connect() as conn:
        for name in schema.TABLES:
            conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df, folder: str, sql: str) -> None:
    columns, expected = query_duckdb(folder, sql)
    assert df.columns == columns
    assert Counter(collect_sorted(df)) == Counter(expected)

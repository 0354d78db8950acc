"""Constraint violation reports for the stored tables and feeds.

Every report has the columns `table_name`, `rule`, `column_name` and `row_key` (the row's
first column cast to string). Feeds are validated against the rules of their target table.
Deduplication runs on the small set of violations rather than on the whole feed.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from ledgerloom.functions import named_exprs
from ledgerloom.quality import feeds, rules
from ledgerloom.schema import ACCOUNT_FEED, FEEDS, STORED_TABLES, Table
from ledgerloom.sources.bank import Bank

CHECKED_TABLES = (*STORED_TABLES, *FEEDS)


def not_null_violations(
    bank: Bank, tables: Sequence[Table] = CHECKED_TABLES
) -> DataFrame:
    """Find missing values in required columns. In feeds, blank codes, timestamps and amounts count as missing."""

    def build_checks(df: DataFrame, table: Table) -> list[rules.Check]:
        return rules.required_checks(df, table.target) + (
            rules.required_checks(df, table) if table.into else []
        )

    return _collect_violations(bank, tables, build_checks)


def domain_violations(
    bank: Bank, tables: Sequence[Table] = CHECKED_TABLES
) -> DataFrame:
    """Find roles, statuses and transaction types that are not among the allowed values."""
    constrained_tables = [
        table for table in tables if any(field.allowed for field in table.target.fields)
    ]
    return _collect_violations(
        bank,
        constrained_tables,
        lambda df, table: rules.domain_checks(df, table.target),
    )


def type_violations(bank: Bank, tables: Sequence[Table] = FEEDS) -> DataFrame:
    """Find strings that are too long, and timestamps, amounts or integers that cannot be parsed."""
    return _collect_violations(
        bank, tables, lambda df, table: rules.type_checks(df, table.target)
    )


def foreign_key_violations(
    bank: Bank, tables: Sequence[Table] = CHECKED_TABLES
) -> DataFrame:
    """Find foreign keys with no match in the stored parent table. Null foreign keys are not violations."""
    child_tables = [
        table for table in tables if any(field.parent for field in table.target.fields)
    ]
    check_inputs = (
        (
            table,
            *feeds.build_foreign_key_checks(
                _read_typed_rows(bank, table), table.target, bank
            ),
        )
        for table in child_tables
    )
    return _union_all(_find_table_violations(*args) for args in check_inputs).distinct()


def primary_key_violations(
    bank: Bank, tables: Sequence[Table] = (*STORED_TABLES, ACCOUNT_FEED)
) -> DataFrame:
    """Find duplicate primary keys, with their counts in `occurrences`.

    Feed keys are checked as if the feed's distinct rows were inserted into its target table.
    """
    violation_dfs = []
    for table in tables:
        key = table.target.key
        keys_df = bank[table.name].selectExpr(key, "true AS own")
        if table.into:
            feed_keys_df = bank[table.name].select(table.key, key).distinct()
            keys_df = feed_keys_df.selectExpr(key, "true AS own").union(
                bank[table.into].selectExpr(key, "false")
            )
        counts_df = keys_df.groupBy(key).agg(
            *named_exprs(occurrences=f"count({key})", own="bool_or(own)")
        )
        counts_df = counts_df.where("own AND occurrences > 1")
        violation_dfs.append(
            counts_df.selectExpr(
                *_violation_exprs(table, "primary_key", key, key), "occurrences"
            )
        )
    return _union_all(violation_dfs)


def all_violations(bank: Bank, tables: Sequence[Table] = STORED_TABLES) -> DataFrame:
    """Find all constraint violations in the given stored tables."""
    return _union_all(
        [
            _collect_violations(bank, tables, rules.row_checks),
            primary_key_violations(bank, tables).drop("occurrences"),
            foreign_key_violations(bank, tables),
        ]
    )


def _collect_violations(
    bank: Bank,
    tables: Sequence[Table],
    build_checks: Callable[[DataFrame, Table], list[rules.Check]],
) -> DataFrame:
    typed_tables = ((table, _read_typed_rows(bank, table)) for table in tables)
    return _union_all(
        _find_table_violations(table, df, build_checks(df, table))
        for table, df in typed_tables
    ).distinct()


def _find_table_violations(
    table: Table, df: DataFrame, checks: Sequence[rules.Check]
) -> DataFrame:
    """Return one row per failed check in a single table scan, unpivoting only the invalid rows."""
    stack_args = ", ".join(
        f"'{check.rule}', '{check.column}', {check.broken}" for check in checks
    )
    check_results_df = df.where(
        " OR ".join(f"({check.broken})" for check in checks)
    ).selectExpr(
        f"'{table.name}' AS table_name",
        f"stack({len(checks)}, {stack_args}) AS (rule, column_name, broken)",
        f"string({table.key}) AS row_key",
    )
    return check_results_df.where("broken").drop("broken")


def _violation_exprs(table: Table, rule: str, column: str, row_key: str) -> list[str]:
    return [
        f"'{table.name}' AS table_name",
        f"'{rule}' AS rule",
        f"'{column}' AS column_name",
        f"string({row_key}) AS row_key",
    ]


def _read_typed_rows(bank: Bank, table: Table) -> DataFrame:
    return (
        rules.read_text(bank[table.name], table.target)
        if table.into
        else bank[table.name]
    )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)

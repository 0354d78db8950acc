"""Row-level validation checks, generated as SQL conditions from the table schemas."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgerloom.functions.text import parse_field, trim_to_null
from ledgerloom.schema import INTEGER, MONEY, TEXT, TIME, Table

PARSE_ERROR_RULES = {TIME: "bad_time", MONEY: "bad_money", INTEGER: "bad_integer"}


class Check(NamedTuple):
    """A validation `rule` on a `column`. `broken` is a SQL condition that is true for violating rows."""

    rule: str
    column: str
    broken: str


def read_text(raw_df: DataFrame, table: Table) -> DataFrame:
    """Cast the string columns of `raw_df` to the types in `table`, preserving the original row in `_raw`.

    Non-string columns and columns not declared in `table` pass through unchanged.
    """
    parse_exprs = {field.name: parse_field(field) for field in table.fields}
    columns = [
        (
            f"{parse_exprs[name]} AS {name}"
            if name in parse_exprs and data_type == TEXT
            else name
        )
        for name, data_type in raw_df.dtypes
    ]
    return raw_df.selectExpr(*columns, "struct(*) AS _raw")


def type_checks(rows: DataFrame, table: Table) -> list[Check]:
    """Build checks for strings that exceed their maximum length and raw values that failed to parse."""
    length_checks = [
        Check("too_long", field.name, f"length({field.name}) > {field.width}")
        for field in table.fields
        if field.width
    ]
    cast_columns = _get_cast_columns(rows, table)
    parse_checks = [
        Check(
            PARSE_ERROR_RULES[field.type],
            field.name,
            f"{field.name} IS NULL AND {_raw_value_sql(field.name)} IS NOT NULL",
        )
        for field in table.fields
        if field.name in cast_columns
    ]
    return length_checks + parse_checks


def required_checks(rows: DataFrame, table: Table) -> list[Check]:
    """Build not-null checks for required columns. Malformed values do not count as missing."""
    cast_columns = _get_cast_columns(rows, table)
    required_columns = [
        field.name
        for field in table.fields
        if field.required and field.name in rows.columns
    ]
    return [
        Check(
            "not_null",
            name,
            f"{_raw_value_sql(name) if name in cast_columns else name} IS NULL",
        )
        for name in required_columns
    ]


def domain_checks(rows: DataFrame, table: Table) -> list[Check]:
    """Build checks that code columns contain only allowed values."""
    return [
        Check(
            "domain",
            field.name,
            f"{field.name} NOT IN ({', '.join(map(repr, field.allowed))})",
        )
        for field in table.fields
        if field.allowed and field.name in rows.columns
    ]


def case_checks(rows: DataFrame, table: Table) -> list[Check]:
    """Build checks that codes are uppercase. Skipped for `read_text` output, which is already uppercased."""
    code_columns = [
        field.name
        for field in table.fields
        if field.code and "_raw" not in rows.columns
    ]
    return [
        Check("upper_case", column, f"{column} RLIKE '[a-z]'")
        for column in code_columns
    ]


def row_checks(rows: DataFrame, table: Table) -> list[Check]:
    """Build all checks that do not depend on other rows or tables."""
    check_builders = (type_checks, required_checks, domain_checks, case_checks)
    return [
        check for build_checks in check_builders for check in build_checks(rows, table)
    ]


def reasons(checks: Sequence[Check]) -> str:
    """Build a SQL expression listing a row's failed checks, e.g. 'bad_time:dot, not_null:acid'; empty if all pass."""
    failure_exprs = [
        f"if({check.broken}, '{check.rule}:{check.column}', NULL)" for check in checks
    ]
    return f"concat_ws(', ', {', '.join(failure_exprs)})"


def _get_cast_columns(df: DataFrame, table: Table) -> set[str]:
    """Return the columns that `read_text` cast from string to another type."""
    if "_raw" not in df.columns:
        return set()
    raw_string_columns = {
        field.name
        for field in df.schema["_raw"].dataType
        if field.dataType.typeName() == TEXT
    }
    return raw_string_columns & {
        field.name for field in table.fields if field.type != TEXT
    }


def _raw_value_sql(column: str) -> str:
    return trim_to_null(f"_raw.{column}")

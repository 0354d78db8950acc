"""Validate incoming rows and split them into valid and quarantined records.

A *validated* DataFrame has the feed's columns cast to their target types, plus `reasons`
(empty for valid rows) and `record` (the raw row as JSON, for invalid rows only).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.operators.joins import flag_key_exists
from ledgerloom.operators.lineage import materialize
from ledgerloom.quality import rules
from ledgerloom.schema import TABLES, Table
from ledgerloom.sources.bank import Bank
from ledgerloom.sources.warehouse import Change, Replace


class InvalidRowsError(ValueError):
    """Raised when a strict load finds rows that fail validation. No data is written."""


def load_typed(raw_df: DataFrame, table: Table, table_name: str) -> list[Change]:
    """Cast raw string rows to the schema of a stored `table` and return changes that overwrite `table_name`.

    Only types and lengths are checked. Invalid rows are quarantined, keyed by their first column.
    """
    typed_df = rules.read_text(raw_df.distinct(), table)
    validated_df = materialize(
        _apply_checks(typed_df, raw_df.columns, rules.type_checks(typed_df, table))
    )
    return [
        Replace(table_name, get_valid_rows(validated_df)),
        Replace(quarantine_table_name(table_name), get_rejected_rows(validated_df)),
    ]


def validate_rows(raw_df: DataFrame, table: Table, bank: Bank) -> DataFrame:
    """Validate raw rows against all `table` rules except key uniqueness, using parent tables from `bank`."""
    typed_df, foreign_key_checks = build_foreign_key_checks(
        rules.read_text(raw_df, table), table, bank
    )
    return _apply_checks(
        typed_df, raw_df.columns, rules.row_checks(typed_df, table) + foreign_key_checks
    )


def build_foreign_key_checks(
    df: DataFrame, table: Table, bank: Bank
) -> tuple[DataFrame, list[rules.Check]]:
    """Return `df` with a flag per foreign key marking whether it exists in `bank`, and checks on those flags."""
    checks = []
    for field in table.fields:
        if field.parent:
            exists_col = f"_known_{field.name}"
            df = flag_key_exists(
                df, field.name, bank[field.parent], TABLES[field.parent].key, exists_col
            )
            checks.append(
                rules.Check(
                    "foreign_key",
                    field.name,
                    f"{field.name} IS NOT NULL AND {exists_col} IS NULL",
                )
            )
    return df, checks


def get_valid_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.where("reasons = ''").drop("reasons", "record")


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the invalid rows in the quarantine table schema: key, reasons and record."""
    return validated_df.where("reasons <> ''").select(
        validated_df.columns[0], "reasons", "record"
    )


def quarantine_table_name(source: str) -> str:
    """Return the name of the quarantine table for a feed or stored table."""
    return f"{source}_quarantine"


def require_valid(validated_df: DataFrame) -> None:
    """Raise `InvalidRowsError` with a sample row if any row is invalid."""
    invalid_row = validated_df.where("reasons <> ''").first()
    if invalid_row:
        raise InvalidRowsError(
            f"The feed has invalid rows, such as ({invalid_row.reasons}) {invalid_row.record}"
        )


def _apply_checks(
    df: DataFrame, columns: Sequence[str], checks: Sequence[rules.Check]
) -> DataFrame:
    checked_df = df.selectExpr("*", f"{rules.reasons(checks)} AS reasons")
    return checked_df.selectExpr(
        *columns, "reasons", "if(reasons = '', NULL, to_json(_raw)) AS record"
    )

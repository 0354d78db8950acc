"""Load unvalidated source tables and feeds into a warehouse, enforcing all table constraints."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerloom.functions import named_exprs
from ledgerloom.functions.money import cast_total
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.lineage import materialize_measured
from ledgerloom.plans.stages import run_stage_once
from ledgerloom.postings.accounts import insert_accounts
from ledgerloom.postings.entries import append_feed
from ledgerloom.quality.feeds import quarantine_table_name
from ledgerloom.quality.violations import all_violations, foreign_key_violations
from ledgerloom.schema import FEEDS, INTEGER, STORED_TABLES, TABLES, Table
from ledgerloom.sources.bank import Bank
from ledgerloom.sources.warehouse import Append, Change, Replace, Warehouse

LOAD_STAGE = "load_stored_tables"

# The column summed to produce each table's control total.
MONEY_COLUMNS = {"accounts": "cbalance", "txns": "txn_amount"}


def load_database(warehouse: Warehouse, source: Bank) -> None:
    """Load the stored tables, then the new accounts, then the new entries, which may reference those accounts."""
    run_stage_once(warehouse, LOAD_STAGE, lambda: load_stored_tables(source))
    run_stage_once(
        warehouse,
        "insert_accounts",
        lambda: insert_accounts(warehouse, source.account_feed),
    )
    run_stage_once(
        warehouse, "insert_entries", lambda: append_feed(warehouse, source.txn_feed)
    )


def load_stored_tables(source: Bank) -> list[Change]:
    """Copy the six tables, routing rows that violate a constraint to `<table>_quarantine`.

    All rows with a duplicate key are rejected, since there is no way to tell which is correct.
    Rejecting a parent row orphans its children, so foreign keys are rechecked one level at a
    time. Validation shuffles only the keys; a clean table is then copied without a shuffle.
    """
    quarantine_changes: list[Change] = []
    find_violations = all_violations
    tables_to_check = STORED_TABLES
    while tables_to_check:
        violations, metrics = materialize_measured(
            find_violations(source, tables_to_check), tables="collect_set(table_name)"
        )
        for name in metrics["tables"]:
            valid_df, rejected_df = _split_valid_and_quarantined(
                source[name], TABLES[name], violations
            )
            source = source.with_tables(**{name: valid_df})
            quarantine_changes.append(Append(quarantine_table_name(name), rejected_df))
        find_violations = foreign_key_violations
        tables_to_check = [
            table
            for table in STORED_TABLES
            if any(field.parent in metrics["tables"] for field in table.fields)
        ]
    return [
        *(Replace(table.name, source[table.name]) for table in STORED_TABLES),
        *quarantine_changes,
    ]


def build_load_summary(warehouse: Warehouse) -> DataFrame:
    """Return the row count, rejected row count, monetary total and maximum key of each stored table."""
    summaries = []
    for table in STORED_TABLES:
        money_col = MONEY_COLUMNS.get(table.name)
        key_col = table.key if table.fields[0].type == INTEGER else None
        agg_exprs = named_exprs(
            table_name=f"'{table.name}'",
            kept="count(*)",
            rejected="0L",
            money=cast_total(f"sum({money_col})" if money_col else "NULL"),
            top_key=f"max({key_col})" if key_col else "bigint(NULL)",
        )
        summaries.append(warehouse.read(table.name).agg(*agg_exprs))
    for source in (*STORED_TABLES, *FEEDS):
        if quarantine_table_name(source.name) in warehouse:
            agg_exprs = named_exprs(
                table_name=f"'{source.into or source.name}'", rejected="count(*)"
            )
            summaries.append(
                warehouse.read(quarantine_table_name(source.name)).agg(*agg_exprs)
            )
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            summaries,
        )
        .groupBy("table_name")
        .agg(
            *named_exprs(
                row_count="sum(kept)",
                rejected_count="sum(rejected)",
                money_total="max(money)",
                max_key="max(top_key)",
            )
        )
    )


def _split_valid_and_quarantined(
    df: DataFrame, table: Table, violations: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into valid rows and rejected rows, the latter in the quarantine table schema."""
    reasons_by_key = (
        violations.where(col("table_name") == table.name)
        .groupBy("row_key")
        .agg(
            *named_exprs(
                reasons="array_join(sort_array(collect_set(concat(rule, ':', column_name))), ', ')"
            )
        )
    )
    with_reasons = lookup_join(
        df.selectExpr("*", f"string({table.key}) AS row_key"),
        reasons_by_key,
        "row_key",
        how="left",
    )
    record_expr = f"to_json(struct({', '.join(table.columns)})) AS record"
    return (
        with_reasons.where("reasons IS NULL").select(table.columns),
        with_reasons.where("reasons IS NOT NULL").selectExpr(
            table.key, "reasons", record_expr
        ),
    )

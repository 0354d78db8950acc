"""Audits for transactions that satisfy all table constraints but are duplicated or irregular."""

from pyspark.sql import DataFrame

from ledgerloom.functions import named_exprs
from ledgerloom.operators.joins import lookup_join
from ledgerloom.schema import TXNS
from ledgerloom.sources.bank import Bank


def duplicate_postings(bank: Bank) -> DataFrame:
    """Return transactions that match one with a lower `tno` on all other columns, with the original's `tno`."""
    dedup_columns = TXNS.columns[1:]
    duplicate_groups = (
        bank.txns.groupBy(dedup_columns)
        .agg(*named_exprs(original_tno="min(tno)", copies="count(*)"))
        .where("copies > 1")
    )
    return (
        lookup_join(bank.txns, duplicate_groups, *dedup_columns)
        .where("tno <> original_tno")
        .select(
            "tno", "original_tno", "acid", "dot", "txn_type", "txn_amount", "copies"
        )
    )


def find_irregular_transactions(bank: Bank) -> DataFrame:
    """Return one row per transaction and finding: dated before the account was opened, or an invalid cheque."""
    return _find_txns_before_opening(bank).union(
        _find_cheque_violations(bank.txns.where("txn_type = 'COD'"))
    )


def _find_txns_before_opening(bank: Bank) -> DataFrame:
    return (
        bank.txns.join(bank.accounts.select("acid", "doo"), "acid")
        .where("to_date(dot) < to_date(doo)")
        .selectExpr("tno", "acid", "'before_opening' AS finding")
    )


def _find_cheque_violations(cheques: DataFrame) -> DataFrame:
    """Find cheques that lack a number or date, are post-dated, or reuse a number within the same account."""
    reused_numbers = (
        cheques.where("chq_no IS NOT NULL")
        .groupBy("acid", "chq_no")
        .agg(*named_exprs(first_use="min(struct(dot, tno)).tno", uses="count(*)"))
        .where("uses > 1")
    )
    findings_expr = """explode(array(
        if(chq_no IS NULL OR chq_date IS NULL, 'cheque_incomplete', NULL),
        if(to_date(chq_date) > to_date(dot), 'cheque_post_dated', NULL),
        if(tno <> first_use, 'cheque_reused', NULL)
    )) AS finding"""
    return (
        lookup_join(cheques, reused_numbers, "acid", "chq_no", how="left")
        .selectExpr("tno", "acid", findings_expr)
        .where("finding IS NOT NULL")
    )

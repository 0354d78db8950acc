"""Group confirmed fraudulent transactions into cases and collect the surrounding account history."""

from datetime import timedelta

from pyspark.sql import DataFrame

from ledgerloom.fraud.verdicts import get_latest_verdicts
from ledgerloom.functions import named_exprs
from ledgerloom.functions.clock import interval_literal, time_bucket
from ledgerloom.operators.joins import broadcast_if_small, lookup_join
from ledgerloom.operators.lineage import materialize, materialize_and_count
from ledgerloom.operators.timeline import RunningAggregate, Timeline
from ledgerloom.reports.ledger import account_history_between
from ledgerloom.schema import TXNS
from ledgerloom.sources.bank import Bank
from ledgerloom.sources.layouts import write_clustered
from ledgerloom.sources.warehouse import (
    Change,
    DataFiles,
    Replace,
    Warehouse,
    get_schema_ddl,
)

CASES = "fraud_cases"
CASE_FILES = "fraud_case_files"
# Clustered copy of the ledger that the case files were built from.
CASE_LEDGER = "fraud_case_ledger"

CASE_WINDOW_DAYS = 30


def build_case_files(
    bank: Bank, warehouse: Warehouse, days: int = CASE_WINDOW_DAYS
) -> list[Change]:
    """Write a clustered ledger and return the changes that replace the ledger copy, cases and case files.

    The range join uses account and time bucket as the join key, so each transaction is compared
    only with nearby cases, and high-volume accounts are spread across buckets to limit skew.
    """
    path = warehouse.new_folder(CASE_LEDGER)
    ledger = write_clustered(bank.txns, path)
    verdicts = broadcast_if_small(
        get_latest_verdicts(bank.fraud_reviews).withColumnRenamed("is_fraud", "verdict")
    )
    cases = materialize(
        build_fraud_cases(
            ledger.join(verdicts.where("verdict"), "tno"), timedelta(days=days)
        )
    )

    bucket_seconds = max(days, 1) * 24 * 3600
    start_bucket, end_bucket, txn_bucket = (
        time_bucket(column, bucket_seconds)
        for column in ("case_start", "case_end", "dot")
    )
    case_buckets = broadcast_if_small(
        cases.selectExpr(
            "*", f"explode(sequence({start_bucket}, {end_bucket})) AS slot"
        )
    )
    case_txns = (
        lookup_join(
            ledger.selectExpr("*", f"{txn_bucket} AS slot"),
            case_buckets,
            "acid",
            "slot",
        )
        .where("dot BETWEEN case_start AND case_end")
        .join(verdicts, "tno", "left")
        .select("case_id", "case_start", "case_end", *TXNS.columns, "verdict")
    )
    return [
        DataFiles(CASE_LEDGER, path, get_schema_ddl(ledger)),
        Replace(CASES, cases),
        Replace(CASE_FILES, case_txns),
    ]


def build_fraud_cases(fraud_txns: DataFrame, padding: timedelta) -> DataFrame:
    """Build cases by merging each account's overlapping or touching intervals around `fraud_txns`.

    Each interval extends `padding` before and after its transaction. The case ID is the lowest `tno`.
    """
    fraud_txns, row_count = materialize_and_count(
        fraud_txns.select("tno", "acid", "dot")
    )
    is_new_case = (
        f"previous IS NULL OR dot > previous + {interval_literal(2 * padding)}"
    )
    case_bounds = named_exprs(
        case_start=f"min(dot) - {interval_literal(padding)}",
        case_end=f"max(dot) + {interval_literal(padding)}",
    )
    return (
        Timeline.of(fraud_txns, "acid", "dot", row_id="tno", row_count=row_count)
        .running(previous=RunningAggregate("max", "dot", inclusive=False))
        .running(opened_at=RunningAggregate("max", f"if({is_new_case}, dot, NULL)"))
        .result()
        .groupBy("acid", "opened_at")
        .agg(*named_exprs(case_id="min(tno)"), *case_bounds)
        .drop("opened_at")
    )


def get_case_transactions(warehouse: Warehouse, case_id: int) -> DataFrame:
    """Read a case's transactions from the clustered ledger, using data skipping on account and date.

    Raises `KeyError` if the case does not exist.
    """
    case = warehouse.read(CASES).where(f"case_id = {case_id:d}").first()
    if case is None:
        raise KeyError(case_id)
    bank = Bank.from_frames(warehouse.spark, txns=warehouse.read(CASE_LEDGER))
    return account_history_between(bank, case.acid, case.case_start, case.case_end)

"""Lookups and listings of accounts and their holders."""

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collate, datediff

from ledgerloom.functions import named_exprs
from ledgerloom.functions.money import (
    SUM_CHEQUES,
    SIGNED_AMOUNT,
    is_above_mean,
    cast_total,
)
from ledgerloom.functions.text import CI_AI_COLLATION
from ledgerloom.operators.joins import broadcast_if_small
from ledgerloom.sources.bank import Bank


def accounts_in_status(bank: Bank, status: str = "I") -> DataFrame:
    """Return accounts with the given status. The default, inactive, does not include closed accounts."""
    return bank.accounts.where(col("status") == status.upper()).select(
        "acid", "name", "status"
    )


def account_balance(bank: Bank, acid: int) -> DataFrame:
    """Return an account's holder and stored balance, or an empty DataFrame if the account does not exist."""
    return bank.accounts.where(f"acid = {acid:d}").select("acid", "name", "cbalance")


def search_address(bank: Bank, text: str, ignore_accents: bool = False) -> DataFrame:
    """Return the holder of each account whose address contains the literal `text` (case-insensitive)."""
    if ignore_accents:
        address_matches = collate("address", CI_AI_COLLATION).contains(text)
    else:
        address_matches = col("address").rlike(f"(?iu){re.escape(text)}")
    return bank.accounts.where(address_matches).select("name")


def account_details(bank: Bank) -> DataFrame:
    """Return every account with its home branch name and product name."""
    return (
        bank.accounts.join(bank.branches, "brid")
        .join(bank.products, "pid")
        .select("acid", "name", "branch_name", "product_name", "cbalance")
    )


def branch_customers(bank: Bank, brid: str) -> DataFrame:
    """Return the holder of each account that transacted at a branch. Names are not deduplicated."""
    account_ids_df = (
        bank.txns.where(col("brid") == brid.upper()).select("acid").distinct()
    )
    return bank.accounts.join(account_ids_df, "acid", "left_semi").select("name")


def branch_customer_names(bank: Bank, brid: str) -> DataFrame:
    """Return the distinct names of account holders who transacted at a branch."""
    return branch_customers(bank, brid).distinct()


def above_branch_average(bank: Bank) -> DataFrame:
    """Return accounts whose balance is strictly above their home branch's mean, ignoring nulls."""
    branch_totals_df = bank.accounts.groupBy("brid").agg(
        *named_exprs(total="sum(cbalance)", balances="count(cbalance)")
    )
    return (
        bank.accounts.join(broadcast_if_small(branch_totals_df), "brid")
        .where(is_above_mean("cbalance", "total", "balances"))
        .select("name", "cbalance", "brid")
    )


def balance_by_product(bank: Bank) -> DataFrame:
    """Sum stored balances by product name. Products without accounts are excluded."""
    return (
        bank.accounts.join(bank.products, "pid")
        .groupBy("product_name")
        .agg(*named_exprs(total_product_balance="sum(cbalance)"))
    )


def entry_counts(bank: Bank, totals: DataFrame | None = None) -> DataFrame:
    """Count transactions per account, from the ledger or from pre-aggregated `account_totals`.

    Accounts without transactions are excluded.
    """
    if totals is not None:
        return totals.selectExpr("acid", "entries AS txn_count")
    return bank.txns.groupBy("acid").agg(*named_exprs(txn_count="count(*)"))


def frequent_customers(bank: Bank, more_than: int = 3) -> DataFrame:
    """Return the holder and transaction count of each account with more than `more_than` transactions."""
    frequent_accounts_df = entry_counts(bank).where(f"txn_count > {more_than:d}")
    return frequent_accounts_df.join(bank.accounts, "acid").selectExpr(
        "name", "txn_count AS transaction_count"
    )


def ledger_balance_gaps(bank: Bank) -> DataFrame:
    """Reconcile each account's stored balance against the balance computed from its transactions."""
    account_totals_df = bank.txns.groupBy("acid").agg(
        *named_exprs(net=f"sum({SIGNED_AMOUNT})", cheques=SUM_CHEQUES)
    )
    return bank.accounts.join(account_totals_df, "acid", "left").select(
        "acid",
        "cbalance",
        *named_exprs(
            ledger_balance=cast_total("coalesce(net, 0)"),
            cheque_total=cast_total("coalesce(cheques, 0)"),
            gap=cast_total("cbalance - coalesce(net, 0)"),
        ),
    )


def dormant_accounts(bank: Bank, idle_days: int = 365) -> DataFrame:
    """Return open accounts with no transactions for more than `idle_days` as of the latest ledger date.

    For accounts with no transactions at all, idle time is measured from the opening date.
    """
    reporting_date = bank.txns.selectExpr("to_date(max(dot))").scalar()
    last_activity_df = bank.txns.groupBy("acid").agg(*named_exprs(last_dot="max(dot)"))
    return (
        bank.accounts.where("status = 'O'")
        .join(last_activity_df, "acid", "left")
        .selectExpr(
            "acid",
            "brid",
            "cbalance",
            "to_date(coalesce(last_dot, doo)) AS last_active",
        )
        .withColumn("idle_days", datediff(reporting_date, "last_active"))
        .where(f"idle_days > {idle_days:d}")
    )

"""Insert and upsert accounts from the account feed."""

from pyspark.sql import DataFrame

from ledgerloom.functions import named_exprs
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.lineage import materialize
from ledgerloom.postings.receipts import unseen
from ledgerloom.quality import feeds
from ledgerloom.schema import ACCOUNT_FEED, ACCOUNTS
from ledgerloom.sources.warehouse import Append, Change, Replace, Warehouse

# Accounts inserted from the feed, each with its `feed_no`.
FEED_ACCOUNTS = "feed_accounts"
# All accounts as of the last merge, each with its `merge_action`.
MERGED_ACCOUNTS = "merged_accounts"
QUARANTINE_TABLE = feeds.quarantine_table_name(ACCOUNT_FEED.name)


def insert_accounts(warehouse: Warehouse, feed: DataFrame) -> list[Change]:
    """Insert the first valid feed row for each new account, and quarantine all other rows."""
    bank = warehouse.bank()
    new_rows = unseen(
        feed.distinct(), "feed_no", warehouse, FEED_ACCOUNTS, QUARANTINE_TABLE
    )
    validated = materialize(feeds.validate_rows(new_rows, ACCOUNTS, bank))
    valid_rows = feeds.get_valid_rows(validated)
    new_accounts = (
        valid_rows.groupBy("acid")
        .agg(*named_exprs(opened_by="min(feed_no)"))
        .join(bank.accounts, "acid", "left_anti")
    )
    candidates = lookup_join(valid_rows, new_accounts, "acid", how="left")
    duplicates = candidates.where("NOT (feed_no <=> opened_by)").selectExpr(
        "feed_no",
        "'primary_key:acid' AS reasons",
        "to_json(struct(* EXCEPT (opened_by))) AS record",
    )
    return [
        Append(
            FEED_ACCOUNTS,
            candidates.where("feed_no = opened_by").select(
                *ACCOUNTS.columns, "feed_no"
            ),
            also=ACCOUNTS,
        ),
        Append(QUARANTINE_TABLE, feeds.get_rejected_rows(validated).union(duplicates)),
    ]


def upsert_accounts(warehouse: Warehouse, feed: DataFrame) -> list[Change]:
    """Upsert the latest valid feed row for each account, overwriting all columns, and quarantine invalid rows."""
    bank = warehouse.bank()
    validated = materialize(feeds.validate_rows(feed.distinct(), ACCOUNTS, bank))
    return [
        Replace(
            MERGED_ACCOUNTS,
            merge_accounts(bank.accounts, feeds.get_valid_rows(validated)),
            also=ACCOUNTS,
        ),
        Append(
            QUARANTINE_TABLE,
            unseen(
                feeds.get_rejected_rows(validated),
                "feed_no",
                warehouse,
                QUARANTINE_TABLE,
            ),
        ),
    ]


def merge_accounts(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge `updates` into `accounts`, setting each account's `merge_action` to 'inserted', 'updated' or 'unchanged'."""
    attributes_expr = f"struct({', '.join(ACCOUNTS.columns[1:])})"
    latest_updates = updates.groupBy("acid").agg(
        *named_exprs(sent=f"max_by({attributes_expr}, feed_no)")
    )
    action_expr = """CASE WHEN stored IS NULL THEN 'inserted'
                     WHEN sent IS NULL OR sent = stored THEN 'unchanged'
                     ELSE 'updated' END"""
    return (
        accounts.selectExpr("acid", f"{attributes_expr} AS stored")
        .join(latest_updates, "acid", "full")
        .select(
            "acid",
            *named_exprs(merged="coalesce(sent, stored)", merge_action=action_expr),
        )
        .select("acid", "merged.*", "merge_action")
    )

"""Job entry points for posting operations.

Each job treats `data_dir` as read-only input and commits to the warehouse at `out_dir`.
Jobs that share an `out_dir` build on the state committed by earlier jobs.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.postings import accounts, balances, entries, transfers, versions
from ledgerloom.session import job
from ledgerloom.sources.locations import open_bank, working_copy
from ledgerloom.sources.warehouse import Warehouse


@job
def append_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Append valid transaction feed rows to the ledger and return them with their assigned entry numbers."""
    warehouse = working_copy(spark, data_dir, out_dir)
    warehouse.commit(
        entries.append_feed(warehouse, open_bank(spark, data_dir).txn_feed, **options)
    )
    return warehouse.read(entries.FEED_ENTRIES)


@job
def upsert_accounts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the account feed and return every account with its `merge_action`."""
    warehouse = working_copy(spark, data_dir, out_dir)
    warehouse.commit(
        accounts.upsert_accounts(warehouse, open_bank(spark, data_dir).account_feed)
    )
    return warehouse.read(accounts.MERGED_ACCOUNTS)


@job
def build_account_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the account feed to the SCD Type 2 history and return all account versions."""
    bank = open_bank(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    warehouse.commit(
        versions.update_account_versions(warehouse, bank, bank.account_feed)
    )
    return warehouse.read(versions.ACCOUNT_VERSIONS)


@job
def adjust_balances(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Apply the balance deltas, allowing overdrafts, and return the accounts."""
    warehouse = working_copy(spark, data_dir, out_dir)
    warehouse.commit(
        balances.adjust_balances(
            warehouse, open_bank(spark, data_dir).balance_deltas, **options
        )
    )
    return warehouse.read("accounts")


@job
def balance_guard(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the accounts that the balance deltas would leave overdrawn. If `strict`, raise if there are any."""
    bank = open_bank(spark, data_dir)
    if strict:
        balances.require_funds(bank.accounts, bank.balance_deltas)
    return balances.overdrawn_by(bank.accounts, bank.balance_deltas)


@job
def apply_guarded_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Apply the balance deltas in order, rejecting overdrafts, and return the outcome of each."""
    warehouse = working_copy(spark, data_dir, out_dir)
    warehouse.commit(
        balances.apply_guarded_updates(
            warehouse, open_bank(spark, data_dir).balance_deltas, **options
        )
    )
    return warehouse.read(balances.UPDATE_OUTCOMES)


@job
def validate_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each transfer request, with the reason for any rejection."""
    bank = open_bank(spark, data_dir)
    return transfers.validate_transfers(bank, bank.transfer_requests)


@job
def post_transfers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Post the valid transfer requests, allowing overdrafts, and return their ledger entries."""
    warehouse = working_copy(spark, data_dir, out_dir)
    posting = transfers.Posting.decide(
        warehouse, open_bank(spark, data_dir).transfer_requests, **options
    )
    warehouse.commit(posting.changes())
    return transfers.posted_entries(warehouse)


@job
def post_transfers_guarded(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Post the valid transfer requests in order, rejecting overdrafts, and return their ledger entries."""
    return post_transfers(spark, data_dir, out_dir, guarded=True, **options)

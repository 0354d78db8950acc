"""Fraud and audit jobs over a data directory or warehouse. Extra options are passed to the underlying function."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.fraud import audits, backtest, cases, network, screens
from ledgerloom.session import job
from ledgerloom.sources.locations import open_bank
from ledgerloom.sources.warehouse import Warehouse


@job
def high_frequency_accounts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find accounts whose total transaction count exceeds a threshold."""
    return screens.high_frequency_accounts(open_bank(spark, data_dir), **options)


@job
def large_withdrawals(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find cash withdrawals above a fixed amount."""
    return screens.large_withdrawals(open_bank(spark, data_dir), **options)


@job
def branch_daily_spikes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Detect spikes in each branch's daily transaction volume."""
    return screens.branch_daily_spikes(open_bank(spark, data_dir), **options)


@job
def fraud_flags(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Label each transaction by comparing it with its account's mean amount."""
    return screens.fraud_flags(open_bank(spark, data_dir), **options)


@job
def rolling_frequency_screen(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Detect high transaction frequency per account within a rolling time window."""
    return screens.detect_high_frequency_txns(open_bank(spark, data_dir), **options)


@job
def sudden_withdrawals(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Detect large withdrawals well above the account's recent mean withdrawal."""
    return screens.detect_withdrawal_spikes(open_bank(spark, data_dir), **options)


@job
def account_risk_summary(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Summarize the results of the four main fraud rules per account."""
    return screens.account_risk_summary(open_bank(spark, data_dir), **options)


@job
def staff_activity(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Summarize transaction volume and flagged transactions per employee."""
    return screens.staff_activity(open_bank(spark, data_dir), **options)


@job
def duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the ledger for duplicates posted under a new transaction number."""
    return audits.duplicate_postings(open_bank(spark, data_dir))


@job
def irregular_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the ledger for invalid cheques and transactions that predate their account."""
    return audits.find_irregular_transactions(open_bank(spark, data_dir))


@job
def round_trip_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect circular payments among three accounts."""
    return network.find_circular_payments(open_bank(spark, data_dir))


@job
def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components of the transfer graph."""
    return network.find_connected_accounts(open_bank(spark, data_dir))


@job
def transfer_communities(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Detect densely connected account communities, even when hub accounts link them together."""
    return network.detect_communities(open_bank(spark, data_dir), **options)


@job
def transfer_hub_scores(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Score accounts by PageRank, weighted by transfer amount."""
    return network.compute_account_pagerank(open_bank(spark, data_dir), **options)


@job
def trace_fraud_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every account that funds from a confirmed fraud could have reached."""
    return network.trace_fraud_funds(open_bank(spark, data_dir))


@job
def backtest_fraud_screens(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Measure alert counts, precision and recall of the four main fraud rules at several thresholds."""
    return backtest.backtest_fraud_rules(open_bank(spark, data_dir), **options)


@job
def build_fraud_case_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Group confirmed frauds into cases, then write and return the account history around each."""
    warehouse = Warehouse(spark, out_dir)
    warehouse.commit(
        cases.build_case_files(open_bank(spark, data_dir), warehouse, **options)
    )
    return warehouse.read(cases.CASE_FILES)

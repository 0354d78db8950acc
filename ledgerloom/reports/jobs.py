"""Jobs that run reports on a data directory or warehouse. Extra options are forwarded to the report function."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.reports import accounts, branches, customers, estimates, ledger, views
from ledgerloom.session import job
from ledgerloom.sources.locations import open_bank, open_for_lookups, working_copy
from ledgerloom.sources.warehouse import Replace, Warehouse


@job
def inactive_accounts(
    spark: SparkSession, data_dir: str, status: str = "I"
) -> DataFrame:
    """List accounts with the given status (inactive by default)."""
    return accounts.accounts_in_status(open_bank(spark, data_dir), status)


@job
def account_balance(spark: SparkSession, data_dir: str, acid: int = 101) -> DataFrame:
    """Show an account's holder and stored balance."""
    return accounts.account_balance(open_bank(spark, data_dir), acid)


@job
def search_address(
    spark: SparkSession, data_dir: str, text: str = "Mumbai", **options
) -> DataFrame:
    """Find account holders by a case-insensitive substring match on address."""
    return accounts.search_address(open_bank(spark, data_dir), text, **options)


@job
def account_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all accounts with the names of their home branch and product."""
    return accounts.account_details(open_bank(spark, data_dir))


@job
def branch_customers(
    spark: SparkSession, data_dir: str, brid: str = "BR1"
) -> DataFrame:
    """List account holders who transacted at a branch, one row per account."""
    return accounts.branch_customers(open_bank(spark, data_dir), brid)


@job
def branch_customer_names(
    spark: SparkSession, data_dir: str, brid: str = "BR1"
) -> DataFrame:
    """List the distinct names of account holders who transacted at a branch."""
    return accounts.branch_customer_names(open_bank(spark, data_dir), brid)


@job
def above_branch_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose balance exceeds their home branch's mean."""
    return accounts.above_branch_average(open_bank(spark, data_dir))


@job
def balance_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum account balances by product name."""
    return accounts.balance_by_product(open_bank(spark, data_dir))


@job
def frequent_customers(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List the holders of high-activity accounts with their transaction counts."""
    return accounts.frequent_customers(open_bank(spark, data_dir), **options)


@job
def ledger_balance_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each account's stored balance against its ledger balance."""
    return accounts.ledger_balance_gaps(open_bank(spark, data_dir))


@job
def dormant_accounts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find open accounts with no recent activity."""
    return accounts.dormant_accounts(open_bank(spark, data_dir), **options)


@job
def accounts_per_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts by branch name, including branches with no accounts."""
    return branches.accounts_per_branch(open_bank(spark, data_dir))


@job
def deposits_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cash deposits by region."""
    return branches.deposits_by_region(open_bank(spark, data_dir))


@job
def top_branches(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List the branches with the highest transaction volume."""
    return branches.top_branches(open_bank(spark, data_dir), **options)


@job
def highest_txn_per_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each branch's largest transaction, including ties."""
    return branches.highest_txn_per_branch(open_bank(spark, data_dir))


@job
def branch_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each branch with the legacy join fan-out, which counts each transaction once per home account."""
    return branches.branch_performance(open_bank(spark, data_dir), paired=True)


@job
def branch_performance_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each branch with correct totals (no join fan-out)."""
    return branches.branch_performance(open_bank(spark, data_dir), paired=False)


@job
def branch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the management report with the legacy join fan-out between accounts and transactions."""
    return branches.branch_report(open_bank(spark, data_dir), paired=True)


@job
def branch_report_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the management report with correct totals (no join fan-out)."""
    return branches.branch_report(open_bank(spark, data_dir), paired=False)


@job
def rank_branches(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rank the branches by the volume in their performance summary."""
    return branches.rank_branches(open_bank(spark, data_dir), **options)


@job
def interbranch_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction activity by home branch and transacting branch."""
    return branches.interbranch_flows(open_bank(spark, data_dir))


@job
def report_views(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the two branch summaries as SQL views and return their join.

    The views reflect later postings to the warehouse at `out_dir`. They are registered in the
    catalog's current database and, if `database` is given, also there along with all the tables.
    """
    views.publish_views(working_copy(spark, data_dir, out_dir), database)
    return views.join_branch_views(spark)


@job
def account_history_after(
    spark: SparkSession, data_dir: str, acid: int = 101, after: str = "2025-01-01"
) -> DataFrame:
    """List an account's transactions after a timestamp (exclusive)."""
    return ledger.account_history_after(open_for_lookups(spark, data_dir), acid, after)


@job
def account_history_between(
    spark: SparkSession,
    data_dir: str,
    acid: int = 101,
    start: str = "2019-01-01",
    end: str = "2019-12-31",
) -> DataFrame:
    """List an account's transactions between two timestamps (inclusive)."""
    return ledger.account_history_between(
        open_for_lookups(spark, data_dir), acid, start, end
    )


@job
def transactions_with_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each transaction with the user who processed it."""
    return ledger.transactions_with_users(open_bank(spark, data_dir))


@job
def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each transaction with its account's running ledger balance."""
    return ledger.running_balance(open_bank(spark, data_dir))


@job
def overdrawn_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods in which each account's ledger balance was negative, with the peak overdraft."""
    return ledger.overdraft_periods(open_bank(spark, data_dir))


@job
def monthly_account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's monthly opening balance, movements and closing balance."""
    return ledger.monthly_account_statements(open_bank(spark, data_dir))


@job
def credit_debit_trend(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Report bank-wide credits, debits and net amount period over period."""
    return ledger.credit_debit_trend(open_bank(spark, data_dir), **options)


@job
def customer_credit_debit_trend(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Report each account's credits, debits and net amount period over period."""
    return ledger.credit_debit_trend(
        open_bank(spark, data_dir), by=("acid",), **options
    )


@job
def peak_periods(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find the days, or longer periods, with the most transactions."""
    return ledger.peak_periods(open_bank(spark, data_dir), **options)


@job
def customer_segments(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Bucket accounts into balance and activity bands."""
    return customers.customer_segments(open_bank(spark, data_dir), **options)


@job
def account_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for account cohorts grouped by opening month."""
    return customers.cohort_retention(open_bank(spark, data_dir))


@job
def high_value_customers(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List the top accounts by balance with their transaction volume."""
    return customers.high_value_customers(open_bank(spark, data_dir), **options)


@job
def build_customer_master(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the `customers` and `customer_accounts` tables and return `customers`."""
    bank = open_bank(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    warehouse.commit(
        [
            Replace("customers", customers.customer_master(bank)),
            Replace("customer_accounts", customers.customer_accounts(bank)),
        ]
    )
    return warehouse.read("customers")


@job
def match_similar_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match accounts whose holder names and addresses are each within an edit distance of 1."""
    return customers.similar_holders(open_bank(spark, data_dir))


@job
def approx_active_customers(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate distinct account counts per branch and year, with subtotals."""
    return estimates.active_customers(open_bank(spark, data_dir), **options)


@job
def approx_amount_percentiles(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Estimate the p50, p95 and p99 amounts per branch and transaction type."""
    return estimates.amount_percentiles(open_bank(spark, data_dir), **options)


@job
def approx_busiest_accounts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate which accounts exceed a given share of all transactions (heavy hitters)."""
    return estimates.busiest_accounts(open_bank(spark, data_dir), **options)

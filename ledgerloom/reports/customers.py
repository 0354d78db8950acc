"""Customer reports and entity resolution. The bank stores only accounts, so customers are derived from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from ledgerloom.functions import named_exprs
from ledgerloom.functions.clock import period_start
from ledgerloom.functions.money import Number, decimal_literal
from ledgerloom.functions.text import normalize_text
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.lineage import materialize
from ledgerloom.operators.similarity import pairs_within_one_edit
from ledgerloom.reports.accounts import entry_counts
from ledgerloom.sources.bank import Bank

BALANCE_THRESHOLDS = (0, 1_000, 10_000, 100_000)
COUNT_THRESHOLDS = (1, 4, 20, 100)

# Composite key that identifies accounts belonging to the same customer.
CUSTOMER_KEY_COLUMNS = ("holder_name", "holder_address", "lone_acid")


def customer_segments(
    bank: Bank,
    balance_cuts: Sequence[Number] = BALANCE_THRESHOLDS,
    count_cuts: Sequence[int] = COUNT_THRESHOLDS,
) -> DataFrame:
    """Bucket accounts into balance and activity bands. A band is the number of thresholds at or below the value."""
    return bank.accounts.join(entry_counts(bank), "acid", "left").select(
        "acid",
        *named_exprs(
            balance_band=_band_sql("cbalance", balance_cuts),
            activity_band=_band_sql("coalesce(txn_count, 0)", count_cuts),
        ),
    )


def cohort_retention(bank: Bank) -> DataFrame:
    """Compute retention for each monthly account cohort, for every ledger month from its opening month onward.

    An account is active in a month if it has a transaction in that month. The ledger is
    scanned once and reduced to distinct (account, month) pairs before the shuffle.
    """
    cohorts_df = bank.accounts.select(
        "acid", *named_exprs(cohort=period_start("doo", "month"))
    )
    active_months_df = bank.txns.select(
        "acid", *named_exprs(period=period_start("dot", "month"))
    ).distinct()
    active_counts_df = materialize(
        active_months_df.join(cohorts_df, "acid", "left")
        .groupBy("cohort", "period")
        .count()
    )
    period_range = active_counts_df.selectExpr(
        "struct(min(period) AS first, max(period) AS last)"
    ).scalar()

    def months_since_cohort_sql(month_col: str) -> str:
        return f"12 * (year({month_col}) - year(cohort)) + month({month_col}) - month(cohort)"

    months_open_expr = f"explode(sequence(greatest({months_since_cohort_sql('span.first')}, 0), {months_since_cohort_sql('span.last')})) AS months_open"
    return (
        cohorts_df.groupBy("cohort")
        .agg(*named_exprs(cohort_size="count(*)"))
        .withColumn("span", period_range)
        .where("cohort <= span.last")
        .selectExpr("*", months_open_expr)
        .selectExpr(
            "cohort",
            "add_months(cohort, months_open) AS period",
            "months_open",
            "cohort_size",
        )
        .join(active_counts_df, ["cohort", "period"], "left")
        .selectExpr("* EXCEPT (count)", "coalesce(count, 0) AS active_accounts")
        .selectExpr("*", "active_accounts / cohort_size AS retention")
    )


def high_value_customers(bank: Bank, count: int = 10) -> DataFrame:
    """Return the top `count` accounts by balance with their transaction volume, breaking ties by lowest account ID."""
    top_accounts_df = (
        bank.accounts.where("cbalance IS NOT NULL")
        .orderBy(desc("cbalance"), "acid")
        .limit(count)
        .select("acid", "name", "cbalance")
    )
    txns_df = bank.txns.join(top_accounts_df, "acid", "left_semi")
    return top_accounts_df.join(
        txns_df.groupBy("acid").agg(*named_exprs(txn_volume="sum(txn_amount)")),
        "acid",
        "left",
    )


def customer_master(bank: Bank) -> DataFrame:
    """Return one row per customer, taking the ID, name and address from the account with the lowest ID.

    Accounts are grouped by name and address after normalizing case and whitespace. An
    account with a blank name or address is treated as a separate customer.
    """
    return (
        _with_customer_key(bank.accounts)
        .groupBy(*CUSTOMER_KEY_COLUMNS)
        .agg(
            *named_exprs(
                customer_id="min(acid)",
                name="min_by(name, acid)",
                address="min_by(address, acid)",
                account_count="count(*)",
                open_accounts="count_if(status = 'O')",
                total_balance="sum(cbalance)",
                first_opened="min(doo)",
            )
        )
        .drop(*CUSTOMER_KEY_COLUMNS)
    )


def customer_accounts(bank: Bank) -> DataFrame:
    """Map each account to its customer ID, using the same IDs as `customer_master`."""
    accounts_df = _with_customer_key(bank.accounts)
    return lookup_join(
        accounts_df, _assign_customer_ids(accounts_df), *CUSTOMER_KEY_COLUMNS
    ).select("acid", "customer_id")


def similar_holders(bank: Bank) -> DataFrame:
    """Return account pairs whose names and addresses are each within an edit distance of 1.

    Accounts that match exactly on both belong to the same customer and are not paired.
    Fuzzy matching runs at the customer level before joining back to accounts, so customers
    with many accounts add no cost unless they appear in the result.
    """
    accounts_df = _with_customer_key(bank.accounts).where("lone_acid IS NULL")
    customers_df = materialize(_assign_customer_ids(accounts_df))
    customer_accounts_df = lookup_join(accounts_df, customers_df, *CUSTOMER_KEY_COLUMNS)
    return (
        pairs_within_one_edit(
            customers_df, "customer_id", ("holder_name", "holder_address")
        )
        .join(
            customer_accounts_df.selectExpr(
                "customer_id AS left_id", "acid AS left_acid"
            ),
            "left_id",
        )
        .join(
            customer_accounts_df.selectExpr(
                "customer_id AS right_id", "acid AS right_acid"
            ),
            "right_id",
        )
        .selectExpr(
            "least(left_acid, right_acid) AS acid_a",
            "greatest(left_acid, right_acid) AS acid_b",
            "holder_name_distance AS name_distance",
            "holder_address_distance AS address_distance",
        )
    )


def _band_sql(value_expr: str, thresholds: Sequence[Number]) -> str:
    indicator_exprs = [
        f"int({value_expr} >= {decimal_literal(threshold)})" for threshold in thresholds
    ]
    return " + ".join(indicator_exprs) or f"nvl2({value_expr}, 0, NULL)"


def _with_customer_key(accounts_df: DataFrame) -> DataFrame:
    return accounts_df.select(
        "*",
        *named_exprs(
            holder_name=normalize_text("name"), holder_address=normalize_text("address")
        ),
    ).selectExpr(
        "*", "if(holder_name = '' OR holder_address = '', acid, NULL) AS lone_acid"
    )


def _assign_customer_ids(accounts_df: DataFrame) -> DataFrame:
    return accounts_df.groupBy(*CUSTOMER_KEY_COLUMNS).agg(
        *named_exprs(customer_id="min(acid)")
    )

"""Edge-case tests for each report, using small inputs with hand-computed expected results."""

import random
from datetime import date, datetime
from decimal import Decimal
from itertools import combinations

import pytest

from ledgerloom.fraud import screens
from ledgerloom.operators.similarity import pairs_within_one_edit
from ledgerloom.reports import accounts, branches, customers, ledger
from tests.brute_force import edit_distance
from tests.builders import make_account, make_entry, make_bank
from tests.comparing import collect_sorted


def test_branch_metrics_with_and_without_join_fan_out(spark):
    bank = make_bank(
        spark,
        accounts=[make_account(1), make_account(2, status="C")],
        txns=[
            make_entry(1, 1, "CD", 100),
            make_entry(2, 1, "CW", 30),
            make_entry(3, 2, "COD", 20),
        ],
    )
    assert collect_sorted(branches.branch_performance(bank)) == [
        ("Harbour", 6, 300, 2),
        ("Hilltop", 0, None, 0),
    ]
    assert collect_sorted(branches.branch_performance(bank, paired=False))[0] == (
        "Harbour",
        3,
        150,
        2,
    )
    assert collect_sorted(branches.branch_report(bank)) == [
        ("Harbour", 2, 3, 300, 6, 200, 60),
        ("Hilltop", 0, 0, None, 0, 0, 0),
    ]
    assert collect_sorted(branches.branch_report(bank, paired=False))[0] == (
        "Harbour",
        2,
        1,
        150,
        3,
        100,
        30,
    )


def test_entries_with_same_timestamp_have_same_running_balance(spark):
    txns = [
        make_entry(1, 1, "CD", 100),
        make_entry(2, 1, "CW", 30),
        make_entry(3, 1, "COD", 50, "2019-02-01"),
    ]
    assert (
        collect_sorted(
            ledger.running_balance(make_bank(spark, txns=txns)), "running_balance"
        )
        == [(70,)] * 3
    )


def test_branch_average_ignores_null_balances(spark):
    bank = make_bank(
        spark, accounts=[make_account(*item) for item in enumerate([10, 20, 30, None])]
    )
    assert collect_sorted(accounts.above_branch_average(bank), "cbalance") == [(30,)]


@pytest.mark.parametrize(
    ("last", "factor", "caught"),
    [(40, 2, 0), (41, 2, 1), (20, 1.5, 0), ("20.01", 1.5, 1)],
)
def test_spike_thresholds_are_exclusive(spark, last, factor, caught):
    txns = [
        make_entry(day, 1, "CD", amount, date(2019, 1, day))
        for day, amount in enumerate([10, 10, last], start=1)
    ]
    bank = make_bank(spark, txns=txns)
    assert screens.branch_daily_spikes(bank, factor).count() == caught
    assert (
        screens.fraud_flags(bank, factor).where("security_status <> 'Normal'").count()
        == caught
    )


def test_large_withdrawal_threshold_is_exclusive(spark):
    bank = make_bank(
        spark,
        accounts=[make_account(1)],
        txns=[make_entry(1, 1, "CW", 2000), make_entry(2, 1, "CW", "2000.01")],
    )
    assert collect_sorted(screens.large_withdrawals(bank), "txn_amount") == [
        (Decimal("2000.01"),)
    ]


def test_date_without_time_is_treated_as_midnight(spark):
    bank = make_bank(
        spark,
        txns=[
            make_entry(1, 1, "CD", 5, "2019-12-31"),
            make_entry(2, 1, "CD", 5, "2019-12-31 00:00:01"),
        ],
    )
    assert collect_sorted(
        ledger.account_history_between(bank, 1, date(2019, 1, 1), "2019-12-31"), "tno"
    ) == [(1,)]
    assert collect_sorted(
        ledger.account_history_after(bank, 1, datetime(2019, 12, 31)), "tno"
    ) == [(2,)]


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("navi mumbai", [0]),
        ("MUMBAÍ", [1]),
        ("%", [2]),
        ("_\\E.", [2]),
        ("o\nM", [3]),
        (".*", []),
    ],
)
def test_address_search_is_literal_and_ignores_only_case(spark, text, found):
    addresses = ["navi MUMBAI east", "Mumbaí Gate", "100% _\\E. Lane", "c/o\nMill"]
    bank = make_bank(
        spark,
        accounts=[
            make_account(acid, address=address)
            for acid, address in enumerate(addresses)
        ],
    )
    assert collect_sorted(accounts.search_address(bank, text)) == [
        (f"Holder {acid}",) for acid in found
    ]


def test_names_and_addresses_support_case_and_accent_insensitive_matching(spark):
    bank = make_bank(
        spark,
        branches=[
            dict(brid="BR1", branch_name="Pré"),
            dict(brid="BR2", branch_name="PRE"),
        ],
        accounts=[make_account(1, address="Mumbaí Gate"), make_account(2, brid="BR2")],
    )
    assert collect_sorted(branches.accounts_per_branch(bank), "total_accounts") == [
        (1,),
        (1,),
    ]
    for report in (branches.accounts_per_branch, branches.branch_report):
        assert collect_sorted(report(bank.with_loose_names()), "total_accounts") == [
            (2,)
        ]
    assert collect_sorted(
        accounts.search_address(bank, "MUMBAI", ignore_accents=True)
    ) == [("Holder 1",)]


def test_trend_and_peak_reports_support_other_time_grains(spark):
    txns = [
        make_entry(1, 1, "CD", 10, "2019-02-28"),
        make_entry(2, 1, "CW", 4, "2019-03-31"),
        make_entry(3, 1, "COD", 9, "2020-05-01"),
    ]
    bank = make_bank(spark, txns=txns)
    expected_quarters = [
        (date(2019, 1, 1), 10, 4, 6, None),
        (date(2020, 4, 1), 0, 0, 0, -6),
    ]
    assert (
        collect_sorted(ledger.credit_debit_trend(bank, "quarter")) == expected_quarters
    )
    assert collect_sorted(ledger.peak_periods(bank, "year", count=1)) == [
        (date(2019, 1, 1), 2, 14)
    ]
    with pytest.raises(ValueError, match="Unknown grain"):
        ledger.peak_periods(bank, "fortnight")


def test_every_account_belongs_to_one_customer(spark):
    holders = [("Ana Roy", "1 Quay"), (" ANA  roy", "1 quay "), ("Ána Roy", "1 Quay")]
    holders += [("Ana Roy", " "), ("Ana Roy", "")]
    rows = [
        make_account(acid, name=name, address=address)
        for acid, (name, address) in enumerate(holders)
    ]
    bank = make_bank(spark, accounts=rows)
    assert collect_sorted(customers.customer_accounts(bank)) == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
        (4, 4),
    ]
    assert collect_sorted(customers.similar_holders(bank)) == [
        (0, 2, 1, 0),
        (1, 2, 1, 0),
    ]


@pytest.mark.parametrize(
    "block_rows", [2, 1000], ids=["refined to single positions", "never refined"]
)
def test_similarity_join_matches_brute_force(spark, block_rows):
    rng = random.Random(3)

    def make_random_string() -> str:
        return "".join(rng.choices("a𝒜", k=rng.randint(1, 6)))

    rows = [
        (row_id, *strings)
        for row_id, strings in enumerate(
            sorted({(make_random_string(), make_random_string()) for _ in range(120)})
        )
    ]
    pair_distances = [
        (a[0], b[0], edit_distance(a[1], b[1]), edit_distance(a[2], b[2]))
        for a, b in combinations(rows, 2)
    ]
    strings_df = spark.createDataFrame(rows, "n long, x string, y string")
    matches_df = pairs_within_one_edit(strings_df, "n", ["x", "y"], block_rows)
    assert collect_sorted(matches_df) == [
        pair for pair in pair_distances if max(pair[2:]) <= 1
    ]

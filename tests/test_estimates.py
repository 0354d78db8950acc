"""Tests that sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from ledgerloom import open_bank
from ledgerloom.reports import estimates
from tests.comparing import query_duckdb, collect_sorted


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def bank(spark, folder):
    """Return a bank with its transactions repartitioned to exercise sketch merging."""
    source_bank = open_bank(spark, folder)
    return source_bank.with_tables(txns=source_bank.txns.repartition(7))


def test_distinct_account_counts_are_within_tolerance(bank, folder):
    sql = """SELECT coalesce(brid, 'TOTAL'), coalesce(year(dot), 0), count(*), count(DISTINCT acid)
             FROM txns GROUP BY CUBE (brid, year(dot)) ORDER BY ALL"""
    for actual, expected in zip(
        collect_sorted(estimates.active_customers(bank)),
        query_duckdb(folder, sql)[1],
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3] == pytest.approx(expected[3], rel=0.05, abs=2)


def test_percentiles_are_within_rank_error(bank, folder):
    sql = "SELECT brid, txn_type, count(*), list(txn_amount ORDER BY txn_amount) FROM txns GROUP BY ALL ORDER BY 1, 2"
    estimated_rows = collect_sorted(estimates.amount_percentiles(bank))
    for actual, (*group, amounts) in zip(
        estimated_rows, query_duckdb(folder, sql)[1], strict=True
    ):
        assert list(actual[:3]) == group
        for quantile, estimate in zip((0.5, 0.95, 0.99), actual[3:], strict=True):
            assert estimate in amounts
            assert (
                bisect_left(amounts, estimate) <= (quantile + 0.002) * len(amounts) + 1
            )
            assert (
                bisect_right(amounts, estimate) >= (quantile - 0.002) * len(amounts) - 1
            )


@pytest.mark.parametrize("share", [0.001, 0.05])
def test_heavy_hitter_accounts_are_within_error_bounds(bank, folder, share):
    exact_counts = dict(
        query_duckdb(folder, "SELECT acid, count(*) FROM txns GROUP BY acid")[1]
    )
    total = sum(exact_counts.values())
    heavy_hitters = collect_sorted(estimates.busiest_accounts(bank, share))
    assert {acid for acid, *_ in heavy_hitters} >= {
        acid for acid, count in exact_counts.items() if count > share * total
    }
    for acid, estimate, ledger_count in heavy_hitters:
        assert ledger_count == total
        assert exact_counts[acid] >= share / 2 * total
        assert abs(estimate - exact_counts[acid]) <= share / 4 * total

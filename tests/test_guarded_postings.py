"""Tests that the overdraft guard matches sequential request processing, regardless of how work is partitioned."""

import logging
import random

import pytest
from ledgerloom.postings import jobs
from tests import brute_force
from tests.builders import read_rows, make_request
from tests.comparing import collect_sorted


@pytest.mark.parametrize("block_moves", [100])
def test_guarded_transfers_match_sequential_processing(spark, folder, block_moves):
    balances = brute_force.read_balances(folder)
    posted_transfers = [
        row
        for row in brute_force.apply_transfers_sequentially(folder, balances, True)
        if row["outcome"] == "posted"
    ]
    legs = [
        (row, row[account_col], txn_type)
        for row in posted_transfers
        for account_col, txn_type in (("from_acid", "CW"), ("to_acid", "CD"))
    ]
    first_tno = max(row["tno"] for row in read_rows(folder, "txns")) + 1
    expected = [
        (
            tno,
            row["seq"],
            row["requested_at"],
            acid,
            row["brid"].upper(),
            txn_type,
            row["amount"],
            row["user_id"],
            balances[acid],
        )
        for tno, (row, acid, txn_type) in enumerate(legs, start=first_tno)
    ]
    assert (
        collect_sorted(
            jobs.post_transfers_guarded(spark, folder, block_moves=block_moves)
        )
        == expected
    )


@pytest.mark.parametrize("block_moves", [50])
def test_guarded_updates_match_sequential_processing(spark, folder, block_moves):
    expected = brute_force.apply_deltas_sequentially(
        folder, brute_force.read_balances(folder)
    )
    assert (
        collect_sorted(
            jobs.apply_guarded_updates(spark, folder, block_moves=block_moves)
        )
        == expected
    )

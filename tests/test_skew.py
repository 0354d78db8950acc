"""Tests for data skew: a hot key with a third of all rows must be spread across multiple tasks."""

import re

import pytest

from ledgerloom import Bank, open_bank
from ledgerloom.fraud import audits, screens
from ledgerloom.operators import joins
from ledgerloom.operators.timeline import (
    MIN_SLICE_ROWS_SETTING,
    RunningAggregate,
    Timeline,
    add_row_number,
)
from ledgerloom.reports import ledger
from tests.comparing import collect_sorted
from tests.plan_facts import (
    get_executed_plan,
    largest_partition_share,
    measure_planning_seconds,
    count_table_scans,
)

ROW_COUNT = 30_000


@pytest.fixture(autouse=True)
def small_tasks(as_if_large, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )


def make_skewed_bank(
    spark, hot_key_minutes_expr: str = "id", rows: int = ROW_COUNT
) -> Bank:
    txns_df = spark.range(rows, numPartitions=8).selectExpr(
        "xxhash64(id) AS tno",
        f"TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, int(if(id % 3 = 0, {hot_key_minutes_expr}, id))) AS dot",
        "if(id % 3 = 0, 101, 1000 + id % 2000) AS acid",
        "'BR1' AS brid",
        "if(id % 3 = 1, 'CD', 'CW') AS txn_type",
        "bigint(NULL) AS chq_no",
        "CAST(NULL AS timestamp_ntz) AS chq_date",
        "CAST(100 AS decimal(12,2)) AS txn_amount",
        "1L AS user_id",
    )
    return Bank.from_frames(spark, txns=txns_df)


@pytest.mark.parametrize(
    "busy_time", ["id", "0"], ids=["spread over time", "all at one instant"]
)
def test_window_functions_spread_hot_key_across_partitions(spark, busy_time):
    bank = make_skewed_bank(spark, busy_time)
    assert (
        largest_partition_share(
            ledger.running_balance(bank).where("running_balance <> 0.5")
        )
        < 0.2
    )
    assert (
        largest_partition_share(screens.detect_high_frequency_txns(bank, more_than=0))
        < 0.2
    )


def test_row_numbering_is_distributed_and_has_no_gaps(spark):
    numbered_df = add_row_number(
        spark.range(ROW_COUNT).selectExpr("id * id AS square"),
        "square",
        "place",
        ROW_COUNT,
    )
    assert largest_partition_share(numbered_df.where("place > 0")) < 0.33
    assert collect_sorted(numbered_df) == [(n * n, n + 1) for n in range(ROW_COUNT)]


@pytest.mark.parametrize(
    "report",
    [
        lambda bank: add_row_number(bank.txns, "tno", "n", 3 * ROW_COUNT),
        ledger.running_balance,
        ledger.spell_parts,
    ],
    ids=["numbering", "running balance", "overdrawn spells"],
)
def test_query_planning_is_fast_with_many_slice_boundaries(spark, configure, report):
    configure(
        {
            "spark.sql.shuffle.partitions": 20_000,
            "spark.sql.adaptive.coalescePartitions.enabled": True,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
            MIN_SLICE_ROWS_SETTING: 1,
        }
    )
    bank = make_skewed_bank(spark, rows=3 * ROW_COUNT)
    result_df = report(bank)
    # Every row of the hot key is a slice boundary, so the binary search over them starts with this step size.
    assert "+ 16384" in result_df._jdf.queryExecution().analyzed().toString()
    assert measure_planning_seconds(result_df) < 10


def test_sliced_running_aggregates_match_native_window_functions(spark):
    rows = spark.range(600).selectExpr(
        "id",
        "least(id % 9, 3) AS key",
        "id % 40 * (id % 2) AS at",
        "hash(id) % 50 AS x",
    )
    window_template = (
        "OVER (PARTITION BY key ORDER BY at RANGE BETWEEN UNBOUNDED PRECEDING AND {})"
    )
    cases = [
        (agg, frame_end)
        for agg in ("sum", "max")
        for frame_end in ("CURRENT ROW", "1 PRECEDING")
    ]
    expected_df = rows.selectExpr(
        "*",
        *(
            f"{agg}(x) {window_template.format(frame_end)} AS m{n}"
            for n, (agg, frame_end) in enumerate(cases)
        ),
    )
    timeline = Timeline.of(rows, "key", "at", row_id="id", slice_rows=20)
    sliced = timeline.running(
        **{
            f"m{n}": RunningAggregate(agg, "x", frame_end == "CURRENT ROW")
            for n, (agg, frame_end) in enumerate(cases)
        }
    )
    assert 3 in timeline.busy_keys
    assert collect_sorted(sliced.result()) == collect_sorted(
        expected_df.fillna(0, ["m1"])
    )


@pytest.mark.parametrize("report", [screens.fraud_flags, audits.duplicate_postings])
def test_joining_aggregates_back_uses_skew_join(spark, report):
    assert "skew=true" in get_executed_plan(
        report(make_skewed_bank(spark, "id" if report is screens.fraud_flags else "0"))
    )


def test_join_side_is_broadcast_only_within_row_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    for rows, expect_broadcast in ((10, True), (11, False)):
        joined_df = spark.range(100).join(
            joins.broadcast_if_small(spark.range(rows)), "id"
        )
        assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == expect_broadcast


@pytest.mark.parametrize("report", [ledger.running_balance, ledger.spell_parts])
def test_hot_key_adds_one_scan_with_predicate_pushdown(spark, awkward_dir, report):
    result_df = report(open_bank(spark, awkward_dir))
    assert count_table_scans(result_df, "txns") == 2
    assert re.search(
        r"PushedFilters: \[.*\(acid, ?\[?.*101", get_executed_plan(result_df)
    )

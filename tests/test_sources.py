"""Tests for warehouse commits, file layouts and CSV extracts."""

from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerloom import Warehouse, open_bank, schema, working_copy
from ledgerloom.plans.jobs import run_bank_end_to_end
from ledgerloom.reports.jobs import account_history_after, account_history_between
from ledgerloom.sources import csv_extracts, jobs, layouts
from ledgerloom.sources.warehouse import (
    MAX_FOLDERS_SETTING,
    MAX_PENDING_UPSERTS_SETTING,
    Append,
    CommitMarker,
    Replace,
    Upsert,
)
from tests.builders import (
    make_account,
    make_entry,
    make_dataframe,
    make_bank,
    make_warehouse,
    write_data_folder,
)
from tests.comparing import collect_sorted
from tests.plan_facts import get_scan_metric


def make_key_value_df(spark, *rows: tuple):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(repr, rows))} AS pairs (k, v)"
    ).coalesce(1)


def test_failed_commit_leaves_all_tables_unchanged(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.commit([Replace("left", make_key_value_df(spark, (1, 1)))])
    failing_df = spark.range(1).selectExpr(
        "string(raise_error('made-up failure')) AS k"
    )
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.commit(
            [
                Replace("left", make_key_value_df(spark, (2, 2))),
                Append("right", failing_df),
                CommitMarker("done", True),
            ]
        )
    reopened = Warehouse(spark, tmp_path)
    assert (
        reopened.tables,
        collect_sorted(reopened.read("left")),
        reopened.mark("done"),
    ) == (["left"], [(1, 1)], None)


def test_concurrent_writer_cannot_overwrite_existing_commit(spark, tmp_path):
    first_writer = Warehouse(spark, tmp_path)
    second_writer = Warehouse(spark, tmp_path)
    first_writer.commit([CommitMarker("writer", 1)])
    with pytest.raises(FileExistsError):
        second_writer.commit([CommitMarker("writer", 2)])
    assert Warehouse(spark, tmp_path).mark("writer") == 1


def test_latest_and_earlier_versions_can_be_opened(spark, tmp_path):
    for version in range(1, 10):
        Warehouse(spark, tmp_path).commit([CommitMarker("count", version)])
        assert Warehouse(spark, tmp_path).version == version
    assert Warehouse(spark, tmp_path, version=4).mark("count") == 4


def test_append_rejects_schema_mismatch(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.commit([Append("t", make_key_value_df(spark, (1, 1)))])
    with pytest.raises(ValueError, match="has columns"):
        warehouse.commit([Append("t", make_key_value_df(spark, (1, "one")))])


@pytest.mark.parametrize(
    "most_pending", [1, 10], ids=["rewritten on the way", "merged on reading"]
)
def test_upserts_update_and_delete_keys_in_warehouse_and_catalog(
    spark, configure, tmp_path, most_pending
):
    configure({MAX_PENDING_UPSERTS_SETTING: most_pending})
    warehouse = Warehouse(spark, tmp_path)
    warehouse.register(f"upserts_{most_pending}")
    for rows in (
        [(1, 1), (2, 1), (3, 1), (4, 0)],
        [(1, 2), (2, 0)],
        [(1, 0), (5, 3)],
        [(2, 4)],
    ):
        warehouse.commit(
            [Upsert("t", make_key_value_df(spark, *rows), ("k",), removed="v = 0")]
        )
    assert collect_sorted(warehouse.read("t")) == [(2, 4), (3, 1), (5, 3)]
    assert collect_sorted(spark.table(f"upserts_{most_pending}.t")) == [
        (2, 4),
        (3, 1),
        (5, 3),
    ]


def test_working_copy_changes_do_not_affect_original_warehouse(spark, tmp_path):
    original = make_warehouse(
        spark, tmp_path, accounts=[make_account(1), make_account(2), make_account(3)]
    )
    original.commit(
        [
            Upsert(
                "accounts",
                original.read("accounts").where("acid = 1"),
                ("acid",),
                removed="true",
            )
        ]
    )
    copy = working_copy(spark, original.root)
    copy.commit(
        [
            Upsert(
                "accounts",
                copy.read("accounts").where("acid = 2"),
                ("acid",),
                removed="true",
            )
        ]
    )
    assert collect_sorted(copy.read("accounts"), "acid") == [(3,)]
    assert collect_sorted(open_bank(spark, original.root).accounts, "acid") == [
        (2,),
        (3,),
    ]


def test_small_appends_are_compacted_without_rewriting_large_folder(
    spark, configure, tmp_path
):
    configure({MAX_FOLDERS_SETTING: 4})
    warehouse = Warehouse(spark, tmp_path)
    warehouse.commit([Append("t", spark.range(100, 20_000))])
    (large_folder,) = warehouse.files_of("t")
    for row_id in range(10):
        warehouse.commit(
            [Append("t", spark.range(row_id, row_id + 1, numPartitions=1))]
        )
        assert len(warehouse.files_of("t")) <= 4
    assert warehouse.files_of("t")[0] == large_folder
    assert collect_sorted(warehouse.read("t")) == [
        (row_id,) for row_id in (*range(10), *range(100, 20_000))
    ]


def test_clustered_layout_writes_sorted_files_and_preserves_columns(
    spark, medium_dir, tmp_path
):
    jobs.clustered_layout(spark, medium_dir, tmp_path, files=40)
    paths = sorted(tmp_path.glob("txns.parquet/part-*"))
    sort_keys = [
        (row["acid"], row["dot"])
        for path in paths
        for row in pq.read_table(path).to_pylist()
    ]
    assert len(paths) == 40
    assert sort_keys == sorted(sort_keys)
    assert jobs.ledger_scan(spark, tmp_path).columns == schema.TXNS.columns


@pytest.mark.parametrize("cluster", [jobs.clustered_layout, run_bank_end_to_end])
def test_history_jobs_use_data_skipping_on_clustered_ledger(spark, tmp_path, cluster):
    start = datetime(2015, 7, 1)
    txns = [
        make_entry(n, 101, "CD", 1, start + timedelta(hours=n * 7919 % 87_600))
        for n in range(30_000)
    ]
    data_dir = write_data_folder(
        tmp_path / "in", accounts=[make_account(101)], txns=txns
    )
    cluster(spark, data_dir, tmp_path / "out")
    for history_job in (account_history_between, account_history_after):
        assert collect_sorted(history_job(spark, tmp_path / "out")) == collect_sorted(
            history_job(spark, data_dir)
        )
        assert (
            0
            < get_scan_metric(history_job(spark, tmp_path / "out"), "numOutputRows")
            < len(txns) / 5
        )


def test_stale_clustered_copy_is_ignored(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path, txns=[make_entry(1, 101, "CD", 1)])
    warehouse.commit(
        [
            Replace(
                layouts.CLUSTERED_TXNS,
                layouts.cluster_by_account(warehouse.read("txns")),
            )
        ]
    )
    warehouse.commit(
        [Append("txns", make_dataframe(spark, "txns", [make_entry(2, 101, "CD", 1)]))]
    )
    assert collect_sorted(account_history_between(spark, warehouse.root), "tno") == [
        (1,),
        (2,),
    ]


def test_filter_on_partition_column_prunes_to_one_partition(spark, small_dir, tmp_path):
    branches_df = open_bank(spark, small_dir).branches
    partitioned_df = layouts.write_partitioned(
        branches_df, "rid", str(tmp_path / "branches")
    )
    assert (partitioned_df.dtypes, collect_sorted(partitioned_df)) == (
        branches_df.dtypes,
        collect_sorted(branches_df),
    )
    assert get_scan_metric(partitioned_df.where("rid IS NULL"), "numPartitions") == 1


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    special_chars = '",\\\n\r\t #é𝒜N\0\ufeff'
    values = [
        None,
        "null",
        " padded ",
        *(
            "".join(chars)
            for length in range(5)
            for chars in product(special_chars, repeat=length)
        ),
    ]
    extract_dir = str(tmp_path)
    rows = [
        make_account(acid, name=value, address=value, doo="1000-01-01 00:00:00.000001")
        for acid, value in enumerate(values)
    ]
    bank = make_bank(spark, accounts=rows)
    warehouse = Warehouse(spark)
    csv_extracts.write_extracts(bank, extract_dir)
    assert not any(csv_extracts.load_extracts(warehouse, extract_dir).values())
    assert collect_sorted(warehouse.read("accounts")) == collect_sorted(bank.accounts)


def test_csv_round_trip_preserves_all_tables_and_reports_corrupt_records(
    spark, awkward_dir, tmp_path
):
    bank = open_bank(spark, awkward_dir)
    warehouse = Warehouse(spark)
    csv_extracts.write_extracts(bank, str(tmp_path))
    # Records corrupted on purpose for this test.
    Path(tmp_path, "regions.csv", "broken.csv").write_text(
        "rid,region_name\nseven,Hills\n8\n9,Plain,extra\n"
    )
    for _ in range(2):
        assert csv_extracts.load_extracts(warehouse, str(tmp_path))["regions"] == 3
    corrupt_records = collect_sorted(
        warehouse.read(csv_extracts.UNREADABLE_RECORDS), "record"
    )
    assert [record.strip() for (record,) in corrupt_records] == [
        "8",
        "9,Plain,extra",
        "seven,Hills",
    ]
    for table in schema.STORED_TABLES:
        assert collect_sorted(warehouse.read(table.name)) == collect_sorted(
            bank[table.name]
        )

"""Tests for parsing raw strings and detecting constraint violations. The invalid values are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest

from ledgerloom import Warehouse, open_bank, schema
from ledgerloom.functions.text import parse_value
from ledgerloom.quality import jobs, violations
from tests.builders import (
    DEFAULT_DIMENSIONS,
    make_account,
    make_entry,
    make_bank,
    make_account_feed_row,
    make_txn_feed_row,
    write_data_folder,
)
from tests.comparing import collect_sorted

PARSEABLE_VALUES = {
    schema.TIME: {
        "2024-02-29": datetime(2024, 2, 29),
        "  1000-01-01 23:59:59 ": datetime(1000, 1, 1, 23, 59, 59),
        "1582-10-10": datetime(1582, 10, 10),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    },
    schema.MONEY: {
        "+7": 7,
        " -0.005": Decimal("-0.01"),
        "2.00" + "4" + "9" * 3000: 2,
        "0" * 3000 + "1.5": Decimal("1.5"),
        "9999999999.994": Decimal("9999999999.99"),
    },
    schema.INTEGER: {" 007 ": 7, "9" * 18: 10**18 - 1},
}
MALFORMED_VALUES = {
    schema.TIME: [
        "2023-02-29",
        "1500-02-29",
        "0999-12-31",
        "2024-01-01 24:00:00",
        "2024-01-01T10:00:00",
        "today",
    ],
    schema.MONEY: [
        "9999999999.995",
        "9" * 3000,
        "1e3",
        "1,000",
        ".5",
        "5.",
        "NaN",
        "- 5",
        "\t5",
        "5\n",
        "५",
    ],
    schema.INTEGER: ["1" * 19, "-1", "+1", "1.0", "१", ""],
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("data_type", PARSEABLE_VALUES)
def test_parse_value_accepts_only_supported_formats(spark, configure, data_type, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = PARSEABLE_VALUES[data_type] | dict.fromkeys(MALFORMED_VALUES[data_type])
    raw_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert (
        dict(collect_sorted(raw_df.selectExpr("text", parse_value("text", data_type))))
        == expected
    )


@pytest.mark.parametrize("table", schema.STORED_TABLES, ids=lambda table: table.name)
def test_every_stored_table_loads_from_string_columns(
    spark, small_dir, tmp_path, table
):
    stored_df = open_bank(spark, small_dir)[table.name]
    raw_df = stored_df.selectExpr(
        *(f"string({column}) AS {column}" for column in table.columns)
    )
    raw_df.write.parquet(str(tmp_path / f"{table.name}.parquet"))
    loaded_df = jobs.typed_load(spark, str(tmp_path), source=table.name)
    assert loaded_df.dtypes == stored_df.dtypes
    assert collect_sorted(loaded_df) == collect_sorted(stored_df)


def test_quarantine_keeps_raw_record_and_all_rejection_reasons(spark, tmp_path):
    feed = 2 * [
        make_account_feed_row(1, 5),
        make_account_feed_row(2, 6, doo="soon", pid="LONG"),
    ]
    jobs.typed_load(
        spark,
        write_data_folder(tmp_path / "in", account_feed=feed),
        str(tmp_path / "out"),
    )
    [(feed_no, reasons, record)] = collect_sorted(
        Warehouse(spark, tmp_path / "out").read("account_feed_typed_quarantine")
    )
    assert (feed_no, reasons) == (2, "too_long:pid, bad_time:doo")
    assert '"doo":"soon"' in record


def test_detects_each_violation_type_in_stored_tables(spark):
    bank = make_bank(
        spark,
        branches=[
            *DEFAULT_DIMENSIONS["branches"],
            dict(brid="BR3", branch_name="Lost", branch_address="", rid=9),
        ],
        staff=[
            *DEFAULT_DIMENSIONS["staff"],
            dict(user_id=2, user_name="x" * 31, designation="Z"),
        ],
        accounts=[
            make_account(1),
            make_account(1),
            make_account(2, name=None),
            make_account(3, pid="ZZ"),
        ],
        txns=[
            make_entry(1, 1, "CD", 5),
            make_entry(2, 9, "CD", 5),
            make_entry(None, 1, "CD", 5),
        ],
    )
    assert collect_sorted(violations.all_violations(bank)) == [
        ("accounts", "foreign_key", "pid", "3"),
        ("accounts", "not_null", "name", "2"),
        ("accounts", "primary_key", "acid", "1"),
        ("branches", "foreign_key", "rid", "BR3"),
        ("staff", "domain", "designation", "2"),
        ("staff", "too_long", "user_name", "2"),
        ("txns", "foreign_key", "acid", "2"),
        ("txns", "not_null", "tno", None),
    ]


def test_feed_rows_require_non_null_feed_no_and_sent_at(spark):
    bank = make_bank(
        spark,
        account_feed=[make_account_feed_row(None, 1)],
        txn_feed=[make_txn_feed_row(7, 1, sent_at=None)],
    )
    assert collect_sorted(violations.not_null_violations(bank)) == [
        ("account_feed", "not_null", "feed_no", None),
        ("txn_feed", "not_null", "sent_at", "7"),
    ]


def test_feed_primary_key_violations_include_only_keys_present_in_feed(spark):
    bank = make_bank(
        spark,
        accounts=[make_account(1), make_account(1), make_account(2)],
        account_feed=2 * [make_account_feed_row(5, 2)],
    )
    assert collect_sorted(
        violations.primary_key_violations(bank), "table_name", "row_key", "occurrences"
    ) == [
        ("account_feed", "2", 2),
        ("accounts", "1", 2),
    ]

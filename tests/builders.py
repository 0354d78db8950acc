"""Builders for small test bank datasets. All names, addresses and invalid values are synthetic."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerloom import Bank, schema, working_copy

ARROW_TYPES = {
    schema.INTEGER: pa.int64(),
    schema.TEXT: pa.string(),
    schema.MONEY: pa.decimal128(12, 2),
    schema.TIME: pa.timestamp("us"),
    "boolean": pa.bool_(),
}
CONVERTERS = {
    schema.MONEY: lambda value: Decimal(str(value)),
    schema.TIME: lambda value: datetime.fromisoformat(str(value)),
}

DEFAULT_DIMENSIONS = {
    "products": [
        dict(pid="SB", product_name="Saver"),
        dict(pid="LA", product_name="Loan"),
    ],
    "regions": [dict(rid=1, region_name="Coast")],
    "branches": [
        dict(brid="BR1", branch_name="Harbour", branch_address="1 Quay", rid=1),
        dict(brid="BR2", branch_name="Hilltop", branch_address="2 Ridge", rid=None),
    ],
    "staff": [dict(user_id=1, user_name="Teller One", designation="T")],
}


def make_account(acid, cbalance=0, **overrides) -> dict:
    defaults = dict(
        name=f"Holder {acid}",
        address=f"{acid} Long Road",
        brid="BR1",
        pid="SB",
        doo="2018-01-01",
        status="O",
    )
    return defaults | dict(acid=acid, cbalance=cbalance, ubalance=cbalance) | overrides


def make_entry(tno, acid, txn_type, txn_amount, dot="2019-01-01", **overrides) -> dict:
    return (
        dict(
            tno=tno,
            acid=acid,
            txn_type=txn_type,
            txn_amount=txn_amount,
            dot=dot,
            brid="BR1",
            user_id=1,
        )
        | overrides
    )


def make_request(seq, from_acid, to_acid, amount, **overrides) -> dict:
    defaults = dict(requested_at="2025-07-01 09:00:00", user_id=1, brid="BR1")
    return (
        defaults
        | dict(seq=seq, from_acid=from_acid, to_acid=to_acid, amount=amount)
        | overrides
    )


def make_delta(adj_no, acid, amount) -> dict:
    return dict(adj_no=adj_no, acid=acid, delta=amount)


def make_txn_feed_row(feed_no, acid, **overrides) -> dict:
    defaults = dict(
        sent_at="2025-07-01 12:00:00",
        dot="2025-07-01",
        brid="BR1",
        txn_type="CD",
        txn_amount="10",
        user_id=1,
    )
    return defaults | dict(feed_no=feed_no, acid=acid) | overrides


def make_account_feed_row(feed_no, acid, **overrides) -> dict:
    return (
        make_account(acid, "0")
        | dict(feed_no=feed_no, sent_at="2025-07-01 12:00:00")
        | overrides
    )


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    columns = {}
    for field in schema.TABLES[table_name].fields:
        convert = CONVERTERS.get(field.type, lambda value: value)
        values = [
            None if row.get(field.name) is None else convert(row[field.name])
            for row in rows
        ]
        columns[field.name] = pa.array(values, ARROW_TYPES[field.type])
    return pa.table(columns)


def make_dataframe(spark, table_name: str, rows: list[dict]):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows),
        spark._parse_ddl(schema.TABLES[table_name].ddl),
    )


def make_bank(spark, **tables) -> Bank:
    """Build a Bank from the given rows, with default dimension tables and all other tables empty."""
    return Bank(
        spark,
        lambda name: make_dataframe(
            spark, name, (DEFAULT_DIMENSIONS | tables).get(name, [])
        ),
    )


def write_data_folder(folder: Path, **tables) -> str:
    """Write the same tables as `make_bank` to Parquet files in `folder` and return its path."""
    folder.mkdir(exist_ok=True)
    for name in schema.TABLES:
        pq.write_table(
            make_arrow_table(name, (DEFAULT_DIMENSIONS | tables).get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def make_warehouse(spark, folder: Path, **tables):
    return working_copy(
        spark, write_data_folder(folder / "input", **tables), str(folder / "warehouse")
    )


def read_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def make_edge_case_tables(seed: int = 7, num_txns: int = 1500) -> dict[str, list[dict]]:
    """Generate tables that satisfy every constraint but are full of edge cases.

    Account 101 is a hot key with half of all rows. Timestamps tie, straddle window boundaries by a
    microsecond and fall in DST transitions. One transaction is duplicated many times, and many
    feed rows are malformed.
    """
    rng = random.Random(seed)
    choice = rng.choice
    acids = [101, -5, 0, 2**62, *range(1, 37)]
    branch_ids = ["BR1", "BR2", "007", "BR4"]
    base_times = [
        "2019-03-10 02:30",
        "2019-11-03 01:30",
        "2019-12-31",
        "2024-03-10 02:00",
        "2025-01-01",
        "1969-12-31",
    ]
    offsets = [
        timedelta(0),
        timedelta(seconds=1),
        timedelta(minutes=30),
        timedelta(days=1),
        timedelta(days=90),
    ]

    def random_acid():
        return 101 if rng.random() < 0.5 else choice(acids[:-3])

    def random_timestamp():
        timestamp = datetime.fromisoformat(choice(base_times)) + choice(
            offsets
        ) * rng.randint(0, 2)
        return timestamp + timedelta(
            microseconds=choice([0, 0, 0, 1, -1]),
            hours=choice([0, 0, rng.randint(0, 3000)]),
        )

    def random_amount():
        return choice(
            [
                0,
                "-0.01",
                -700,
                100,
                2000,
                "2000.01",
                9000,
                Decimal(rng.randint(1, 500_000)) / 100,
            ]
        )

    def biased_choice(default, *alternatives):
        return default if rng.random() < 0.8 else choice(alternatives)

    names = [
        "Ana Roy",
        "ana  roy ",
        "Anna Roy",
        "Ána Roy",
        "Ana Ro",
        "ANA ROY",
        "𝒜na Roy",
        "",
        " ",
        'A "B", C\\',
    ]
    addresses = [
        "5 Navi MUMBAI",
        "5 navi mumbai",
        "5 Navi Mumbaí",
        "6 Navi Mumbai",
        "c/o\nmumbai_%",
        "",
        "x",
        "\r\n",
    ]
    raw_timestamps = [
        None,
        " ",
        "today",
        "2025-02-30",
        "2025-07-01 24:00:00",
        "0999-01-01",
        "2025-7-1",
        " 2019-03-10 02:30:00 ",
    ]
    raw_amounts = [
        None,
        "",
        "1e3",
        "1,000",
        ".5",
        "-0.005",
        " +7.125 ",
        "9999999999.995",
        "9" * 60,
        "5\n",
        "0" * 50 + "1",
    ]
    raw_branch_ids = [None, "", " br1 ", "BR9", "BR11", "007", "7"]

    txns = [
        make_entry(
            3 * i,
            random_acid(),
            choice(["CD", "CW", "CW", "COD"]),
            random_amount(),
            random_timestamp(),
            brid=choice(branch_ids[:3]),
            user_id=choice([1, 2]),
            chq_no=choice([None, 1, rng.randint(1, 200)]),
            chq_date=choice([None, random_timestamp()]),
        )
        for i in range(num_txns)
    ]
    txns += [
        make_entry(3 * i + 1, 101, "CW", 100, "2019-12-31")
        for i in range(0, num_txns, 8)
    ]
    return {
        "products": [
            *DEFAULT_DIMENSIONS["products"],
            dict(pid="S2", product_name="Saver"),
            dict(pid="XX", product_name=""),
        ],
        "regions": [dict(rid=1, region_name="Coast"), dict(rid=2, region_name="Coast")],
        "branches": [
            *DEFAULT_DIMENSIONS["branches"],
            dict(brid="007", branch_name="Harbour", branch_address="", rid=2),
            dict(brid="BR4", branch_name="harbour", branch_address='"', rid=2),
            dict(brid="BR5", branch_name="Unused", branch_address=" ", rid=None),
        ],
        "staff": [
            dict(user_id=i, user_name="Teller", designation=choice("TM"))
            for i in range(1, 6)
        ],
        "accounts": [
            make_account(
                acid,
                (
                    5000
                    if acid == 101
                    else choice([None, 0, -300, 1000, 10_000, random_amount()])
                ),
                name=choice(names),
                address=choice(addresses),
                brid=choice(["BR1", "BR2", "BR4"]),
                pid=choice(["SB", "LA", "S2"]),
                doo=random_timestamp(),
                status=choice("OOIC"),
            )
            for acid in acids
        ],
        "txns": txns,
        "transfer_requests": [
            make_request(
                7 * i,
                biased_choice(random_acid(), None, 999, 1, 2),
                biased_choice(random_acid(), None, 999, 2, 3),
                biased_choice(random_amount(), None, 1, 50),
                requested_at=datetime(2025, 7, 3)
                + timedelta(hours=rng.randint(0, 200)),
                user_id=biased_choice(1, None, 99, 2, 3),
                brid=biased_choice("BR1", "br2", " BR1", None, "007"),
            )
            for i in range(num_txns // 3)
        ],
        "balance_deltas": [
            make_delta(
                i,
                biased_choice(random_acid(), None, 999),
                biased_choice(choice([1, -1]) * Decimal(str(random_amount())), None, 0),
            )
            for i in range(num_txns // 4)
        ],
        "fraud_reviews": [
            dict(
                review_no=i,
                tno=3 * rng.randint(0, 12),
                reviewed_at=random_timestamp(),
                is_fraud=choice([None, True, False]),
            )
            for i in range(25)
        ],
        "txn_feed": 2
        * [
            make_txn_feed_row(
                i,
                biased_choice(random_acid(), None, 500, 501),
                dot=biased_choice(
                    choice(
                        [
                            "2025-06-30 12:00:00",
                            "2025-06-30 11:59:59",
                            "2025-07-01",
                            "2019-12-31",
                        ]
                    ),
                    *raw_timestamps,
                ),
                brid=biased_choice("BR1", *raw_branch_ids),
                txn_type=biased_choice("CW", None, "  ", "cod", "C D", "CASH"),
                chq_no=biased_choice(None, "", " 007", "-1", "1" * 19, "१"),
                chq_date=biased_choice(None, "1000-01-01", *raw_timestamps),
                txn_amount=biased_choice("12.345", *raw_amounts),
                user_id=biased_choice(1, None, 99, 2),
            )
            for i in range(200)
        ],
        "account_feed": 2
        * [
            make_account_feed_row(
                i,
                choice([None, 500, 501, 502, *acids[:6]]),
                name=biased_choice(
                    choice(names), None, "é" * 40, "𝒜" * 40, "é" * 41, "x" + " " * 40
                ),
                brid=biased_choice("BR1", *raw_branch_ids),
                pid=biased_choice("SB", "sb", "ZZ", "SBX", ""),
                doo=biased_choice("2020-02-29", *raw_timestamps),
                cbalance=biased_choice("0", *raw_amounts),
                status=biased_choice("O", "c ", "X", "OO", None),
            )
            for i in range(150)
        ],
    }

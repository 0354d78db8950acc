"""Schemas for the bank's tables: columns, types and integrity constraints.

Every reader, loader and data quality check is generated from these definitions, so
schemas are never inferred and each constraint is declared once.
"""

from dataclasses import dataclass

INTEGER = "bigint"
TEXT = "string"
MONEY = "decimal(12,2)"
TIME = "timestamp_ntz"


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    `width` is the maximum length in code points. A `code` column is stored trimmed and uppercased,
    while other text is stored as entered. `parent` names the table that a foreign key references.
    """

    name: str
    type: str
    required: bool = True
    width: int | None = None
    code: bool = False
    allowed: tuple[str, ...] = ()
    parent: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition whose first column is the primary key. For a feed, `into` names the target table."""

    name: str
    fields: tuple[Field, ...]
    into: str | None = None

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def target(self) -> "Table":
        """The table whose constraints apply: the target table for a feed, otherwise this table."""
        return TABLES[self.into] if self.into else self

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


def _optional_fields(data_type: str, *names: str) -> tuple[Field, ...]:
    return tuple(Field(name, data_type, required=False) for name in names)


PRODUCTS = Table(
    "products",
    (
        Field("pid", TEXT, width=2, code=True),
        Field("product_name", TEXT, width=25),
    ),
)

REGIONS = Table(
    "regions",
    (
        Field("rid", INTEGER),
        Field("region_name", TEXT, width=6),
    ),
)

BRANCHES = Table(
    "branches",
    (
        Field("brid", TEXT, width=3, code=True),
        Field("branch_name", TEXT, width=30),
        Field("branch_address", TEXT, width=50),
        Field("rid", INTEGER, required=False, parent="regions"),
    ),
)

STAFF = Table(
    "staff",
    (
        Field("user_id", INTEGER),
        Field("user_name", TEXT, width=30),
        # Roles: manager, teller, cashier, officer.
        Field("designation", TEXT, width=1, code=True, allowed=("M", "T", "C", "O")),
    ),
)

ACCOUNTS = Table(
    "accounts",
    (
        Field("acid", INTEGER),
        Field("name", TEXT, width=40),
        Field("address", TEXT, width=50),
        Field("brid", TEXT, width=3, code=True, parent="branches"),
        Field("pid", TEXT, width=2, code=True, parent="products"),
        Field("doo", TIME),
        Field("cbalance", MONEY, required=False),
        Field("ubalance", MONEY, required=False),
        # Statuses: open, inactive, closed.
        Field("status", TEXT, width=1, code=True, allowed=("O", "I", "C")),
    ),
)

TXNS = Table(
    "txns",
    (
        Field("tno", INTEGER),
        Field("dot", TIME),
        Field("acid", INTEGER, parent="accounts"),
        Field("brid", TEXT, width=3, code=True, parent="branches"),
        # Transaction types: cash withdrawal, cash deposit, cheque.
        Field("txn_type", TEXT, width=3, code=True, allowed=("CW", "CD", "COD")),
        Field("chq_no", INTEGER, required=False),
        Field("chq_date", TIME, required=False),
        Field("txn_amount", MONEY),
        Field("user_id", INTEGER, parent="staff"),
    ),
)

TRANSFER_REQUESTS = Table(
    "transfer_requests",
    (
        Field("seq", INTEGER),
        Field("requested_at", TIME),
        *_optional_fields(INTEGER, "from_acid", "to_acid"),
        *_optional_fields(MONEY, "amount"),
        *_optional_fields(INTEGER, "user_id"),
        *_optional_fields(TEXT, "brid"),
    ),
)

BALANCE_DELTAS = Table(
    "balance_deltas",
    (
        Field("adj_no", INTEGER),
        *_optional_fields(INTEGER, "acid"),
        *_optional_fields(MONEY, "delta"),
    ),
)

FRAUD_REVIEWS = Table(
    "fraud_reviews",
    (
        Field("review_no", INTEGER),
        Field("tno", INTEGER),
        Field("reviewed_at", TIME),
        *_optional_fields("boolean", "is_fraud"),
    ),
)

ACCOUNT_FEED = Table(
    "account_feed",
    (
        Field("feed_no", INTEGER),
        Field("sent_at", TIME),
        *_optional_fields(INTEGER, "acid"),
        *_optional_fields(
            TEXT,
            "name",
            "address",
            "brid",
            "pid",
            "doo",
            "cbalance",
            "ubalance",
            "status",
        ),
    ),
    into="accounts",
)

TXN_FEED = Table(
    "txn_feed",
    (
        Field("feed_no", INTEGER),
        Field("sent_at", TIME),
        *_optional_fields(TEXT, "dot"),
        *_optional_fields(INTEGER, "acid"),
        *_optional_fields(TEXT, "brid", "txn_type", "chq_no", "chq_date", "txn_amount"),
        *_optional_fields(INTEGER, "user_id"),
    ),
    into="txns",
)

# In dependency order: parent tables come before the tables that reference them.
STORED_TABLES = (PRODUCTS, REGIONS, BRANCHES, STAFF, ACCOUNTS, TXNS)
FEEDS = (ACCOUNT_FEED, TXN_FEED)
TABLES = {
    table.name: table
    for table in (
        *STORED_TABLES,
        *FEEDS,
        TRANSFER_REQUESTS,
        BALANCE_DELTAS,
        FRAUD_REVIEWS,
    )
}

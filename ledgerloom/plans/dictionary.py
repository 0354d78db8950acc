"""Publish the bank as a persistent database, with a data dictionary, that later sessions can open."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    inline,
    length,
    lit,
    struct,
)

from ledgerloom.reports.views import DEFINITIONS, MANAGEMENT_VIEW, PERFORMANCE_VIEW
from ledgerloom.schema import STORED_TABLES, TABLES, TEXT, Field
from ledgerloom.session import run_concurrently, new_session, get_shuffle_partitions
from ledgerloom.sources.bank import Bank
from ledgerloom.sources.warehouse import (
    DATABASE_KEY,
    DataFiles,
    CommitMarker,
    Replace,
    Warehouse,
    get_schema_ddl,
)

DICTIONARY_TABLE = "data_dictionary"
VIEW_DEFINITIONS_TABLE = "view_definitions"

# Each task keeps its distinct values in memory, so these limits bound its input from file scans and shuffles.
ROW_GROUP_BYTES = 16 << 20
TASK_VALUES = 1_000_000
MERGED_PARTITION_BYTES = 4 << 20

COLUMN_DESCRIPTIONS = {
    "products": {
        "pid": "Code of the product",
        "product_name": "Name under which the product is sold",
    },
    "regions": {"rid": "Number of the region", "region_name": "Name of the region"},
    "branches": {
        "brid": "Code of the branch",
        "branch_name": "Name of the branch, which others may share",
        "branch_address": "Where the branch is",
        "rid": "Region that the branch belongs to, if any",
    },
    "staff": {
        "user_id": "Number of the employee",
        "user_name": "Name of the employee",
        "designation": "Role: M manager, T teller, C cashier, O officer",
    },
    "accounts": {
        "acid": "Number of the account",
        "name": "Holder's name as it was keyed",
        "address": "Holder's address as it was keyed",
        "brid": "Home branch",
        "pid": "Product that the account is held under",
        "doo": "Local time of opening",
        "cbalance": "Available balance, stored and not derived from the ledger",
        "ubalance": "Balance with uncleared items counted in",
        "status": "O open, I inactive, C closed",
    },
    "txns": {
        "tno": "Number of the entry, rising in order of recording",
        "dot": "Local time of the transaction",
        "acid": "Account that the entry is booked on",
        "brid": "Branch where it took place",
        "txn_type": "CD cash deposit, CW cash withdrawal, COD cheque",
        "chq_no": "Number on the cheque, if any",
        "chq_date": "Date on the cheque, if any",
        "txn_amount": "Amount of money moved",
        "user_id": "Employee who handled it",
    },
    PERFORMANCE_VIEW: {
        "branch_name": "Name of the branch; each branch has a row",
        "total_transactions": "Entries made there, each counted once per home account",
        "total_volume": "Sum of those entries, each counted once per home account",
        "active_customers": "Home accounts of any status",
    },
    MANAGEMENT_VIEW: {
        "branch_name": "Name of one branch or several; each name has a row",
        "total_accounts": "Home accounts of any status",
        "active_accounts": "Open home accounts, each counted once per entry",
        "total_txn_volume": "Sum of all entries, each counted once per home account",
        "total_txn_count": "Entries, each counted once per home account",
        "total_deposits": "Cash paid in, each entry counted once per home account",
        "total_withdrawals": "Cash paid out, each entry counted once per home account",
    },
}


def publish_database(
    warehouse: Warehouse, bank: Bank, database: str | None = None
) -> None:
    """Replace the stored tables, view definitions and data dictionary in a single commit.

    The dictionary is computed from the written files in a new session that has not read the input.
    If `database` is omitted, the warehouse keeps its existing database name or generates one.
    """
    source_tables = [(table.name, bank[table.name]) for table in STORED_TABLES]
    written_files = run_concurrently(
        warehouse.spark, lambda item: _write(warehouse, *item), source_tables
    )
    session = new_session(warehouse.spark)
    tables = {
        files.table: session.read.schema(files.schema).parquet(files.path)
        for files in written_files
    }
    views = {view: session.sql(sql, **tables) for view, sql in DEFINITIONS.items()}
    _configure_parallelism(
        session,
        max(
            run_concurrently(session, lambda rows: rows.count(), list(tables.values()))
        ),
    )
    # Column pruning lets tables be profiled per column at no extra cost. Views have few rows and are computed only once.
    column_dfs = [
        (name, df.select(column))
        for name, df in tables.items()
        for column in df.columns
    ]
    dictionary = reduce(
        DataFrame.union,
        (profile_columns(name, df) for name, df in [*column_dfs, *views.items()]),
    )
    database_marker = CommitMarker(
        DATABASE_KEY, database or warehouse.mark(DATABASE_KEY, f"bank_{warehouse.tag}")
    )
    warehouse.commit(
        [
            *written_files,
            Replace(DICTIONARY_TABLE, dictionary),
            CommitMarker(VIEW_DEFINITIONS_TABLE, DEFINITIONS),
            database_marker,
        ]
    )


def connect(spark: SparkSession, location: str) -> SparkSession:
    """Set the session's current database to the one published at `location`, without copying or modifying tables."""
    warehouse = Warehouse(spark, location)
    database = warehouse.mark(DATABASE_KEY)
    definitions = warehouse.mark(VIEW_DEFINITIONS_TABLE)
    if definitions is None:
        raise FileNotFoundError(f"No database has been published at {location}.")
    warehouse.restore_views()
    table_refs = {table: f"`{database}`.{table}" for table in warehouse.tables}
    for view, sql in definitions.items():
        spark.sql(
            f"CREATE OR REPLACE VIEW `{database}`.{view} AS {sql.format(**table_refs)}"
        )
    spark.sql(f"USE `{database}`")
    return spark


def profile_columns(name: str, rows: DataFrame) -> DataFrame:
    """Return one data dictionary row per column of `rows`, which holds some or all columns of a table or view.

    Uses a single scan, so each task keeps the distinct values of all those columns in memory at once.
    """
    declared_fields = (
        {field.name: field for field in TABLES[name].fields} if name in TABLES else {}
    )

    def build_profile(column: str, data_type: str) -> Column:
        field = declared_fields.get(column, Field(column, data_type, required=False))
        profile_exprs = {
            "table_name": lit(name),
            "column_name": lit(column),
            "is_key": lit(name in TABLES and column == TABLES[name].key),
            "required": lit(field.required),
            "parent_table": lit(field.parent).cast(TEXT),
            "description": lit(COLUMN_DESCRIPTIONS[name][column]),
            "row_count": count("*"),
            "null_count": count("*") - count(column),
            "distinct_count": count_distinct(column),
            "max_length": (
                F.max(length(column)) if data_type == TEXT else lit(None).cast("int")
            ),
        }
        return struct(*(expr.alias(alias) for alias, expr in profile_exprs.items()))

    return rows.agg(
        array(*(build_profile(*column) for column in rows.dtypes)).alias("entries")
    ).select(inline("entries"))


def _write(warehouse: Warehouse, table: str, rows: DataFrame) -> DataFiles:
    """Write a table with small Parquet row groups, since a row group is the smallest unit a scan can split on."""
    path = warehouse.new_folder(table)
    rows.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return DataFiles(table, path, get_schema_ddl(rows))


def _configure_parallelism(session: SparkSession, row_count: int) -> None:
    """Configure `session` to profile columns of up to `row_count` values by scaling task count, not task size."""
    session.conf.set("spark.sql.files.maxPartitionBytes", ROW_GROUP_BYTES)
    session.conf.set(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes", MERGED_PARTITION_BYTES
    )
    num_partitions = max(get_shuffle_partitions(session), row_count // TASK_VALUES + 1)
    for conf_key in (
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    ):
        session.conf.set(conf_key, num_partitions)

"""Account version history (SCD Type 2) for auditing."""

from pyspark.sql import DataFrame

from ledgerloom.operators.lineage import materialize, materialize_and_count
from ledgerloom.operators.timeline import RunningAggregate, Timeline
from ledgerloom.postings.receipts import unseen
from ledgerloom.quality import feeds
from ledgerloom.schema import ACCOUNTS
from ledgerloom.sources.bank import Bank
from ledgerloom.sources.warehouse import Append, Change, Upsert, Warehouse

ACCOUNT_VERSIONS = "account_versions"
# The initial accounts and all valid feed rows. No-op rows are kept, as a late-arriving earlier row can make them real changes.
ACCOUNT_STATES = "account_states"
QUARANTINE_TABLE = feeds.quarantine_table_name(ACCOUNT_STATES)

INITIAL_FEED_NO = -(2**62)


def update_account_versions(
    warehouse: Warehouse, bank: Bank, feed: DataFrame
) -> list[Change]:
    """Ingest unprocessed feed rows and rebuild the version history of only the affected accounts.

    The first call seeds the history from the accounts in `bank`. Invalid rows are quarantined.
    """
    new_rows = unseen(
        feed.distinct(), "feed_no", warehouse, ACCOUNT_STATES, QUARANTINE_TABLE
    )
    validated, new_row_count = materialize_and_count(
        feeds.validate_rows(new_rows, ACCOUNTS, bank)
    )
    new_states = feeds.get_valid_rows(validated).select(
        *ACCOUNTS.columns, "feed_no", "sent_at"
    )
    if ACCOUNT_STATES not in warehouse:
        states = new_states = new_states.unionByName(
            bank.accounts, allowMissingColumns=True
        )
    elif new_row_count:
        states = new_states.unionByName(
            warehouse.read(ACCOUNT_STATES).join(
                new_states.select("acid"), "acid", "left_semi"
            )
        )
    else:
        return []
    return [
        Append(ACCOUNT_STATES, new_states),
        Upsert(ACCOUNT_VERSIONS, build_versions(states), ("acid",)),
        Append(QUARANTINE_TABLE, feeds.get_rejected_rows(validated)),
    ]


def build_versions(states: DataFrame) -> DataFrame:
    """Drop consecutive duplicate `states` per account, and add `version_no`, `valid_from` and `valid_to`.

    States are ordered by `feed_no`. An account's initial state has a null `feed_no` and sorts first.
    """
    attributes_expr = f"struct({', '.join(ACCOUNTS.columns[1:])})"
    states, row_count = materialize_and_count(
        states.selectExpr("*", f"coalesce(feed_no, {INITIAL_FEED_NO}L) AS place")
    )
    is_changed = f"NOT ({attributes_expr} <=> previous.details)"
    versions = materialize(
        Timeline.of(states, "acid", "place", row_count=row_count)
        .running(
            previous=RunningAggregate(
                "max", f"struct(place, {attributes_expr} AS details)", inclusive=False
            )
        )
        .running(version_no=RunningAggregate("sum", f"int({is_changed})"))
        .result()
        .where(is_changed)
        .selectExpr(*ACCOUNTS.columns, "version_no", "feed_no", "sent_at AS valid_from")
    )
    end_times = versions.where("version_no > 1").selectExpr(
        "acid", "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    return versions.join(end_times, ["acid", "version_no"], "left").select(
        *versions.columns, "valid_to"
    )

"""Point-in-time features from a transaction, its account and prior history. Later transactions are never used."""

from pyspark.sql import DataFrame

from ledgerloom.functions import named_exprs
from ledgerloom.learning.scorecard import Trait, bin_features
from ledgerloom.operators.timeline import RunningAggregate, Timeline

TXN_COLUMNS = ("tno", "acid", "dot", "brid", "txn_type", "txn_amount")

# Log amount scaled by 1000. Integer sums are deterministic regardless of row order or batching.
LOG_AMOUNT = "bigint(1000 * ln(1 + abs(txn_amount)))"

# Running aggregates over an account's prior transactions.
HISTORY_AGGREGATES = {
    "earlier_entries": RunningAggregate("sum", "1", inclusive=False),
    "earlier_magnitude": RunningAggregate("sum", LOG_AMOUNT, inclusive=False),
    "previous_dot": RunningAggregate("max", "dot", inclusive=False),
}

MINUTE, HOUR, DAY = 60, 3_600, 86_400

TXN_FEATURES = {
    "entry_type": Trait(
        "CASE txn_type WHEN 'CW' THEN 0 WHEN 'CD' THEN 1 ELSE 2 END", 3
    ),
    # Exactly midnight means only the date was entered, so the hour is unknown.
    "time_of_day": Trait.banded(
        "if(dot = CAST(to_date(dot) AS timestamp_ntz), NULL, hour(dot))", range(1, 24)
    ),
    "amount_size": Trait.banded("magnitude", range(5_000, 11_000, 1_000)),
    "amount_surprise": Trait.banded("above_habit", range(0, 3_500, 500)),
    "away_from_home": Trait("int(brid <> home_brid AND home_brid IS NOT NULL)", 2),
    "pause": Trait.banded(
        "paused_seconds", (1, MINUTE, 5 * MINUTE, 15 * MINUTE, 30 * MINUTE, HOUR, DAY)
    ),
    "history_length": Trait.banded(
        "earlier_entries", (3, 10, 30, 100, 300, 1_000, 3_000)
    ),
}


def add_account_history(txns: DataFrame, order_by: str = "dot") -> DataFrame:
    """Add `HISTORY_AGGREGATES` over each account's strictly preceding transactions, ordered by `order_by`."""
    return (
        Timeline.of(txns.select(*TXN_COLUMNS), "acid", order_by, row_id="tno")
        .running(**HISTORY_AGGREGATES)
        .result()
    )


def extract_features(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return `tno`, `acid`, `dot` and the binned `TXN_FEATURES`. `txns` must include the history aggregates."""
    raw_features = txns.join(
        accounts.selectExpr("acid", "brid AS home_brid"), "acid", "left"
    ).select(
        "*",
        *named_exprs(
            magnitude=LOG_AMOUNT,
            above_habit=f"{LOG_AMOUNT} - try_divide(earlier_magnitude, earlier_entries)",
            paused_seconds="abs(bigint(dot - previous_dot))",
        ),
    )
    return bin_features(raw_features, TXN_FEATURES, "tno", "acid", "dot")

"""Score streaming transactions with a pretrained fraud model."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.learning import entry_traits, fraud_model
from ledgerloom.learning.scorecard import Scorecard
from ledgerloom.sources.bank import Bank
from ledgerloom.sources.warehouse import Append, Change, Replace, Warehouse
from ledgerloom.streaming.history import AccountHistory
from ledgerloom.streaming.sinks import commit_batches

LIVE_MODEL = "live_fraud_model"
LIVE_SCORES = "live_fraud_scores"
ACCOUNT_PROFILES = AccountHistory("account_habits", entry_traits.HISTORY_AGGREGATES)


def prepare_scoring(bank: Bank) -> list[Change]:
    """Train on historical transactions and return the changes that store the model and account profiles.

    Features are computed in `tno` order, matching how the stream will compute them.
    """
    features_df = entry_traits.extract_features(
        entry_traits.add_account_history(bank.txns, "tno"), bank.accounts
    )
    model = fraud_model.train_fraud_model(features_df, bank.fraud_reviews)
    return [
        Replace(LIVE_MODEL, model.to_frame(bank.spark)),
        Replace(ACCOUNT_PROFILES.table, ACCOUNT_PROFILES.totals(bank.txns)),
    ]


def score_entries(
    txns_df: DataFrame,
    warehouse: Warehouse,
    bank: Bank,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Score each transaction with the saved model and append the result to `live_fraud_scores`.

    Transactions must arrive in `tno` order. Their accounts are looked up in `bank`.
    """
    model = Scorecard.from_frame(warehouse.read(LIVE_MODEL))

    def build_changes(batch_df: DataFrame) -> list[Change]:
        enriched_df, profile_changes = ACCOUNT_PROFILES.advance(warehouse, batch_df)
        features_df = entry_traits.extract_features(enriched_df, bank.accounts)
        return [
            Append(LIVE_SCORES, fraud_model.score_transactions(features_df, model)),
            *profile_changes,
        ]

    return commit_batches(
        txns_df.select(*entry_traits.TXN_COLUMNS),
        warehouse,
        LIVE_SCORES,
        build_changes,
        trigger_interval,
    )

"""Transaction fraud scoring: a supervised model trained on review verdicts, and unsupervised anomaly scores."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerloom.fraud.verdicts import get_latest_verdicts
from ledgerloom.functions import named_exprs
from ledgerloom.functions.clock import timestamp_literal
from ledgerloom.learning.entry_traits import (
    TXN_FEATURES,
    extract_features,
    add_account_history,
)
from ledgerloom.learning.scorecard import Scorecard, compute_roc_auc
from ledgerloom.operators.lineage import materialize
from ledgerloom.sources.bank import Bank
from ledgerloom.sources.warehouse import Change, Replace

SCORING_START_DATE = "2024-01-01"

MODEL_TABLE = "fraud_model"
SCORES_TABLE = "fraud_scores"
MODEL_METRICS_TABLE = "fraud_model_quality"

# Features for which a rare bin indicates an anomalous transaction.
ANOMALY_FEATURES = ("time_of_day", "amount_surprise", "away_from_home", "pause")


def train_fraud_model(features_df: DataFrame, reviews_df: DataFrame) -> Scorecard:
    """Fit a scorecard on the transactions that have a review verdict."""
    return Scorecard.fit(
        features_df.join(get_latest_verdicts(reviews_df), "tno"),
        TXN_FEATURES,
        "is_fraud",
    )


def score_transactions(features_df: DataFrame, model: Scorecard) -> DataFrame:
    """Return a `fraud_score` between 0 and 1 for each transaction."""
    return features_df.select(
        "tno", "acid", *named_exprs(fraud_score=model.probability())
    )


def classify_transactions(
    bank: Bank, score_from: str = SCORING_START_DATE, model: Scorecard | None = None
) -> list[Change]:
    """Score transactions from `score_from` onward and evaluate the scores against their review verdicts.

    If no `model` is given, one is trained on the earlier transactions. Verdicts for the scored
    transactions are used only for evaluation.
    """
    features_df = materialize(
        extract_features(add_account_history(bank.txns), bank.accounts)
    )
    model = model or train_fraud_model(
        features_df.where(f"dot < {timestamp_literal(score_from)}"), bank.fraud_reviews
    )
    scores_df = score_transactions(
        features_df.where(f"dot >= {timestamp_literal(score_from)}"), model
    )
    metrics_df = compute_roc_auc(
        scores_df.join(get_latest_verdicts(bank.fraud_reviews), "tno"),
        "fraud_score",
        "is_fraud",
    )
    return [
        Replace(MODEL_TABLE, model.to_frame(bank.spark)),
        Replace(SCORES_TABLE, scores_df),
        Replace(MODEL_METRICS_TABLE, metrics_df),
    ]


def compute_anomaly_scores(bank: Bank) -> DataFrame:
    """Compute an unsupervised anomaly score per transaction (histogram-based outlier score, Goldstein and Dengel 2012).

    The score is the negative log of the relative frequency of the transaction's bin, summed over features.
    These values are collected into a small lookup map, with one entry per bin, that every task reads.
    """
    features_df = materialize(
        extract_features(add_account_history(bank.txns), bank.accounts).select(
            "tno", "acid", *ANOMALY_FEATURES
        )
    )
    max_bins = max(TXN_FEATURES[name].levels for name in ANOMALY_FEATURES)
    bin_key_exprs = [
        f"{index * max_bins} + {name}" for index, name in enumerate(ANOMALY_FEATURES)
    ]
    rarity_df = (
        features_df.selectExpr(f"explode(array({', '.join(bin_key_exprs)})) AS slot")
        .groupBy("slot")
        .count()
        .selectExpr(
            "slot",
            f"ln(sum(count) OVER (PARTITION BY slot div {max_bins}) / count) AS rarity",
        )
        .agg(expr("map_from_entries(collect_list(struct(slot, rarity)))"))
    )
    score_expr = " + ".join(f"rarity[{bin_key}]" for bin_key in bin_key_exprs)
    return features_df.withColumn("rarity", rarity_df.scalar()).select(
        "tno", "acid", *named_exprs(anomaly_score=score_expr)
    )

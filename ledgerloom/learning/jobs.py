"""Job entry points that run the models on a data directory. Extra options are forwarded to the model."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.learning import dormancy, forecast, fraud_model, segments
from ledgerloom.learning.scorecard import Scorecard
from ledgerloom.session import job
from ledgerloom.sources.locations import open_bank
from ledgerloom.sources.warehouse import Replace, Warehouse


@job
def fraud_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    score_from: str = fraud_model.SCORING_START_DATE,
    retrain: bool = True,
) -> DataFrame:
    """Train a fraud model on historical verdicts, save the model, scores and metrics, and return the scores.

    If `retrain` is false, score with the model that a previous run saved in `out_dir`.
    """
    warehouse = Warehouse(spark, out_dir)
    saved_model = (
        None
        if retrain
        else Scorecard.from_frame(warehouse.read(fraud_model.MODEL_TABLE))
    )
    warehouse.commit(
        fraud_model.classify_transactions(
            open_bank(spark, data_dir), score_from, saved_model
        )
    )
    return warehouse.read(fraud_model.SCORES_TABLE)


@job
def entry_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for every transaction from the rarity of its feature values."""
    return fraud_model.compute_anomaly_scores(open_bank(spark, data_dir))


@job
def learned_customer_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Cluster accounts by behaviour, write `account_segments` and `segment_profiles`, and return the former."""
    warehouse = Warehouse(spark, out_dir)
    segmented_df = segments.segment_accounts(open_bank(spark, data_dir), **options)
    profiles_df = segments.segment_profiles(segmented_df)
    warehouse.commit(
        [
            Replace("account_segments", segmented_df),
            Replace("segment_profiles", profiles_df),
        ]
    )
    return warehouse.read("account_segments")


@job
def predict_account_dormancy(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Predict which active accounts will become dormant, alongside the actual outcomes."""
    return dormancy.predict_dormancy(open_bank(spark, data_dir), **options)


@job
def branch_activity_forecast(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Forecast daily transaction counts per branch for the ledger's final weeks, alongside the actual counts."""
    return forecast.forecast_branch_activity(open_bank(spark, data_dir), **options)

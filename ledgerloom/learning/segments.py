"""Customer segmentation using k-means clustering instead of fixed thresholds."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerloom.functions import named_exprs
from ledgerloom.functions.money import SUM_DEPOSITS, SUM_WITHDRAWALS, cast_total
from ledgerloom.operators.lineage import materialize_measured
from ledgerloom.session import run_concurrently
from ledgerloom.sources.bank import Bank

SEGMENTATION_FEATURES = ("cbalance", "txn_count", "deposits", "withdrawals")


def segment_accounts(bank: Bank, segments: int = 5, starts: int = 2) -> DataFrame:
    """Return every account with its `SEGMENTATION_FEATURES` and a zero-based `segment`.

    The features span many orders of magnitude, so they are log-transformed and standardised;
    null and negative values count as 0. K-means runs `starts` times and the lowest-cost model is used.
    """
    log_exprs = [f"ln(1 + greatest({feature}, 0))" for feature in SEGMENTATION_FEATURES]
    accounts_df, stats = materialize_measured(
        _build_account_features(bank),
        means=f"array({', '.join(f'avg({log_expr})' for log_expr in log_exprs)})",
        deviations=f"array({', '.join(f'stddev_pop({log_expr})' for log_expr in log_exprs)})",
    )
    if not any(stats["deviations"]):
        return accounts_df.selectExpr("*", "0 AS segment")
    scaled_exprs = [
        f"({log_expr} - {mean!r}D) / {stddev or 1.0!r}D"
        for log_expr, mean, stddev in zip(
            log_exprs, stats["means"], stats["deviations"], strict=True
        )
    ]
    features_df = accounts_df.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(scaled_exprs)})"))
    )
    estimators = [
        KMeans(k=segments, seed=seed, tol=0.01, predictionCol="segment")
        for seed in range(starts)
    ]
    models = run_concurrently(
        bank.spark, lambda estimator: estimator.fit(features_df), estimators
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def segment_profiles(segmented_df: DataFrame) -> DataFrame:
    """Return the account count and approximate feature medians for each segment."""
    median_exprs = {
        f"median_{feature}": f"percentile_approx({feature}, 0.5)"
        for feature in SEGMENTATION_FEATURES
    }
    return segmented_df.groupBy("segment").agg(
        *named_exprs(accounts="count(*)", **median_exprs)
    )


def _build_account_features(bank: Bank) -> DataFrame:
    totals_df = bank.txns.groupBy("acid").agg(
        *named_exprs(entries="count(*)", paid_in=SUM_DEPOSITS, paid_out=SUM_WITHDRAWALS)
    )
    return bank.accounts.join(totals_df, "acid", "left").select(
        "acid",
        "cbalance",
        *named_exprs(
            txn_count="coalesce(entries, 0)",
            deposits=cast_total("coalesce(paid_in, 0)"),
            withdrawals=cast_total("coalesce(paid_out, 0)"),
        ),
    )

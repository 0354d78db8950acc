"""Tests for model quality on held-out data and for leakage of that data into training."""

from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest

from ledgerloom import Warehouse
from ledgerloom.learning import fraud_model, jobs
from tests.brute_force import roc_auc
from tests.builders import make_account, make_entry, read_rows, write_data_folder
from tests.comparing import query_duckdb, collect_sorted

SCORE_FROM = datetime.fromisoformat(fraud_model.SCORING_START_DATE)


def quality(data_dir: str, scores: dict) -> float:
    sql = "SELECT tno, arg_max(is_fraud, review_no) FROM fraud_reviews WHERE is_fraud IS NOT NULL GROUP BY tno"
    return roc_auc(
        [
            (scores[tno], label)
            for tno, label in query_duckdb(data_dir, sql)[1]
            if tno in scores
        ]
    )


def read_recent_txn_ids(data_dir: str) -> set[int]:
    return {
        row["tno"] for row in read_rows(data_dir, "txns") if row["dot"] >= SCORE_FROM
    }


def write_modified_copy(source_dir: str, target_dir, **overrides) -> str:
    tables = {
        name: read_rows(source_dir, name)
        for name in ("accounts", "txns", "fraud_reviews")
    }
    return write_data_folder(target_dir, **tables | overrides)


@pytest.fixture(scope="module")
def classified(spark, medium_dir, tmp_path_factory):
    out_dir = str(tmp_path_factory.mktemp("classifier"))
    return out_dir, dict(
        collect_sorted(
            jobs.fraud_classifier(spark, medium_dir, out_dir), "tno", "fraud_score"
        )
    )


def test_classifier_meets_holdout_auc_threshold_and_reports_metric(
    spark, medium_dir, classified
):
    out_dir, scores = classified
    assert scores.keys() == read_recent_txn_ids(medium_dir)
    assert all(0 <= score <= 1 for score in scores.values())
    assert quality(medium_dir, scores) >= 0.80
    metrics = (
        Warehouse(spark, out_dir, version=1)
        .read(fraud_model.MODEL_METRICS_TABLE)
        .first()
    )
    assert metrics.roc_auc == pytest.approx(quality(medium_dir, scores), abs=0.002)


def test_holdout_labels_do_not_affect_fraud_scores(
    spark, medium_dir, classified, tmp_path
):
    _, scores = classified
    flipped_reviews = [
        row | dict(is_fraud=not row["is_fraud"]) if row["tno"] in scores else row
        for row in read_rows(medium_dir, "fraud_reviews")
    ]
    rescored_df = jobs.fraud_classifier(
        spark, write_modified_copy(medium_dir, tmp_path, fraud_reviews=flipped_reviews)
    )
    assert dict(collect_sorted(rescored_df, "tno", "fraud_score")) == scores


def test_reuses_saved_model_when_retrain_is_disabled(
    spark, medium_dir, classified, tmp_path
):
    out_dir, scores = classified
    rescored_df = jobs.fraud_classifier(
        spark,
        write_modified_copy(medium_dir, tmp_path, fraud_reviews=[]),
        out_dir,
        retrain=False,
    )
    assert dict(collect_sorted(rescored_df, "tno", "fraud_score")) == scores


def test_single_class_training_data_yields_constant_scores(spark, small_dir, tmp_path):
    reviews = [
        row | dict(is_fraud=False) for row in read_rows(small_dir, "fraud_reviews")
    ]
    scores_df = jobs.fraud_classifier(
        spark, write_modified_copy(small_dir, tmp_path, fraud_reviews=reviews)
    )
    assert set(collect_sorted(scores_df, "fraud_score")) == {(0.5,)}


def test_anomaly_scores_detect_fraud_without_labels(spark, medium_dir, tmp_path):
    unlabeled_dir = write_modified_copy(medium_dir, tmp_path, fraud_reviews=[])
    scores = dict(
        collect_sorted(
            jobs.entry_anomaly_scores(spark, unlabeled_dir), "tno", "anomaly_score"
        )
    )
    assert quality(medium_dir, scores) >= 0.65


def test_all_edge_case_transactions_get_finite_anomaly_scores(spark, awkward_dir):
    scores = dict(
        collect_sorted(
            jobs.entry_anomaly_scores(spark, awkward_dir), "tno", "anomaly_score"
        )
    )
    assert scores.keys() == {row["tno"] for row in read_rows(awkward_dir, "txns")}
    assert np.isfinite(list(scores.values())).all()


def test_segments_have_low_within_cluster_variance_and_matching_profiles(
    spark, medium_dir, tmp_path
):
    rows = collect_sorted(
        jobs.learned_customer_segments(spark, medium_dir, str(tmp_path))
    )
    feature_sql = """SELECT acid, cbalance, count(tno), sum(if(txn_type = 'CD', txn_amount, 0)),
                        sum(if(txn_type = 'CW', txn_amount, 0))
                 FROM accounts LEFT JOIN txns USING (acid) GROUP BY ALL ORDER BY acid"""
    assert [row[:-1] for row in rows] == query_duckdb(medium_dir, feature_sql)[1]

    features = np.log1p(
        [[max(float(value or 0), 0) for value in row[1:-1]] for row in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row[-1] for row in rows])
    inertia = sum(
        features[segments == segment].var(axis=0).sum() * (segments == segment).sum()
        for segment in range(5)
    )
    assert set(segments) == set(range(5))
    assert inertia <= 0.35 * (features**2).sum()
    profiles_df = Warehouse(spark, str(tmp_path)).read("segment_profiles")
    assert dict(collect_sorted(profiles_df, "segment", "accounts")) == Counter(
        segments.tolist()
    )


@pytest.mark.parametrize("balances", [[7, 7, 7], [7, 7, 900, None, -1]])
def test_accounts_with_identical_features_share_a_segment(spark, tmp_path, balances):
    data_dir = write_data_folder(
        tmp_path, accounts=[make_account(*item) for item in enumerate(balances)]
    )
    assignments = collect_sorted(
        jobs.learned_customer_segments(spark, data_dir), "cbalance", "segment"
    )
    distinct_balances = {max(balance or 0, 0) for balance in balances}
    assert len(
        {(max(balance or 0, 0), segment) for balance, segment in assignments}
    ) == len(distinct_balances)


def test_dormancy_prediction_does_not_leak_future_data(spark, medium_dir, tmp_path):
    txns = read_rows(medium_dir, "txns")
    cutoff = max(row["dot"] for row in txns).date() - timedelta(days=180)
    active_before_cutoff = {
        row["acid"] for row in txns if 0 <= (cutoff - row["dot"].date()).days < 365
    }
    active_after_cutoff = {row["acid"] for row in txns if row["dot"].date() > cutoff}
    rows = collect_sorted(jobs.predict_account_dormancy(spark, medium_dir))
    assert [row[:2] for row in rows] == [
        (acid, acid not in active_after_cutoff) for acid in sorted(active_before_cutoff)
    ]
    assert roc_auc([(score, is_dormant) for _, is_dormant, score in rows]) >= 0.68

    modified_txns = [
        row | dict(acid=101) if row["dot"].date() > cutoff else row for row in txns
    ]
    rescored_df = jobs.predict_account_dormancy(
        spark, write_modified_copy(medium_dir, tmp_path, txns=modified_txns)
    )
    assert collect_sorted(rescored_df, "acid", "dormancy_score") == [
        (acid, score) for acid, _, score in rows
    ]


def test_forecast_beats_seasonal_naive_baseline(spark, medium_dir):
    daily_counts = Counter(
        (row["brid"], row["dot"].date()) for row in read_rows(medium_dir, "txns")
    )
    start = max(day for _, day in daily_counts) - timedelta(days=27)
    branch_days = [
        (row["brid"], start + timedelta(days=n))
        for row in read_rows(medium_dir, "branches")
        for n in range(28)
    ]
    rows = collect_sorted(jobs.branch_activity_forecast(spark, medium_dir))
    assert [row[:3] for row in rows] == sorted(
        (*key, daily_counts[key]) for key in branch_days
    )

    def predict_seasonal_naive(brid, day):
        return daily_counts[brid, start + timedelta(days=(day - start).days % 7 - 7)]

    squared_error = sum((actual - forecast) ** 2 for *_, actual, forecast in rows)
    assert squared_error < sum(
        (actual - predict_seasonal_naive(brid, day)) ** 2
        for brid, day, actual, _ in rows
    )
    assert min(forecast for *_, forecast in rows) >= 0


@pytest.mark.parametrize("days", [3, 60])
def test_forecast_is_exact_for_constant_activity_and_zero_without_history(
    spark, tmp_path, days
):
    txns = [
        make_entry(n, 1, "CD", 5, datetime(2024, 3, 1) + timedelta(days=n))
        for n in range(days)
    ]
    data_dir = write_data_folder(
        tmp_path, txns=[*txns, txns[-1] | dict(tno=999, brid="BR2")]
    )
    forecasts = collect_sorted(
        jobs.branch_activity_forecast(spark, data_dir), "brid", "forecast_count"
    )
    assert [forecast for _, forecast in forecasts] == pytest.approx(
        [int(days > 28)] * 28 + [0] * 28
    )

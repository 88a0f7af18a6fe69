"""Full-size runs of the training queries on the sample tables, validated by accuracy on held-out data."""

import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date, datetime

import pytest

from tests import brute_force
from tests.support import collect_by_key, collect_rows, read_table_rows
from tidegauge.operators import classifier
from tidegauge.queries import streams, training
from tidegauge.queries.catalog import LOAN_FEATURES

pytestmark = pytest.mark.slow

QUERIES = [
    training.retrain_on_drift,
    training.train_to_monitor,
    training.evaluate,
    training.train_and_score,
    training.score_requests,
    training.gradient_boosting,
    training.random_forest,
    training.early_stopping,
    training.cross_validation,
    training.feature_weights,
    training.retrain_recent_window,
    streams.scores,
]


def run_queries_concurrently(spark, tables):
    """Run the queries in a thread pool, since boosting on small tables is dominated by scheduler latency."""
    with ThreadPoolExecutor(6) as pool:
        return {query: pool.submit(query, spark, tables) for query in QUERIES}


@pytest.fixture(scope="module")
def results(spark, medium_tables):
    return run_queries_concurrently(spark, medium_tables)


@pytest.fixture(scope="module")
def loans(medium_tables):
    rows = read_table_rows(medium_tables, "loan_applications")
    return [
        row | {"label": label}
        for row in rows
        if (label := brute_force.label(row["loan_status"])) is not None
    ]


@pytest.fixture(scope="module")
def requests(medium_tables):
    labels = brute_force.get_latest_labels(
        read_table_rows(medium_tables, "loan_outcomes")
    )
    rows = read_table_rows(medium_tables, "inference_requests")
    return {
        row["request_id"]: row | {"label": labels.get(row["loan_id"])} for row in rows
    }


def compute_auc(rows):
    assert all(
        0 <= row["probability"] <= 1 and row["predicted"] == (row["probability"] >= 0.5)
        for row in rows
    )
    return brute_force.roc_auc([(row["label"], row["probability"]) for row in rows])


def assert_scores_every_request_well(scores, requests):
    scores = collect_by_key(scores, "request_id")
    assert scores.keys() == requests.keys()
    early_requests = [
        row | scores[key]
        for key, row in requests.items()
        if row["submitted_at"] < datetime(2025, 4, 1)
    ]
    assert compute_auc(early_requests) >= 0.75


def test_default_model(results, loans):
    scored = collect_by_key(results[training.train_and_score].result(), "loan_id")
    assert {key: row["label"] for key, row in scored.items()} == {
        loan["loan_id"]: loan["label"] for loan in loans
    }
    assert (
        0.75
        <= compute_auc([row for row in scored.values() if row["split"] == "test"])
        <= 0.97
    )


def test_evaluation(results, loans):
    (row,) = results[training.evaluate].result().collect()
    assert (
        row.tn + row.fp + row.fn + row.tp
        == row.test_rows
        == math.ceil(0.15 * len(loans))
    )
    assert row.f1 == pytest.approx(
        2 * row.precision * row.recall / (row.precision + row.recall)
    )
    assert row.is_valid and row.roc_auc >= 0.75
    assert row.baseline_rows == len(loans) - row.test_rows - math.ceil(
        3 * (len(loans) - row.test_rows) / 17
    )


def test_model_lifecycle(results, loans):
    (row,) = results[training.train_to_monitor].result().collect()
    assert row.train_rows + row.val_rows + row.test_rows == len(loans)
    assert row.is_valid
    assert (
        row.one_hot_columns
        <= row.num_drifted
        <= row.features_scored
        == 5 + row.one_hot_columns
    )


def test_batch_scoring(results, requests):
    scores_df = results[training.score_requests].result()
    assert scores_df.filter("p_reject != 1 - p_approve").isEmpty()
    assert_scores_every_request_well(
        scores_df.withColumnRenamed("p_approve", "probability"), requests
    )


def test_streaming_scoring(results, requests):
    assert_scores_every_request_well(results[streams.scores].result(), requests)


def test_gradient_boosting(results, medium_tables):
    scored = collect_by_key(
        results[training.gradient_boosting].result(), "application_id"
    )
    holdout = [
        row
        for row in read_table_rows(medium_tables, "credit_applications")
        if row["applied_on"] >= date(2024, 10, 1)
    ]
    assert scored.keys() == {
        row["application_id"] for row in holdout if row["loan_status"] in (0, 1)
    }
    assert 0.75 <= compute_auc(list(scored.values())) <= 0.98


def test_random_forest(results, loans):
    scored = collect_by_key(results[training.random_forest].result(), "loan_id")
    assert scored.keys() == {
        loan["loan_id"] for loan in loans if loan["applied_on"] >= date(2024, 11, 1)
    }
    assert 0.75 <= compute_auc(list(scored.values())) <= 0.97


def test_early_stopping(results, loans):
    curve = sorted(results[training.early_stopping].result().collect())
    best = min(curve, key=lambda step: step.val_loss)
    assert [step.round_no for step in curve] == list(
        range(1, min(100, best.round_no + 10) + 1)
    )
    assert [step for step in curve if step.is_best] == [best]

    by_period = brute_force.group_rows(
        [(loan["applied_on"] >= date(2024, 11, 1), loan["label"]) for loan in loans], 0
    )
    train_rate, val_rate = (
        sum(label for _, label in by_period[key]) / len(by_period[key])
        for key in (False, True)
    )
    assert best.val_loss < -val_rate * math.log(train_rate) - (1 - val_rate) * math.log(
        1 - train_rate
    )


def test_cross_validation(results, loans):
    rows = collect_rows(results[training.cross_validation].result())
    candidates = brute_force.group_rows(rows, "model_type", "max_depth")
    assert len(candidates) == 4
    best_auc = max(folds[0]["mean_auc"] for folds in candidates.values())
    assert best_auc >= 0.75
    for folds in candidates.values():
        assert sum(fold["fold_rows"] for fold in folds) == len(loans)
        for fold in folds:
            assert 0.30 <= fold["fold_rows"] / len(loans) <= 0.37
            assert fold["mean_auc"] == pytest.approx(
                sum(row["roc_auc"] for row in folds) / 3
            )
            assert fold["is_best"] == (fold["mean_auc"] == best_auc)


def test_feature_weights(results, loans):
    weights = collect_by_key(results[training.feature_weights].result(), "column_name")
    encoded = {
        f"{name}_{value}"
        for name in LOAN_FEATURES.categorical
        for value in brute_force.non_null_values(loans, name)
    }
    assert weights.keys() == encoded | set(LOAN_FEATURES.numeric)
    by_source = Counter()
    for row in weights.values():
        by_source[row["source_feature"]] += row["importance"]
    assert by_source.total() == pytest.approx(1)
    assert (
        min(by_source["credit_history"], by_source["loan_amount"]) > by_source["gender"]
    )


def test_retraining_recovers_from_policy_change(results, loans, requests):
    current, retrained = sorted(
        results[training.retrain_recent_window].result().collect()
    )
    monthly_counts = Counter(
        row["submitted_at"].month
        for row in requests.values()
        if row["label"] is not None
    )
    assert (current.train_rows, retrained.train_rows) == (
        len(loans),
        monthly_counts[4] + monthly_counts[5],
    )
    assert (
        current.test_rows
        == retrained.test_rows
        == monthly_counts[6] + monthly_counts[7]
    )
    assert retrained.is_valid and retrained.roc_auc > current.roc_auc


def test_monthly_retraining_accounts_for_every_request(results, medium_tables):
    months = sorted(results[training.retrain_on_drift].result().collect())
    assert sum(month.requests for month in months) == len(
        read_table_rows(medium_tables, "inference_requests")
    )
    for month, next_month in zip(months, months[1:]):
        assert next_month.model_version == month.model_version + month.promoted
        assert month.promoted == bool(
            month.drifted_features and month.candidate_auc >= 0.75
        )


def test_trains_on_edge_case_tables_and_scores_all_rows(spark, odd_tables, monkeypatch):
    """The edge-case tables have random labels, so three trees are as informative as a hundred."""
    build_estimator = classifier._estimator
    monkeypatch.setattr(
        classifier,
        "_estimator",
        lambda settings: build_estimator(replace(settings, n_estimators=3)),
    )
    results = {
        query: collect_rows(future.result())
        for query, future in run_queries_concurrently(spark, odd_tables).items()
    }
    assert all(results.values())

    batch_scores = {
        row["request_id"]: row["p_approve"] for row in results[training.score_requests]
    }
    assert batch_scores.keys() == {
        row["request_id"] for row in read_table_rows(odd_tables, "inference_requests")
    }
    assert (
        len(results[training.score_requests])
        == len(results[streams.scores])
        == len(batch_scores)
    )
    assert {
        row["request_id"]: row["probability"] for row in results[streams.scores]
    } == pytest.approx(batch_scores)
    for query in (
        training.train_and_score,
        training.gradient_boosting,
        training.random_forest,
    ):
        assert compute_auc(results[query]) is not None
    source_features = {
        row["source_feature"] for row in results[training.feature_weights]
    }
    assert source_features == set(LOAN_FEATURES.names) - {
        "credit_history",
        "dependents",
    }

"""Training, model selection, scoring and retraining for the loan approval and credit default models."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tidegauge import storage
from tidegauge.operators.classifier import ModelBundle
from tidegauge.operators.outcomes import as_decisions
from tidegauge.operators.quality import labelled_rows
from tidegauge.operators.reshape import local_table
from tidegauge.operators.splitting import TEST, TRAIN, VAL
from tidegauge.operators.tuning import cross_validate
from tidegauge.plans import lifecycle, retraining
from tidegauge.plans.evaluation import evaluate_model
from tidegauge.plans.ingest import ingest, read_splits, split_path
from tidegauge.plans.scoring import score_table
from tidegauge.plans.training import train
from tidegauge.queries.catalog import (
    CREDIT_FEATURES,
    CREDIT_HISTORY_FILTER,
    LOAN_FEATURES,
    LOAN_SETTINGS,
    path,
    requests,
    table,
)
from tidegauge.settings import GRADIENT_BOOSTING, RANDOM_FOREST, ModelSettings
from tidegauge.sources.artifacts import load_classifier, save_bundle
from tidegauge.sources.baselines import BASELINE_FILE
from tidegauge.workspace import materialize, scratch_dir

# Loans before this date are used for training; the rest form the holdout set.
LOAN_HISTORY_FILTER = "applied_on < DATE '2024-11-01'"
# Inclusive start dates of the training and test windows used when retraining on requests.
RECENT_FROM = "DATE '2025-04-01'"
TESTED_FROM = "DATE '2025-06-01'"


def train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on saved splits with default settings and early stopping, then score every split with the saved model."""
    model_dir = _ingest_and_train(spark, data_dir)
    scored_df = load_classifier(spark, model_dir).score(read_splits(spark, model_dir))
    return scored_df.selectExpr(
        "loan_id", "split", "loan_status AS label", "probability", "predicted"
    )


def evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a saved model on the test split and write its baseline if it meets the ROC-AUC threshold."""
    model_dir = _ingest_and_train(spark, data_dir)
    paths = (
        split_path(model_dir, TEST),
        split_path(model_dir, TRAIN),
        storage.join(model_dir, BASELINE_FILE),
    )
    schema = """test_rows bigint, tn bigint, fp bigint, fn bigint, tp bigint, accuracy double, precision double,
                recall double, f1 double, roc_auc double, is_valid boolean, baseline_rows bigint"""
    return local_table(
        spark, [evaluate_model(spark, model_dir, *paths, LOAN_SETTINGS)], schema
    )


def train_to_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, train, evaluate and log the baseline, then check the test split for drift against it."""
    output_dir = scratch_dir(spark, "lifecycle")
    summary = lifecycle.run_model_lifecycle(
        spark, path(data_dir, "loan_applications"), output_dir, LOAN_SETTINGS
    )
    schema = """train_rows bigint, val_rows bigint, test_rows bigint, roc_auc double, is_valid boolean,
                one_hot_columns int, features_scored int, num_drifted int"""
    return local_table(spark, [summary], schema)


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the deduplicated requests with a saved preprocessor and model, and write the scores."""
    id_cols = ["request_id", "loan_id"]
    model_dir = train_and_save_approval_model(spark, data_dir)
    output_dir = scratch_dir(spark, "scores")
    scored_df = score_table(
        spark, path(data_dir, "inference_requests"), model_dir, output_dir, id_cols
    )
    return scored_df.selectExpr(
        *id_cols, "probability AS p_approve", "1 - probability AS p_reject", "predicted"
    )


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees on historical credit data without early stopping and predict default on the holdout set."""
    spec = replace(
        CREDIT_FEATURES, categorical=("home_ownership", "loan_intent", "loan_grade")
    )
    credit_df = labelled_rows(
        table(spark, data_dir, "credit_applications"), spec.target
    )
    bundle = ModelBundle.fit(
        credit_df.filter(CREDIT_HISTORY_FILTER), spec, ModelSettings(GRADIENT_BOOSTING)
    )
    holdout_df = credit_df.filter(f"NOT {CREDIT_HISTORY_FILTER}").withColumnRenamed(
        spec.target, "label"
    )
    return bundle.score(holdout_df, ["application_id", "label"]).distinct()


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on historical loans and predict approval on the out-of-time holdout set."""
    train_df, holdout_df = _split_loans_by_period(spark, data_dir)
    bundle = ModelBundle.fit(train_df, LOAN_FEATURES, ModelSettings(RANDOM_FOREST))
    return bundle.score(
        holdout_df.withColumnRenamed("loan_status", "label"), ["loan_id", "label"]
    )


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with early stopping, save the model from the best boosting round and return the loss per round."""
    train_df, val_df = _split_loans_by_period(spark, data_dir)
    bundle = ModelBundle.fit(
        train_df, LOAN_FEATURES, ModelSettings(), validation=val_df
    )
    save_bundle(spark, bundle, scratch_dir(spark, "model"))
    loss_rows = [step._asdict() for step in bundle.classifier.loss_curve]
    return local_table(
        spark,
        loss_rows,
        "round_no int, train_loss double, val_loss double, is_best boolean",
    )


def cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare gradient boosting and random forests at two tree depths by three-fold cross-validated ROC-AUC."""
    candidates = [
        ModelSettings(model_type, n_estimators=20, max_depth=depth)
        for model_type in (GRADIENT_BOOSTING, RANDOM_FOREST)
        for depth in (3, 6)
    ]
    results_df = cross_validate(
        table(spark, data_dir, "loan_applications"), LOAN_FEATURES, candidates
    )
    return results_df.drop("n_estimators", "learning_rate")


def feature_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature importance of each preprocessed column for a model trained on all labelled loans."""
    bundle = ModelBundle.fit(
        table(spark, data_dir, "loan_applications"), LOAN_FEATURES, ModelSettings()
    )
    return local_table(
        spark,
        bundle.column_weights(),
        "column_name string, source_feature string, importance double",
    )


def retrain_recent_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on a recent two-month window of requests and compare with the previous model on later requests."""
    decisions_df = as_decisions(table(spark, data_dir, "loan_outcomes"))
    recent_requests_df = requests(spark, data_dir).filter(
        f"submitted_at >= {RECENT_FROM}"
    )
    labelled_df = materialize(
        retraining.join_request_labels(recent_requests_df, decisions_df, LOAN_FEATURES)
    )
    return retraining.retrain_and_compare(
        history=table(spark, data_dir, "loan_applications"),
        recent=labelled_df.filter(f"submitted_at < {TESTED_FROM}"),
        test=labelled_df.filter(f"submitted_at >= {TESTED_FROM}"),
        output_dir=scratch_dir(spark, "model"),
        settings=LOAN_SETTINGS,
    )


def retrain_on_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each month for drift, retrain when it is detected and return one row per month.

    Uses a random forest because its trees train in parallel in a few passes, which keeps monthly retraining cheap.
    """
    return retraining.retrain_on_drift(
        history=table(spark, data_dir, "loan_applications"),
        requests=requests(spark, data_dir),
        decisions=as_decisions(table(spark, data_dir, "loan_outcomes")),
        output_dir=scratch_dir(spark, "models"),
        settings=replace(LOAN_SETTINGS, model=ModelSettings(RANDOM_FOREST)),
    )


def train_and_save_approval_model(spark: SparkSession, data_dir: str) -> str:
    """Train on all labelled loans with default settings, save the model and preprocessor, and return the directory."""
    model_dir = scratch_dir(spark, "model")
    bundle = ModelBundle.fit(
        table(spark, data_dir, "loan_applications"), LOAN_FEATURES, ModelSettings()
    )
    save_bundle(spark, bundle, model_dir)
    return model_dir


def _ingest_and_train(spark: SparkSession, data_dir: str) -> str:
    model_dir = scratch_dir(spark, "model")
    ingest(spark, path(data_dir, "loan_applications"), model_dir, LOAN_SETTINGS)
    train(
        spark,
        split_path(model_dir, TRAIN),
        model_dir,
        LOAN_SETTINGS,
        split_path(model_dir, VAL),
    )
    return model_dir


def _split_loans_by_period(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    loans_df = labelled_rows(table(spark, data_dir, "loan_applications"), "loan_status")
    return loans_df.filter(LOAN_HISTORY_FILTER), loans_df.filter(
        f"NOT {LOAN_HISTORY_FILTER}"
    )

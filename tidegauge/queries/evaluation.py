"""Queries that evaluate the deployed models' logged predictions against final loan outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions.columns import period_start
from tidegauge.operators import evaluation
from tidegauge.operators.investigation import investigate
from tidegauge.operators.joins import lookup
from tidegauge.operators.outcomes import labelled_predictions
from tidegauge.queries.catalog import (
    BATCH_KEYS,
    LOAN_FEATURES,
    MODEL_KEYS,
    requests,
    table,
)
from tidegauge.queries.drift import build_batch_detector
from tidegauge.workspace import materialize


def decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each logged probability to a predicted label using its model's threshold."""
    predictions_df = (
        table(spark, data_dir, "prediction_log")
        .select("prediction_id", "model_id", "probability")
        .distinct()
    )
    decisions_df = evaluation.with_decisions(
        predictions_df, table(spark, data_dir, "model_registry")
    )
    return decisions_df.select("prediction_id", "model_id", "threshold", "predicted")


def prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted loan status with approval and rejection percentages."""
    return evaluation.prediction_table(
        _load_thresholded_predictions(spark, data_dir), ["prediction_id", "loan_id"]
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, accuracy, precision, recall and F1."""
    confusion_df = evaluation.confusion_matrix(
        _load_thresholded_predictions(spark, data_dir), MODEL_KEYS
    )
    return confusion_df.select(
        *MODEL_KEYS,
        F.expr("tn + fp + fn + tp AS n"),
        "tn",
        "fp",
        "fn",
        "tp",
        *evaluation.metrics(),
    )


def exact_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC-AUC over all its labelled predictions."""
    return evaluation.roc_auc(_load_labelled_predictions(spark, data_dir), MODEL_KEYS)


def weekly_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's weekly ROC-AUC to within 0.002 without ranking the scores."""
    predictions_df = _load_labelled_predictions(
        spark, data_dir, period_start("scored_at", "week").alias("week_start")
    )
    return evaluation.approximate_roc_auc(predictions_df, [*MODEL_KEYS, "week_start"])


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all registered models, including those with no predictions, against the production ROC-AUC threshold."""
    model_auc_df = table(spark, data_dir, "model_registry").join(
        exact_roc_auc(spark, data_dir), MODEL_KEYS, "left"
    )
    sample_size = F.expr("zeroifnull(positives + negatives) AS n")
    return model_auc_df.select(
        *MODEL_KEYS, sample_size, "roc_auc", evaluation.passes_gate()
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1 at every threshold, for threshold tuning after drift."""
    return evaluation.threshold_sweep(
        _load_labelled_predictions(spark, data_dir), MODEL_KEYS
    )


def metrics_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's monthly performance metrics to reveal concept drift that input features alone miss."""
    monthly_df = evaluation.quality_over_time(
        _load_thresholded_predictions(spark, data_dir, _scored_month()),
        MODEL_KEYS,
        "month_start",
    )
    return monthly_df.select(
        *MODEL_KEYS,
        "month_start",
        "n",
        "accuracy",
        "f1",
        "roc_auc",
        "first_auc",
        "below_gate",
    )


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics per categorical feature value to identify underperforming applicant segments."""
    features = LOAN_FEATURES.categorical
    predictions_df = _load_thresholded_predictions(spark, data_dir, "request_id")
    enriched_df = lookup(
        predictions_df,
        _load_request_columns(spark, data_dir, *features),
        ["request_id"],
        "inner",
    )
    return evaluation.quality_by_category(enriched_df, features, MODEL_KEYS)


def misclassified_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the loan amounts of false approvals and false rejections per model and month."""
    predictions_df = _load_thresholded_predictions(
        spark, data_dir, "request_id", _scored_month()
    )
    enriched_df = lookup(
        predictions_df,
        _load_request_columns(spark, data_dir, "loan_amount"),
        ["request_id"],
    )
    return evaluation.misclassified_amounts(
        enriched_df, "loan_amount", [*MODEL_KEYS, "month_start"]
    )


def compare_drift_to_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each drifted batch's estimated ROC-AUC drop with the measured batch-level and model-level ROC-AUC."""
    incidents_df = (
        build_batch_detector(spark, data_dir)
        .incidents(requests(spark, data_dir))
        .filter("has_drift")
    )
    estimated_drop_df = investigate(
        incidents_df, table(spark, data_dir, "model_registry")
    ).select(*BATCH_KEYS, "auc_drop")

    predictions_df = materialize(
        _load_labelled_predictions(spark, data_dir, "request_id").drop(
            "prediction_id", "loan_id"
        )
    )
    batch_predictions_df = lookup(
        predictions_df,
        _load_request_columns(spark, data_dir, *BATCH_KEYS),
        ["request_id", *MODEL_KEYS],
        "inner",
    )
    model_auc_df = evaluation.roc_auc(predictions_df, MODEL_KEYS).selectExpr(
        *MODEL_KEYS, "roc_auc AS model_auc"
    )
    comparison_df = lookup(
        lookup(
            estimated_drop_df,
            evaluation.roc_auc(batch_predictions_df, BATCH_KEYS),
            BATCH_KEYS,
        ),
        model_auc_df,
        MODEL_KEYS,
    )
    return comparison_df.selectExpr(
        *BATCH_KEYS,
        "auc_drop",
        "zeroifnull(positives + negatives) AS n",
        "roc_auc",
        "model_auc",
    )


def _scored_month() -> Column:
    return period_start("scored_at", "month").alias("month_start")


def _load_labelled_predictions(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    predictions_df, outcomes_df = (
        table(spark, data_dir, name) for name in ("prediction_log", "loan_outcomes")
    )
    return labelled_predictions(predictions_df, outcomes_df, [*MODEL_KEYS, *columns])


def _load_thresholded_predictions(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    return evaluation.with_decisions(
        _load_labelled_predictions(spark, data_dir, *columns),
        table(spark, data_dir, "model_registry"),
    )


def _load_request_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return requests(spark, data_dir).select("request_id", *columns).distinct()

"""Evaluate a saved model and log its baseline if it passes the quality gate."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions.columns import named
from tidegauge.operators.evaluation import evaluate, passes_gate
from tidegauge.operators.profiling import baseline_rows, infer_features
from tidegauge.operators.quality import require_labels, require_non_empty
from tidegauge.settings import FeatureSpec, Settings
from tidegauge.sources.artifacts import load_classifier
from tidegauge.sources.baselines import read_baseline, write_baseline
from tidegauge.sources.files import read_table

logger = logging.getLogger(__name__)


def log_baseline(
    spark: SparkSession, data_path: str, baseline_path: str, spec: FeatureSpec
) -> DataFrame:
    """Profile a table, save it as a baseline (as JSON if the path has that suffix), and return the reloaded baseline.

    If ``spec`` lists no features, every column except the target and the id is profiled according to its type.
    """
    df = read_table(spark, data_path)
    features = (
        spec.present_in(df.columns)
        if spec.names
        else infer_features(df, {spec.target, spec.id_column})
    )
    write_baseline(baseline_rows(df, features), baseline_path)
    return read_baseline(spark, baseline_path)


def evaluate_model(
    spark: SparkSession,
    model_dir: str,
    test_path: str,
    train_path: str,
    baseline_path: str,
    settings: Settings,
) -> dict:
    """Evaluate a saved model on preprocessed test data and apply the quality gate. All test labels must be valid.

    If the model passes, a baseline of its preprocessed training data is written; otherwise any existing baseline is
    left unchanged. Returns the metrics, ``is_valid`` and ``baseline_rows``, the written baseline's sample count.
    """
    classifier = load_classifier(spark, model_dir)
    test_df = require_labels(
        require_non_empty(read_table(spark, test_path), "test data"), classifier.target
    )
    scored_df = classifier.score(test_df).select(
        named(classifier.target).alias("label"), "probability", "predicted"
    )
    metrics_df = (
        evaluate(scored_df)
        .withColumnRenamed("n", "test_rows")
        .select("*", passes_gate(settings.min_roc_auc))
    )
    metrics = metrics_df.first().asDict()
    if not metrics["is_valid"]:
        logger.warning(
            "The model's ROC-AUC of %s is below the bar of %s",
            metrics["roc_auc"],
            settings.min_roc_auc,
        )
        return metrics | {"baseline_rows": None}
    baseline_spec = FeatureSpec(
        target=classifier.target, id_column=settings.features.id_column
    )
    baseline_df = log_baseline(spark, train_path, baseline_path, baseline_spec)
    return metrics | {
        "baseline_rows": baseline_df.select(F.max("num_samples")).first()[0]
    }

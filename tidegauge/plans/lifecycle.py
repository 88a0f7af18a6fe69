"""End-to-end model lifecycle job: ingest, train, evaluate, and run an initial drift check."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tidegauge import storage
from tidegauge.operators.splitting import SPLIT_COLUMN, TEST, TRAIN, VAL
from tidegauge.plans.evaluation import evaluate_model
from tidegauge.plans.ingest import ingest, split_path
from tidegauge.plans.monitoring import detect_drift
from tidegauge.plans.stages import StageTracker
from tidegauge.plans.training import train
from tidegauge.settings import FeatureSpec, Settings
from tidegauge.sources.artifacts import load_preprocessor
from tidegauge.sources.baselines import BASELINE_FILE


def run_model_lifecycle(
    spark: SparkSession, raw_path: str, output_dir: str, settings: Settings
) -> dict:
    """Train and evaluate a model, then check its test split for drift against its baseline. Returns a summary.

    Each stage reads the previous stage's output from ``output_dir``, and an interrupted run resumes after the last
    completed stage. If the model fails the quality gate, the baseline and the drift check are skipped.
    """
    train_path, val_path, test_path = (
        split_path(output_dir, split) for split in (TRAIN, VAL, TEST)
    )
    baseline_path = storage.join(output_dir, BASELINE_FILE)

    def prepare() -> dict:
        row_counts = dict(
            ingest(spark, raw_path, output_dir, settings)
            .groupBy(SPLIT_COLUMN)
            .count()
            .collect()
        )
        return {
            f"{split}_rows": row_counts.get(split, 0) for split in (TRAIN, VAL, TEST)
        }

    def fit() -> dict:
        return {
            "training_seconds": train(
                spark, train_path, output_dir, settings, val_path
            ).elapsed_seconds
        }

    def gate() -> dict:
        return evaluate_model(
            spark, output_dir, test_path, train_path, baseline_path, settings
        )

    def check() -> dict:
        all_features_settings = Settings(FeatureSpec(), drift=settings.drift)
        incident = detect_drift(
            spark, test_path, baseline_path, output_dir, all_features_settings
        ).first()
        return {
            "one_hot_columns": load_preprocessor(spark, output_dir).width,
            "features_scored": len(incident.drift_scores),
            "num_drifted": len(incident.drifted_features),
        }

    stages = StageTracker(spark, output_dir, [raw_path], settings)
    summary = stages.run(prepare) | stages.run(fit) | stages.run(gate)
    return summary | stages.run(check) if summary["is_valid"] else summary

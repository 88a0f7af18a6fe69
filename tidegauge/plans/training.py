"""Classifier training from saved data splits."""

from __future__ import annotations

import logging
import time
from typing import NamedTuple

from pyspark.sql import SparkSession

from tidegauge import storage
from tidegauge.operators.classifier import Classifier
from tidegauge.settings import Settings
from tidegauge.sources.artifacts import save_classifier
from tidegauge.sources.files import read_table

logger = logging.getLogger(__name__)


class TrainingRun(NamedTuple):
    """A trained classifier, its saved training metadata and the job duration."""

    classifier: Classifier
    record: dict
    elapsed_seconds: float


def train(
    spark: SparkSession,
    train_path: str,
    model_dir: str,
    settings: Settings,
    val_path: str | None = None,
) -> TrainingRun:
    """Fit a model on preprocessed CSV or Parquet data and save it with its training metadata.

    Validation data is optional; without it, early stopping is disabled and all boosted trees are kept.
    """
    start_time = time.perf_counter()
    spec = settings.features
    train_df = read_table(spark, train_path)
    val_df = (
        read_table(spark, val_path)
        if val_path and storage.exists(spark, val_path)
        else None
    )
    if val_path and val_df is None:
        logger.warning(
            "There is no validation data at %s, so training does not stop early",
            val_path,
        )
    classifier = Classifier.fit(
        train_df, spec.target, settings.model, val_df, exclude=[spec.id_column]
    )
    metadata = save_classifier(spark, classifier, model_dir)
    elapsed = time.perf_counter() - start_time
    logger.info(
        "Trained and saved %d trees in %.1f seconds", metadata["trees_kept"], elapsed
    )
    return TrainingRun(classifier, metadata, elapsed)

"""Save and load fitted preprocessors and classifiers.

Each artifact is a JSON metadata file plus data written by Spark. The JSON is written last and acts as a commit marker.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, fields

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tidegauge import storage
from tidegauge.errors import CorruptSourceError
from tidegauge.functions.one_hot import OneHotBlock
from tidegauge.operators.classifier import BoostingStep, Classifier, ModelBundle
from tidegauge.operators.preprocessing import CategoricalFit, NumericFit, Preprocessor
from tidegauge.operators.reshape import local_table
from tidegauge.settings import RANDOM_FOREST, ModelSettings
from tidegauge.sources.files import read_table, save_table

PREPROCESSOR_FILE = "preprocessor.json"
VOCABULARY_TABLE = "vocabulary"
TRAINING_RECORD_FILE = "training_record.json"
TREES_DIR = "trees"
FEATURE_IMPORTANCE_COLUMNS = ("feature_names", "feature_importances")


def save_preprocessor(
    spark: SparkSession, preprocessor: Preprocessor, artifact_dir: str
) -> None:
    """Save a fitted preprocessor. The ``vocabulary`` table stores the index and name of each one-hot column."""
    save_table(preprocessor.encoded_columns(spark), artifact_dir, VOCABULARY_TABLE)
    record = {
        "numeric": [asdict(fit) for fit in preprocessor.numeric],
        "categorical": [asdict(fit) for fit in preprocessor.categorical],
    }
    _write_json_record(spark, storage.join(artifact_dir, PREPROCESSOR_FILE), record)


def load_preprocessor(spark: SparkSession, artifact_dir: str) -> Preprocessor:
    """Load a saved preprocessor; raises ``FileNotFoundError`` or ``CorruptSourceError``."""
    with _open_json_record(
        spark, storage.join(artifact_dir, PREPROCESSOR_FILE), "fitted preprocessor"
    ) as record:
        numeric = tuple(NumericFit(**fit) for fit in record["numeric"])
        categorical = tuple(CategoricalFit(**fit) for fit in record["categorical"])
        if not (
            lookup_features := [
                fit.feature for fit in categorical if fit.categories is None
            ]
        ):
            return Preprocessor(numeric, categorical)
        vocabulary = spark.read.parquet(
            storage.join(artifact_dir, VOCABULARY_TABLE)
        ).filter(F.col("feature").isin(lookup_features))
        return Preprocessor(
            numeric, categorical, vocabulary.select("feature", "category", "position")
        )


def save_classifier(
    spark: SparkSession, classifier: Classifier, artifact_dir: str
) -> dict:
    """Save the model and its training metadata, and return the metadata."""
    model_path = storage.join(artifact_dir, TREES_DIR)
    with storage.replacing(spark, model_path) as target:
        classifier.model.save(target)
    record = asdict(classifier.settings) | {
        "target_column": classifier.target,
        "input_columns": list(classifier.inputs),
        "one_hot_blocks": [block._asdict() for block in classifier.blocks],
        "feature_names": list(classifier.feature_names),
        "feature_importances": classifier.importances(),
        "trees_kept": classifier.model.getNumTrees,
        "loss_curve": [step._asdict() for step in classifier.loss_curve],
        "model_path": model_path,
    }
    _write_json_record(spark, storage.join(artifact_dir, TRAINING_RECORD_FILE), record)
    return record


def load_classifier(spark: SparkSession, artifact_dir: str) -> Classifier:
    """Load a saved classifier; raises ``FileNotFoundError`` or ``CorruptSourceError``."""
    with _open_json_record(
        spark, storage.join(artifact_dir, TRAINING_RECORD_FILE), "trained model"
    ) as record:
        settings = ModelSettings(
            **{field.name: record[field.name] for field in fields(ModelSettings)}
        )
        model_class = (
            RandomForestClassificationModel
            if settings.model_type == RANDOM_FOREST
            else GBTClassificationModel
        )
        return Classifier(
            model_class.load(storage.join(artifact_dir, TREES_DIR)),
            settings,
            record["target_column"],
            tuple(record["input_columns"]),
            tuple(OneHotBlock(**block) for block in record["one_hot_blocks"]),
            tuple(record["feature_names"]),
            tuple(BoostingStep(**step) for step in record["loss_curve"]),
        )


def save_bundle(spark: SparkSession, bundle: ModelBundle, artifact_dir: str) -> None:
    """Save a preprocessor and its classifier to the same directory."""
    save_preprocessor(spark, bundle.preprocessor, artifact_dir)
    save_classifier(spark, bundle.classifier, artifact_dir)


def load_bundle(spark: SparkSession, artifact_dir: str) -> ModelBundle:
    """Load a preprocessor and its classifier from a directory."""
    return ModelBundle(
        load_preprocessor(spark, artifact_dir), load_classifier(spark, artifact_dir)
    )


def read_importances(
    spark: SparkSession, path: str, model_key: str = "model_id"
) -> DataFrame:
    """Read ``feature_names`` and ``feature_importances`` from a model registry table or a saved model directory.

    Raises ``FileNotFoundError`` if the path is missing, or ``ValueError`` unless the columns are a string array and a
    numeric array with one row per model.
    """
    record_path = storage.join(path, TRAINING_RECORD_FILE)
    if storage.exists(spark, record_path):
        with _open_json_record(spark, record_path, "trained model") as record:
            return local_table(
                spark,
                [dict(record)],
                "feature_names array<string>, feature_importances array<double>",
            )

    registry = read_table(spark, path, FEATURE_IMPORTANCE_COLUMNS)
    name_type, importance_type = (
        getattr(registry.schema[name].dataType, "elementType", None)
        for name in FEATURE_IMPORTANCE_COLUMNS
    )
    if not isinstance(name_type, StringType) or not isinstance(
        importance_type, NumericType
    ):
        raise CorruptSourceError(
            f"{path} has no lists of feature names and of numeric importances"
        )
    # Hash the arrays to force a full scan, so corrupt data fails here rather than partway through an investigation.
    try:
        model_hashes = registry.select(
            F.struct(*{model_key} & set(registry.columns)),
            F.hash(*FEATURE_IMPORTANCE_COLUMNS),
        ).collect()
    except (Py4JJavaError, PySparkException) as error:
        raise CorruptSourceError(f"{path} is damaged") from error
    if len(dict(model_hashes)) < len(model_hashes):
        raise CorruptSourceError(f"{path} has several rows for one model")
    return registry.withColumn(
        "feature_importances", F.col("feature_importances").cast("array<double>")
    )


def _write_json_record(spark: SparkSession, path: str, record: dict) -> None:
    storage.write_text(spark, path, json.dumps(record, indent=2, ensure_ascii=False))


@contextmanager
def _open_json_record(spark: SparkSession, path: str, what: str) -> Iterator[dict]:
    """Yield a parsed JSON record, re-raising errors from parsing or using it as ``CorruptSourceError``."""
    storage.require_exists(spark, path, what)
    try:
        yield json.loads(storage.read_text(spark, path))
    except (KeyError, TypeError, ValueError, Py4JJavaError, PySparkException) as error:
        raise CorruptSourceError(f"The {what} at {path} is damaged") from error

"""Hyperparameter tuning by cross-validated ROC-AUC."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.columns import named
from tidegauge.operators.classifier import Classifier
from tidegauge.operators.evaluation import roc_auc
from tidegauge.operators.preprocessing import Preprocessor
from tidegauge.operators.quality import labelled_rows
from tidegauge.operators.reshape import local_table
from tidegauge.operators.splitting import fold_number
from tidegauge.session import concurrently
from tidegauge.settings import FeatureSpec, ModelSettings
from tidegauge.workspace import materialize

RESULT_SCHEMA = """
    model_type string, max_depth int, n_estimators int, learning_rate double, fold int, fold_rows bigint,
    roc_auc double, mean_auc double, is_best boolean"""


def cross_validate(
    df: DataFrame,
    spec: FeatureSpec,
    candidates: Sequence[ModelSettings],
    folds: int = 3,
    seed: int = 42,
    parallelism: int = 6,
) -> DataFrame:
    """Cross-validate the candidates and return one row per candidate and validation fold.

    ``is_best`` marks the highest mean ROC-AUC, with ties broken by lower depth and then by model type name.

    Folds are assigned by id, so duplicate rows never leak between training and validation. Each fold's preprocessor is
    fitted on the other folds; all candidates share it and the preprocessed training rows.
    """
    spec = spec.present_in(df.columns)
    fold_key = (
        named(spec.id_column) if spec.id_column else F.struct(*map(named, spec.names))
    )
    folds_df = labelled_rows(df, spec.target).withColumn(
        "_fold", fold_number(fold_key, folds, seed)
    )
    fold_ids = range(1, folds + 1)

    def evaluate_candidate(
        classifier: Classifier, val_df: DataFrame, fold: int
    ) -> dict:
        metrics = roc_auc(
            classifier.score(val_df).withColumnRenamed(spec.target, "label")
        ).first()
        row_count = metrics.positives + metrics.negatives
        return vars(classifier.settings) | {
            "fold": fold,
            "fold_rows": row_count,
            **metrics.asDict(),
        }

    def run_fold(fold: int) -> list[dict]:
        is_val = F.col("_fold") == fold
        prepared_df = materialize(
            Preprocessor.fit(folds_df.filter(~is_val), spec).transform(
                folds_df, ["_fold", spec.target]
            )
        )
        models = Classifier.fit_each(
            prepared_df.filter(~is_val),
            spec.target,
            candidates,
            exclude=["_fold"],
            at_once=workers_per_fold,
        )
        return concurrently(
            spark,
            [
                partial(evaluate_candidate, model, prepared_df.filter(is_val), fold)
                for model in models
            ],
            workers_per_fold,
        )

    spark = df.sparkSession
    workers_per_fold = max(1, parallelism // folds)
    results_by_fold = concurrently(
        spark, [partial(run_fold, fold) for fold in fold_ids], parallelism
    )

    results_by_candidate = list(zip(*results_by_fold, strict=True))
    mean_aucs = [
        _mean([row["roc_auc"] for row in rows if row["roc_auc"] is not None])
        for rows in results_by_candidate
    ]
    sort_keys = [
        (-(auc or 0), candidate.max_depth, candidate.model_type)
        for auc, candidate in zip(mean_aucs, candidates, strict=True)
    ]
    best_index = sort_keys.index(min(sort_keys))
    records = [
        row | {"mean_auc": mean_aucs[index], "is_best": index == best_index}
        for index, rows in enumerate(results_by_candidate)
        for row in rows
    ]
    return local_table(spark, records, RESULT_SCHEMA)


def _mean(values: Sequence[float]) -> float | None:
    return sum(values) / len(values) if values else None

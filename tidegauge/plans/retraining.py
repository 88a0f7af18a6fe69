"""Model retraining on recent requests, either as a one-off comparison or triggered by monthly drift."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge import storage
from tidegauge.functions.columns import in_months, named, period_start
from tidegauge.operators.baseline import Baseline
from tidegauge.operators.categorical_drift import CategoricalCheck
from tidegauge.operators.classifier import ModelBundle
from tidegauge.operators.evaluation import passes_gate, roc_auc
from tidegauge.operators.outcomes import with_labels
from tidegauge.operators.profiling import baseline_rows
from tidegauge.operators.quality import labelled_rows
from tidegauge.operators.reshape import local_table, union_by_name
from tidegauge.operators.sample_drift import EmpiricalBins
from tidegauge.operators.splitting import TEST, hash_split
from tidegauge.session import concurrently
from tidegauge.settings import FeatureSpec, Settings
from tidegauge.sources.artifacts import save_bundle
from tidegauge.sources.baselines import BASELINE_FILE, read_baseline, write_baseline
from tidegauge.sources.files import save_table
from tidegauge.workspace import materialize

COMPARISON_SCHEMA = "candidate string, train_rows bigint, test_rows bigint, roc_auc double, is_valid boolean"
HISTORY_SCHEMA = """
    month_start date, requests bigint, model_version int, drifted_features array<string>, max_psi double,
    train_rows bigint, test_rows bigint, serving_auc double, candidate_auc double, promoted boolean"""


def join_request_labels(
    requests: DataFrame, decisions: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Return deduplicated requests that have a valid loan decision, with its label as the target column."""
    deduplicated_df = requests.select(
        "request_id", "loan_id", "submitted_at", *map(named, spec.names)
    ).distinct()
    return with_labels(deduplicated_df, decisions).withColumnRenamed(
        "label", spec.target
    )


def retrain_and_compare(
    history: DataFrame,
    recent: DataFrame,
    test: DataFrame,
    output_dir: str,
    settings: Settings,
) -> DataFrame:
    """Train a ``current`` model on ``history`` and a ``retrained`` model on ``recent``, and evaluate both on ``test``.

    The retrained model and its training baseline are saved only if it passes the validation gate.
    """

    def train_and_evaluate(candidate: str, df: DataFrame) -> dict:
        train_df = labelled_rows(df, settings.features.target)
        result = {
            "candidate": candidate,
            "train_rows": train_df.count(),
            "test_rows": test_count,
            "is_valid": False,
        }
        if result["train_rows"]:
            bundle = ModelBundle.fit(train_df, settings.features, settings.model)
            result |= _evaluate_model(bundle, test, settings)
            if candidate == "retrained" and result["is_valid"]:
                _save_model_and_baseline(
                    bundle, train_df, output_dir, settings.features
                )
        return result

    spark = test.sparkSession
    test_count = labelled_rows(test, settings.features.target).count()
    results = concurrently(
        spark,
        [
            partial(train_and_evaluate, "current", history),
            partial(train_and_evaluate, "retrained", recent),
        ],
    )
    return local_table(spark, results, COMPARISON_SCHEMA)


def retrain_on_drift(
    history: DataFrame,
    requests: DataFrame,
    decisions: DataFrame,
    output_dir: str,
    settings: Settings,
    window_months: int = 2,
) -> DataFrame:
    """Process requests month by month and retrain when they drift from the serving model's training data.

    When a month drifts, a candidate is trained on the trailing ``window_months``, using only decisions recorded by the
    end of that month. It is evaluated on a holdout set split by loan ID. If it passes the validation gate, it is saved
    as the next version and its training data becomes the baseline. Saves and returns one row per month.
    """
    spec = settings.features
    initial_model = ModelBundle.fit(history, spec, settings.model)
    deployment = _Deployment(
        1, initial_model, labelled_rows(history, spec.target), output_dir, spec
    )
    records = []
    for month, request_count in sorted(
        requests.groupBy(period_start("submitted_at", "month")).count().collect()
    ):
        psi_scores = deployment.psi_by_feature(
            _filter_trailing_months(requests, month, 1)
        )
        drifted_features = [
            name
            for name in spec.names
            if psi_scores.get(name, 0) > settings.drift.psi_threshold
        ]
        record = {
            "month_start": month,
            "requests": request_count,
            "model_version": deployment.version,
            "promoted": False,
        }
        record |= {
            "drifted_features": drifted_features,
            "max_psi": max(psi_scores.values(), default=None),
        }
        records.append(record)
        if not drifted_features:
            continue

        available_decisions_df = decisions.filter(
            F.col("recorded_at") < F.add_months(F.lit(month), 1)
        )
        recent_df = materialize(
            join_request_labels(
                _filter_trailing_months(requests, month, window_months),
                available_decisions_df,
                spec,
            )
        )
        is_holdout = hash_split(F.col("loan_id"), settings.split) == TEST
        train_df = recent_df.filter(~is_holdout)
        test_df = recent_df.filter(is_holdout)
        record |= {"train_rows": train_df.count(), "test_rows": test_df.count()}
        if record["train_rows"] and record["test_rows"]:
            candidate = ModelBundle.fit(train_df, spec, settings.model)
            evaluation = _evaluate_model(candidate, test_df, settings)
            record["serving_auc"] = _evaluate_model(
                deployment.bundle, test_df, settings
            )["roc_auc"]
            record |= {
                "candidate_auc": evaluation["roc_auc"],
                "promoted": evaluation["is_valid"],
            }
            if evaluation["is_valid"]:
                deployment = _Deployment(
                    deployment.version + 1, candidate, train_df, output_dir, spec
                )
    return save_table(
        local_table(requests.sparkSession, records, HISTORY_SCHEMA),
        output_dir,
        "history",
    )


class _Deployment:
    """A saved model version and the distribution of its training data.

    Numeric features use empirical bins because deciles would flag features with tied values as drifted every month.
    """

    def __init__(
        self,
        version: int,
        bundle: ModelBundle,
        train: DataFrame,
        output_dir: str,
        spec: FeatureSpec,
    ) -> None:
        self.version = version
        self.bundle = bundle
        spark = train.sparkSession
        version_dir = storage.join(output_dir, f"version={version}")
        baseline_path, self._bins = concurrently(
            spark,
            [
                partial(_save_model_and_baseline, bundle, train, version_dir, spec),
                partial(EmpiricalBins, train, spec.numeric),
            ],
        )
        baseline = Baseline.by_type(read_baseline(spark, baseline_path))
        self._categories = CategoricalCheck(
            baseline, spec.categorical, [], chi_square_test=False
        )

    def psi_by_feature(self, df: DataFrame) -> dict[str, float]:
        scores_df = union_by_name(
            [self._bins.scores(df), self._categories.scores(self._categories.count(df))]
        )
        return dict(scores_df.select("feature", "psi").collect())


def _filter_trailing_months(
    requests: DataFrame, end_month: date, num_months: int
) -> DataFrame:
    return requests.filter(
        in_months(
            "submitted_at", F.add_months(F.lit(end_month), 1 - num_months), num_months
        )
    )


def _evaluate_model(bundle: ModelBundle, test: DataFrame, settings: Settings) -> dict:
    target = settings.features.target
    scored_df = bundle.score(labelled_rows(test, target), [target]).withColumnRenamed(
        target, "label"
    )
    return (
        roc_auc(scored_df)
        .select("roc_auc", passes_gate(settings.min_roc_auc))
        .first()
        .asDict()
    )


def _save_model_and_baseline(
    bundle: ModelBundle, train: DataFrame, folder: str, spec: FeatureSpec
) -> str:
    """Save a model and the baseline of its raw training data, and return the baseline path."""
    baseline_path = storage.join(folder, BASELINE_FILE)
    save_bundle(train.sparkSession, bundle, folder)
    write_baseline(baseline_rows(train, spec), baseline_path)
    return baseline_path

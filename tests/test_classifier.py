import json
import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import collect_by_key
from tidegauge.errors import (
    CorruptSourceError,
    EmptyInputError,
    LabelError,
    SchemaError,
)
from tidegauge.operators.classifier import (
    Classifier,
    ModelBundle,
    _examples,
    find_early_stopping_point,
)
from tidegauge.operators.preprocessing import Preprocessor
from tidegauge.plans import lifecycle
from tidegauge.plans.evaluation import evaluate_model
from tidegauge.plans.ingest import split_path
from tidegauge.plans.scoring import score_table
from tidegauge.plans.training import train
from tidegauge.settings import MODEL_TYPES, FeatureSpec, ModelSettings, Settings
from tidegauge.sources.artifacts import load_bundle, load_classifier, save_bundle

SPEC = FeatureSpec(
    ["signal", "noise"], ["kind"], target="Status", id_column="id", unique_ids=True
)
SMALL_MODEL_SETTINGS = ModelSettings(n_estimators=4, max_depth=2)
SETTINGS = Settings(SPEC, model=SMALL_MODEL_SETTINGS)


def make_applicants(spark, start, end):
    """Generate applicants whose status is determined by ``signal``, with 10% label noise."""
    return spark.range(start, end).selectExpr(
        "id",
        "IF(id % 50 = 0, NULL, double(pmod(hash(id), 100))) AS signal",
        "double(pmod(hash(id, 1), 100)) AS noise",
        "elt(pmod(hash(id, 2), 3) + 1, 'a', 'A', NULL) AS kind",
        "IF((pmod(hash(id), 100) >= 50) = (pmod(hash(id, 3), 10) > 0), 'Y', 'N') AS Status",
    )


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """Run the model lifecycle and return the raw data path, model directory and run summary."""
    base_dir = tmp_path_factory.mktemp("lifecycle")
    make_applicants(spark, 0, 1000).write.parquet(str(base_dir / "raw"))
    paths = base_dir / "raw", base_dir / "model"
    return *paths, lifecycle.run_model_lifecycle(spark, *paths, SETTINGS)


@pytest.mark.parametrize("model_type", MODEL_TYPES)
def test_each_model_type_learns_signal_and_round_trips(spark, tmp_path, model_type):
    bundle = ModelBundle.fit(
        make_applicants(spark, 0, 1000),
        SPEC,
        replace(SMALL_MODEL_SETTINGS, model_type=model_type, threshold=0.8),
    )
    save_bundle(spark, bundle, tmp_path)
    test_df = make_applicants(spark, 1000, 1500).withColumn("kind", F.lit("unseen"))
    scored = collect_by_key(
        load_bundle(spark, tmp_path).score(test_df, ["id", "Status"]), "id"
    )

    assert scored == collect_by_key(bundle.score(test_df, ["id", "Status"]), "id")
    assert (
        brute_force.roc_auc(
            [(row["Status"] == "Y", row["probability"]) for row in scored.values()]
        )
        > 0.85
    )
    assert all(
        row["predicted"] == (row["probability"] >= 0.8) for row in scored.values()
    )
    importances = {
        row["column_name"]: row["importance"] for row in bundle.column_weights()
    }
    assert list(importances) == ["signal", "noise", "kind_A", "kind_a"]
    assert sum(importances.values()) == pytest.approx(1)
    assert importances["signal"] > 0.5


def test_model_is_independent_of_partitioning(spark):
    train_df = make_applicants(spark, 0, 600)
    settings = replace(SMALL_MODEL_SETTINGS, model_type="random_forest")
    first, second = (
        ModelBundle.fit(df, SPEC, settings).score(train_df, ["id"])
        for df in (train_df, train_df.repartition(3))
    )
    assert first.collect() == second.collect()


def test_random_forest_learns_label_rates_with_duplicates_balanced_across_partitions(
    spark,
):
    df = spark.range(100_000).selectExpr(
        "id % 2 AS x", "int(id div 2 % 10 < IF(id % 2 = 0, 3, 9)) AS y"
    )
    forest = Classifier.fit(
        df, "y", ModelSettings("random_forest", n_estimators=30, max_depth=1)
    )
    rates = dict(
        forest.score(spark.range(2).toDF("x")).select("x", "probability").collect()
    )
    assert rates == pytest.approx({0: 0.3, 1: 0.9}, abs=0.02)
    counts = [
        row[1]
        for row in _examples(df, ["x"], (), "y")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert (
        len(counts) == min(10, spark.sparkContext.defaultParallelism)
        and max(counts) - min(counts) <= 4
    )


@pytest.mark.parametrize(
    ("losses", "expected"),
    [
        ([3, 2, 1], (3, 3)),
        ([1, 1, 1, 0], (1, 3)),
        ([3, 4, 2, 2, 2, 1], (3, 5)),
        ([2, 1, 3], (2, 3)),
    ],
)
def test_early_stopping_patience_resets_only_on_strictly_lower_loss(losses, expected):
    assert find_early_stopping_point(losses, patience=2) == expected


def test_early_stopping_keeps_model_with_lowest_validation_loss(spark, tmp_path):
    val_df = make_applicants(spark, 1000, 1400)
    overfit_settings = ModelSettings(
        n_estimators=12, max_depth=4, learning_rate=0.5, patience=3
    )
    save_bundle(
        spark,
        ModelBundle.fit(make_applicants(spark, 0, 150), SPEC, overfit_settings, val_df),
        tmp_path,
    )
    bundle = load_bundle(spark, tmp_path)

    (best,) = [step for step in bundle.classifier.loss_curve if step.is_best]
    assert len(bundle.classifier.loss_curve) == best.round_no + 3 < 12
    assert bundle.classifier.model.getNumTrees == best.round_no
    scored = bundle.score(val_df, ["Status"]).collect()
    losses = [-math.log(p if status == "Y" else 1 - p) for status, p, _ in scored]
    assert sum(losses) / len(losses) == pytest.approx(best.val_loss)


@pytest.mark.parametrize("model_type", ["boosted_trees", "random_forest"])
def test_single_class_produces_valid_probabilities(spark, model_type):
    negatives_df = spark.range(20).selectExpr("id AS x", "0 AS y")
    classifier = Classifier.fit(
        negatives_df, "y", replace(SMALL_MODEL_SETTINGS, model_type=model_type)
    )
    assert all(
        0 <= row.probability < 0.5 for row in classifier.score(negatives_df).collect()
    )
    assert classifier.importances() == [0]


def test_fit_rejects_invalid_training_data(spark):
    with pytest.raises(EmptyInputError):
        Classifier.fit(
            spark.range(0).selectExpr("id AS x", "1 AS y"), "y", SMALL_MODEL_SETTINGS
        )
    with pytest.raises(SchemaError, match="no feature"):
        Classifier.fit(
            spark.range(5).selectExpr("id", "1 AS y"),
            "y",
            SMALL_MODEL_SETTINGS,
            exclude=["id"],
        )
    with pytest.raises(SchemaError, match="no column 'y'"):
        Classifier.fit(spark.range(5), "y", SMALL_MODEL_SETTINGS)
    with pytest.raises(SchemaError, match="not numeric"):
        Classifier.fit(make_applicants(spark, 0, 5), "Status", SMALL_MODEL_SETTINGS)


def test_training_reads_csv_resolves_target_case_insensitively_and_writes_record(
    spark, tmp_path
):
    make_applicants(spark, 0, 200).drop("kind").withColumnRenamed(
        "Status", "STATUS"
    ).toPandas().to_csv(tmp_path / "train.csv", index=False)
    run = train(
        spark,
        tmp_path / "train.csv",
        tmp_path / "model",
        SETTINGS,
        val_path=tmp_path / "absent.csv",
    )
    record = json.loads((tmp_path / "model" / "training_record.json").read_text())
    assert record == run.record
    assert run.elapsed_seconds > 0
    assert (
        record.items()
        >= {
            "model_type": "boosted_trees",
            "n_estimators": 4,
            "trees_kept": 4,
            "threshold": 0.5,
            "feature_names": ["signal", "noise"],
            "target_column": "STATUS",
            "model_path": str(tmp_path / "model" / "trees"),
        }.items()
    )


def test_lifecycle_saves_all_artifacts(built):
    _, model_dir, summary = built
    assert (summary["train_rows"], summary["val_rows"], summary["test_rows"]) == (
        700,
        150,
        150,
    )
    assert (summary["is_valid"], summary["baseline_rows"]) == (True, 700)
    assert (
        summary["one_hot_columns"],
        summary["features_scored"],
        summary["num_drifted"],
    ) == (2, 4, 2)
    expected = {
        "splits",
        "preprocessor.json",
        "trees",
        "training_record.json",
        "baseline.json",
        "incidents",
        "payloads",
    }
    assert expected <= {path.name for path in model_dir.iterdir()}


def test_interrupted_lifecycle_resumes_and_stops_at_failed_quality_gate(
    spark, built, tmp_path, monkeypatch
):
    strict_settings = replace(SETTINGS, min_roc_auc=0.999)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(lifecycle, "evaluate_model", lambda *_: 1 / 0)
        lifecycle.run_model_lifecycle(spark, built[0], tmp_path, strict_settings)

    monkeypatch.setattr(
        lifecycle, "ingest", lambda *_: pytest.fail("ingest had finished")
    )
    monkeypatch.setattr(
        lifecycle, "train", lambda *_: pytest.fail("training had finished")
    )
    summary = lifecycle.run_model_lifecycle(spark, built[0], tmp_path, strict_settings)
    assert (summary["train_rows"], summary["is_valid"], summary["roc_auc"]) == (
        700,
        False,
        built[2]["roc_auc"],
    )
    assert not {"baseline.json", "payloads"} & {
        path.name for path in tmp_path.iterdir()
    }


def test_failed_quality_gate_preserves_existing_baseline(spark, built, tmp_path):
    model_dir = built[1]
    baseline_path = tmp_path / "baseline.json"
    baseline_path.write_text("earlier")
    paths = split_path(model_dir, "test"), split_path(model_dir, "train"), baseline_path
    result = evaluate_model(
        spark, model_dir, *paths, replace(SETTINGS, min_roc_auc=0.999)
    )
    assert (result["is_valid"], result["baseline_rows"], baseline_path.read_text()) == (
        False,
        None,
        "earlier",
    )
    assert evaluate_model(
        spark, model_dir, *paths, replace(SETTINGS, min_roc_auc=result["roc_auc"])
    )["is_valid"]


def test_evaluation_rejects_missing_inputs_and_unknown_labels(spark, built, tmp_path):
    model_dir = built[1]
    common_args = (split_path(built[1], "train"), tmp_path / "baseline.json", SETTINGS)
    with pytest.raises(FileNotFoundError, match="trained model"):
        evaluate_model(spark, tmp_path, split_path(model_dir, "test"), *common_args)
    with pytest.raises(FileNotFoundError, match="No data"):
        evaluate_model(spark, model_dir, tmp_path / "test", *common_args)
    test_df = spark.read.parquet(split_path(model_dir, "test"))
    test_df.withColumn("Status", F.expr("IF(id % 7 = 0, 'maybe', 'Y')")).write.parquet(
        str(tmp_path / "test")
    )
    with pytest.raises(LabelError, match="maybe"):
        evaluate_model(spark, model_dir, tmp_path / "test", *common_args)


def test_scoring_rejects_mismatched_category_encoding(spark, built):
    remapped_df = make_applicants(spark, 0, 100).replace(
        {"a": "x", "A": "y"}, subset="kind"
    )
    encoded_df = Preprocessor.fit(remapped_df, SPEC).transform(remapped_df)
    with pytest.raises(SchemaError, match="other categories"):
        load_classifier(spark, built[1]).score(encoded_df)


def test_load_classifier_raises_when_trees_are_missing(spark, built, tmp_path):
    (tmp_path / "training_record.json").write_text(
        (built[1] / "training_record.json").read_text()
    )
    with pytest.raises(CorruptSourceError):
        load_classifier(spark, tmp_path)


def test_score_table_writes_one_score_per_id(spark, built, tmp_path):
    requests = make_applicants(spark, 0, 100).drop("Status")
    requests.union(requests).write.parquet(str(tmp_path / "requests"))
    requests.drop("noise").write.parquet(str(tmp_path / "narrow"))
    for _ in range(2):
        assert (
            len(
                collect_by_key(
                    score_table(
                        spark, tmp_path / "requests", built[1], tmp_path, ["id"]
                    ),
                    "id",
                )
            )
            == 100
        )
    with pytest.raises(SchemaError, match="noise"):
        score_table(spark, tmp_path / "narrow", built[1], tmp_path, ["id"])
    with pytest.raises(FileNotFoundError):
        score_table(spark, tmp_path / "requests", tmp_path, tmp_path, ["id"])

from dataclasses import replace
from itertools import pairwise
from unittest.mock import Mock, create_autospec

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import functions as F

from tidegauge.operators import boosting, classifier, tree_scores
from tidegauge.operators.classifier import Classifier, ModelBundle
from tidegauge.operators.preprocessing import Preprocessor
from tidegauge.operators.tuning import cross_validate
from tidegauge.plans import lifecycle, training
from tidegauge.plans.evaluation import evaluate_model
from tidegauge.plans.ingest import ingest, split_path
from tidegauge.plans.scoring import score_table
from tidegauge.settings import FeatureSpec, ModelSettings, Settings
from tidegauge.sources.artifacts import load_classifier, save_bundle, save_classifier

SPEC = FeatureSpec(["income", "term", "constant"], ["area", "branch"], target="label")
SETTINGS = ModelSettings(n_estimators=4, max_depth=3)
JOB_SETTINGS = Settings(
    FeatureSpec(["income"], ["area"], "label", "id"),
    model=ModelSettings(n_estimators=2, max_depth=2),
)


@pytest.fixture(scope="module")
def loans(spark):
    """Return preprocessed training data with nulls and skewed duplicates, and a holdout with an unseen category."""
    raw_df = spark.range(6000).selectExpr(
        "id", "IF(id % 3 = 0, id % 300, id) AS person"
    )
    raw_df = raw_df.selectExpr(
        "id",
        "IF(person % 40 = 1, NULL, double(pmod(hash(person), 1000))) AS income",
        "double(pmod(hash(person, 1), 5)) AS term",
        "1D AS constant",
        "elt(pmod(hash(person, 2), 4) + 1, 'city', 'town', 'village', NULL) AS area",
        "string(pmod(hash(person, 3), IF(id < 5000, 5, 6))) AS branch",
        """int(nvl(income, 0) + 70 * term + IF(area = 'town', 400, 0) - IF(branch = '3', 500, 0)
               > pmod(hash(person, 4), 1400)) AS label""",
    )
    preprocessor = Preprocessor.fit(raw_df.filter("id < 5000"), SPEC)
    return [
        preprocessor.transform(raw_df.filter(cond), ["id", "label"])
        for cond in ("id < 5000", "id >= 5000")
    ]


@pytest.fixture(scope="module")
def applicants(spark, tmp_path_factory):
    """Write 1,000 raw rows, labelled 1 where the area is "town", and return the Parquet path."""
    path = str(tmp_path_factory.mktemp("applicants") / "raw")
    columns = (
        "double(hash(id)) AS income",
        "elt(int(id % 3) + 1, 'city', 'town', 'village') AS area",
    )
    spark.range(1000).selectExpr(
        "id", *columns, "int(area = 'town') AS label"
    ).write.parquet(path)
    return path


@pytest.fixture(scope="module")
def splits(spark, applicants, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("splits")
    ingest(spark, applicants, output_dir, JOB_SETTINGS)
    return {name: split_path(output_dir, name) for name in ("train", "val", "test")}


@pytest.fixture
def only_binned(monkeypatch):
    """Force binned training regardless of table size, and fail if per-row training vectors are built."""
    monkeypatch.setattr(classifier, "MIN_BINNED_ROWS", 1)
    monkeypatch.setattr(
        classifier,
        "_examples",
        lambda *_: pytest.fail("a vector was made for every row"),
    )


@pytest.fixture
def grown(monkeypatch):
    """Spy on ``boosting._grow`` to track the trees grown during binned training."""
    monkeypatch.setattr(boosting, "_grow", Mock(wraps=boosting._grow))
    return boosting._grow


def forbid_row_by_row_scoring(monkeypatch):
    monkeypatch.setattr(
        GBTClassificationModel,
        "transform",
        lambda *_: pytest.fail("rows were scored one by one"),
    )


def fit_binned(monkeypatch, train_df, settings, val_df=None):
    with monkeypatch.context() as patch:
        patch.setattr(classifier, "MIN_BINNED_ROWS", 1)
        patch.setattr(boosting, "CHECKPOINT_TREES", 2)
        return Classifier.fit(train_df, "label", settings, val_df, exclude=["id"])


def probabilities(model, df):
    return dict(model.score(df).select("id", "probability").collect())


def test_large_table_uses_binned_boosting_on_all_rows(spark, monkeypatch):
    monkeypatch.setattr(
        GBTClassifier, "fit", lambda *_: pytest.fail("the rows were boosted one by one")
    )
    df = spark.range(120_000).selectExpr(
        "id", "double(hash(id)) AS x", "int(x > 0) AS label"
    )
    model = Classifier.fit(
        df, "label", replace(SETTINGS, n_estimators=1), exclude=["id"]
    )
    margin, label = (
        model.score(df)
        .selectExpr("avg(ln(probability / (1 - probability)) / 2)", "avg(label)")
        .first()
    )
    assert margin == pytest.approx(2 * label - 1, abs=1e-9)
    assert model.score(df).filter("predicted != label").count() < 120_000 / 32


@pytest.mark.parametrize(
    "parameters",
    [{}, {"maxBins": 300, "minInstancesPerNode": 400, "minInfoGain": 0.02}],
)
def test_binned_model_matches_mllib_after_save_and_load(
    spark, loans, monkeypatch, tmp_path, parameters
):
    (train_df, test_df), settings = loans, replace(
        SETTINGS, estimator_params=parameters
    )
    expected = Classifier.fit(train_df, "label", settings, exclude=["id"])
    save_classifier(spark, fit_binned(monkeypatch, train_df, settings), tmp_path)
    loaded = load_classifier(spark, tmp_path)
    assert probabilities(loaded, test_df) == pytest.approx(
        probabilities(expected, test_df), abs=1e-12
    )
    assert loaded.importances() == pytest.approx(expected.importances(), abs=1e-12)


def test_sampled_thresholds_are_independent_of_partitioning(spark, monkeypatch):
    train_df = spark.range(30_000).selectExpr(
        "id", "double(hash(id)) AS x", "int(x > hash(id, 1)) AS label"
    )
    settings = replace(SETTINGS, n_estimators=2)
    first, second = (
        fit_binned(monkeypatch, df, settings)
        for df in (train_df, train_df.repartition(3))
    )
    assert probabilities(first, train_df) == probabilities(second, train_df)


def test_single_class_produces_trees_without_splits(spark, monkeypatch):
    df = spark.range(500).selectExpr("id", "id AS x", "0 AS label")
    model = fit_binned(monkeypatch, df, SETTINGS)
    assert model.importances() == [0]
    assert all(
        0 < probability < 0.5 for probability in probabilities(model, df).values()
    )


def test_unsupported_estimator_params_fall_back_to_mllib(loans, monkeypatch):
    monkeypatch.setattr(
        boosting.BinnedRows,
        "fit",
        lambda *_: pytest.fail("subsampling would be ignored"),
    )
    settings = replace(
        SETTINGS, n_estimators=1, estimator_params={"subsamplingRate": 0.5}
    )
    assert fit_binned(monkeypatch, loans[0], settings).model.getSubsamplingRate() == 0.5


def test_split_thresholds_are_weighted_by_row_count():
    assert boosting._find_split_thresholds(
        np.arange(5.0), np.array([1, 1, 1, 1, 4]), max_bins=2
    ) == (3.5,)
    assert boosting._find_split_thresholds(
        np.array([2.0, 0, 2]), np.ones(3), max_bins=2
    ) == (1,)


def test_dense_scoring_avoids_json_and_matches_sparse_scoring(loans, monkeypatch):
    train_df, test_df = loans
    model = Classifier.fit(train_df, "label", SETTINGS, exclude=["id"])
    assert (
        "json"
        not in model.score(test_df)._jdf.queryExecution().analyzed().toString().lower()
    )
    dense_scores = probabilities(model, test_df)
    monkeypatch.setattr(classifier, "MAX_DENSE_WIDTH", 0)
    assert probabilities(model, test_df) == dense_scores


def test_training_vectors_per_partition_are_bounded(spark):
    num_rows = 150_000 * spark.sparkContext.defaultParallelism
    df = spark.range(num_rows).selectExpr("id % 10 AS x", "1 AS label")
    partition_counts = (
        classifier._examples(df, ["x"], (), "label")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_counts) == num_rows
    assert max(row["count"] for row in partition_counts) <= 100_000


def test_cross_validation_builds_vectors_once_per_fold(spark, monkeypatch):
    examples_spy = Mock(wraps=classifier._examples)
    monkeypatch.setattr(classifier, "_examples", examples_spy)
    df = spark.range(400).selectExpr(
        "id", "double(id % 4) AS x", "int(x IN (1, 2)) AS label"
    )
    candidates = [ModelSettings(n_estimators=1, max_depth=depth) for depth in (1, 2)]
    results = cross_validate(
        df, FeatureSpec(["x"], [], "label", "id"), candidates, folds=2
    ).collect()
    assert examples_spy.call_count == 2
    assert [(row.max_depth, row.fold) for row in results] == [
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 2),
    ]
    assert all(
        row.is_best == (row.roc_auc == 1) == (row.max_depth == 2) for row in results
    )


def test_score_table_uses_saved_binned_model(spark, applicants, only_binned, tmp_path):
    df = spark.read.parquet(applicants)
    bundle = ModelBundle.fit(df, JOB_SETTINGS.features, JOB_SETTINGS.model)
    save_bundle(spark, bundle, tmp_path)
    scores = score_table(spark, applicants, tmp_path, tmp_path, ["id"])
    assert sorted(scores.collect()) == sorted(bundle.score(df, ["id"]).collect())


def test_binned_early_stopping_and_loss_curve_match_mllib(loans, monkeypatch):
    (train_df, val_df), settings = loans, ModelSettings(
        n_estimators=5, max_depth=2, learning_rate=1.0, patience=2
    )
    expected = Classifier.fit(train_df, "label", settings, val_df, exclude=["id"])
    model = fit_binned(monkeypatch, train_df, settings, val_df)
    assert np.array(model.loss_curve) == pytest.approx(np.array(expected.loss_curve))
    assert model.model.getNumTrees == expected.model.getNumTrees < 5


def test_binned_category_importance_maps_to_its_one_hot_column(
    spark, applicants, only_binned
):
    bundle = ModelBundle.fit(
        spark.read.parquet(applicants), JOB_SETTINGS.features, JOB_SETTINGS.model
    )
    importances = {
        row["column_name"]: row["importance"] for row in bundle.column_weights()
    }
    assert importances == {
        "income": 0,
        "area_city": 0,
        "area_town": 1,
        "area_village": 0,
    }


def test_binned_model_passes_quality_gate_and_writes_baseline(
    spark, splits, only_binned, tmp_path
):
    training.train(spark, splits["train"], tmp_path, JOB_SETTINGS, splits["val"])
    result = evaluate_model(
        spark,
        tmp_path,
        splits["test"],
        splits["train"],
        tmp_path / "baseline.json",
        JOB_SETTINGS,
    )
    assert (result["test_rows"], result["roc_auc"], result["baseline_rows"]) == (
        150,
        1,
        700,
    )


def test_binned_training_record_includes_features_tree_count_and_loss_curve(
    spark, splits, only_binned, tmp_path
):
    record = training.train(
        spark, splits["train"], tmp_path, JOB_SETTINGS, splits["val"]
    ).record
    assert record["feature_names"] == [
        "income",
        "area_city",
        "area_town",
        "area_village",
    ]
    assert (
        record["trees_kept"],
        [step["is_best"] for step in record["loss_curve"]],
    ) == (2, [False, True])


def test_lifecycle_runs_with_binned_model(spark, applicants, only_binned, tmp_path):
    summary = lifecycle.run_model_lifecycle(spark, applicants, tmp_path, JOB_SETTINGS)
    assert (summary["train_rows"], summary["is_valid"], summary["features_scored"]) == (
        700,
        True,
        4,
    )


def test_task_count_above_core_count_rounds_up_to_multiple_of_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    assert classifier._num_tasks(spark.range(1), rows=1000, width=1) == 1
    assert (
        classifier._num_tasks(spark.range(1), rows=1000, width=1, at_least=cores + 1)
        == 2 * cores
    )


def test_binned_wide_table_uses_one_byte_per_value(spark):
    names = [f"x{i}" for i in range(30)]
    wide_df = spark.range(2000).selectExpr(
        *(f"hash(id, '{name}') AS {name}" for name in names), "id % 2 AS label"
    )
    rows = classifier._LabelledRows(wide_df, names, (), "label")
    chunks = boosting.BinnedRows.fit(
        *rows.columns(), GBTClassifier(), rows.count, tasks=3
    ).chunks.collect()
    assert sum(chunk["copies"].sum() for chunk in chunks) == 2000
    assert sum(chunk["bins"].nbytes for chunk in chunks) == 2000 * 30


def test_vectorized_scoring_matches_mllib_on_boundary_and_missing_values(
    loans, monkeypatch
):
    train_df, test_df = loans
    model = Classifier.fit(
        train_df, "label", ModelSettings(n_estimators=3), exclude=["id"]
    )
    trees = tree_scores.extract_small_trees(model.model)
    thresholds = [
        split.threshold for tree in trees for split in tree.splits if not split.index
    ]
    incomes = F.lit([*thresholds, None, float("nan"), float("inf"), float("-inf")])
    edge_case_income = F.get(incomes, (F.col("id") % F.size(incomes)).cast("int"))
    df = test_df.withColumn(
        "income",
        F.when(F.col("id") < 5500, edge_case_income).otherwise(F.col("income")),
    )
    with monkeypatch.context() as patch:
        patch.setattr(tree_scores, "MAX_LEAVES", 0)
        expected = probabilities(model, df)
    forbid_row_by_row_scoring(monkeypatch)
    monkeypatch.setattr(tree_scores, "TREES_AT_ONCE", 2)
    assert probabilities(model, df) == pytest.approx(expected, abs=1e-14)


@pytest.mark.parametrize("depth", [6, 7])
def test_scoring_reaches_every_leaf_of_full_tree(spark, depth):
    num_leaves = 2**depth
    bits = [f"getbit(id, {bit}) AS x{bit}" for bit in range(depth)]
    df = spark.range(num_leaves**2).selectExpr(
        "id", *bits, f"int(id div {num_leaves} < id % {num_leaves}) AS label"
    )
    model = Classifier.fit(
        df, "label", ModelSettings(n_estimators=1, max_depth=depth), exclude=["id"]
    )
    expected = {
        leaf: 1 / (1 + np.exp(2 - 4 * leaf / num_leaves)) for leaf in range(num_leaves)
    }
    assert probabilities(model, df.filter(f"id < {num_leaves}")) == pytest.approx(
        expected, abs=1e-14
    )


def test_random_forest_dense_scoring_avoids_json_and_matches_sparse_scoring(
    loans, monkeypatch
):
    train_df, test_df = loans
    model = Classifier.fit(
        train_df, "label", replace(SETTINGS, model_type="random_forest"), exclude=["id"]
    )
    assert (
        "json"
        not in model.score(test_df)._jdf.queryExecution().analyzed().toString().lower()
    )
    dense_scores = probabilities(model, test_df)
    monkeypatch.setattr(classifier, "MAX_DENSE_WIDTH", 0)
    assert probabilities(model, test_df) == dense_scores


@pytest.mark.parametrize("size", [2000, 20_000])
def test_binned_rows_are_deduplicated_with_counts_preserved(spark, size):
    df = spark.range(size).selectExpr(
        "double(hash(id)) AS x", "int(id % 4 = 0) AS label"
    )
    chunks = boosting.BinnedRows.fit(
        df, [boosting.Feature(0)], GBTClassifier(), size, tasks=2
    ).chunks.collect()
    signs, counts = (
        np.concatenate([chunk[name] for chunk in chunks])
        for name in ("signs", "copies")
    )
    assert (counts[signs == 1].sum(), counts[signs == -1].sum()) == (
        size / 4,
        size * 3 / 4,
    )
    assert len(counts) == 2 * GBTClassifier().getMaxBins()


def test_threshold_computation_uses_partial_aggregation_before_shuffle(
    spark, monkeypatch
):
    df = spark.range(40_000).selectExpr(
        "double(IF(id % 2 = 0, 0, id)) AS x", "1 AS label"
    )
    to_arrow = create_autospec(type(df).toArrow, side_effect=type(df).toArrow)
    monkeypatch.setattr(type(df), "toArrow", to_arrow)
    (feature,) = boosting.BinnedRows.fit(
        df, [boosting.Feature(0)], GBTClassifier(seed=1), 40_000, tasks=2
    ).features
    for call in to_arrow.call_args_list:
        plan_lines = (
            call.args[0]._jdf.queryExecution().executedPlan().toString().splitlines()
        )
        shuffle_inputs = [
            child
            for parent, child in pairwise(plan_lines)
            if "Exchange hashpartitioning" in parent
        ]
        assert shuffle_inputs and all(
            "partial_count" in child for child in shuffle_inputs
        )
    assert to_arrow.called and feature.thresholds[-1] == pytest.approx(
        40_000 * 15 / 16, rel=0.02
    )


def test_no_trees_are_grown_after_early_stopping(loans, monkeypatch, grown):
    (train_df, val_df), settings = loans, ModelSettings(
        n_estimators=12, max_depth=2, learning_rate=1.0, patience=1
    )
    expected = Classifier.fit(train_df, "label", settings, val_df, exclude=["id"])
    model = fit_binned(monkeypatch, train_df, settings, val_df)
    assert np.array(model.loss_curve) == pytest.approx(np.array(expected.loss_curve))
    assert grown.call_count == len(model.loss_curve) < 12


def test_evaluation_uses_vectorized_scoring(spark, splits, monkeypatch, tmp_path):
    training.train(spark, splits["train"], tmp_path, JOB_SETTINGS)
    forbid_row_by_row_scoring(monkeypatch)
    result = evaluate_model(
        spark,
        tmp_path,
        splits["test"],
        splits["train"],
        tmp_path / "baseline.json",
        JOB_SETTINGS,
    )
    assert [result[name] for name in ("tn", "fp", "fn", "tp", "roc_auc")] == [
        100,
        0,
        0,
        50,
        1,
    ]


def test_training_from_saved_splits_stops_early(
    spark, splits, only_binned, grown, tmp_path
):
    flipped_val_path = str(tmp_path / "val")
    spark.read.parquet(splits["val"]).withColumn(
        "label", 1 - F.col("label")
    ).write.parquet(flipped_val_path)
    settings = replace(
        JOB_SETTINGS, model=ModelSettings(n_estimators=8, max_depth=1, patience=2)
    )
    record = training.train(
        spark, splits["train"], tmp_path, settings, flipped_val_path
    ).record
    assert (record["trees_kept"], len(record["loss_curve"]), grown.call_count) == (
        1,
        3,
        3,
    )


def test_lifecycle_uses_deduplicated_bins_and_vectorized_scoring(
    spark, applicants, only_binned, grown, monkeypatch, tmp_path
):
    forbid_row_by_row_scoring(monkeypatch)
    summary = lifecycle.run_model_lifecycle(spark, applicants, tmp_path, JOB_SETTINGS)
    counts = np.concatenate(
        [chunk["copies"] for chunk in grown.call_args_list[0].args[0].collect()]
    )
    assert (counts.sum(), summary["train_rows"], summary["roc_auc"]) == (700, 700, 1)
    assert len(counts) <= 3 * GBTClassifier().getMaxBins()


def test_category_names_are_pruned_from_boosting_plan(loans):
    train_df, inputs = loans[0], ["income", "one_hot"]
    boosting_df, _ = classifier._LabelledRows(
        train_df, inputs, classifier._input_blocks(train_df, inputs), "label"
    ).columns()
    assert "concat(area_" in train_df._jdf.queryExecution().optimizedPlan().toString()
    assert (
        "concat(area_"
        not in boosting_df._jdf.queryExecution().optimizedPlan().toString()
    )


@pytest.mark.parametrize(
    ("sizes", "passes"), [([32, 32, 2, 10, 13, 1, 9], 2), ([20_000, 3, 300], 2)]
)
def test_histograms_compute_per_feature_sums_in_shared_passes(
    monkeypatch, sizes, passes
):
    rng = np.random.default_rng(1)
    offsets = np.cumsum([0, *sizes]).tolist()
    bins = np.array(
        [rng.integers(size, size=500) for size in sizes], np.min_scalar_type(max(sizes))
    )
    chunk = {
        "bins": bins,
        "signs": rng.choice([-1, 1], 500),
        "copies": rng.integers(1, 9, 500),
    }
    expected = np.zeros((2, 3, offsets[-1]))
    for row, sign, count in zip(bins.T, chunk["signs"], chunk["copies"], strict=True):
        expected[
            int(row[0] < sizes[0] // 2), :, offsets[:-1] + row
        ] += count * sign ** np.arange(3)
    root = boosting.Node(np.zeros(3), 1, low=sizes[0] // 2, high=sizes[0] - 1)
    tree = boosting.Tree(
        [root, boosting.Node(np.zeros(3), 1), boosting.Node(np.zeros(3), 2)], 1
    )
    with monkeypatch.context() as patch:
        patch.setattr(np, "add", Mock(wraps=np.add))
        patch.setattr(np, "bincount", Mock(wraps=np.bincount))
        (sums,) = boosting._histograms(tree.routes(), [2, 1], offsets, [chunk])
        call_count = np.add.at.call_count + np.bincount.call_count
    assert np.array_equal(sums, expected)
    assert call_count == 3 * passes


@pytest.mark.parametrize("depth", [0, 7, 8])
def test_leaf_indices_for_small_and_large_trees(depth):
    row_ids = np.arange(2**depth)
    num_splits = 2**depth - 1
    bins = np.array(
        [row_ids >> bit & 1 for bit in reversed(range(depth + 1))], np.uint8
    )
    nodes = [
        boosting.Node(np.zeros(3), 2 * i + 1, (i + 1).bit_length(), 1, 1)
        for i in range(num_splits)
    ]
    nodes += [boosting.Node(np.zeros(3), num_splits + i) for i in row_ids]
    assert np.array_equal(
        boosting._leaf_indices(boosting.Tree(nodes, depth).routes(), bins),
        num_splits + row_ids,
    )


def test_binned_task_count_is_independent_of_category_count(spark, loans):
    train_df = loans[0]
    inputs = ["income", "one_hot"]
    cores = spark.sparkContext.defaultParallelism
    rows = classifier._LabelledRows(
        train_df, inputs, classifier._input_blocks(train_df, inputs), "label"
    )
    rows.count = cores * classifier.MAX_VALUES_PER_TASK // len(rows.columns()[1])
    assert rows.tasks == cores
    rows.count *= 2
    assert rows.tasks == 2 * cores

"""Test the physical plan properties that let queries scale to large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_same_rows, collect_rows
from tidegauge.operators import detection, joins, splitting
from tidegauge.operators.baseline import Baseline
from tidegauge.operators.categorical_drift import CategoricalCheck
from tidegauge.operators.evaluation import quality_by_category
from tidegauge.operators.numeric_drift import NumericCheck
from tidegauge.operators.outcomes import with_labels
from tidegauge.operators.percentiles import summarize
from tidegauge.operators.preprocessing import Preprocessor
from tidegauge.operators.reshape import numeric_values
from tidegauge.queries import drift, evaluation, incidents, loading, profiles
from tidegauge.queries.catalog import requests
from tidegauge.settings import FeatureSpec, SplitSettings
from tidegauge.workspace import materialize


def executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "query",
    [
        loading.typed_rows,
        profiles.by_batch,
        drift.by_sliding_week,
        drift.full_sample_ks,
        drift.unseen_categories,
        evaluation.metrics_by_segment,
        evaluation.threshold_sweep,
        incidents.feature_history,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_avoids_cross_joins_single_partitions_and_python_udfs(
    spark, small_tables, query
):
    plan = executed_plan(query(spark, small_tables))
    assert not re.search("CartesianProduct|NestedLoopJoin|SinglePartition|Python", plan)


def test_category_profile_uses_single_scan_with_column_pruning(
    spark, small_tables, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>",
        executed_plan(profiles.categories(spark, small_tables)),
    )
    assert (
        read_schema
        == "home_ownership:string,employer_name:string,loan_intent:string,loan_grade:string"
    )


def test_incident_detection_scans_input_once_per_count_aggregation(
    spark, small_tables, configure, monkeypatch
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plans = []
    monkeypatch.setattr(
        detection,
        "materialize",
        lambda df: plans.append(executed_plan(df)) or materialize(df),
    )
    plans.append(
        executed_plan(
            drift.build_batch_detector(spark, small_tables).incidents(
                requests(spark, small_tables)
            )
        )
    )
    assert [
        len(re.findall("FileScan.*inference_requests", plan)) for plan in plans
    ] == [3, 0]


def shuffle_row_counts(df):
    """Execute the query and return the number of rows written by each shuffle."""
    df.collect()
    row_counts = []
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            row_counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        stack += [node.plan()] if node.nodeName().endswith("QueryStage") else children
    return row_counts


@pytest.mark.parametrize(
    ("probability", "most"),
    [("id / 20000", 20_000), ("IF(id < 1000, id / 1000, 0.5D)", 2000)],
)
def test_shuffle_row_count_does_not_grow_with_features_or_duplicates(
    spark, probability, most
):
    features = {name: f"string(id % 3) AS {name}" for name in "abcdef"}
    columns = (
        f"{probability} AS probability",
        "int(id % 2) AS label",
        "1 AS predicted",
        *features.values(),
    )
    scored_df = spark.range(0, 20_000, numPartitions=4).selectExpr(*columns)
    assert (
        max(shuffle_row_counts(quality_by_category(scored_df, list(features)))) <= most
    )


@pytest.mark.parametrize("strata", [2, splitting.COUNTED_STRATA + 1])
def test_train_rows_are_not_recounted_after_splitting(spark, strata):
    split_df, train_size = splitting.splits_and_train_size(
        spark.range(1001), SplitSettings(), F.col("id") % strata, ["id"]
    )
    train_df = split_df.filter("split = 'train'")
    assert (
        summarize(train_df, ["id"], [50], row_count=train_size).first().n == train_size
    )
    fail_on_read_df = train_df.filter("raise_error('The rows were read') IS NULL")
    assert (
        "percentiles"
        in summarize(fail_on_read_df, ["id"], [50], row_count=train_size).columns
    )


def test_unpivots_all_columns_of_wide_table(spark):
    columns = [f"x{i}" for i in range(200)]
    wide_df = spark.range(1).selectExpr(
        *(f"{i} AS {name}" for i, name in enumerate(columns))
    )
    assert dict(numeric_values(wide_df, columns).collect()) == {
        name: i for i, name in enumerate(columns)
    }


@pytest.fixture
def shuffled_joins(configure):
    """Disable automatic broadcast joins and lower the AQE skew threshold and target partition size to 10 KB."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )


def test_hot_model_id_triggers_skew_join_when_baselines_cannot_be_broadcast(
    spark, shuffled_joins, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    skewed_df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS model_id", "hash(id) AS x"
    )
    check = NumericCheck(
        Baseline.fit(skewed_df, FeatureSpec(["x"]), ["model_id"]), ["x"], ["model_id"]
    )
    assert "skew=true" in executed_plan(check.count(skewed_df).groupBy().sum("n"))


def test_hot_loan_id_triggers_skew_join_when_joining_labels(spark, shuffled_joins):
    predictions_df = spark.range(90_000).selectExpr(
        "hash(id) AS payload", "string(IF(id % 3 = 0, 0, id)) AS loan_id"
    )
    outcomes_df = spark.range(90_000).selectExpr(
        "string(id) loan_id", "0 recorded_at", "id outcome_id", "1 label"
    )
    assert "skew=true" in executed_plan(
        with_labels(predictions_df, outcomes_df).groupBy("label").sum("payload")
    )


def test_large_batch_aggregates_to_bounded_number_of_bins(spark):
    df = spark.range(200_000).select(F.randn(1).alias("x"))
    check = NumericCheck(Baseline.fit(df, FeatureSpec(["x"])), ["x"], keys=[])
    assert check.count(df).count() <= 2 * 101 + 1


def test_each_unseen_category_contributes_to_psi_at_high_cardinality(spark):
    baseline = Baseline.fit(
        spark.sql("SELECT 'known' AS name"), FeatureSpec(categorical=["name"])
    )
    check = CategoricalCheck(baseline, ["name"], keys=[])
    score = check.scores(
        check.count(spark.range(100_000).selectExpr("string(id) AS name"))
    ).first()
    assert (score.n, score.dof, score.top_category) == (100_000, 1, "0")
    assert score.psi == pytest.approx(
        brute_force.psi([(0, 1), *[(1e-5, 1e-4)] * 100_000])
    )


@pytest.mark.parametrize("keys", [[], ["batch"]])
def test_sparse_one_hot_features_are_counted_without_densifying(spark, keys):
    # The one-hot names for a='b_0' and a_b='0' collide. Rows with id >= 300 lack one category and add an unseen one.
    columns = (
        "concat('b_', id % 9 + id div 300) AS a",
        "string(id % 2) AS a_b",
        "'same' AS c",
    )
    raw_df = spark.range(600).selectExpr(
        "id", "nullif(id % 3, 0) AS batch", "double(id % 50) AS x", *columns
    )
    preprocessor = Preprocessor.fit(
        raw_df.filter("id < 300"), FeatureSpec(["x"], ["a", "a_b", "c"])
    )
    sparse_df = materialize(
        preprocessor.transform(raw_df.filter("id >= 300"), ["batch"])
    )
    one_hot_names = [*(f"a_b_{i}" for i in range(8)), "a_absent", "c_same"]
    indicators = [
        f"double(array_contains(one_hot.name, '{name}') <=> true) AS {name}"
        for name in one_hot_names
    ]
    dense_df = materialize(sparse_df.selectExpr("batch", "x", *indicators))
    check = NumericCheck(
        Baseline.fit(dense_df, FeatureSpec(["x", *one_hot_names])),
        ["x", *one_hot_names],
        keys,
    )
    assert_same_rows(check.count(sparse_df), collect_rows(check.count(dense_df)))
    assert check.count(sparse_df.filter("x IS NULL")).isEmpty()
    assert "array_contains" not in executed_plan(check.count(sparse_df))

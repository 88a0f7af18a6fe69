"""Build MLlib tree ensembles via the model persistence format, which later Spark versions can still read."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import SparkSession

from tidegauge import storage
from tidegauge.workspace import scratch_dir

FORMAT_VERSION = "4.1.0"
TREE_SCHEMA = "treeID int, metadata string, weights double"
NODE_SCHEMA = """
    treeID int,
    nodeData struct<
        id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
        leftChild: int, rightChild: int,
        split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


class TreeNode(NamedTuple):
    """A regression tree node with the count, sum and sum of squares of its targets. Defaults describe a leaf node."""

    moments: list[float]
    gain: float = -1.0
    left: int = -1
    right: int = -1
    feature: int = -1
    threshold: float | None = None


def build_gbt_model(
    spark: SparkSession,
    estimator: GBTClassifier,
    trees: Sequence[Sequence[TreeNode]],
    weights: Sequence[float],
    num_features: int,
) -> GBTClassificationModel:
    """Build a GBT model with the estimator's parameters. Each tree must list parent nodes before their children."""

    def build_metadata(class_name: str, params: dict, **extra_fields: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "timestamp": 0,
            "sparkVersion": FORMAT_VERSION,
        }
        return json.dumps(
            header
            | {
                "uid": estimator.uid,
                "paramMap": params,
                "defaultParamMap": {},
                **extra_fields,
            }
        )

    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    model_metadata = build_metadata(
        "classification.GBTClassificationModel",
        params,
        numFeatures=num_features,
        numTrees=len(trees),
    )
    tree_metadata = build_metadata("regression.DecisionTreeRegressionModel", {})
    tree_rows = [
        (tree_id, tree_metadata, float(weight))
        for tree_id, weight in enumerate(weights)
    ]
    node_rows = [
        (tree_id, _to_node_row(*indexed_node))
        for tree_id, tree in enumerate(trees)
        for indexed_node in enumerate(tree)
    ]

    model_dir = scratch_dir(spark, "ensemble")
    storage.write_text(
        spark, storage.join(model_dir, "metadata", "part-00000"), model_metadata
    )
    storage.delete_on_exit(spark, model_dir)
    for name, rows, schema in (
        ("treesMetadata", tree_rows, TREE_SCHEMA),
        ("data", node_rows, NODE_SCHEMA),
    ):
        spark.createDataFrame(
            spark.sparkContext.parallelize(rows, 1), schema
        ).write.parquet(storage.join(model_dir, name))
    return GBTClassificationModel.load(model_dir)


def _to_node_row(node_id: int, node: TreeNode) -> tuple:
    count, total, sum_squares = node.moments
    variance = max(0.0, (sum_squares - total * total / count) / count)
    split = node.feature, [] if node.threshold is None else [node.threshold], -1
    return (
        node_id,
        total / count,
        variance,
        node.moments,
        round(count),
        node.gain,
        node.left,
        node.right,
        split,
    )

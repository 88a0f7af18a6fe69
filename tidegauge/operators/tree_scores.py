"""Vectorized batch scoring of boosted trees, avoiding per-row feature vectors and tree traversal.

Each tree's leaves are encoded left to right as a bitmask. A split that sends a value right clears the bits of its left
subtree, and a row's exit leaf is the lowest bit that remains set. Scoring a row therefore takes one lookup per feature.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidegauge.operators.boosting import Feature

MAX_LEAVES = 64
# Batch sizes are chosen so that the bitmasks fit in the CPU cache.
TREES_AT_ONCE = 128
ROWS_PER_BATCH = 128

# The model's debug string lists nodes in preorder, with numbers at full precision.
NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


class Split(NamedTuple):
    """A tree split: a value above ``threshold`` at ``index`` of the feature vector clears the ``left_leaves`` bits."""

    index: int
    threshold: float
    left_leaves: int


class SmallTree(NamedTuple):
    """A tree's splits and weighted leaf predictions."""

    splits: list[Split]
    leaves: list[float]


def extract_small_trees(model: Model) -> list[SmallTree]:
    """Extract the trees of a boosted model, or return an empty list if the model or any tree is unsupported."""
    if (
        not isinstance(model, GBTClassificationModel)
        or model.totalNumNodes >= 2 * MAX_LEAVES * model.getNumTrees
    ):
        return []
    nodes = NODE_PATTERN.findall(model.toDebugString)[::-1]
    if len(nodes) != model.totalNumNodes:
        return []

    def parse_subtree(tree: SmallTree, weight: float) -> SmallTree:
        (index, threshold, prediction), first_leaf = nodes.pop(), len(tree.leaves)
        if prediction:
            tree.leaves.append(float(prediction) * weight)
            return tree
        parse_subtree(tree, weight)
        tree.splits.append(
            Split(
                int(index),
                float(threshold),
                (1 << len(tree.leaves)) - (1 << first_leaf),
            )
        )
        return parse_subtree(tree, weight)

    trees = [parse_subtree(SmallTree([], []), weight) for weight in model.treeWeights]
    return trees if all(len(tree.leaves) <= MAX_LEAVES for tree in trees) else []


def probability(
    trees: Sequence[SmallTree],
    feature_cols: Sequence[Column],
    features: Sequence[Feature],
) -> Column:
    """Return the probability of class 1, given a non-null number or category index for each of the ``features``."""
    tree_batches = [
        _build_lookup_tables(trees[i : i + TREES_AT_ONCE], features)
        for i in range(0, len(trees), TREES_AT_ONCE)
    ]
    used_features = sorted(
        {feature_idx for lookups, _ in tree_batches for feature_idx in lookups}
    )

    @F.arrow_udf("double")
    def margin(*arrays: pa.Array) -> pa.Array:
        columns = dict(zip(used_features, map(np.asarray, arrays), strict=True))
        margins = np.zeros(len(arrays[0]))
        for lookups, leaves in tree_batches:
            binned_features = [
                (table, edges.searchsorted(columns[i]))
                for i, (edges, table) in lookups.items()
            ]
            tree_offsets = np.arange(0, leaves.size, leaves.shape[1])
            for start in range(0, len(margins), ROWS_PER_BATCH):
                row_slice = slice(start, start + ROWS_PER_BATCH)
                masks = (
                    table.take(bins[row_slice], axis=0)
                    for table, bins in binned_features
                )
                reachable = next(masks)
                for mask in masks:
                    reachable &= mask
                # Isolate the lowest set bit and read its index from its float64 exponent.
                exit_leaves = (
                    (reachable & -reachable).astype(float).view(np.int64) >> 52
                ) - 1023
                margins[row_slice] += leaves.take(tree_offsets + exit_leaves).sum(
                    axis=1
                )
        return pa.array(margins)

    return 1 / (
        1
        + F.exp(
            -2 * margin(*(feature_cols[feature_idx] for feature_idx in used_features))
        )
    )


def _build_lookup_tables(
    trees: Sequence[SmallTree], features: Sequence[Feature]
) -> tuple[dict[int, tuple], np.ndarray]:
    """Return each used feature's bin edges and reachable-leaf bitmasks per bin and tree, plus the leaf predictions."""
    feature_offsets = [feature.index for feature in features]
    splits_by_feature = defaultdict(list)
    for tree_idx, tree in enumerate(trees):
        for split in tree.splits:
            splits_by_feature[bisect_right(feature_offsets, split.index) - 1].append(
                (tree_idx, split)
            )
    lookups = {}
    for feature_idx, feature_splits in (splits_by_feature or {0: []}).items():
        offset, categories, _ = features[feature_idx]
        if categories:
            edges = np.unique(
                [
                    split.index - offset - delta
                    for _, split in feature_splits
                    for delta in (0, 1)
                ]
            )
        else:
            edges = np.unique([split.threshold for _, split in feature_splits])
        upper_bounds = np.append(edges, np.inf)
        table = np.full((len(upper_bounds), len(trees)), ~np.uint64(0))
        for tree_idx, split in feature_splits:
            bin_values = (
                upper_bounds == split.index - offset if categories else upper_bounds
            )
            table[~(bin_values <= split.threshold), tree_idx] &= ~np.uint64(
                split.left_leaves
            )
        lookups[feature_idx] = edges, table
    return lookups, np.array(
        [np.pad(tree.leaves, (0, MAX_LEAVES - len(tree.leaves))) for tree in trees]
    )

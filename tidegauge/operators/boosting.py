"""Histogram-based gradient boosting for large tables that follows MLlib's algorithm and produces an MLlib model.

MLlib keeps several objects per row and scans every feature of every row at each tree level. Here rows are binned once,
deduplicated by bins and label with a count, and cached as arrays of about a byte per feature. Each level is one Spark
job that aggregates histograms for only the smaller child of each split; the sibling's histogram is derived by
subtraction from the parent's. Ties in gain go to the first split.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Generator, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, islice, pairwise
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.sources.ensembles import TreeNode, build_gbt_model

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The MLlib parameters that this implementation supports.
PARAMETERS = frozenset(
    {"maxDepth", "maxBins", "minInfoGain", "minInstancesPerNode", "seed"}
)
# As in MLlib, split thresholds are computed from a sample of about this many rows. Trees are trained on all rows.
THRESHOLD_SAMPLE_ROWS = 10_000
# Sized so that a chunk's arrays fit in the CPU cache.
CHUNK_ROWS = 50_000
# The RDD lineage grows with every tree, so checkpoint at this interval to truncate it.
CHECKPOINT_TREES = 25
# Above this total size, histograms are merged on the executors before they are collected.
MAX_COLLECTED_BYTES = 64 << 20
# Adjacent features share a joint histogram as long as it has at most this many cells across all requested leaves.
MAX_JOINT_CELLS = 1 << 14
# Up to this many nodes, a node index fits in a byte, and whole-column comparisons are faster than per-row lookups.
MAX_BYTE_NODES = 256
# Relative tolerance within which gains are treated as tied, to allow for rounding error.
TIE_TOLERANCE = 1e-9

# Data shipped with every task uses built-in types, which serialize much faster than this module's classes.
# A batch of rows: per-feature ``bins``, labels as ``signs``, duplicate counts as ``copies``, raw scores as ``margins``.
# When evaluating loss, ``totals`` holds the row count followed by the summed loss after each newly applied tree.
Chunk = dict[str, np.ndarray]
# A tree's depth and an array of its nodes' ``left``, ``feature``, ``low`` and ``high``.
Routes = tuple[int, np.ndarray]


class Feature(NamedTuple):
    """A numeric feature at vector position ``index``, or a one-hot block of size ``categories`` that starts there."""

    index: int
    categories: int = 0
    thresholds: tuple[float, ...] = ()

    @property
    def bins(self) -> int:
        """The number of bins. The last bin holds values above all thresholds, or unseen categories."""
        return (self.categories or len(self.thresholds)) + 1


@dataclass
class Node:
    """A tree node whose ``moments`` are the count, sum and sum of squares of its residuals.

    Rows whose ``feature`` bin is between ``low`` and ``high`` inclusive go to node ``left + 1``, others to ``left``.
    For a leaf, ``left`` is the node's own index.
    """

    moments: np.ndarray
    left: int
    feature: int = 0
    low: int = 1
    high: int = 0
    gain: float = 0.0


class Tree(NamedTuple):
    """A regression tree's nodes in level order, with its depth and its weight in the ensemble."""

    nodes: list[Node]
    depth: int
    weight: float = 1.0

    def routes(self) -> Routes:
        """Return the depth and split arrays that tasks need to route each row to its leaf."""
        return (
            self.depth,
            np.array(
                [(node.left, node.feature, node.low, node.high) for node in self.nodes]
            ).T.copy(),
        )

    def step(self) -> Callable[[Chunk], Chunk]:
        """Return a function that adds this tree's weighted predictions to a chunk's margins."""
        values = np.array([node.moments[1] / node.moments[0] for node in self.nodes])
        return partial(_update_margins, self.routes(), values * self.weight)


@dataclass(frozen=True)
class BinnedRows:
    """Binned, labelled rows stored in chunks, built from a DataFrame of feature columns followed by the label."""

    features: tuple[Feature, ...]
    chunks: RDD

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[Feature],
        estimator: GBTClassifier,
        rows: int,
        tasks: int,
    ) -> BinnedRows:
        """Compute split thresholds and bin all rows. The result is independent of input partitioning and order."""
        max_bins = estimator.getMaxBins()
        sample = _sample_rows(
            df,
            min(1.0, max(THRESHOLD_SAMPLE_ROWS, max_bins**2) / rows),
            estimator.getSeed(),
        )
        weights = sample["count"].to_numpy()
        fitted_features = tuple(
            (
                feat
                if feat.categories
                else feat._replace(
                    thresholds=_find_split_thresholds(
                        values.to_numpy(), weights, max_bins
                    )
                )
            )
            for feat, values in zip(features, sample.columns, strict=False)
        )
        return cls(fitted_features, _build_chunks(df, fitted_features, tasks))

    def alike(self, df: DataFrame, tasks: int) -> BinnedRows:
        """Bin another DataFrame using the already fitted thresholds."""
        return BinnedRows(self.features, _build_chunks(df, self.features, tasks))

    def boost(self, estimator: GBTClassifier) -> Generator[Tree, None, None]:
        """Lazily fit and yield trees: the first to the labels, later ones to the gradient of the logistic loss."""
        trees = []
        cached = [
            self.chunks.map(lambda chunk: chunk).persist(
                StorageLevel.MEMORY_AND_DISK_DESER
            )
        ]
        try:
            for iteration in range(estimator.getMaxIter()):
                if trees:
                    cached.append(
                        cached[-1]
                        .map(trees[-1].step())
                        .persist(StorageLevel.MEMORY_AND_DISK_DESER)
                    )
                    if iteration % CHECKPOINT_TREES == 0:
                        cached[-1].checkpoint()
                tree = _grow(cached[-1], self.features, estimator)
                trees.append(
                    tree._replace(weight=estimator.getStepSize()) if trees else tree
                )
                if len(cached) > 1:
                    cached.pop(0).unpersist()
                yield trees[-1]
        finally:
            for chunks in cached:
                chunks.unpersist()

    def losses(self, trees: Sequence[Tree]) -> list[float]:
        """Compute the mean log loss after each tree in a single pass."""
        return _mean_losses(_with_totals(self.chunks, trees))

    def validate(
        self, tree_iter: Iterator[Tree], patience: int
    ) -> tuple[list[Tree], list[float]]:
        """Consume trees until the loss on these rows has not improved for ``patience`` rounds; return trees and losses.

        Each pass evaluates as many trees as it would take to trigger early stopping.
        """
        trees = []
        losses = []
        best_round = 1
        cached = [self.chunks]
        try:
            while new_trees := list(
                islice(tree_iter, best_round + max(patience, 0) - len(trees))
            ):
                trees += new_trees
                cached.append(
                    _with_totals(cached[-1], new_trees).persist(
                        StorageLevel.MEMORY_AND_DISK_DESER
                    )
                )
                if len(trees) % CHECKPOINT_TREES < len(new_trees):
                    cached[-1].checkpoint()
                losses += _mean_losses(cached[-1])
                cached.pop(0).unpersist()
                best_round = losses.index(min(losses)) + 1
        finally:
            for chunks in cached:
                chunks.unpersist()
        return trees, losses

    def model(
        self, spark: SparkSession, trees: Sequence[Tree], estimator: GBTClassifier
    ) -> GBTClassificationModel:
        """Convert the trees to an MLlib model, mapping splits on bins back to splits on feature values."""

        def to_tree_node(node_id: int, node: Node) -> TreeNode:
            if node.left == node_id:
                return TreeNode(node.moments.tolist())
            index, categories, thresholds = self.features[node.feature]
            split = (
                (index + node.low, 0.5)
                if categories
                else (index, thresholds[node.low - 1])
            )
            return TreeNode(
                node.moments.tolist(), node.gain, node.left, node.left + 1, *split
            )

        tree_nodes = [
            [to_tree_node(*item) for item in enumerate(tree.nodes)] for tree in trees
        ]
        num_features = sum(feature.categories or 1 for feature in self.features)
        return build_gbt_model(
            spark, estimator, tree_nodes, [tree.weight for tree in trees], num_features
        )


def _sample_rows(df: DataFrame, share: float, seed: int) -> pa.Table:
    """Sample roughly the fraction ``share`` of the rows, returned as distinct rows with a ``count``.

    Sampling is hash-based, so only the hashes are shuffled to select rows. Casting to single precision drops the
    low-order bits, which feature scaling can perturb.
    """
    names = [f"_{i}" for i in range(len(df.columns))]
    row_hash = F.xxhash64(F.lit(seed), *(F.col(name).cast("float") for name in names))
    uniform = F.pmod(F.xxhash64("content"), F.lit(1 << 30)) / (1 << 30)
    hashed_df = df.toDF(*names).withColumn("content", row_hash)
    draws = F.floor(F.col("count") * share + uniform)
    hashes = (
        hashed_df.groupBy("content")
        .count()
        .filter(draws > 0)
        .select("content")
        .toArrow()
    )
    sampled_df = hashed_df.join(
        F.broadcast(df.sparkSession.createDataFrame(hashes)), "content", "left_semi"
    )
    return (
        sampled_df.groupBy(*names, "content")
        .count()
        .withColumn("count", draws)
        .filter("count > 0")
        .toArrow()
    )


def _find_split_thresholds(
    sample: np.ndarray, weights: np.ndarray, max_bins: int
) -> tuple[float, ...]:
    """Return midpoints between adjacent values: all if they fit in ``max_bins``, else those nearest the quantiles."""
    values, inverse = np.unique(sample, return_inverse=True)
    midpoints = [(low + high) / 2 for low, high in pairwise(values.tolist())]
    if len(values) <= max_bins:
        return tuple(midpoints)
    thresholds, stride = [], weights.sum() / max_bins
    for midpoint, (rank, next_rank) in zip(
        midpoints, pairwise(np.bincount(inverse, weights).cumsum()), strict=True
    ):
        target_rank = stride * (len(thresholds) + 1)
        if abs(rank - target_rank) < abs(next_rank - target_rank):
            thresholds.append(midpoint)
    return tuple(thresholds)


def _build_chunks(df: DataFrame, features: Sequence[Feature], tasks: int) -> RDD:
    """Bin the rows, deduplicate them with a count and pack them into chunks.

    The grouping key ``cell`` encodes a row's bins and label as bytes, since training uses nothing else from the row.
    """
    dtype = np.min_scalar_type(max(feature.bins for feature in features))
    width = len(features) + 1

    def bin_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, labels = (column.to_numpy() for column in batch.columns)
            cells = np.empty((len(batch), width), dtype)
            for i, (feature, values) in enumerate(zip(features, columns, strict=True)):
                cells[:, i] = (
                    values
                    if feature.categories
                    else np.searchsorted(feature.thresholds, values)
                )
            cells[:, -1] = labels
            keys = pa.Array.from_buffers(
                pa.binary(width * dtype.itemsize),
                len(batch),
                [None, pa.py_buffer(cells)],
            )
            yield pa.record_batch({"cell": keys.cast(pa.binary())})

    def serialize_chunk(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        keys, counts = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        cells = np.frombuffer(b"".join(keys), dtype).reshape(-1, width).T
        bins = cells[:-1].copy()
        signs = 2 * cells[-1].astype(np.int8) - 1
        counts = counts.astype(np.min_scalar_type(counts.max()))
        return pa.record_batch(
            {
                "chunk": [
                    cloudpickle.dumps({"bins": bins, "signs": signs, "copies": counts})
                ]
            }
        )

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            pending.append(batch)
            if sum(map(len, pending)) >= CHUNK_ROWS:
                yield serialize_chunk(pending)
                pending = []
        if any(map(len, pending)):
            yield serialize_chunk(pending)

    counts_df = (
        df.toDF(*map(str, range(width)))
        .mapInArrow(bin_batches, "cell binary")
        .groupBy("cell")
        .count()
    )
    sorted_df = counts_df.repartition(tasks, F.xxhash64("cell")).sortWithinPartitions(
        "cell"
    )
    return sorted_df.mapInArrow(chunk_batches, "chunk binary").rdd.map(
        lambda row: cloudpickle.loads(row.chunk)
    )


def _grow(chunks: RDD, features: Sequence[Feature], estimator: GBTClassifier) -> Tree:
    """Fit one tree to the residuals, level by level."""
    starts = list(accumulate((feature.bins for feature in features), initial=0))

    def aggregate_histograms(tree: Tree, wanted: list[int]) -> np.ndarray:
        partials = chunks.mapPartitions(
            partial(_histograms, tree.routes(), wanted, starts)
        )
        fits_on_driver = (
            chunks.getNumPartitions() * len(wanted) * starts[-1] * 24
            <= MAX_COLLECTED_BYTES
        )
        return (
            partials.reduce(add)
            if fits_on_driver
            else partials.treeReduce(add, depth=3)
        )

    nodes, depth = [Node(np.zeros(3), 0)], 0
    level = {0: aggregate_histograms(Tree(nodes, depth), [0])[0]}
    nodes[0].moments = level[0][:, : starts[1]].sum(axis=1)
    while depth < estimator.getMaxDepth():
        parents = [
            i
            for i, histogram in level.items()
            if _try_split_leaf(nodes, i, histogram, features, starts, estimator)
        ]
        depth += bool(parents)
        if not parents or depth == estimator.getMaxDepth():
            break
        siblings = [
            sorted(
                (nodes[i].left, nodes[i].left + 1), key=lambda n: nodes[n].moments[0]
            )
            for i in parents
        ]
        parent_level, level = level, {}
        histograms = aggregate_histograms(
            Tree(nodes, depth), [smaller for smaller, _ in siblings]
        )
        for parent, (smaller, larger), histogram in zip(
            parents, siblings, histograms, strict=True
        ):
            level |= {smaller: histogram, larger: parent_level[parent] - histogram}
    return Tree(nodes, depth)


def _leaf_indices(routes: Routes, bins: np.ndarray) -> np.ndarray:
    depth, (left, feature, low, high) = routes
    num_rows = bins.shape[1]
    low = low.astype(bins.dtype)
    high = high.astype(bins.dtype)
    if len(left) <= MAX_BYTE_NODES:
        node_ids = np.zeros(num_rows, np.uint8)
        for node in np.flatnonzero(left != np.arange(len(left))).tolist():
            row_bins = bins[feature[node]]
            goes_right = (row_bins >= low[node]) & (row_bins <= high[node])
            node_ids += (node_ids == node).view(np.uint8) * (
                goes_right.view(np.uint8) + np.uint8(left[node] - node)
            )
        return node_ids
    offsets = feature * num_rows
    row_indices = np.arange(num_rows)
    node_ids = np.zeros(num_rows, np.intp)
    for _ in range(depth):
        row_bins = bins.take(offsets.take(node_ids) + row_indices)
        node_ids = left.take(node_ids) + (
            (row_bins >= low.take(node_ids)) & (row_bins <= high.take(node_ids))
        )
    return node_ids


def _update_margins(routes: Routes, values: np.ndarray, chunk: Chunk) -> Chunk:
    return chunk | {
        "margins": chunk.get("margins", 0)
        + values.take(_leaf_indices(routes, chunk["bins"]))
    }


def _with_totals(chunks: RDD, trees: Sequence[Tree]) -> RDD:
    steps = [tree.step() for tree in trees]

    def add_loss_totals(chunk: Chunk) -> Chunk:
        totals = [chunk["copies"].sum()]
        for step in steps:
            chunk = step(chunk)
            exponent = -2 * chunk["signs"] * chunk["margins"]
            totals.append(
                (
                    (np.maximum(exponent, 0) + np.log1p(np.exp(-np.abs(exponent))))
                    * chunk["copies"]
                ).sum()
            )
        return chunk | {"totals": np.array(totals)}

    return chunks.map(add_loss_totals)


def _mean_losses(chunks: RDD) -> list[float]:
    totals = chunks.map(lambda chunk: chunk["totals"]).reduce(add)
    return (totals[1:] / totals[0]).tolist()


def _histograms(
    routes: Routes, wanted: list[int], starts: list[int], chunks: Iterable[Chunk]
) -> Iterator[np.ndarray]:
    """Yield a partition's histograms of residual moments for the ``wanted`` leaves, concatenated across features.

    Rows are aggregated into joint histograms over several features at once, which are then marginalized per feature.
    """
    node_to_slot = np.full(routes[1].shape[1], -1, np.int32)
    node_to_slot[wanted] = range(len(wanted))
    shapes = _group_bin_sizes(np.diff(starts).tolist(), MAX_JOINT_CELLS // len(wanted))
    joint_histograms = [
        np.zeros((3, len(wanted) * math.prod(shape))) for shape in shapes
    ]
    for chunk in chunks:
        slots = node_to_slot.take(_leaf_indices(routes, chunk["bins"]))
        row_indices = np.flatnonzero(slots >= 0)
        slots = slots.take(row_indices).astype(np.intp)
        residuals, counts = (
            chunk[name].take(row_indices).astype(float) for name in ("signs", "copies")
        )
        if "margins" in chunk:
            residuals = (
                4
                * residuals
                / (1 + np.exp(2 * residuals * chunk["margins"].take(row_indices)))
            )
        moments = (counts, counts * residuals, counts * residuals**2)
        columns = iter(chunk["bins"])
        for shape, histogram in zip(shapes, joint_histograms, strict=True):
            joint_bins = next(columns)
            for size in shape[1:]:
                joint_bins = joint_bins.astype(np.uint16, copy=False) * np.uint16(
                    size
                ) + next(columns)
            cells = slots * math.prod(shape) + joint_bins.take(row_indices)
            for sums, weights in zip(histogram, moments, strict=True):
                np.add.at(sums, cells, weights)
    marginals = [
        histogram.reshape(3, len(wanted), math.prod(shape[:i]), size, -1)
        .sum(axis=2)
        .sum(axis=3)
        for shape, histogram in zip(shapes, joint_histograms, strict=True)
        for i, size in enumerate(shape)
    ]
    yield np.concatenate(marginals, axis=2).swapaxes(0, 1)


def _group_bin_sizes(sizes: Sequence[int], max_cells: int) -> list[list[int]]:
    """Group consecutive bin counts so that each product is at most ``max_cells``. A larger count gets its own group."""
    shapes: list[list[int]] = []
    for size in sizes:
        if shapes and math.prod(shapes[-1]) * size <= max_cells:
            shapes[-1].append(size)
        else:
            shapes.append([size])
    return shapes


def _try_split_leaf(
    nodes: list[Node],
    node_id: int,
    histogram: np.ndarray,
    features: Sequence[Feature],
    starts: list[int],
    estimator: GBTClassifier,
) -> bool:
    """Apply the valid split with the largest variance reduction, if any, and return whether the leaf was split."""
    node = nodes[node_id]
    right_moments = histogram.copy()
    for feature, (start, end) in zip(features, pairwise(starts), strict=True):
        if feature.categories:
            right_moments[:, end - 1] = 0
        else:
            right_moments[:, start:end] = histogram[:, start:end][:, ::-1].cumsum(
                axis=1
            )[:, ::-1]
    min_rows = estimator.getMinInstancesPerNode()
    candidates = np.flatnonzero(
        (right_moments[0] >= min_rows)
        & (node.moments[0] - right_moments[0] >= min_rows)
    )
    right = right_moments[:, candidates]
    left = node.moments[:, None] - right
    gains = (
        left[0]
        * right[0]
        * ((left[1] / left[0] - right[1] / right[0]) / node.moments[0]) ** 2
    )
    max_gain = gains.max(initial=0)
    if not max_gain or max_gain < estimator.getMinInfoGain():
        return False
    best = np.argmax(gains >= max_gain * (1 - TIE_TOLERANCE))
    node.feature = int(np.searchsorted(starts, candidates[best], side="right")) - 1
    node.low = int(candidates[best]) - starts[node.feature]
    node.high = (
        node.low
        if features[node.feature].categories
        else features[node.feature].bins - 1
    )
    node.left, node.gain = len(nodes), float(gains[best])
    nodes += [
        Node(left[:, best].copy(), node.left),
        Node(right[:, best].copy(), node.left + 1),
    ]
    return True

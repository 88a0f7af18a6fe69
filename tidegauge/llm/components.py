"""Connected components for graphs of any size, using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.llm.frames import stored
from tidegauge.operators.joins import lookup
from tidegauge.workspace import materialize

LINKS_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each ``node`` with the minimum id in its ``component``. The node with that minimum id is omitted.

    ``links`` is an edge list with two id columns. Each iteration uses only aggregations and joins, so a high-degree
    node's edges are never collected into one task, and its result is materialised. Once at most ``links_per_task``
    edges remain, a single task finishes the computation.
    """
    edges = stored(
        links.select(
            F.greatest(*links.columns).alias("node"),
            F.least(*links.columns).alias("component"),
        )
    )
    while edges.count() > links_per_task:
        edges = stored(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            return edges
    return materialize(
        edges.coalesce(1).mapInArrow(_local_components, "node long, component long")
    )


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return (
        edges.groupBy("node")
        .agg(F.min("component").alias("smallest"))
        .withColumnRenamed("node", join_key)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    joined = lookup(edges, _min_neighbours(edges, "component"), ["component"])
    return joined.select("node", F.coalesce("smallest", "component").alias("component"))


def _small_star(edges: DataFrame) -> DataFrame:
    joined = lookup(edges, _min_neighbours(edges, "node"), ["node"])
    new_edges = joined.selectExpr(
        "IF(component = smallest, node, component) AS node", "smallest AS component"
    )
    return new_edges.filter("node != component").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("node", "1 AS up", "0 AS down").union(
        edges.selectExpr("component", "0", "1")
    )
    return (
        endpoints.groupBy("node")
        .agg((F.sum("up") + F.max("down")).alias("roles"))
        .filter("roles > 1")
        .isEmpty()
    )


def _local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs = [
        np.empty((2, 0), np.int64),
        *(np.stack([ids.to_numpy() for ids in batch.columns]) for batch in batches),
    ]
    nodes, edges = np.unique(np.concatenate(pairs, axis=1).ravel(), return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while (edges := root[edges[:, root[edges[0]] != root[edges[1]]]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    is_non_root = root != np.arange(len(nodes))
    yield pa.record_batch(
        [nodes[is_non_root], nodes[root[is_non_root]]], names=["node", "component"]
    )

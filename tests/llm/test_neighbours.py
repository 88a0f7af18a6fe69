import math
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from tests.llm.support import create_df, with_conflicting_columns
from tests.support import read_table_rows
from tidegauge.llm import neighbours, queries
from tidegauge.llm.cross_polytope import CrossPolytopeHash, rotate
from tidegauge.llm.neighbours import CrossPolytopeIndex

SCHEMA = "vec_id long, embedding array<double>"


def cosine_similarities(vectors, query_id):
    matrix = np.array(list(vectors.values()))
    query = np.array(vectors[query_id])
    scores = (matrix * query).sum(axis=1) / np.sqrt(
        (matrix * matrix).sum(axis=1) * (query @ query)
    )
    return {
        vec_id: score for vec_id, score in zip(vectors, scores) if vec_id != query_id
    }


def recall(neighbours_df, vectors, query_ids):
    """Compute recall@5, asserting that each query has five distinct neighbours in rank order with exact scores."""
    rows_by_query, hits = defaultdict(list), 0
    for row in sorted(neighbours_df.collect()):
        rows_by_query[row.query_id].append(row)
    assert sorted(rows_by_query) == sorted(query_ids)
    for query_id, rows in rows_by_query.items():
        exact_scores = cosine_similarities(vectors, query_id)
        assert [row.rank for row in rows] == [1, 2, 3, 4, 5] and len(
            {row.vec_id for row in rows}
        ) == 5
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [exact_scores[row.vec_id] for row in rows], abs=1e-12
        )
        hits += len(
            {row.vec_id for row in rows}
            & set(
                sorted(
                    exact_scores, key=lambda vec_id: (-exact_scores[vec_id], vec_id)
                )[:5]
            )
        )
    return hits / (5 * len(query_ids))


def test_rotations_preserve_angles_and_probes_are_ordered_by_similarity():
    hasher = CrossPolytopeHash.random(dimensions=7, tables=2, buckets=1000, seed=1)
    assert (hasher.width, hasher.axes) == (8, (8, 8, 2))
    vectors = np.random.default_rng(1).normal(size=(5, 8))
    rotated = [rotate(vectors, signs) for signs in hasher.signs[1]]
    assert rotated[0] @ rotated[0].T == pytest.approx(vectors @ vectors.T)
    for i in range(5):
        projections = [
            matrix[i, :n_axes] for matrix, n_axes in zip(rotated, hasher.axes)
        ]
        bucket_scores = np.array(
            [
                sum(parts)
                for parts in product(*(np.concatenate([x, -x]) for x in projections))
            ]
        )
        for n_probes in (1, 30, 5000):
            probed_buckets = hasher.buckets(vectors, n_probes)[i, 1] - hasher.n_buckets
            assert len(set(probed_buckets)) == len(probed_buckets)
            assert bucket_scores[probed_buckets] == pytest.approx(
                np.sort(bucket_scores)[::-1][:n_probes]
            )


def test_clustered_vectors_need_few_probes_and_skewed_bucket_has_full_recall(
    spark, many_partitions
):
    rng = np.random.default_rng(2)
    matrix = np.repeat(rng.normal(size=(150, 48)), 20, axis=0) + 0.3 * rng.normal(
        size=(3000, 48)
    )
    matrix *= rng.random((3000, 1))
    matrix[rng.random(3000) < 1 / 3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = with_conflicting_columns(create_df(spark, vectors.items(), SCHEMA))
    index = CrossPolytopeIndex.build(vectors_df, bucket_rows=4)
    n_probes = index.tune(5)
    assert index.table.count() == 3000 and n_probes < index.hash.n_buckets / 100

    neighbours_df = index.search(
        vectors_df.filter("vec_id % 20 = 0"), 5, n_probes, tile_rows=32
    ).cache()
    assert recall(neighbours_df, vectors, range(0, 3000, 20)) >= 0.95
    duplicate_ids = [
        vec_id for vec_id in range(0, 3000, 20) if vectors[vec_id] == vectors[0]
    ]
    assert (
        recall(
            neighbours_df.filter(neighbours_df.query_id.isin(duplicate_ids)),
            vectors,
            duplicate_ids,
        )
        == 1
    )


def test_large_duplicate_group_avoids_pairwise_comparison(spark, monkeypatch):
    vectors = {vec_id: [1.0, 2.0, 3.0] for vec_id in range(5000)}
    vectors_df = create_df(spark, vectors.items(), SCHEMA)
    original_fn, tile_dfs = neighbours._tiled, []
    monkeypatch.setattr(
        neighbours,
        "_tiled",
        lambda *args: tile_dfs.append(original_fn(*args)) or tile_dfs[0],
    )
    neighbours_df = CrossPolytopeIndex.build(vectors_df).search(
        vectors_df.filter("vec_id % 50 = 0"), 5, probes=1
    )
    assert recall(neighbours_df, vectors, range(0, 5000, 50)) == 1
    assert {row.id for row in tile_dfs[0].filter("NOT is_query").collect()} == set(
        range(6)
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1e300, 0.0]),
        (1, [-1e-300, 0.0]),
        (2, [0.0, 0.0, 3.0]),
        (3, [2.0]),
        (3, [2.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    vectors_df = create_df(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])],
        SCHEMA,
    )
    actual = (
        CrossPolytopeIndex.build(vectors_df).search(vectors_df, 5, probes=1).collect()
    )
    assert len(actual) == 12
    assert [tuple(row) for row in sorted(actual)[:3]] == [
        (0, 1, 3, 1),
        (0, 2, 2, 0),
        (0, 3, 1, -1),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors_df = create_df(spark, rows, SCHEMA)
    assert CrossPolytopeIndex.build(vectors_df).search(vectors_df, 5).collect() == []


def test_recall_on_sample_embeddings(spark, medium_tables):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(medium_tables, "embeddings")
    }
    query_ids = [vec_id for vec_id in vectors if vec_id % 50 == 0]
    assert (
        recall(queries.nearest_neighbours(spark, medium_tables), vectors, query_ids)
        >= 0.9
    )

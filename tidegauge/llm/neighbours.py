"""Approximate nearest neighbour search by cosine similarity, using multiprobe cross-polytope LSH and exact reranking.

Queries and vectors are co-located by shuffling on the bucket. A bucket with too many of either is split into tiles that
each emit only their top ``k`` per query, so no bucket is truncated and no task processes an unbounded group. Duplicate
vectors that would lose every tie-break are skipped, so a group of duplicates takes linear time regardless of its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from tidegauge.functions.columns import named
from tidegauge.llm.batches import to_list_array, run_slices, rebatch_by_key
from tidegauge.llm.cross_polytope import (
    ELEMENTS_PER_CHUNK,
    CrossPolytopeHash,
    as_matrix,
    find_nearest,
)
from tidegauge.llm.frames import KEY_BYTES, join_side, stored
from tidegauge.workspace import materialize

TABLES = 8
BUCKET_ROWS = 512
TILE_ROWS = 1024
TARGET_RECALL = 0.98
TUNING_QUERIES = 256
_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class CrossPolytopeIndex:
    """An LSH index: the materialized valid vectors with their bucket in each hash table, and the hash function used."""

    table: DataFrame
    hash: CrossPolytopeHash

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        tables: int = TABLES,
        bucket_rows: int = BUCKET_ROWS,
        seed: int = 42,
    ) -> CrossPolytopeIndex:
        """Build an index with enough buckets to average at most ``bucket_rows`` rows per bucket.

        A row is skipped if its id is null, or if its vector is null, all zero, or contains a null or non-finite value.
        Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the smallest vector. If ids are already
        unique, no vectors are shuffled.
        """
        valid_vectors = _select_valid_vectors(vectors, id_column, vector_column)
        n_rows, n_ids, dimensions = valid_vectors.agg(
            F.count("*"), F.count_distinct("id"), F.max(F.size("vector"))
        ).first()
        hasher = CrossPolytopeHash.random(
            dimensions or 1, tables, -(-n_rows // bucket_rows), seed
        )
        deduplicated = (
            valid_vectors if n_ids == n_rows else _deduplicate_by_id(valid_vectors)
        )
        return cls(materialize(_with_buckets(deduplicated, hasher, 1)), hasher)

    def tune(
        self, k: int, recall: float = TARGET_RECALL, sample: int = TUNING_QUERIES
    ) -> int:
        """Return the minimum number of probes per table that reaches the target recall at ``k``.

        Ground truth is computed by brute force over all rows, for ``sample`` indexed vectors selected by id hash.
        """
        sampled = (
            self.table.select("id", "vector")
            .orderBy(F.xxhash64("id"))
            .limit(sample)
            .toArrow()
            .sort_by("id")
        )
        width = self.hash.width
        query_ids = sampled["id"].to_numpy()
        queries = as_matrix(sampled["vector"].combine_chunks(), width)

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _slice_batches(
                batches, ELEMENTS_PER_CHUNK // max(width, sample)
            ):
                ids = batch["id"].to_numpy()
                vectors = as_matrix(batch["vector"], width)
                query_idx, vector_idx, scores = find_nearest(
                    queries, vectors, query_ids[:, None] != ids, ids, k
                )
                columns = [
                    query_ids[query_idx],
                    ids[vector_idx],
                    scores,
                    batch["buckets"].take(vector_idx),
                ]
                yield pa.record_batch(
                    columns, names=["query_id", "vec_id", "score", "buckets"]
                )

        ground_truth = _top_k_per_query(
            self.table.mapInArrow(
                search_brute_force, f"{_NEIGHBOURS_SCHEMA}, buckets array<long>"
            ),
            k,
        ).toArrow()
        if not len(ground_truth):
            return 1
        query_idx = np.searchsorted(query_ids, ground_truth["query_id"].to_numpy())
        target_buckets = (
            ground_truth["buckets"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(ground_truth), -1, 1)
        )
        min_probes = np.full(len(ground_truth), np.inf)
        probes = 1
        while np.isfinite(min_probes).mean() < min(recall, 1):
            probes *= 4
            for i in np.unique(query_idx[np.isinf(min_probes)]):
                hits = (
                    self.hash.buckets(queries[i : i + 1], probes)
                    == target_buckets[query_idx == i]
                ).any(axis=1)
                min_probes[query_idx == i] = np.where(
                    hits.any(axis=1), hits.argmax(axis=1) + 1, np.inf
                )
        return int(
            min(probes, np.quantile(min_probes, min(recall, 1), method="inverted_cdf"))
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        probes: int | None = None,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        skip_own_id: bool = True,
        tile_rows: int = TILE_ROWS,
    ) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

        The score is the exact cosine similarity in double precision, with ties broken by the smaller id. ``probes``
        defaults to the result of ``tune``. Each query returns ``k`` rows, or all other vectors if there are fewer.
        Queries are validated and deduplicated as in ``build``; those longer than the index's padded width are skipped.
        """
        if k < 1:
            raise ValueError("k must be positive")
        width = self.hash.width
        query_vectors = _deduplicate_by_id(
            _select_valid_vectors(queries, id_column, vector_column).filter(
                F.size("vector") <= width
            )
        )
        query_vectors = materialize(
            _with_buckets(query_vectors, self.hash, probes or self.tune(k))
        )
        # Every query also probes a fallback bucket of k + 1 vectors, in case its own buckets have too few candidates.
        fallback_vectors = (
            self.table.orderBy("id")
            .limit(k + 1)
            .withColumn("buckets", F.array(F.lit(-1).cast("long")))
        )
        query_vectors = query_vectors.withColumn(
            "buckets", F.expr("array_append(buckets, -1L)")
        )
        entries = (
            _limit_duplicate_vectors(self.table, k + 1)
            .union(materialize(fallback_vectors))
            .withColumn("is_query", F.lit(False))
            .union(query_vectors.withColumn("is_query", F.lit(True)))
            .select("id", "vector", "is_query", F.explode("buckets").alias("bucket"))
        )

        def rank_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_key(
                _slice_batches(batches, ELEMENTS_PER_CHUNK // width), "tile"
            ):
                yield _rank_tiles(batch, width, k, skip_own_id)

        candidates = (
            _tiled(entries, tile_rows)
            .repartition("tile")
            .sortWithinPartitions("tile")
            .mapInArrow(rank_partition, _NEIGHBOURS_SCHEMA)
        )
        ranked = _top_k_per_query(
            candidates.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")),
            k,
        )
        return ranked.select("query_id", "rank", "vec_id", "score")


def _select_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    is_float32 = (
        getattr(vectors.schema[vector_column].dataType, "elementType", None)
        == FloatType()
    )
    vector = named(vector_column).cast(
        "array<float>" if is_float32 else "array<double>"
    )
    return vectors.select(
        named(id_column).cast("long").alias("id"), vector.alias("vector")
    ).filter(
        # Spark sorts NaN above infinity, so the upper bound also rejects NaN.
        """id IS NOT NULL AND size(array_compact(vector)) = size(vector)
        AND array_min(vector) > double('-inf') AND array_max(vector) < double('inf')
        AND (array_min(vector) < 0 OR array_max(vector) > 0)"""
    )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def _limit_duplicate_vectors(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` smallest ids per distinct vector. Duplicates tie on score, and the smallest ids win.

    Duplicates also share all buckets. Only ids and 128-bit digests are shuffled, and each task first limits its rows to
    ``max_copies`` per digest.
    """
    hashed = vectors.withColumn(
        "digest", F.array(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))
    )
    cutoff_ids = stored(
        hashed.select(
            "digest",
            "id",
            F.row_number()
            .over(Window.partitionBy("digest").orderBy("id"))
            .alias("copy"),
        )
        .filter(F.col("copy") == max_copies)
        .select("digest", F.col("id").alias("last_id"))
    )
    with_cutoff = hashed.join(join_side(cutoff_ids, 2 * KEY_BYTES), "digest", "left")
    return with_cutoff.filter("id <= coalesce(last_id, id)").select(vectors.columns)


def _with_buckets(
    vectors: DataFrame, hasher: CrossPolytopeHash, probes: int
) -> DataFrame:
    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(
            batches, ELEMENTS_PER_CHUNK // (hasher.width + probes * len(hasher.signs))
        ):
            buckets = hasher.buckets(as_matrix(batch["vector"], hasher.width), probes)
            yield batch.append_column(
                "buckets",
                to_list_array(np.full(len(batch), buckets[0].size), buckets.ravel()),
            )

    vector_type = vectors.schema["vector"].dataType.simpleString()
    return vectors.mapInArrow(
        assign_buckets, f"id long, vector {vector_type}, buckets array<long>"
    )


def _tiled(entries: DataFrame, tile_rows: int) -> DataFrame:
    """Split each probed bucket into query blocks and vector blocks, and create a tile for every pair of the two."""
    block_counts = stored(
        entries.groupBy("bucket")
        .agg(
            F.ceil(F.count_if(F.col("is_query")) / tile_rows).alias("query_blocks"),
            F.ceil(F.count_if(~F.col("is_query")) / tile_rows).alias("vector_blocks"),
        )
        .filter("query_blocks > 0 AND vector_blocks > 0")
    )
    return (
        entries.join(join_side(block_counts), "bucket")
        .withColumn(
            "own",
            F.expr("pmod(xxhash64(id), IF(is_query, query_blocks, vector_blocks))"),
        )
        .withColumn(
            "other",
            F.expr(
                "explode(sequence(0, IF(is_query, vector_blocks, query_blocks) - 1))"
            ),
        )
        .withColumn(
            "tile",
            F.expr(
                "xxhash64(bucket, IF(is_query, own, other), IF(is_query, other, own))"
            ),
        )
        .select("tile", "id", "vector", "is_query")
    )


def _rank_tiles(
    batch: pa.RecordBatch, width: int, k: int, skip_own_id: bool
) -> pa.RecordBatch:
    ids = batch["id"].to_numpy()
    is_query = batch["is_query"].to_numpy(zero_copy_only=False)
    matrix = as_matrix(batch["vector"], width)
    results = []
    for tile in run_slices(batch["tile"].to_numpy()):
        query_rows, vector_rows = (
            tile.start + np.flatnonzero(mask)
            for mask in (is_query[tile], ~is_query[tile])
        )
        is_allowed = (ids[query_rows, None] != ids[vector_rows]) | (not skip_own_id)
        query_idx, vector_idx, scores = find_nearest(
            matrix[query_rows], matrix[vector_rows], is_allowed, ids[vector_rows], k
        )
        results.append(
            (ids[query_rows[query_idx]], ids[vector_rows[vector_idx]], scores)
        )
    return pa.record_batch(
        [np.concatenate(column) for column in zip(*results)],
        names=["query_id", "vec_id", "score"],
    )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` candidates per query. Spark applies the limit in each task before the window shuffle."""
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return candidates.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _slice_batches(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    rows = max(1, rows)
    return (
        batch[start : start + rows]
        for batch in batches
        for start in range(0, len(batch), rows)
    )

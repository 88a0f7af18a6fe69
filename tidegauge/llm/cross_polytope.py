"""Multi-probe cross-polytope LSH (Andoni et al., 2015) and exact top-k cosine search over a block of vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tidegauge.llm.batches import parent_indices, ranges

ROTATION_ROUNDS = 3
ELEMENTS_PER_CHUNK = 1 << 21
# Matrix product rounding depends on row position, so scores within this tolerance of the top-k cutoff are recomputed.
DOT_PRODUCT_TOLERANCE = 1e-10


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH functions for multiple tables. A bucket id concatenates one or more hashes, each with its own rotation.

    A hash is the signed axis nearest to the rotated vector, among its first ``axes``. A rotation is three rounds of
    random sign flips and a fast Hadamard transform. ``signs`` is indexed by table, hash, round and coordinate.
    """

    signs: np.ndarray
    axes: tuple[int, ...]

    @classmethod
    def random(
        cls, dimensions: int, tables: int, buckets: int, seed: int
    ) -> CrossPolytopeHash:
        """Create random hash functions with at least ``buckets`` buckets and one full cross-polytope per table."""
        width = 1 << max(3, (dimensions - 1).bit_length())
        n_full, extra_bits = divmod(
            max(width.bit_length(), (buckets - 1).bit_length()), width.bit_length()
        )
        axes = (width,) * n_full + ((1 << (extra_bits - 1),) if extra_bits else ())
        return cls(
            np.random.default_rng(seed).choice(
                [-1.0, 1.0], (tables, len(axes), ROTATION_ROUNDS, width)
            ),
            axes,
        )

    @property
    def width(self) -> int:
        """The padded vector length, always a power of two."""
        return self.signs.shape[-1]

    @property
    def n_buckets(self) -> int:
        """The number of buckets per table."""
        return int(np.prod([2 * n_axes for n_axes in self.axes]))

    def buckets(self, vectors: np.ndarray, probes: int = 1) -> np.ndarray:
        """Return the ``probes`` nearest bucket ids per vector and table, nearest first and unique across tables."""
        probes = min(probes, self.n_buckets)
        bucket_ids = np.empty((len(vectors), len(self.signs), probes), np.int64)
        chunk_size = max(1, ELEMENTS_PER_CHUNK // (8 * (self.width + probes)))
        for start in range(0, len(vectors), chunk_size):
            for table, signs in enumerate(self.signs):
                codes = self._nearest_codes(
                    vectors[start : start + chunk_size], signs, probes
                )
                bucket_ids[start : start + chunk_size, table] = (
                    table * self.n_buckets + codes
                )
        return bucket_ids

    def _nearest_codes(
        self, vectors: np.ndarray, signs: np.ndarray, probes: int
    ) -> np.ndarray:
        """Return one table's top bucket codes, scored by summing the vector's projections onto their signed axes."""
        codes = np.zeros((len(vectors), 1), np.int64)
        scores = np.zeros((len(vectors), 1))
        for n_axes, sign_flips in zip(self.axes, signs):
            rotated = rotate(vectors, sign_flips)[:, :n_axes]
            top_axes, projections = _top_k(
                np.concatenate([rotated, -rotated], axis=1), probes
            )
            # Both lists are sorted descending, so i * j pairs score at least as high as the pair at ranks (i, j).
            ranks = np.outer(
                np.arange(1, codes.shape[1] + 1), np.arange(1, top_axes.shape[1] + 1)
            )
            prefix_idx, axis_idx = np.nonzero(ranks <= probes)
            top_idx, scores = _top_k(
                scores[:, prefix_idx] + projections[:, axis_idx], probes
            )
            codes = np.take_along_axis(
                codes[:, prefix_idx] * 2 * n_axes + top_axes[:, axis_idx],
                top_idx,
                axis=1,
            )
        return codes


def rotate(vectors: np.ndarray, sign_flips: np.ndarray) -> np.ndarray:
    """Apply a pseudo-random rotation, given as rows of signs, in O(d log d) per vector."""
    columns = np.ascontiguousarray(vectors.T)
    for signs in sign_flips:
        columns = columns * (signs / np.sqrt(len(signs)))[:, None]
        for level in range(len(signs).bit_length() - 1):
            halves = columns.reshape(1 << level, 2, -1)
            halves[:, 0], halves[:, 1] = (
                halves[:, 0] + halves[:, 1],
                halves[:, 0] - halves[:, 1],
            )
    return columns.T


def as_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert vectors to a zero-padded float64 matrix with one row per vector.

    Each row is scaled by a power of two, which preserves cosine similarity exactly and avoids overflow when squaring.
    """
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), width))
    if len(lengths) and lengths.min() == lengths.max():
        matrix[:, : lengths[0]] = values.reshape(len(lengths), -1)
    else:
        matrix[parent_indices(lengths), ranges(0, lengths)] = values
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1], out=matrix
    )


def find_nearest(
    queries: np.ndarray,
    vectors: np.ndarray,
    is_allowed: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> tuple:
    """Return (query rows, vector rows, cosines) for each query's top ``k`` allowed vectors. Smaller ids win ties."""
    query_norms = np.sqrt((queries * queries).sum(axis=1))
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    approx_cosines = np.where(
        is_allowed, (queries / query_norms[:, None]) @ vectors.T / norms, -np.inf
    )
    cutoff = (
        np.partition(approx_cosines, -k, axis=1)[:, -k, None]
        if len(vectors) > k
        else -np.inf
    )
    query_idx, row_idx = np.nonzero(
        is_allowed & (approx_cosines >= cutoff - DOT_PRODUCT_TOLERANCE)
    )

    cosines = np.empty(len(row_idx))
    chunk_size = max(1, ELEMENTS_PER_CHUNK // vectors.shape[1])
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(row_idx), chunk_size)
    ):
        cosines[chunk] = (queries[query_idx[chunk]] * vectors[row_idx[chunk]]).sum(
            axis=1
        )
    cosines /= query_norms[query_idx] * norms[row_idx]
    top = np.lexsort((ids[row_idx], -cosines, query_idx))[
        ranges(0, np.bincount(query_idx, minlength=len(queries))) < k
    ]
    return query_idx[top], row_idx[top], cosines[top]


def _top_k(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    indices = (
        values.argmax(axis=1)[:, None]
        if k == 1
        else np.argsort(-values, axis=1, kind="stable")[:, :k]
    )
    return indices, np.take_along_axis(values, indices, axis=1)

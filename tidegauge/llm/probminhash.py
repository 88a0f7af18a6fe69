"""Weighted shingles, ProbMinHash signatures (Ertl, 2020) and exact probability Jaccard similarity.

For weights x and y, the similarity is the sum over shared shingles i of ``1 / sum_j max(x_j / x_i, y_j / y_i)``
(Moulton and Jiang, 2018). It is the probability that two signatures collide in a register, and it equals the ordinary
Jaccard similarity for texts with no repeated shingles.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from tidegauge.llm.batches import (
    sizes_to_offsets,
    parent_indices,
    ranges,
    run_starts,
    mix64,
)
from tidegauge.llm.words import split_words

# 2**64 divided by the golden ratio: the SplitMix64 state increment.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Shingles:
    """The distinct shingles of a batch of texts. Those of text ``i`` start at ``offsets[i]``, sorted by hash."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Shingles:
        """Extract shingles of ``width`` words, weighted by 1 + ln(count) so repeated phrases cannot dominate a text.

        A shorter text yields one shingle. So does a text without words, which is hashed verbatim. Null counts as empty.
        """
        words = split_words(texts)
        padded_lengths = np.maximum(words.counts, width)
        starts = sizes_to_offsets(padded_lengths)
        word_hashes = np.zeros(starts[-1] + width, np.uint64)
        word_hashes[ranges(starts[:-1], words.counts)] = words.hashes()[0][words.codes]
        for text_idx in np.flatnonzero(words.counts == 0):
            word_hashes[starts[text_idx]] = xxhash.xxh3_64_intdigest(
                (texts[text_idx].as_py() or "").encode()
            )

        rolling_hashes = np.zeros(starts[-1], np.uint64)
        for offset in range(width):
            rolling_hashes *= _GOLDEN_GAMMA
            rolling_hashes += word_hashes[offset : offset + len(rolling_hashes)]
        shingle_counts = padded_lengths - width + 1
        hashes = mix64(rolling_hashes[ranges(starts[:-1], shingle_counts)])
        offsets = sizes_to_offsets(shingle_counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        unique_idx = run_starts(parent_indices(shingle_counts), hashes)
        return cls(
            hashes[unique_idx],
            1 + np.log(np.diff(unique_idx, append=len(hashes))),
            np.searchsorted(unique_idx, offsets),
        )

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit fingerprint per text. Texts with identical shingles and weights share a fingerprint."""
        weights_float32 = self.weights.astype(np.float32)
        return [
            xxhash.xxh3_128_digest(
                self.hashes[start:end].tobytes() + weights_float32[start:end].tobytes()
            )
            for start, end in pairwise(self.offsets.tolist())
        ]

    def signatures(self, n_registers: int) -> np.ndarray:
        """Return each text's ProbMinHash signature as a row of 16-bit registers.

        Each shingle defines a Poisson process seeded by its hash, with its weight as the rate. Each arrival is assigned
        to a random register, which keeps random bits from its earliest arrival. A shingle stops once its arrival time
        exceeds those in all of its text's registers, so most shingles in a long text need only one draw.
        """
        text_idx = parent_indices(np.diff(self.offsets))
        min_arrivals = np.full(
            (len(self.offsets) - 1, n_registers), np.iinfo(np.int64).max
        )
        seed = self.hashes
        mean_wait = 1 / self.weights
        elapsed = np.zeros(len(text_idx))
        n_draws = 0
        while len(text_idx):
            arrival_idx = np.arange(
                n_draws, n_draws + 1 + n_draws // 2, dtype=np.uint64
            )
            random_bits = mix64(seed + (arrival_idx * _GOLDEN_GAMMA)[:, None]).view(
                np.int64
            )
            times = np.log(((random_bits & 0xFFFFFFFF) + 0.5) / 2**32)
            times *= -mean_wait
            times[0] += elapsed
            np.cumsum(times, axis=0, out=times)
            register_idx = text_idx * n_registers + (
                (random_bits >> 32 & 0xFFFF) * n_registers >> 16
            )
            # Positive floats sort like their bit patterns, so one minimum selects both the time and its 16-bit payload.
            packed = times.view(np.int64) & ~0xFFFF | random_bits >> 48 & 0xFFFF
            np.minimum.at(
                min_arrivals.reshape(-1), register_idx.ravel(), packed.ravel()
            )
            active = np.flatnonzero(packed[-1] <= min_arrivals.max(axis=1)[text_idx])
            text_idx = text_idx[active]
            seed = seed[active]
            mean_wait = mean_wait[active]
            elapsed = times[-1, active]
            n_draws += len(arrival_idx)
        return min_arrivals.astype(np.uint16)

    def similarities(self, text_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return the exact probability Jaccard similarity between one text and each candidate text."""
        text_slice = slice(self.offsets[text_idx], self.offsets[text_idx + 1])
        sizes = self.offsets[candidates + 1] - self.offsets[candidates]
        y_idx = ranges(self.offsets[candidates], sizes)
        candidate_idx = parent_indices(sizes)
        x_idx = text_slice.start + np.searchsorted(
            self.hashes[text_slice][:-1], self.hashes[y_idx]
        )
        is_shared = self.hashes[x_idx] == self.hashes[y_idx]
        y_unshared = np.bincount(
            candidate_idx, self.weights[y_idx] * ~is_shared, len(candidates)
        )
        x = self.weights[x_idx[is_shared]]
        y = self.weights[y_idx[is_shared]]
        candidate_idx = candidate_idx[is_shared]

        # After sorting by x / y, the maximum is the y term for shingles before i and the x term for the rest.
        order = np.lexsort((x / y, candidate_idx))
        x, y = x[order], y[order]
        group_start = np.searchsorted(candidate_idx, np.arange(len(candidates)))[
            candidate_idx
        ]
        x_prefix_sum = np.cumsum(x) - x
        y_prefix_sum = np.cumsum(y) - y
        x_terms = (
            self.weights[text_slice].sum() - (x_prefix_sum - x_prefix_sum[group_start])
        ) / x
        y_terms = (
            y_unshared[candidate_idx] + (y_prefix_sum - y_prefix_sum[group_start])
        ) / y
        return np.bincount(candidate_idx, 1 / (x_terms + y_terms), len(candidates))

"""What the tasks of near-duplicate detection do: sketch texts, screen tiles of candidates, and verify them.

A tile is a bounded set of documents from one bucket. Its pairs exist only inside a task, never as rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tidegauge.llm.batches import (
    rebatch_by_text_size,
    to_list_array,
    parent_indices,
    run_slices,
    mix64,
    rebatch_by_key,
)
from tidegauge.llm.probminhash import Shingles

SKETCHES_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, fingerprint binary, signature binary"
)
CANDIDATES_SCHEMA = "tile long, doc_id long, component long, partners array<long>"
SHINGLE_FREQUENCY_SCHEMA = "shingle long, holders long, doc_id long, share double"
LINKS_SCHEMA = "doc_id long, partner long"

# A pair at the threshold agrees in fewer registers than this many deviations below the mean a few times in a million.
SCREEN_DEVIATIONS = 5
ROUNDING_TOLERANCE = 1e-9
ROWS_PER_CHUNK = 32
INITIAL_ATTEMPTS = 8


@dataclass(frozen=True)
class Similarity:
    """When two texts are near duplicates, and how they are found.

    A pair of similarity s shares no band with chance ``(1 - s ** rows) ** bands``. By default that is 5 in a million
    at the threshold, and 1 in 10 ** 13 at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    rows: int = 6

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.rows) < 1
            or self.registers > 4096
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], the counts be positive, and the registers 4096 at most"
            )

    @property
    def registers(self) -> int:
        """The length of a signature."""
        return self.bands * self.rows

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Turn ``doc_id``, ``text_hash`` and ``text`` into ``SKETCHES``."""
        for batch in rebatch_by_text_size(batches, row_bytes=8 * self.registers):
            shingles = Shingles.of(batch["text"], self.shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "n_shingles": np.diff(shingles.offsets),
                    "fingerprint": shingles.fingerprints(),
                    "signature": [
                        row.tobytes() for row in shingles.signatures(self.registers)
                    ],
                }
            )

    def holders(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """``HOLDERS``: how many texts of a batch have each shingle, one of them, and its share of that one's weight."""
        for batch in rebatch_by_text_size(batches):
            shingles = Shingles.of(batch["text"], self.shingle_words)
            text = parent_indices(np.diff(shingles.offsets))
            hashes, first, holders = np.unique(
                shingles.hashes.view(np.int64), return_index=True, return_counts=True
            )
            share = (
                shingles.weights[first]
                / np.bincount(text, shingles.weights)[text[first]]
            )
            columns = [hashes, holders, batch["doc_id"].take(text[first]), share]
            yield pa.record_batch(
                columns, names=["shingle", "holders", "doc_id", "share"]
            )

    def screen(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare the signatures of each tile's left side with its right side's, and give ``CANDIDATES``.

        A pair stays if it spans two components, shares no earlier band, and agrees in enough registers.
        """
        for batch in rebatch_by_key(batches, "tile"):
            tile, doc_id, component = (
                batch[name].to_numpy() for name in ("tile", "doc_id", "component")
            )
            signatures = np.frombuffer(
                b"".join(batch["signature"].to_pylist()), np.uint16
            ).reshape(len(batch), -1)
            for rows in run_slices(tile):
                left, right = rows.start + self._likely_pairs(
                    batch[rows], signatures[rows]
                )
                if len(left):
                    needed = np.union1d(left, right)
                    partners = to_list_array(
                        np.bincount(
                            np.searchsorted(needed, left), minlength=len(needed)
                        ),
                        doc_id[right],
                    )
                    columns = [
                        tile[needed],
                        doc_id[needed],
                        component[needed],
                        partners,
                    ]
                    yield pa.record_batch(
                        columns, names=["tile", "doc_id", "component", "partners"]
                    )

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare ``CANDIDATES`` that have their ``text`` exactly, and give the ``LINKS`` that join two components."""
        for batch in rebatch_by_key(rebatch_by_text_size(batches), "tile"):
            shingles = Shingles.of(batch["text"], self.shingle_words)
            links = [
                link
                for rows in run_slices(batch["tile"].to_numpy())
                for link in self._links(batch, rows, shingles)
            ]
            yield pa.record_batch(
                list(np.array(links, np.int64).reshape(-1, 2).T),
                names=["doc_id", "partner"],
            )

    def _likely_pairs(self, tile: pa.RecordBatch, signatures: np.ndarray) -> np.ndarray:
        """Row numbers of the pairs that pass, by left row and then with the best agreement first."""
        doc_id, component, is_left, is_stray = (
            tile[name].to_numpy(zero_copy_only=False)
            for name in ("doc_id", "component", "is_left", "is_stray")
        )
        band = tile["band"][0].as_py()
        mixers = mix64(np.arange(1, self.rows + 1, dtype=np.uint64))
        earlier = (
            signatures[:, : band * self.rows].reshape(len(tile), band, self.rows)
            @ mixers
        )
        expected = self.registers * self.threshold
        fewest = expected - SCREEN_DEVIATIONS * math.sqrt(
            expected * (1 - self.threshold)
        )

        lefts = np.flatnonzero(is_left)
        rights = np.flatnonzero(~is_left)
        pairs = [np.empty((2, 0), np.int64)]
        for first in range(0, len(lefts), ROWS_PER_CHUNK):
            some = lefts[first : first + ROWS_PER_CHUNK, None]
            # Two strays meet twice, once on either side.
            is_open = (component[some] != component[rights]) & (
                ~is_stray[rights] | (doc_id[some] < doc_id[rights])
            )
            at_left, at_right = np.nonzero(
                is_open & ~(earlier[some] == earlier[rights]).any(axis=2)
            )
            left, right = some[at_left, 0], rights[at_right]
            agreement = np.count_nonzero(signatures[left] == signatures[right], axis=1)
            order = np.lexsort((-agreement, left))
            pairs.append(np.stack([left, right])[:, order[agreement[order] >= fewest]])
        return np.concatenate(pairs, axis=1)

    def _links(
        self, batch: pa.RecordBatch, rows: slice, shingles: Shingles
    ) -> Iterator[tuple[int, int]]:
        doc_id = batch["doc_id"][rows].to_numpy()
        partners = batch["partners"][rows]
        component = batch["component"][rows].to_numpy().copy()
        by_id = np.argsort(doc_id)
        for row in np.flatnonzero(partners.value_lengths().to_numpy()):
            listed = by_id[
                np.searchsorted(doc_id, partners[row].values.to_numpy(), sorter=by_id)
            ]
            # One link into a component settles all other partners in it, so the likeliest few go first.
            for others in (listed[:INITIAL_ATTEMPTS], listed[INITIAL_ATTEMPTS:]):
                others = others[component[others] != component[row]]
                if len(others):
                    similarity = shingles.similarities(
                        rows.start + row, rows.start + others
                    )
                    similar = others[similarity >= self.threshold - ROUNDING_TOLERANCE]
                    joined, firsts = np.unique(component[similar], return_index=True)
                    component[np.isin(component, joined)] = component[row]
                    yield from (
                        (doc_id[row], partner) for partner in doc_id[similar[firsts]]
                    )

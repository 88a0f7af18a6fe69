"""Phrase and proximity search in the posting lists of one index segment.

Word positions are consecutive across a segment's documents, and each term's posting list is sorted by position.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tidegauge.llm.batches import (
    chunks,
    distinct,
    sizes_to_offsets,
    parent_indices,
    ranges,
    run_starts,
)
from tidegauge.llm.words import split_words

CANDIDATES_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class Phrases:
    """The distinct word n-grams of a batch of texts. Each row of ``terms`` indexes ``vocabulary``, padded with -1.

    ``texts`` concatenates the indices of the texts containing each phrase, and ``n_texts`` gives the count per phrase.
    """

    vocabulary: pa.Array
    terms: np.ndarray
    texts: np.ndarray
    n_texts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, window: int) -> Phrases:
        """Extract all n-grams of ``window`` words. A shorter text yields one phrase, or none if it has no words."""
        words = split_words(texts)
        phrase_counts = np.where(
            words.counts > 0, np.maximum(words.counts - window + 1, 1), 0
        )
        text_idx = parent_indices(phrase_counts)
        first = ranges(words.offsets[:-1], phrase_counts)
        terms = np.full((len(text_idx), window), -1, np.int32)
        for offset in range(window):
            has_word = offset < words.counts[text_idx]
            terms[has_word, offset] = words.codes[first[has_word] + offset]
        order = np.lexsort((text_idx, *terms.T))
        order = order[run_starts(text_idx[order], *terms[order].T)]
        starts = run_starts(*terms[order].T)
        return cls(
            words.vocabulary,
            terms[order[starts]],
            text_idx[order],
            np.diff(starts, append=len(order)),
        )


def invert(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the length of each term's posting list and the concatenated lists."""
    keys = codes.astype(np.int64) << 32 | np.arange(len(codes))
    keys.sort()
    return np.bincount(codes), keys.astype(np.int32)


class Postings:
    """Posting lists for a subset of a segment's terms, with its document offsets. Lists must be sorted by term."""

    def __init__(
        self,
        terms: np.ndarray,
        sizes: np.ndarray,
        positions: np.ndarray,
        doc_offsets: np.ndarray,
    ) -> None:
        self._terms = terms
        self._sizes = sizes
        self._doc_offsets = doc_offsets
        # Pack the term into the high bits so one binary search can seek in any list. A sentinel keeps it in bounds.
        self._keys = np.append(
            np.repeat(terms.astype(np.int64) << 32, sizes) | positions, 1 << 62
        )

    def passages(self, phrases: Phrases, slop: int) -> np.ndarray:
        """Return the merged spans matching each text's phrases, as rows of (document, text, first word, last word,
        gaps). ``gaps`` is the minimum number of intervening words among the span's matches.
        """
        text_offsets = sizes_to_offsets(phrases.n_texts)
        results = [np.empty((0, 5), np.int64)]
        for phrase_idx, first, last in self._occurrences(phrases, slop):
            doc_idx = np.searchsorted(self._doc_offsets, first, "right") - 1
            gaps = last - first + 1 - (phrases.terms[phrase_idx] >= 0).sum(axis=1)
            doc_start = self._doc_offsets[doc_idx]
            spans = np.column_stack(
                [doc_idx, phrase_idx, first - doc_start, last - doc_start, gaps]
            )[last < self._doc_offsets[doc_idx + 1]]
            text_counts = phrases.n_texts[spans[:, 1]]
            for chunk in chunks(text_counts, CANDIDATES_AT_ONCE):
                text_spans = np.repeat(spans[chunk], text_counts[chunk], axis=0)
                text_spans[:, 1] = phrases.texts[
                    ranges(text_offsets[spans[chunk, 1]], text_counts[chunk])
                ]
                results.append(_merge_overlaps(text_spans))
        return _merge_overlaps(np.concatenate(results))

    def _occurrences(
        self, phrases: Phrases, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        # Padding (-1) indexes the extra last entry, so it sorts as the most frequent term.
        sizes = np.zeros(len(phrases.vocabulary) + 1, np.int32)
        sizes[self._terms], sizes[-1] = self._sizes, np.iinfo(np.int32).max
        posting_offsets = sizes_to_offsets(sizes)
        matchable_phrases = np.arange(len(phrases.terms))
        for column in phrases.terms.T:
            matchable_phrases = matchable_phrases[sizes[column[matchable_phrases]] > 0]
        terms = phrases.terms[matchable_phrases]
        frequency_order = np.argsort(sizes[terms], axis=1, kind="stable")
        rarest_terms = terms[np.arange(len(terms)), frequency_order[:, 0]]

        for chunk in chunks(
            sizes[rarest_terms], max(1, CANDIDATES_AT_ONCE // (slop + 1))
        ):
            phrase_idx = chunk.start + parent_indices(sizes[rarest_terms[chunk]])
            anchors = (
                self._keys[
                    ranges(
                        posting_offsets[rarest_terms[chunk]], sizes[rarest_terms[chunk]]
                    )
                ]
                & 0xFFFFFFFF
            )
            # Subtract the rarest term's offset in the phrase from each of its positions to get candidate starts.
            starts = (anchors - frequency_order[phrase_idx, 0])[:, None] - np.arange(
                slop + 1
            )
            candidates = distinct((phrase_idx[:, None] << 32 | starts)[starts >= 0])
            phrase_idx = candidates >> 32
            first = candidates & 0xFFFFFFFF
            for rank in range(1, terms.shape[1]):
                offset = frequency_order[phrase_idx, rank]
                term = terms[phrase_idx, offset]
                is_within_slop = (term < 0) | (
                    self._distance(term, first + offset) <= slop
                )
                phrase_idx = phrase_idx[is_within_slop]
                first = first[is_within_slop]
            last, is_match = self._walk(terms[phrase_idx], first, slop)
            yield matchable_phrases[phrase_idx[is_match]], first[is_match], last[
                is_match
            ]

    def _walk(
        self, terms: np.ndarray, first: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Greedily match terms in order from ``first``, within ``slop``. Return end positions and a match mask."""
        last = first
        is_match = self._distance(terms[:, 0], first) == 0
        for offset in range(1, terms.shape[1]):
            term = terms[:, offset]
            step = np.minimum(self._distance(term, last + 1), slop + 1) + 1
            last = np.where(term < 0, last, last + step)
            is_match &= last - first <= offset + slop
        return last, is_match

    def _distance(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return the distance to the term's next occurrence, or a value above any segment length if there is none."""
        search_keys = term.astype(np.int64) << 32 | position
        return self._keys[np.searchsorted(self._keys, search_keys)] - search_keys


def _merge_overlaps(spans: np.ndarray) -> np.ndarray:
    if not len(spans):
        return spans
    doc_idx, text_idx, first, last, gaps = spans[np.lexsort(spans.T[2::-1])].T
    # Offset each (document, text) group into a disjoint range, so one running maximum works across all groups.
    group_offset = (
        parent_indices(np.diff(run_starts(doc_idx, text_idx), append=len(doc_idx)))
        << 32
    )
    max_end = np.maximum.accumulate(group_offset + last)
    starts = np.flatnonzero(np.append(True, (group_offset + first)[1:] > max_end[:-1]))
    ends = np.maximum.reduceat(last, starts)
    return np.column_stack(
        [
            doc_idx[starts],
            text_idx[starts],
            first[starts],
            ends,
            np.minimum.reduceat(gaps, starts),
        ]
    )

"""Vectorized word tokenization for batches of texts.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lowercased. No Unicode tables are
needed, so tokenization is identical across engines and versions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidegauge.llm.batches import (
    rebatch_by_text_size,
    sizes_to_offsets,
    ranges,
    release_memory,
    mix64,
)

CHUNK_BYTES = 1 << 20
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch: ``codes`` into a ``vocabulary`` in text order, and per-text ``counts``."""

    vocabulary: pa.LargeStringArray
    codes: np.ndarray
    counts: np.ndarray

    @property
    def offsets(self) -> np.ndarray:
        """The offset of each text's first word, followed by the total word count."""
        return sizes_to_offsets(self.counts)

    def codes_of(self, words: pa.Array) -> np.ndarray:
        """Return the code of each word, or -1 if it is not in the vocabulary."""
        return (
            pc.index_in(words.cast(pa.large_string()), self.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )

    def hashes(self, *prefix_bytes: int) -> np.ndarray:
        """Return 64-bit hashes of the vocabulary: one row for whole words, then one per prefix length.

        Hashes depend only on the bytes, so they are stable across batches, and a prefix has the same hash as an
        identical whole word.
        """
        offsets, data = _get_string_buffers(self.vocabulary)
        starts, sizes = offsets[:-1], np.diff(offsets)
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(
            mix64(mix64((ranges(1, sizes) << 8 | data).view(np.uint64))),
            out=prefix_sums[1:],
        )
        ends = [
            offsets[1:],
            *(starts + np.minimum(sizes, length) for length in prefix_bytes),
        ]
        return prefix_sums[np.stack(ends)] - prefix_sums[starts]


def split_words(texts: pa.Array) -> Words:
    """Tokenize full texts into words. A null text yields no words."""
    offsets, data = _get_string_buffers(texts.cast(pa.large_string()).fill_null(""))
    normalized = pa.py_buffer(data.tobytes().translate(_NORMALIZATION_TABLE))
    return split_on_whitespace(
        pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), normalized)
    )


def split_words_chunked(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Words:
    """Tokenize like ``split_words``, one chunk at a time to limit working memory. Requires at least one text."""
    chunks = [
        split_words(batch["text"])
        for batch in rebatch_by_text_size(
            [pa.record_batch([texts], ["text"])], chunk_bytes
        )
    ]
    merged = pa.concat_arrays(
        [chunk.vocabulary for chunk in chunks]
    ).dictionary_encode()
    merged_codes = merged.indices.to_numpy()
    starts = sizes_to_offsets([len(chunk.vocabulary) for chunk in chunks])
    release_memory()
    codes = np.concatenate(
        [merged_codes[start:][chunk.codes] for start, chunk in zip(starts, chunks)]
    )
    return Words(
        merged.dictionary, codes, np.concatenate([chunk.counts for chunk in chunks])
    )


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace only, preserving case and punctuation."""
    trimmed = pc.ascii_trim_whitespace(texts.cast(pa.large_string()))
    tokens = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = tokens.flatten().dictionary_encode()
    counts = tokens.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return Words(encoded.dictionary, encoded.indices.to_numpy(), counts)


def extract_words(text: str) -> list[str]:
    """Tokenize a single text into words."""
    return [
        word.decode() for word in text.encode().translate(_NORMALIZATION_TABLE).split()
    ]


def _get_string_buffers(strings: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )

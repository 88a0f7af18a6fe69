"""Derive word counts and coarse topic labels for corpora that lack this metadata."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidegauge.llm.batches import rebatch_by_text_size, parent_indices, run_starts
from tidegauge.llm.words import split_words

NUM_TOPICS = 8
# Minimum keyword length. Shorter words are mostly stop words in any space-delimited language.
KEYWORD_BYTES = 6


def size_and_topic(texts: Column, n_topics: int = NUM_TOPICS) -> Column:
    """Return a struct of ``n_tokens`` (the word count) and ``topic`` (the hash bucket of the text's keyword).

    The keyword is the most frequent word of at least ``KEYWORD_BYTES`` bytes, with ties broken by hash. Keywords are
    hashed into ``n_topics`` buckets. This heuristic needs no model; prefer classifier labels when available. The topic
    is null for texts with no keyword, including null and empty texts.
    """

    @F.arrow_udf("n_tokens long, topic long")
    def describe(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_text_size([pa.record_batch([texts], ["text"])])
        return pa.concat_arrays(
            [_compute_size_and_topic(batch["text"], n_topics) for batch in batches]
        )

    return describe(texts)


def _compute_size_and_topic(texts: pa.Array, n_topics: int) -> pa.StructArray:
    words = split_words(texts)
    is_candidate = (pc.binary_length(words.vocabulary).to_numpy() >= KEYWORD_BYTES)[
        words.codes
    ]
    doc_word_keys = np.sort(
        (parent_indices(words.counts) << 32 | words.codes)[is_candidate]
    )
    starts = run_starts(doc_word_keys)
    word_hash = (words.hashes()[0] >> 32).view(np.int64)[
        doc_word_keys[starts] & 0xFFFFFFFF
    ]
    max_scores = np.zeros(len(texts), np.int64)
    np.maximum.at(
        max_scores,
        doc_word_keys[starts] >> 32,
        np.diff(starts, append=len(doc_word_keys)) << 32 | word_hash,
    )
    topic = pa.array((max_scores & 0xFFFFFFFF) % n_topics, mask=max_scores == 0)
    return pa.StructArray.from_arrays([words.counts, topic], ["n_tokens", "topic"])

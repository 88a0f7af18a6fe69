import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, words
from tidegauge.llm.batches import rebatch_by_text_size, rebatch_by_key
from tidegauge.llm.words import split_words, extract_words


@given(st.lists(st.none() | st.text() | st.text("aZ0_ é\n"), min_size=1, max_size=6))
@settings(deadline=None)
def test_word_splitting_matches_reference_on_sliced_array(texts):
    tokenized = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    assert tokenized.counts.tolist() == [len(words(text)) for text in texts]
    assert tokenized.vocabulary.take(tokenized.codes).to_pylist() == [
        word for text in texts for word in words(text)
    ]
    assert extract_words(texts[0] or "") == words(texts[0])


def test_word_hashes_are_distinct_and_stable_across_batches():
    hashes = split_words(pa.array(["stop spot tops stopped", *EDGE_CASE_TEXTS])).hashes(
        4
    )
    assert len(set(hashes[0])) == hashes.shape[1]
    assert (
        hashes[1, 3]
        == hashes[0, 0]
        == split_words(pa.array(["never STOP"])).hashes()[0, 1]
    )


@given(st.lists(st.lists(st.integers(0, 30), max_size=5), max_size=5))
@settings(deadline=None)
def test_rebatching_preserves_rows_and_order(sizes):
    batches = [
        pa.record_batch(
            {"text": pa.array(["x" * size for size in lengths], pa.string())}
        )
        for lengths in sizes
    ]
    rebatched = [
        [len(text) for text in batch["text"].to_pylist()]
        for batch in rebatch_by_text_size(batches, 20, 1)
    ]
    assert sum(rebatched, []) == sum(sizes, [])
    assert all(sum(lengths[:-1]) + len(lengths) <= 20 for lengths in rebatched)

    end_offsets = np.cumsum([len(lengths) for lengths in sizes], dtype=int)
    keys = np.split(np.sort(np.array(sum(sizes, []), np.int64) // 8), end_offsets)
    groups = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key([pa.record_batch({"key": k}) for k in keys], "key")
    ]
    assert sum(groups, []) == np.concatenate(keys).tolist()
    assert all(
        previous[-1] < current[0] for previous, current in zip(groups, groups[1:])
    )

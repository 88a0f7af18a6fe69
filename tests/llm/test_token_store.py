import json
import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_table_rows
from tidegauge.llm import queries, rans, token_store, tokenizing
from tidegauge.llm.token_shards import Shard, write_shard
from tidegauge.llm.token_store import read_token_store, write_token_store
from tidegauge.llm.tokenizing import TextEncoder, supports_per_word_encoding

TOKENIZERS = Path(os.environ["TOKENIZER_DIR"])
WORD_BPE = str(TOKENIZERS / "word_bpe_49k.json")
BYTE_BPE = str(TOKENIZERS / "byte_bpe_50k.json")


def reference_token_ids(tokenizer_path, texts):
    encoded = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encoded]


def expected_digests(rows):
    rows, start, expected = sorted(rows, key=lambda row: row["doc_id"]), 0, []
    for row, ids in zip(
        rows, reference_token_ids(WORD_BPE, [row["text"] for row in rows])
    ):
        checksum = zlib.crc32(np.array([*ids, 1], "<u4"))
        expected.append(
            {
                "doc_id": row["doc_id"],
                "start": start,
                "n_tokens": len(ids) + 1,
                "ids_crc32": checksum,
            }
        )
        start += len(ids) + 1
    return expected


def zipf_ids(count):
    return (np.random.default_rng(count).zipf(1.3, count) % 200_000).astype(np.uint32)


@pytest.mark.parametrize(
    "count",
    [
        1,
        31,
        32,
        33,
        rans.BLOCK_SIZE,
        rans.BLOCK_SIZE + 1,
        rans.BLOCK_SIZE * rans.BLOCKS_PER_BATCH + 5,
    ],
)
def test_rans_round_trip(count):
    for ids in (zipf_ids(count), np.full(count, 7, np.uint32)):
        table = rans.FrequencyTable.fit(ids)
        checkpoints, blocks = rans.encode(ids, table)
        assert np.array_equal(
            rans.decode(checkpoints, np.concatenate(blocks), table, count), ids
        )


def test_block_decodes_with_reference_rans_decoder():
    ids = zipf_ids(rans.BLOCK_SIZE + 1000)
    table = rans.FrequencyTable.fit(ids)
    checkpoints, blocks = rans.encode(ids, table)
    states = checkpoints["states"][1].tolist()
    stream = iter(blocks[1].tolist())
    decoded = []
    cum_freqs = np.cumsum(table.frequencies)
    for position in range(1000):
        quotient, slot = divmod(states[position % rans.LANES], 1 << table.bits)
        symbol = np.searchsorted(cum_freqs, slot, "right")
        frequency = int(table.frequencies[symbol])
        state = frequency * quotient + slot - (int(cum_freqs[symbol]) - frequency)
        states[position % rans.LANES] = (
            state if state >= rans.STATE_LOWER_BOUND else state << 32 | next(stream)
        )
        decoded.append(table.ids[symbol])
    assert decoded == ids[rans.BLOCK_SIZE :].tolist()
    assert states == [rans.STATE_LOWER_BOUND] * rans.LANES and not list(stream)


def test_encoded_size_is_within_two_percent_of_entropy():
    ids = zipf_ids(1_000_000)
    counts = np.unique(ids, return_counts=True)[1]
    _, blocks = rans.encode(ids, rans.FrequencyTable.fit(ids))
    assert (
        32 * sum(map(len, blocks)) < 1.02 * -(counts * np.log2(counts / len(ids))).sum()
    )


def test_shard_supports_random_access_and_isolates_corrupt_blocks(tmp_path):
    ids = zipf_ids(3 * rans.BLOCK_SIZE + 9)
    path = tmp_path / "shard.rans"
    write_shard(str(path), pa.array([5, None]), np.array([9, 3 * rans.BLOCK_SIZE]), ids)
    shard = Shard(str(path))
    intact = path.read_bytes()
    assert shard.doc_ids.to_pylist() == [5, None]
    for start, stop in [
        (0, 0),
        (0, len(ids)),
        (rans.BLOCK_SIZE - 1, rans.BLOCK_SIZE + 1),
        (len(ids) - 1, len(ids)),
    ]:
        assert np.array_equal(shard.ids(start, stop), ids[start:stop])

    # Simulate corruption: a bit flip in the third block, a bit flip in the table, and a truncated file.
    path.write_bytes(intact[:-100] + bytes([intact[-100] ^ 1]) + intact[-99:])
    assert np.array_equal(shard.ids(0, 2 * rans.BLOCK_SIZE), ids[: 2 * rans.BLOCK_SIZE])
    for content in (
        path.read_bytes(),
        intact[:50] + bytes([intact[50] ^ 1]) + intact[51:],
        intact[:-1],
        b"x" * 99,
    ):
        path.write_bytes(content)
        with pytest.raises(ValueError):
            Shard(str(path)).ids(0, len(ids))


@pytest.mark.parametrize("cached_words", [50, 10**6])
@pytest.mark.parametrize(
    "odd", [[], ["İ", "́", "J̌", "ΟΔΟΣ", "\xa0", "\x1c", "\x85", "😀", "\x00", "٣"]]
)
def test_per_word_encoding_matches_reference_tokenizer(monkeypatch, cached_words, odd):
    monkeypatch.setattr(tokenizing, "CACHED_WORDS", cached_words)
    rng = random.Random(1)
    encoder = TextEncoder(Path(WORD_BPE).read_text())
    fragments = [
        *"abéÖß中 \n\t\r\x0b.,!?'-1",
        " ",
        " ",
        "'s",
        "'LL",
        "the",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        *odd,
    ]
    for _ in range(4):
        texts = [
            None,
            *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(500)),
        ]
        ids, lengths = encoder.encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(lengths))[:-1]
        ] == reference_token_ids(WORD_BPE, texts)


def test_per_word_encoding_requires_tokenizer_that_drops_whitespace():
    assert [
        supports_per_word_encoding(json.loads(Path(file).read_text()))
        for file in (WORD_BPE, BYTE_BPE)
    ] == [True, False]


@pytest.mark.parametrize("file", [WORD_BPE, BYTE_BPE], ids=["words", "bytes"])
def test_edge_case_rows_round_trip_in_order_across_shards_and_slices(
    spark, tmp_path, many_partitions, monkeypatch, file
):
    monkeypatch.setattr(token_store, "SLICE_TOKENS", 9000)
    rng = random.Random(2)
    texts = [*EDGE_CASE_TEXTS, *(random_text(rng, 400) for _ in range(150))]
    rows = [*enumerate(texts, -3), (9, "twice"), (9, "twice"), (None, "x")]
    docs = with_conflicting_columns(create_df(spark, rows, "doc_id long, text string"))
    manifest = write_token_store(
        docs, tmp_path / "store", file, end_id=1, shard_tokens=20_000
    )
    assert manifest.count() > 8
    # Simulate an orphaned file left by a failed task.
    (tmp_path / "store" / "shards" / "part-000000-0000-lost.rans").write_bytes(b"half")

    stored = sorted(
        read_token_store(spark, tmp_path / "store").collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in stored] == [
        *sorted(doc_id for doc_id, _ in rows[:-1]),
        None,
    ]
    assert [row.start for row in stored] == np.cumsum(
        [0] + [row.n_tokens for row in stored]
    )[:-1].tolist()
    expected = [
        (doc_id, [*ids, 1])
        for (doc_id, _), ids in zip(
            rows, reference_token_ids(file, [text for _, text in rows])
        )
    ]
    assert sorted(map(repr, expected)) == sorted(
        repr((row.doc_id, row.ids)) for row in stored
    )


def test_task_retry_after_shard_write_does_not_duplicate_rows(
    spark, tmp_path, many_partitions, monkeypatch
):
    def write_then_fail_first_attempt(*args):
        size = write_shard(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("The executor is lost")
        return size

    monkeypatch.setattr(token_store, "write_shard", write_then_fail_first_attempt)
    rng = random.Random(3)
    texts = [random_text(rng, 50) for _ in range(80)]
    manifest = write_token_store(
        documents(spark, texts), tmp_path / "store", WORD_BPE, end_id=1
    )
    assert len(list(tmp_path.glob("store/shards/*.rans"))) == 2 * manifest.count()
    stored = sorted(
        read_token_store(spark, tmp_path / "store").collect(), key=lambda row: row.start
    )
    assert [row.ids for row in stored] == [
        [*ids, 1] for ids in reference_token_ids(WORD_BPE, texts)
    ]


def test_empty_corpus_overwrites_existing_store(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_token_store(spark, tmp_path / "store")
    for texts in (["a", "b"], []):
        write_token_store(
            documents(spark, texts), tmp_path / "store", WORD_BPE, end_id=1
        )
        assert read_token_store(spark, tmp_path / "store").count() == len(texts)


def test_token_digests_match_reference_on_sample_data(spark, small_tables):
    expected = expected_digests(read_table_rows(small_tables, "documents"))
    assert_same_rows(queries.token_digests(spark, small_tables), expected)

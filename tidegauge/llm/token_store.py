"""Read and write a corpus as a single stream of token ids in rANS-compressed shards.

A store is a directory containing ``shards/`` (see ``token_shards``) and a ``manifest`` table that lists them in order.
Readers only use files listed in the manifest, which Spark commits, so failed or retried tasks cannot corrupt the store.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge import storage
from tidegauge.llm import rans
from tidegauge.llm.batches import (
    TEXT_BYTES,
    rebatch_by_text_size,
    to_list_array,
    sizes_to_offsets,
    release_memory,
)
from tidegauge.llm.files import unique_file_name
from tidegauge.llm.frames import select_id_and_text, share
from tidegauge.llm.token_shards import Shard, write_shard
from tidegauge.llm.tokenizing import TextEncoder
from tidegauge.operators.ordering import running_totals
from tidegauge.workspace import materialize

SHARD_TOKENS = 1 << 23
SLICE_TOKENS = rans.BLOCK_SIZE * rans.BLOCKS_PER_BATCH
TASK_TOKENS = 1 << 26
_WRITTEN_SHARDS_SCHEMA = (
    "partition int, number int, file string, n_docs long, n_tokens long, n_bytes long"
)
_MANIFEST_SCHEMA = "file string, start long, n_docs long, n_tokens long, n_bytes long"


def write_token_store(
    docs_df: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and write the tokens in document id order. Returns the manifest.

    Texts are range-partitioned in a single shuffle. Once a task has buffered ``shard_tokens`` tokens, it ends the shard
    at a document boundary, builds the frequency table shared by the shard's blocks, and encodes the blocks.

    A null or empty text is stored as just ``end_id``. No rows are dropped: duplicate ids are ordered deterministically,
    and null ids sort last. Empty input produces an empty store. An existing store at ``path`` is replaced once the new
    one is complete, and is kept under ``_replaced``.
    """
    spark = docs_df.sparkSession
    encoder = share(spark, TextEncoder(storage.read_text(spark, tokenizer_file)))
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    sorted_df = (
        select_id_and_text(docs_df, id_column, text_column)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )

    with storage.replacing(spark, storage.qualify_path(spark, path)) as staging_dir:

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            for shard_index, (doc_ids, lengths, token_ids) in enumerate(
                _iter_shards(batches, encoder.value, end_id, shard_tokens)
            ):
                file_name = unique_file_name(partition_id, shard_index, ".rans")
                n_bytes = write_shard(
                    f"{staging_dir}/shards/{file_name}", doc_ids, lengths, token_ids
                )
                yield pa.record_batch(
                    [
                        np.int32([partition_id]),
                        np.int32([shard_index]),
                        [file_name],
                        [len(lengths)],
                        [len(token_ids)],
                        [n_bytes],
                    ],
                    names=[
                        "partition",
                        "number",
                        "file",
                        "n_docs",
                        "n_tokens",
                        "n_bytes",
                    ],
                )

        shards_df = materialize(
            sorted_df.mapInArrow(write_partition, _WRITTEN_SHARDS_SCHEMA)
        )
        manifest_df = running_totals(
            shards_df, [], ["partition", "number"], ["n_tokens"]
        )
        manifest_df = manifest_df.select(
            "file",
            F.col("n_tokens_before").alias("start"),
            "n_docs",
            "n_tokens",
            "n_bytes",
        )
        manifest_df.write.parquet(storage.join(staging_dir, "manifest"))
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per shard with its ``file``, global token offset, and document, token and byte counts."""
    storage.require_exists(spark, storage.join(path, "manifest"), "token store")
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(storage.join(path, "manifest"))


def read_token_store(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Decode a store into ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array, or little-endian uint32 bytes if ``packed`` is set. Shards are split into slices that tasks
    decode independently from the block checkpoints. A corrupt shard fails the job.
    """
    path = storage.qualify_path(spark, path)
    manifest_df = read_manifest(spark, path)
    n_tokens = manifest_df.agg(F.sum("n_tokens")).first()[0] or 0
    slices_df = manifest_df.select(
        "file",
        "start",
        F.explode(
            F.sequence(F.lit(0), F.col("n_tokens") - 1, F.lit(SLICE_TOKENS))
        ).alias("offset"),
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            yield _read_slice(
                Shard(f"{path}/shards/{row['file']}"),
                row["start"],
                row["offset"],
                packed,
            )

    n_partitions = max(
        2 * spark.sparkContext.defaultParallelism, n_tokens // TASK_TOKENS
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return slices_df.repartition(n_partitions).mapInArrow(read_partition, schema)


def _iter_shards(
    batches: Iterable[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
    shard_tokens: int,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    buffer = []

    def flush() -> tuple[pa.Array, np.ndarray, np.ndarray]:
        doc_ids, lengths, token_ids = zip(*buffer)
        buffer.clear()
        return (
            pa.concat_arrays(doc_ids),
            np.concatenate(lengths),
            np.concatenate(token_ids),
        )

    for batch in rebatch_by_text_size(batches, min(2 * TEXT_BYTES, shard_tokens)):
        token_ids, lengths = encoder.encode(batch["text"])
        buffer.append(
            (
                batch["doc_id"],
                lengths + 1,
                np.insert(token_ids, np.cumsum(lengths), end_id),
            )
        )
        del token_ids
        release_memory()
        if sum(len(token_ids) for _, _, token_ids in buffer) >= shard_tokens:
            yield flush()
    if buffer:
        yield flush()


def _read_slice(
    shard: Shard, shard_start: int, offset: int, packed: bool
) -> pa.RecordBatch:
    """Read every document that starts within the slice, including any tokens past the end of the slice."""
    doc_offsets = sizes_to_offsets(shard.lengths)
    first_doc, end_doc = np.searchsorted(
        doc_offsets[:-1], [offset, offset + SLICE_TOKENS]
    ).tolist()
    lengths = shard.lengths[first_doc:end_doc]
    token_ids = shard.ids(int(doc_offsets[first_doc]), int(doc_offsets[end_doc]))
    if packed:
        ids_column = pa.array(
            [part.tobytes() for part in np.split(token_ids, np.cumsum(lengths))[:-1]],
            pa.binary(),
        )
    else:
        ids_column = to_list_array(lengths, token_ids.astype(np.int32))
    return pa.record_batch(
        [
            shard.doc_ids[first_doc:end_doc],
            shard_start + doc_offsets[first_doc:end_doc],
            lengths,
            ids_column,
        ],
        names=["doc_id", "start", "n_tokens", "ids"],
    )

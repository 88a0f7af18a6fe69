"""A distributed positional inverted index of a corpus, for phrase and proximity search.

Documents are grouped into segments of a few megabytes, with one posting list per segment and term. Building the index
therefore needs no shuffle, and frequent terms cause no skew: they are spread over as many tasks as the corpus itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge import storage
from tidegauge.functions.columns import named, text
from tidegauge.llm.batches import (
    ROW_BYTES,
    rebatch_by_text_size,
    to_list_array,
    sizes_to_offsets,
    release_memory,
)
from tidegauge.llm.frames import KEY_BYTES, select_id_and_text, share
from tidegauge.llm.postings import Phrases, Postings, invert
from tidegauge.llm.words import split_words_chunked
from tidegauge.operators.joins import broadcast_if_small
from tidegauge.operators.reshape import ensure_min_partitions
from tidegauge.workspace import materialize

SEGMENT_BYTES = 12 << 20
QUERY_BLOCK_BYTES = 4 << 20
# Each segment also has a metadata row with a null term, whose arrays hold its document ids and lengths.
_SCHEMA = "segment long, term string, positions array<int>, doc_ids array<long>"
_WRITE_OPTIONS = {"parquet.writer.version": "v2", "parquet.enable.dictionary": "false"}


@dataclass(frozen=True)
class PositionalIndex:
    """A persisted positional index. Build it once and reuse it for any number of query sets."""

    table: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str,
        id_column: str = "doc_id",
        text_column: str = "text",
        segment_bytes: int = SEGMENT_BYTES,
    ) -> PositionalIndex:
        """Index every word of every row, including duplicates and rows with null ids. Null text is treated as empty."""

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment_idx, batch in enumerate(
                rebatch_by_text_size(batches, segment_bytes)
            ):
                yield from _segment_rows(
                    TaskContext.get().partitionId() << 32 | segment_idx, batch
                )

        index_rows = ensure_min_partitions(
            select_id_and_text(docs, id_column, text_column)
        ).mapInArrow(index_partition, _SCHEMA)
        with storage.replacing(docs.sparkSession, path) as output_dir:
            # These options make Parquet use bit-packed delta encoding for the ascending positions.
            index_rows.write.options(**_WRITE_OPTIONS).parquet(output_dir)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PositionalIndex:
        """Open an existing index at ``path``."""
        storage.require_exists(spark, path, "positional index")
        return cls(spark.read.schema(_SCHEMA).parquet(str(path)))

    def documents(self) -> DataFrame:
        """Return the key (``segment``, ``ordinal``), ``doc_id`` and ``n_words`` of each indexed row."""
        entries = F.posexplode(F.arrays_zip("doc_ids", "positions")).alias(
            "ordinal", "entry"
        )
        return (
            self.table.filter("term IS NULL")
            .select("segment", entries)
            .selectExpr(
                "segment",
                "ordinal",
                "entry.doc_ids AS doc_id",
                "CAST(entry.positions AS LONG) AS n_words",
            )
        )

    def search(
        self,
        items: DataFrame,
        window: int,
        slop: int = 0,
        id_column: str = "item_id",
        text_column: str = "text",
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Find every occurrence of ``window`` consecutive words from an item. Shorter items are matched whole.

        A match contains the words in order, with at most ``slop`` intervening words in total; 0 requires an exact
        phrase. Overlapping matches are merged into one row per document, item and passage, with the document's key
        and ``doc_id``, ``item_id`` as a string, ``first_word`` and ``last_word`` (0-based), and ``is_exact``, which is
        true if any merged match is an exact phrase. Items without words match nothing.

        Items are broadcast in blocks of about ``block_bytes``, and only the posting lists of their terms are shuffled.
        """
        if window < 1 or slop < 0:
            raise ValueError("window must be positive, and slop must not be negative")
        items = items.select(
            named(id_column).cast("string").alias("item_id"),
            text(text_column).alias("text"),
        )
        items = materialize(items.distinct())
        total_bytes = (
            items.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 0
        )
        n_blocks = total_bytes // block_bytes + 1
        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
        results = (
            self._search_block(items.filter(block_id == i).toArrow(), window, slop)
            for i in range(n_blocks)
        )
        return reduce(DataFrame.union, results)

    def _search_block(self, items: pa.Table, window: int, slop: int) -> DataFrame:
        spark = self.table.sparkSession
        phrases = Phrases.of(items["text"].combine_chunks(), window)
        broadcast_queries = share(spark, (items["item_id"].combine_chunks(), phrases))
        terms = pa.table(
            {
                "term": phrases.vocabulary,
                "code": np.arange(len(phrases.vocabulary), dtype=np.int32),
            }
        )
        query_terms = spark.createDataFrame(terms, "term string, code int")
        query_terms = broadcast_if_small(
            query_terms, terms.nbytes + KEY_BYTES * len(terms)
        )
        postings = self.table.join(query_terms, "term").select(
            "segment", "code", "positions"
        )
        segment_metadata = self.table.filter("term IS NULL").select(
            "segment", "positions", "doc_ids"
        )

        def search_group(rows: pa.Table) -> pa.Table:
            release_memory()
            return _search_segment(rows, *broadcast_queries.value, slop)

        schema = "segment long, ordinal int, doc_id long, item_id string, first_word long, last_word long"
        rows = postings.unionByName(segment_metadata, allowMissingColumns=True)
        return rows.groupBy("segment").applyInArrow(
            search_group, f"{schema}, is_exact boolean"
        )


def _segment_rows(segment: int, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    release_memory()
    words = split_words_chunked(docs["text"])
    names = ["segment", "term", "positions", "doc_ids"]
    doc_lengths = to_list_array([len(docs)], words.counts.astype(np.int32))
    doc_ids = to_list_array([len(docs)], docs["doc_id"])
    yield pa.record_batch(
        [[segment], pa.nulls(1, pa.string()), doc_lengths, doc_ids], names=names
    )
    terms = words.vocabulary.cast(pa.string())
    postings = to_list_array(*invert(words.codes))
    release_memory()
    yield pa.record_batch(
        [
            np.full(len(terms), segment),
            terms,
            postings,
            pa.nulls(len(terms), doc_ids.type),
        ],
        names,
    )


def _search_segment(
    rows: pa.Table, item_ids: pa.Array, phrases: Phrases, slop: int
) -> pa.Table:
    rows = rows.sort_by("code")
    positions = rows["positions"][:-1].combine_chunks()
    doc_lengths = rows["positions"][-1].values.to_numpy()
    doc_ids = rows["doc_ids"][-1].values
    sizes = positions.value_lengths().to_numpy()
    postings = Postings(
        rows["code"][:-1].to_numpy(),
        sizes,
        positions.flatten().to_numpy(),
        sizes_to_offsets(doc_lengths),
    )
    doc_idx, item_idx, first_word, last_word, gaps = postings.passages(phrases, slop).T
    return pa.table(
        {
            "segment": np.full(len(doc_idx), rows["segment"][0].as_py()),
            "ordinal": doc_idx.astype(np.int32),
            "doc_id": doc_ids.take(doc_idx),
            "item_id": item_ids.take(item_idx),
            "first_word": first_word,
            "last_word": last_word,
            "is_exact": gaps == 0,
        }
    )

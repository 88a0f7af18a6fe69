"""Base class and helpers for streaming jobs: checkpointing, idempotent writes and deduplication."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidegauge import storage
from tidegauge.sources.load_table import LoadTable, MergeFunction

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """Base class for streaming jobs that write their tables and checkpoint to ``output_dir``.

    Each micro-batch uses its batch ID as the load number and never reads later loads. On restart, Spark replays the
    unfinished micro-batch with the same ID and overwrites that load, so no row is lost or counted twice.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.output_dir = output_dir

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def store(self, rows: DataFrame, load: int) -> None:
        """Write one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last stored micro-batch."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job, triggering at an interval such as ``"1 minute"``, or with ``availableNow`` if unset."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .trigger(**trigger)
            .foreachBatch(self.store)
        )
        with _use_rocksdb_state_store(self.spark):
            return writer.start(
                checkpointLocation=storage.join(self.output_dir, "checkpoint")
            )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all new data since the last run, then stop and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def table(
        self,
        name: str,
        merge_fn: MergeFunction | None = None,
        sort_by: Sequence[str] = (),
    ) -> LoadTable:
        """Return the output table ``name`` under ``output_dir``."""
        return LoadTable(
            self.spark, storage.join(self.output_dir, name), merge_fn, sort_by
        )


def count_deliveries(stream: DataFrame, key: str) -> DataFrame:
    """Emit one row per ``key`` in each micro-batch, with a running ``copies`` count and an ``is_first`` flag.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a hot key does not cause skew.
    Every key stays in state indefinitely, along with the stream's other columns, so late rows are never dropped.
    """
    payload_exprs = [
        F.first(name).alias(name) for name in stream.columns if name != key
    ]
    # In a streaming query this is the micro-batch timestamp, which is checkpointed and so stays the same on replay.
    timestamped_df = stream.withColumn("_batch_time", F.current_timestamp())
    is_first = F.expr("min(_batch_time) = max(_batch_time) AS is_first")
    return timestamped_df.groupBy(key).agg(
        *payload_exprs, F.count("*").alias("copies"), is_first
    )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate the stream by ``key``; see ``count_deliveries``."""
    return count_deliveries(stream, key).filter("is_first").drop("copies", "is_first")


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily select the RocksDB state store to keep state off the heap, unless a provider is already set."""
    if spark.conf.get(STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(STATE_STORE_SETTING, ROCKSDB_STATE_STORE)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_SETTING)

"""An incremental Parquet table built from sequentially numbered, idempotent loads."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge import storage
from tidegauge.functions.columns import sum_columns
from tidegauge.operators.joins import lookup

MergeFunction = Callable[[DataFrame], DataFrame]

MAX_PUSHDOWN_KEYS = 1000


class LoadTable:
    """A table with one directory per load (e.g. a micro-batch). A load is committed once it has a ``_SUCCESS`` marker.

    Without ``merge``, the table is the union of all loads. With it, each load is a delta and ``merge`` combines them
    on read, so write cost scales with the size of the delta rather than the table. ``merge`` must accept its own
    output.

    Load IDs are contiguous from 0. Compaction is tiered: every ``compact_every`` loads are compacted into one directory
    sorted by ``sort_by``, every ``compact_every`` of those are compacted again, and so on. Both write amplification and
    the number of directories per read therefore grow logarithmically with the number of loads. Data is never deleted,
    but anything covered by a directory in ``_merged`` can safely be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: MergeFunction | None = None,
        sort_by: Sequence[str] = (),
        compact_every: int = 10,
    ) -> None:
        self.spark = spark
        self.path = path
        self.merge = merge
        self.sort_by = list(sort_by)
        self.compact_every = compact_every

    def next_load(self) -> int:
        """Return the ID that follows the last committed load."""
        return self._cover()[1]

    def put(self, load: int, df: DataFrame) -> DataFrame:
        """Write a load, replacing any partial or complete output from earlier attempts, and return the stored rows."""
        tier_size = 1
        while load and load % (tier_size * self.compact_every) == 0:
            tier_size *= self.compact_every
        if tier_size > 1:
            self._compact(load - tier_size, load)
        self._write(df, self._load_folder(load))
        return self.spark.read.schema(df.schema).parquet(self._load_folder(load))

    def compact(self) -> None:
        """Compact all committed loads into a single directory."""
        if end := self.next_load():
            self._compact(0, end)

    def read(
        self, before: int | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Read the table from all committed loads, or only those with an ID less than ``before``.

        ``like`` supplies the table's schema. If given, a table with no loads reads as empty instead of raising.
        """
        paths, end = self._cover(before=before)
        df = self._open(paths, like)
        return (
            self.merge(df)
            if self.merge and paths != [self._merged_folder(0, end)]
            else df
        )

    def history(self, keys: DataFrame, before: int, like: DataFrame) -> DataFrame:
        """Return the unmerged rows matching ``keys`` from loads with an ID less than ``before``.

        The keys, or their min/max range if there are too many, are pushed down to skip files and row groups.
        """
        paths, _ = self._cover(before=before)
        if not paths or not (key_rows := keys.take(MAX_PUSHDOWN_KEYS + 1)):
            return like.limit(0)
        df = self._open(paths, like)
        for name in keys.columns:
            if len(key_rows) <= MAX_PUSHDOWN_KEYS:
                predicate = F.col(name).isin({key[name] for key in key_rows} - {None})
            else:
                predicate = F.col(name).between(
                    *keys.agg(F.min(name), F.max(name)).first()
                )
            df = df.filter(predicate | F.col(name).isNull())
        return lookup(df, keys, keys.columns, "left_semi")

    def _compact(self, start: int, end: int) -> None:
        paths, _ = self._cover(start, end)
        if paths != [self._merged_folder(start, end)]:
            df = self._open(paths, None)
            df = self.merge(df) if self.merge else df
            df = df.orderBy(self.sort_by) if self.sort_by else df.hint("rebalance")
            self._write(df, self._merged_folder(start, end))

    def _cover(
        self, start: int = 0, before: int | None = None
    ) -> tuple[list[str], int]:
        """Return the fewest directories covering the committed loads from ``start``, and the next load ID after them.

        Avoids listing the table's root directory.
        """
        paths = []
        while before is None or start < before:
            markers = storage.glob(
                self.spark, storage.join(self._merged_folder(start, "*"), "_SUCCESS")
            )
            end_ids = [
                int(marker.removesuffix("/_SUCCESS").rpartition("=")[2])
                for marker in markers
            ]
            if end := max(
                (end for end in end_ids if before is None or end <= before), default=0
            ):
                paths.append(self._merged_folder(start, end))
                start = end
            elif storage.exists(
                self.spark, storage.join(self._load_folder(start), "_SUCCESS")
            ):
                paths.append(self._load_folder(start))
                start += 1
            else:
                break
        return paths, start

    def _open(self, paths: Sequence[str], like: DataFrame | None) -> DataFrame:
        if like is None:
            if not paths:
                raise FileNotFoundError(f"Nothing has been loaded into {self.path}")
            return self.spark.read.parquet(*paths)
        return (
            self.spark.read.schema(like.schema).parquet(*paths)
            if paths
            else like.limit(0)
        )

    def _load_folder(self, load: int) -> str:
        return storage.join(self.path, f"load={load}")

    def _merged_folder(self, start: int, end: int | str) -> str:
        return storage.join(self.path, "_merged", f"from={start}", f"before={end}")

    def _write(self, df: DataFrame, output_dir: str) -> None:
        with storage.replacing(self.spark, output_dir) as target:
            df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            ).parquet(target)


def merge_by_sum(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that sums the non-key columns per key, for loads that contain increments."""

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *sum_columns(*(name for name in df.columns if name not in keys))
        )

    return merge


def merge_by_latest(keys: Sequence[str], version: str) -> MergeFunction:
    """Return a merge function that keeps the highest ``version`` of each key, for loads that contain upserts."""

    def merge(df: DataFrame) -> DataFrame:
        value_struct = F.struct(*(name for name in df.columns if name not in keys))
        return (
            df.groupBy(*keys)
            .agg(F.max_by(value_struct, version).alias("_row"))
            .select(*keys, "_row.*")
        )

    return merge

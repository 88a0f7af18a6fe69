"""Incremental drift scoring for streams.

All scores are derived from additive counts. Each micro-batch stores its own counts, then rescores only the affected
batches or windows from their stored counts. Earlier input rows are never reread. Counts are specific to the baseline
they were computed against, so changing the baseline requires a new output directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.operators.detection import (
    DriftDetector,
    DriftCounts,
    explode_sliding_windows,
)
from tidegauge.operators.joins import lookup
from tidegauge.operators.numeric_drift import BINNED_CELL_COLUMNS
from tidegauge.operators.reshape import union_by_name
from tidegauge.sources.load_table import merge_by_latest, merge_by_sum
from tidegauge.streaming.job import StreamJob, deduplicate_stream
from tidegauge.workspace import cached

WINDOW_START_COLUMN = "window_start"


class _DriftAggregationJob(StreamJob):
    def __init__(
        self, spark: SparkSession, output_dir: str, detector: DriftDetector
    ) -> None:
        if not detector.keys:
            raise ValueError(
                "A stream has no end, so its detector needs keys that name a batch or a window"
            )
        super().__init__(spark, output_dir)
        self.detector = detector
        sort_columns = ["is_open", *detector.keys]
        self.tallies = self.table(
            "tallies",
            lambda counts_df: self._merged(counts_df).as_table(),
            sort_by=sort_columns,
        )

    def _add(self, rows: DataFrame, load: int) -> tuple[DataFrame, DataFrame]:
        """Store a micro-batch's counts and return them along with the affected keys."""
        with cached(rows):
            # Populate the cache first: the aggregations run concurrently and would otherwise each scan the source.
            rows.select().write.format("noop").mode("append").save()
            new_counts_df = self.tallies.put(load, self.detector.tally(rows).as_table())
        return new_counts_df, DriftCounts.from_table(new_counts_df).sizes.select(
            *self.detector.keys
        )

    def _merged(self, counts_df: DataFrame) -> DriftCounts:
        return self.detector.merge(DriftCounts.from_table(counts_df))


class DriftMonitor(_DriftAggregationJob):
    """Maintains one current incident per batch, computed from all of its rows across micro-batches.

    When the baseline does not fix the bin range, the batch's own range is used and counts are stored per distinct
    value ("open" cells). They are also stored binned, so the per-value counts are reread only in the rare case that
    a micro-batch changes the batch's minimum or maximum.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, detector: DriftDetector
    ) -> None:
        super().__init__(spark, output_dir, detector)
        # Batch size increases monotonically, so it serves as the version column.
        self.incidents = self.table(
            "incidents", merge_by_latest(detector.keys, version="batch_sample_size")
        )
        self.open_bins = self.table(
            "open_bins",
            merge_by_sum([*detector.keys, "feature", *BINNED_CELL_COLUMNS]),
            detector.keys,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*self.detector.keys, *self.detector.features)

    def store(self, rows: DataFrame, load: int) -> None:
        new_counts_df, affected_keys_df = self._add(rows, load)
        counts_df = new_counts_df.union(
            self.tallies.history(affected_keys_df, load, like=new_counts_df)
        ).filter("is_open IS NULL OR NOT is_open")
        if self.detector.numeric.open_features:
            binned_df = self._open_bins(new_counts_df, affected_keys_df, load).drop(
                "own_min", "own_max"
            )
            counts_df = union_by_name(
                [counts_df, binned_df.withColumn("part", F.lit("numeric"))]
            )
        # All open cells are now binned. Setting is_open to a literal lets scoring skip two scans for them.
        drift_counts = DriftCounts.from_table(
            counts_df.withColumn("is_open", F.lit(False))
        )
        # Numeric counts and sizes are summed during scoring. Only categories need pre-aggregating to one row each.
        drift_counts = drift_counts._replace(
            categorical=self._merged(counts_df).categorical
        )
        self.incidents.put(load, self.detector.incidents(drift_counts))

    def result(self) -> DataFrame:
        return self.incidents.read()

    def _open_bins(
        self, new_counts_df: DataFrame, affected_keys_df: DataFrame, load: int
    ) -> DataFrame:
        """Update and return the affected batches' open cell counts, binned over each batch's current range."""
        numeric_check = self.detector.numeric
        group_keys = [*self.detector.keys, "feature"]
        range_keys = [*group_keys, "own_min", "own_max"]

        def merge_ranges(*dfs: DataFrame) -> DataFrame:
            return (
                union_by_name(dfs)
                .groupBy(*group_keys)
                .agg(F.min("own_min"), F.max("own_max"))
                .toDF(*range_keys)
            )

        previous_bins_df = self.open_bins.history(
            affected_keys_df,
            load,
            like=numeric_check.bin_open(
                new_counts_df, numeric_check.ranges(new_counts_df)
            ),
        )
        ranges_df = merge_ranges(previous_bins_df, numeric_check.ranges(new_counts_df))
        rebin_keys_df = lookup(
            merge_ranges(previous_bins_df), ranges_df, range_keys, "left_anti"
        ).select(*group_keys)
        counts_df = new_counts_df.union(
            self.tallies.history(rebin_keys_df, load, like=new_counts_df)
        )
        binned_df = self.open_bins.put(
            load, numeric_check.bin_open(counts_df, ranges_df)
        )
        return binned_df.union(
            lookup(
                previous_bins_df,
                merge_ranges(previous_bins_df, binned_df),
                range_keys,
                "left_semi",
            )
        )


class SlidingWindowDriftMonitor(_DriftAggregationJob):
    """Maintains drift scores for deduplicated requests over windows of ``days`` submission days, sliding by one day.

    The detector's keys must include ``window_start``. Counts are stored by day, not by window.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        detector: DriftDetector,
        days: int = 7,
    ) -> None:
        super().__init__(spark, output_dir, detector)
        self.days = days
        self.scores = self.table(
            "scores", merge_by_latest([*detector.keys, "feature"], version="n")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        dated_df = stream.withColumn(WINDOW_START_COLUMN, F.to_date("submitted_at"))
        projected_df = dated_df.select(
            "request_id", *self.detector.keys, *self.detector.features
        )
        return deduplicate_stream(projected_df, "request_id")

    def store(self, rows: DataFrame, load: int) -> None:
        new_counts_df, affected_keys_df = self._add(rows, load)
        overlap_days = self.days - 1
        required_days_df = affected_keys_df.withColumn(
            WINDOW_START_COLUMN,
            F.explode(
                F.sequence(
                    F.date_sub(WINDOW_START_COLUMN, overlap_days),
                    F.date_add(WINDOW_START_COLUMN, overlap_days),
                )
            ),
        )
        daily_counts_df = new_counts_df.union(
            self.tallies.history(required_days_df.distinct(), load, like=new_counts_df)
        )
        window_counts_df, affected_windows_df = (
            explode_sliding_windows(df, WINDOW_START_COLUMN, self.days)
            for df in (daily_counts_df, affected_keys_df)
        )
        drift_counts = self._merged(
            lookup(
                window_counts_df, affected_windows_df, self.detector.keys, "left_semi"
            )
        )
        scores_df = self.detector.scores(drift_counts).select(
            *self.detector.keys, "feature", "n", "psi", "is_drifted"
        )
        self.scores.put(load, scores_df)

    def result(self) -> DataFrame:
        return self.scores.read()

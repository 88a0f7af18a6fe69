"""Incrementally updated tables. Applying a load is idempotent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge import storage
from tidegauge.functions.columns import sum_columns
from tidegauge.operators.outcomes import as_decisions, latest_decisions
from tidegauge.operators.profiling import accumulate_moments, load_moments
from tidegauge.sources.files import save_table
from tidegauge.sources.load_table import LoadTable, merge_by_latest


class LabelStore:
    """Stores each loan's current label, merged from a change feed regardless of arrival order or batch boundaries.

    A ledger deduplicates outcomes so that a redelivered one is not counted as a new version. A load's labels are
    written after its ledger entries and act as their commit marker.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._ledger = LoadTable(spark, storage.join(output_dir, "ledger"))
        self._labels = LoadTable(
            spark, storage.join(output_dir, "labels"), _latest_with_versions
        )

    def apply(self, outcomes_df: DataFrame) -> None:
        """Upsert labels from a load of outcomes. A late-arriving older row never overwrites a newer one."""
        load = self._labels.next_load()
        new_df = as_decisions(outcomes_df).distinct()
        if load:
            # Ids increase in arrival order, so this range filter lets the scan skip most of the ledger.
            min_id, max_id = outcomes_df.agg(
                F.min("outcome_id"), F.max("outcome_id")
            ).first()
            existing_df = self._ledger.read(load, like=new_df).filter(
                F.col("outcome_id").between(min_id, max_id)
            )
            new_df = new_df.join(existing_df, "outcome_id", "left_anti")
        inserted_df = self._ledger.put(load, new_df)
        self._labels.put(
            load, _latest_with_versions(inserted_df.withColumn("versions", F.lit(1)))
        )

    def compact(self) -> None:
        """Compact the existing loads into one row per loan, so that readers do not have to merge them."""
        self._labels.compact()

    def current(self) -> DataFrame:
        """Return each loan's latest ``outcome_id``, ``recorded_at`` and ``label``, with its ``versions`` count."""
        return self._labels.read()


def _latest_with_versions(rows: DataFrame) -> DataFrame:
    return latest_decisions(rows, *sum_columns("versions"))


def update_running_profile(
    rows: DataFrame, features: Sequence[str], load: str, output_dir: str
) -> DataFrame:
    """Merge one or more complete loads, identified by the column ``load``, into the stored profile and return it.

    The profile has one row of cumulative statistics per load and feature. Only the input rows are scanned: earlier
    loads are represented by their stored moments, and a redelivered load replaces its previous moments.
    """
    moments_table = LoadTable(
        rows.sparkSession,
        storage.join(output_dir, "moments"),
        merge_by_latest([load, "feature"], "delivery"),
    )
    delivery_id = moments_table.next_load()
    stored_df = moments_table.put(
        delivery_id,
        load_moments(rows, features, load).withColumn("delivery", F.lit(delivery_id)),
    )
    return save_table(
        accumulate_moments(moments_table.read(like=stored_df), load),
        output_dir,
        "profile",
    )

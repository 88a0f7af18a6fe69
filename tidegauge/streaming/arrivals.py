"""Daily aggregations of the request stream: on-time, late and redelivered requests.

Lateness is computed from each row's timestamps and does not depend on processing order, so a replay or a backfill
produces the same tables as the live stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions.columns import sum_columns
from tidegauge.operators.reshape import category_values, union_by_name
from tidegauge.sources.load_table import merge_by_latest
from tidegauge.streaming.job import StreamJob, count_deliveries
from tidegauge.workspace import cached

GRACE_HOURS = 24


def is_late(grace_hours: int = GRACE_HOURS) -> Column:
    """Return whether a request was received more than ``grace_hours`` after the end of its submission day."""
    day_start = "CAST(to_date(submitted_at) AS TIMESTAMP_NTZ)"
    return F.expr(f"received_at > {day_start} + INTERVAL {24 + grace_hours} HOURS")


class DailyCategoryCounts(StreamJob):
    """Counts each feature's categories per group and submission day, excluding late rows.

    Counts are emitted on every update instead of when the day closes, so recent days are available immediately.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        features: Sequence[str],
        keys: Sequence[str],
    ) -> None:
        super().__init__(spark, output_dir)
        self.features = features
        self.keys = [*keys, "event_day"]
        # Counts increase monotonically, so the count serves as the version column.
        self.counts = self.table(
            "counts", merge_by_latest([*self.keys, "feature", "category"], version="n")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        on_time_df = stream.filter(~is_late()).withColumn(
            "event_day", F.to_date("submitted_at")
        )
        categories_df = category_values(on_time_df, self.features, self.keys).filter(
            "category IS NOT NULL"
        )
        return categories_df.groupBy(*self.keys, "feature", "category").agg(
            F.count("*").alias("n")
        )

    def store(self, rows: DataFrame, load: int) -> None:
        self.counts.put(load, rows)

    def result(self) -> DataFrame:
        return self.counts.read()


class ArrivalAudit(StreamJob):
    """Counts on-time, late and redelivered requests per submission day, and stores each late request."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.late_requests = self.table("late_requests")
        self.redeliveries = self.table(
            "redeliveries", merge_by_latest(["request_id"], version="redelivered")
        )
        self.days = self.table("days", _merge_daily_counts)

    def prepare(self, stream: DataFrame) -> DataFrame:
        timing_df = stream.select(
            "request_id",
            F.to_date("submitted_at").alias("event_day"),
            F.expr("timestampdiff(MICROSECOND, submitted_at, received_at) AS delay"),
            is_late().alias("is_late"),
        )
        # Late request payloads bypass the state store, so state per ID stays small regardless of request size.
        late_df = stream.filter(is_late()).select(
            F.struct(*stream.columns).alias("late_request")
        )
        return union_by_name([count_deliveries(timing_df, "request_id"), late_df])

    def store(self, rows: DataFrame, load: int) -> None:
        with cached(rows):
            first_deliveries_df = rows.filter("is_first")
            counts_df = first_deliveries_df.selectExpr(
                "event_day",
                "int(is_late IS NOT TRUE) AS on_time",
                "int(is_late IS TRUE) AS late",
                "0 AS redelivered",
                "(delay - pmod(delay, 1000000)) div 1000000 AS max_delay_seconds",
            )
            self.days.put(load, _merge_daily_counts(counts_df))
            late_df = (
                rows.filter("late_request IS NOT NULL")
                .select("late_request.*")
                .dropDuplicates(["request_id"])
            )
            self.late_requests.put(
                load,
                late_df.join(
                    first_deliveries_df.filter("is_late"), "request_id", "left_semi"
                ),
            )
            redeliveries_df = rows.filter("copies > 1").selectExpr(
                "request_id", "event_day", "copies - 1 AS redelivered"
            )
            self.redeliveries.put(load, redeliveries_df)

    def result(self) -> DataFrame:
        return _merge_daily_counts(
            union_by_name([self.days.read(), self.redeliveries.read()])
        )


def _merge_daily_counts(rows: DataFrame) -> DataFrame:
    sum_exprs = sum_columns("on_time", "late", "redelivered")
    return rows.groupBy("event_day").agg(
        *sum_exprs, F.max("max_delay_seconds").alias("max_delay_seconds")
    )

"""Streaming ingestion of uploaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.operators.reshape import ensure_min_partitions
from tidegauge.operators.uploads import OK, UploadLayout
from tidegauge.plans.loading import ApplicationStore
from tidegauge.sources.load_table import merge_by_sum
from tidegauge.streaming.job import StreamJob


class UploadIngest(StreamJob):
    """Validates each upload, appends its accepted rows and log entry, and maintains totals per landing day."""

    def __init__(
        self, spark: SparkSession, output_dir: str, layout: UploadLayout
    ) -> None:
        super().__init__(spark, output_dir)
        self.applications = ApplicationStore(spark, output_dir, layout)
        self.totals = self.table("daily_totals", merge_by_sum(["landed_day"]))

    def store(self, rows: DataFrame, load: int) -> None:
        upload_log_df = self.applications.put_uploads(load, ensure_min_partitions(rows))
        landing_days_df = rows.select(
            "file_id", F.to_date("landed_at").alias("landed_day")
        )
        totals_df = (
            upload_log_df.join(landing_days_df, "file_id")
            .groupBy("landed_day")
            .agg(
                F.expr(f"count_if(status = '{OK}') AS accepted_files"),
                F.expr(f"count_if(status != '{OK}') AS refused_files"),
                F.expr(f"sum(IF(status = '{OK}', row_count, 0)) AS rows_loaded"),
            )
        )
        self.totals.put(load, totals_df)

    def result(self) -> DataFrame:
        return self.totals.read()

"""Streaming job that assigns a severity to incoming incidents and emits alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegauge.operators.investigation import investigate
from tidegauge.streaming.job import StreamJob, deduplicate_stream


class IncidentAlerts(StreamJob):
    """Appends exactly one alert per incident with drift, deduplicating redelivered incidents."""

    def __init__(
        self, spark: SparkSession, output_dir: str, registry: DataFrame | None
    ) -> None:
        super().__init__(spark, output_dir)
        self.registry = registry
        self.alerts = self.table("alerts")

    def prepare(self, stream: DataFrame) -> DataFrame:
        drifted_df = investigate(stream, self.registry).filter("num_drifted > 0")
        alerts = drifted_df.select(
            "incident_id",
            "model_id",
            "raised_at",
            "num_drifted",
            "auc_drop",
            "severity",
        )
        return deduplicate_stream(alerts, "incident_id")

    def store(self, batch_df: DataFrame, load: int) -> None:
        self.alerts.put(load, batch_df)

    def result(self) -> DataFrame:
        return self.alerts.read()

"""Model scoring for the request stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegauge.sources.artifacts import load_bundle
from tidegauge.streaming.job import StreamJob, deduplicate_stream


class RequestScorer(StreamJob):
    """Appends one score per request, using the preprocessor and model loaded at job initialization."""

    def __init__(self, spark: SparkSession, output_dir: str, model_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.bundle = load_bundle(spark, model_dir)
        self.scores = self.table("scores")

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Deduplicate after scoring so that the state store holds scores instead of full requests.
        scored_df = self.bundle.score(stream, ["request_id", "submitted_at"])
        return deduplicate_stream(scored_df, "request_id")

    def store(self, rows: DataFrame, load: int) -> None:
        self.scores.put(load, rows)

    def result(self) -> DataFrame:
        return self.scores.read()

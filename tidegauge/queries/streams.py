"""Queries that run each streaming job over all available data and return its final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegauge.operators.detection import DriftDetector
from tidegauge.queries.catalog import (
    APPLICATION_UPLOAD_LAYOUT,
    BATCH_KEYS,
    LOAN_FEATURES,
    MODEL_KEYS,
    load_model_distributions,
    read_table_stream,
    table,
)
from tidegauge.queries.drift import build_batch_detector
from tidegauge.queries.training import train_and_save_approval_model
from tidegauge.streaming.alerts import IncidentAlerts
from tidegauge.streaming.arrivals import ArrivalAudit, DailyCategoryCounts
from tidegauge.streaming.drift import DriftMonitor, SlidingWindowDriftMonitor
from tidegauge.streaming.ingest import UploadIngest
from tidegauge.streaming.metrics import LiveMetrics, prediction_events
from tidegauge.streaming.scoring import RequestScorer
from tidegauge.workspace import scratch_dir


def ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploads as they arrive and return daily counts of accepted files, rejected files and loaded rows."""
    job = UploadIngest(spark, scratch_dir(spark, "uploads"), APPLICATION_UPLOAD_LAYOUT)
    return job.catch_up(read_table_stream(spark, data_dir, "landing_files"))


def run_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one drift result per batch, updating it as requests arrive."""
    job = DriftMonitor(
        spark, scratch_dir(spark, "monitor"), build_batch_detector(spark, data_dir)
    )
    incidents_df = job.catch_up(
        read_table_stream(spark, data_dir, "inference_requests")
    )
    return incidents_df.select(
        *BATCH_KEYS, "batch_sample_size", "drifted_features", "has_drift"
    )


def window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily category counts for each model, excluding late requests."""
    job = DailyCategoryCounts(
        spark, scratch_dir(spark, "counts"), LOAN_FEATURES.categorical, MODEL_KEYS
    )
    return job.catch_up(read_table_stream(spark, data_dir, "inference_requests"))


def sliding_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's PSI over seven-day sliding windows of deduplicated requests."""
    keys = [*MODEL_KEYS, "window_start"]
    detector = DriftDetector(
        load_model_distributions(spark, data_dir),
        LOAN_FEATURES.numeric,
        keys=keys,
        tests=False,
    )
    job = SlidingWindowDriftMonitor(spark, scratch_dir(spark, "windows"), detector)
    return job.catch_up(read_table_stream(spark, data_dir, "inference_requests"))


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late and redelivered requests per day to audit what the daily windows miss."""
    return ArrivalAudit(spark, scratch_dir(spark, "arrivals")).catch_up(
        read_table_stream(spark, data_dir, "inference_requests")
    )


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming requests and score them with a saved preprocessor and model."""
    job = RequestScorer(
        spark,
        scratch_dir(spark, "scores"),
        train_and_save_approval_model(spark, data_dir),
    )
    return job.catch_up(read_table_stream(spark, data_dir, "inference_requests")).drop(
        "submitted_at"
    )


def live_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each model's daily confusion matrix from the prediction and outcome streams, including corrections."""
    input_streams = (
        read_table_stream(spark, data_dir, name)
        for name in ("prediction_log", "loan_outcomes")
    )
    events_df = prediction_events(
        *input_streams, table(spark, data_dir, "model_registry")
    )
    return LiveMetrics(spark, scratch_dir(spark, "metrics")).catch_up(events_df)


def incident_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a severity to incoming incidents and emit one alert per incident with drift."""
    job = IncidentAlerts(
        spark, scratch_dir(spark, "alerts"), table(spark, data_dir, "model_registry")
    )
    return job.catch_up(read_table_stream(spark, data_dir, "incident_log")).drop(
        "raised_at"
    )

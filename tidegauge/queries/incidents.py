"""Investigation, reporting and trend queries for logged drift incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge import storage
from tidegauge.operators import history
from tidegauge.operators.investigation import (
    actions_or_default,
    deduplicate_incidents,
    investigate,
    explode_shifts,
)
from tidegauge.operators.reporting import render_shift_summary, render_shift_table
from tidegauge.plans import monitoring
from tidegauge.queries.catalog import BATCH_KEYS, LOAN_SETTINGS, MODEL_KEYS, path, table
from tidegauge.sources.reports import PAYLOADS_DIR, save_payloads
from tidegauge.workspace import scratch_dir


def investigations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Investigate every incident, save the findings and return a summary of each investigation."""
    output_dir = scratch_dir(spark, "investigations")
    findings_df = monitoring.investigate_incidents(
        spark,
        path(data_dir, "incident_log"),
        output_dir,
        path(data_dir, "model_registry"),
    )
    return findings_df.selectExpr(
        "incident_id",
        "batch_sample_size",
        "num_drifted",
        "shifts.feature AS ranked_features",
        "weighted_impact",
        "auc_drop",
        "hypotheses.hypothesis_id AS hypothesis_ids",
        "array_size(actions) AS action_count",
    )


def investigate_payload_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each batch's incident as JSON, investigate the payloads with their batch data and return every shift."""
    requests_path = path(data_dir, "inference_requests")
    baselines_path = path(data_dir, "baseline_features")
    output_dir = scratch_dir(spark, "investigations")
    monitoring.detect_drift(
        spark, requests_path, baselines_path, output_dir, LOAN_SETTINGS, BATCH_KEYS
    )
    findings_df = monitoring.explain_incidents(
        spark,
        storage.join(output_dir, PAYLOADS_DIR),
        output_dir,
        path(data_dir, "model_registry"),
        baselines_path,
        requests_path,
        BATCH_KEYS,
    )
    return explode_shifts(findings_df, *BATCH_KEYS, "auc_drop").select(
        *BATCH_KEYS,
        *(
            "feature",
            "shift_rank",
            "psi",
            "direction",
            "batch_mean",
            "pct_change",
            "top_category",
        ),
        F.expr("100 * top_share AS top_pct"),
        "impact_score",
        "auc_drop",
        render_shift_summary(F.struct("*")).alias("summary"),
    )


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the five-section Markdown report for each incident."""
    lookup_paths = path(data_dir, "model_registry"), path(data_dir, "baseline_features")
    reports_df = monitoring.write_reports(
        spark,
        path(data_dir, "incident_log"),
        scratch_dir(spark, "reports"),
        *lookup_paths,
    )
    return reports_df.select("incident_id", "num_drifted", "severity", "report_md")


def ranked_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each incident's drifted features by descending drift score, filling missing scores with defaults."""
    findings_df = investigate(
        _load_distinct_incidents(spark, data_dir),
        profile=table(spark, data_dir, "baseline_features"),
    )
    score_cols = ("psi", "ks_stat", "ks_p_value", "chi2_stat", "chi2_p_value")
    return explode_shifts(findings_df, "incident_id").select(
        "incident_id", "shift_rank", "feature", "feature_type", *score_cols
    )


def impact_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drifted feature's PSI weighted by its feature importance."""
    findings_df = investigate(
        _load_distinct_incidents(spark, data_dir),
        table(spark, data_dir, "model_registry"),
    )
    return explode_shifts(findings_df, "incident_id").select(
        "incident_id", "entry_no", "feature", "psi", "importance_weight", "impact_score"
    )


def hypotheses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return root-cause hypotheses for each incident, citing its top three drifted features."""
    return investigate(_load_distinct_incidents(spark, data_dir)).select(
        "incident_id", F.inline_outer("hypotheses")
    )


def actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered engineering actions recommended in each incident's report."""
    findings_df = investigate(_load_distinct_incidents(spark, data_dir))
    actions_df = findings_df.select(
        "incident_id", F.posexplode(actions_or_default()).alias("place", "action_text")
    )
    return actions_df.selectExpr("incident_id", "place + 1 AS action_no", "action_text")


def export_incidents_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each incident as a JSON payload for downstream systems, then read back and return the payloads."""
    payloads_df = save_payloads(
        _load_distinct_incidents(spark, data_dir), scratch_dir(spark, "payloads")
    )
    return payloads_df.selectExpr(
        "json_tuple(payload_json, 'incident_id', 'drift_scores') AS (id, scores)", "*"
    ).selectExpr(
        "id AS incident_id",
        "array_size(json_object_keys(scores)) AS num_scores",
        "payload_json",
    )


def feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the Markdown table body of ranked features for each incident with drift."""
    findings_df = investigate(
        _load_distinct_incidents(spark, data_dir),
        profile=table(spark, data_dir, "baseline_features"),
    )
    return findings_df.filter("num_drifted > 0").select(
        "incident_id", render_shift_table().alias("table_md")
    )


def severity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's incidents by month and severity to track its stability over time."""
    findings_df = investigate(
        _load_distinct_incidents(spark, data_dir),
        table(spark, data_dir, "model_registry"),
    )
    return history.severity_trend(findings_df, MODEL_KEYS)


def feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise incident history per model and feature to identify recurring drift."""
    return history.feature_history(
        investigate(_load_distinct_incidents(spark, data_dir)), MODEL_KEYS
    )


def _load_distinct_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_incidents(table(spark, data_dir, "incident_log"))

"""Monitoring pipeline: detect drift, investigate the incidents, and report on them.

The output directory is an audit trail: each job upserts by ``incident_id`` and retains records from earlier runs.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from tidegauge import storage
from tidegauge.operators.baseline import Baseline
from tidegauge.operators.detection import DriftDetector, check_missing_features
from tidegauge.operators.investigation import (
    as_records,
    deduplicate_incidents,
    investigate,
)
from tidegauge.operators.quality import require_columns
from tidegauge.operators.reporting import render_reports
from tidegauge.operators.reshape import union_by_name
from tidegauge.plans.stages import StageTracker
from tidegauge.session import concurrently
from tidegauge.settings import Settings
from tidegauge.sources.artifacts import read_importances
from tidegauge.sources.baselines import read_baseline
from tidegauge.sources.files import read_table, save_table
from tidegauge.sources.reports import (
    REPORTS_TABLE,
    is_payload_path,
    read_payloads,
    save_payloads,
    save_reports,
)
from tidegauge.sources.trail import upsert
from tidegauge.workspace import materialize

logger = logging.getLogger(__name__)

INCIDENTS = "incidents"
INVESTIGATIONS = "investigations"
# Ids of the incidents raised by the latest monitoring run, used to resume after a restart.
LATEST_RUN = "latest_run"
# Identifies the model in multi-model baselines, registries and input data.
MODEL_KEY = "model_id"
INCIDENT_COLUMNS = (
    "incident_id",
    "raised_at",
    "batch_sample_size",
    "drifted_features",
    "drift_scores",
)


def load_detector(
    data: DataFrame,
    baseline_path: str,
    settings: Settings,
    batch_keys: Sequence[str] = (),
) -> DriftDetector:
    """Build a drift detector for a table or stream from a saved baseline, warning about features missing from the data.

    Without ``batch_keys``, all rows for a model form one batch. If ``settings`` lists no features, all baseline
    features are checked. A missing or corrupt baseline raises an error.
    """
    profile_df = read_baseline(data.sparkSession, baseline_path)
    baseline = Baseline.by_type(
        profile_df, [MODEL_KEY] if MODEL_KEY in profile_df.columns else []
    )
    keys = list(
        dict.fromkeys([*baseline.keys, *{MODEL_KEY} & set(data.columns), *batch_keys])
    )
    numeric, categorical = check_missing_features(require_columns(data, keys), baseline)
    if settings.features.names:
        numeric = [name for name in numeric if name in settings.features.numeric]
        categorical = [
            name for name in categorical if name in settings.features.categorical
        ]
    return DriftDetector(baseline, numeric, categorical, keys, settings.drift)


def detect_drift(
    spark: SparkSession,
    data_path: str,
    baseline_path: str,
    output_dir: str,
    settings: Settings,
    batch_keys: Sequence[str] = (),
    raised_at: datetime | None = None,
) -> DataFrame:
    """Check each batch against its model's saved baseline; save and return one incident per batch.

    Incidents are saved as a table and as JSON payloads. Rechecking a batch does not create a duplicate incident. If
    there is no batch key other than the model, each version of the data is treated as a separate batch.
    """
    data = read_table(spark, data_path)
    detector = load_detector(data, baseline_path, settings, batch_keys)
    source_fingerprint = (
        ""
        if set(batch_keys) - {MODEL_KEY}
        else storage.path_fingerprint(spark, data_path)
    )
    detected_df = detector.incidents(data, raised_at, source_fingerprint)
    incidents = upsert(
        detected_df, storage.join(output_dir, INCIDENTS), ignore=["raised_at"]
    )
    save_payloads(incidents, output_dir, detector.keys)
    return incidents


def investigate_incidents(
    spark: SparkSession,
    incidents_path: str,
    output_dir: str,
    model_path: str | None = None,
    baseline_path: str | None = None,
) -> DataFrame:
    """Save one investigation record per incident from a table or JSON payloads, and return the unrounded findings."""
    findings_df = _build_findings(
        _read_distinct_incidents(spark, incidents_path), model_path, baseline_path
    )
    upsert(as_records(findings_df), storage.join(output_dir, INVESTIGATIONS))
    return findings_df


def explain_incidents(
    spark: SparkSession,
    incidents_path: str,
    output_dir: str,
    model_path: str | None = None,
    baseline_path: str | None = None,
    data_path: str | None = None,
    batch_keys: Sequence[str] = (),
) -> DataFrame:
    """Save an investigation record and a report for every stored incident, and return the unrounded findings.

    The incidents (a table or JSON payloads) may have been raised elsewhere; no detection is run. With ``data_path``,
    shifts are computed from the rows that match an incident's ``batch_keys``, or from all rows if there are no keys.
    """
    rows = read_table(spark, data_path, batch_keys) if data_path else None
    incidents = _read_distinct_incidents(
        spark,
        incidents_path,
        [] if rows is None else [rows.schema[key] for key in batch_keys],
    )
    findings_df = materialize(
        _build_findings(incidents, model_path, baseline_path, rows, batch_keys)
    )
    _save_findings(findings_df, output_dir)
    return findings_df


def write_reports(
    spark: SparkSession,
    incidents_path: str,
    output_dir: str,
    model_path: str | None = None,
    baseline_path: str | None = None,
) -> DataFrame:
    """Save and return one Markdown report per incident, along with its summary metrics."""
    findings_df = _build_findings(
        _read_distinct_incidents(spark, incidents_path), model_path, baseline_path
    )
    return save_reports(_build_report_table(findings_df), output_dir)


def monitor(
    spark: SparkSession,
    data_path: str,
    baseline_path: str,
    output_dir: str,
    settings: Settings,
    batch_keys: Sequence[str] = (),
    model_path: str | None = None,
) -> DataFrame:
    """Raise an incident for every batch, then investigate and report on those with drift. Returns one row per batch.

    Only detection reads the data: incidents store the means and top categories that reports use to describe shifts.
    Incidents are saved before investigation begins, and a restart resumes after the last completed stage.
    """

    def detect() -> list[str]:
        incidents = detect_drift(
            spark, data_path, baseline_path, output_dir, settings, batch_keys
        )
        save_table(incidents.select("incident_id", "has_drift"), output_dir, LATEST_RUN)
        return incidents.columns

    def explain() -> None:
        _save_findings(
            _build_findings(
                read_current_run(INCIDENTS, "has_drift").select(incident_cols),
                model_path,
            ),
            output_dir,
        )

    def read_current_run(table_name: str, condition: str) -> DataFrame:
        ids_df = spark.read.schema("incident_id string, has_drift boolean").parquet(
            storage.join(output_dir, LATEST_RUN)
        )
        return read_table(spark, storage.join(output_dir, table_name)).join(
            ids_df.filter(condition), "incident_id", "semi"
        )

    input_paths = [path for path in (data_path, baseline_path, model_path) if path]
    stages = StageTracker(spark, output_dir, input_paths, (settings, tuple(batch_keys)))
    incident_cols = stages.run(detect)
    stages.run(explain)

    empty_findings = {
        "num_drifted": F.lit(0),
        "ranked_features": F.array(),
        "directions": F.array(),
    }
    no_drift_df = (
        read_current_run(INCIDENTS, "NOT has_drift")
        .drop("drifted_features", "drift_scores")
        .withColumns(empty_findings)
    )
    return union_by_name([read_current_run(REPORTS_TABLE, "has_drift"), no_drift_df])


def _read_distinct_incidents(
    spark: SparkSession, path: str, keys: Sequence[StructField] = ()
) -> DataFrame:
    if not is_payload_path(spark, path):
        return deduplicate_incidents(
            read_table(spark, path, [*INCIDENT_COLUMNS, *(key.name for key in keys)])
        )
    fields = {key.name: key for key in (StructField(MODEL_KEY, LongType()), *keys)}
    return deduplicate_incidents(read_payloads(spark, path, list(fields.values())))


def _build_findings(
    incidents: DataFrame,
    model_path: str | None,
    baseline_path: str | None = None,
    rows: DataFrame | None = None,
    batch_keys: Sequence[str] = (),
) -> DataFrame:
    spark = incidents.sparkSession
    importances_df = _read_optional_source(spark, read_importances, model_path)
    profile_df = _read_optional_source(spark, read_baseline, baseline_path)
    return investigate(
        incidents, importances_df, profile_df, MODEL_KEY, rows, batch_keys
    )


def _save_findings(findings_df: DataFrame, output_dir: str) -> None:
    concurrently(
        findings_df.sparkSession,
        [
            lambda: upsert(
                as_records(findings_df), storage.join(output_dir, INVESTIGATIONS)
            ),
            lambda: save_reports(_build_report_table(findings_df), output_dir),
        ],
    )


def _read_optional_source(
    spark: SparkSession, read: Callable[..., DataFrame], path: str | None
) -> DataFrame | None:
    """Read an optional enrichment source, returning None if it is missing or corrupt so the investigation continues."""
    try:
        return read(spark, path) if path else None
    except (FileNotFoundError, ValueError) as error:
        logger.warning("Investigating without %s: %s", path, error)
        return None


def _build_report_table(findings_df: DataFrame) -> DataFrame:
    ranking_cols = {
        "ranked_features": F.col("shifts.feature"),
        "directions": F.col("shifts.direction"),
    }
    detail_cols = (
        "drifted_features",
        "drift_scores",
        "shifts",
        "hypotheses",
        "actions",
    )
    return render_reports(findings_df).withColumns(ranking_cols).drop(*detail_cols)

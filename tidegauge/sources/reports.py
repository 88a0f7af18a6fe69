"""Read and write incident payloads and reports."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidegauge import storage
from tidegauge.functions.columns import quote_identifier
from tidegauge.operators.reporting import render_payloads
from tidegauge.sources.trail import upsert

PAYLOADS_DIR = "payloads"
REPORTS_TABLE = "reports"
PAYLOAD_SUFFIXES = (".json", ".jsonl", ".txt")
PAYLOAD_SCHEMA = """
    incident_id string, timestamp string, drifted_features array<string>,
    drift_scores map<string, struct<type: string, psi: double, ks_stat: double, ks_p_value: double, chi2_stat: double,
                                    chi2_p_value: double, is_drifted: boolean>>,
    batch_sample_size bigint"""


def save_payloads(
    incidents: DataFrame, output_dir: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Upsert incidents and their ``keys`` as JSON Lines, and return the stored lines as ``payload_json``."""
    lines = render_payloads(incidents, keys).select(
        F.col("payload_json").alias("value")
    )
    merge_key = "get_json_object(value, '$.incident_id')"
    return upsert(
        lines, storage.join(output_dir, PAYLOADS_DIR), merge_key, file_format="text"
    ).toDF("payload_json")


def is_payload_path(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a JSON payload file, or a directory of them, rather than a table."""
    pattern = storage.join(
        storage.escape_glob(path), f"[^_.]*{{{','.join(PAYLOAD_SUFFIXES)}}}"
    )
    return str(path).lower().endswith(PAYLOAD_SUFFIXES) or bool(
        storage.glob(spark, pattern)
    )


def read_payloads(
    spark: SparkSession, path: str, keys: Sequence[StructField] = ()
) -> DataFrame:
    """Read JSON payloads, one per line or one per file, as incidents. ``keys`` missing from a payload are null."""
    storage.require_exists(spark, path, "incident payloads")
    schema = StructType(
        [
            *(StructField(key.name, StringType()) for key in keys),
            *StructType.fromDDL(PAYLOAD_SCHEMA),
        ]
    )
    first_line = spark.read.text(str(path)).filter("trim(value) != ''").first()
    is_multiline = first_line is not None and not first_line.value.rstrip().endswith(
        "}"
    )
    scores_sql = """
        transform(map_entries(drift_scores), e -> struct(
            e.key AS feature, e.value.type AS feature_type, e.value.psi AS psi, e.value.ks_stat AS ks_stat,
            e.value.ks_p_value AS ks_p_value, e.value.chi2_stat AS chi2_stat, e.value.chi2_p_value AS chi2_p_value))"""
    return spark.read.json(
        str(path), schema, multiLine=is_multiline, mode="FAILFAST"
    ).selectExpr(
        *(
            f"try_cast({quote_identifier(key.name)} AS {key.dataType.simpleString()}) AS {quote_identifier(key.name)}"
            for key in keys
        ),
        "incident_id",
        "timestampadd(MICROSECOND, unix_micros(try_to_timestamp(timestamp)), TIMESTAMP_NTZ '1970-01-01') AS raised_at",
        "batch_sample_size",
        "drifted_features",
        f"{scores_sql} AS drift_scores",
    )


def save_reports(reports: DataFrame, output_dir: str) -> DataFrame:
    """Upsert UTF-8 report text into a single table, with a Bloom filter for lookups by ``incident_id``.

    One file per incident would create too many small files; use ``export_report`` to export a report on demand.
    """
    return upsert(
        reports,
        storage.join(output_dir, REPORTS_TABLE),
        **{"parquet.bloom.filter.enabled#incident_id": "true"},
    )


def read_report(spark: SparkSession, output_dir: str, incident_id: str) -> str:
    """Return the saved report for an incident; raises ``KeyError`` if there is none."""
    reports = spark.read.parquet(storage.join(output_dir, REPORTS_TABLE))
    report_row = (
        reports.filter(F.col("incident_id") == incident_id).select("report_md").first()
    )
    if report_row is None:
        raise KeyError(
            f"There is no report on incident {incident_id!r} in {output_dir}"
        )
    return report_row.report_md


def export_report(
    spark: SparkSession, output_dir: str, incident_id: str, path: str | None = None
) -> str:
    """Write one saved report as a Markdown file, by default named after its incident, and return the path."""
    path = path or storage.join(
        output_dir, "markdown", f"drift_report_{quote(incident_id, safe='')}.md"
    )
    storage.write_text(spark, path, read_report(spark, output_dir, incident_id))
    return path

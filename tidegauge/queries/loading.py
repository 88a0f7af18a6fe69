"""Queries that ingest uploads and saved baselines, and profile the loaded tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions.columns import in_months, period_start
from tidegauge.functions.labels import parse_label, parse_label_lenient
from tidegauge.operators import quality, uploads
from tidegauge.operators.reshape import union_by_name
from tidegauge.plans.incremental import LabelStore
from tidegauge.plans.loading import load_uploads
from tidegauge.queries.catalog import (
    APPLICATION_UPLOAD_LAYOUT,
    LOAN_FEATURES,
    load_parsed_uploads,
    path,
    table,
)
from tidegauge.sources.baselines import parse_baselines
from tidegauge.workspace import scratch_dir

APPLICATION_TABLES = ("loan_applications", "credit_applications", "inference_requests")


def load_uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all valid uploads and return each file's status, size and counts."""
    load_log_df = load_uploads(
        spark,
        path(data_dir, "landing_files"),
        scratch_dir(spark, "uploads"),
        APPLICATION_UPLOAD_LAYOUT,
    )
    return load_log_df.drop("file_name", "reason")


def typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all accepted uploads into one typed applications table, regardless of each file's column order."""
    return uploads.typed_rows(
        load_parsed_uploads(spark, data_dir), APPLICATION_UPLOAD_LAYOUT
    ).select(
        "file_id",
        "row_no",
        "loan_id",
        *LOAN_FEATURES.categorical,
        *LOAN_FEATURES.numeric,
        "loan_status",
        "bad_numbers",
    )


def compare_upload_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each upload's column types and flag those that differ from the column's most common type across files."""
    return uploads.infer_column_types(load_parsed_uploads(spark, data_dir))


def load_archived_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse archived JSON baselines into one row per feature, or a single row for an invalid or empty document."""
    return parse_baselines(table(spark, data_dir, "baseline_files")).select(
        "baseline_id",
        "feature_order",
        "status",
        "feature",
        "feature_type",
        "num_samples",
        "missing_count",
        "mean_value",
        "std_value",
        "min_value",
        "p25",
        "p50",
        "p75",
        "max_value",
        "deciles",
        "quantiles_100",
        "frequencies",
    )


def table_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application table's row, column and missing-value counts, and any missing required columns."""
    describe_fn = partial(quality.table_metadata, required=LOAN_FEATURES.required)
    return _describe_tables(spark, data_dir, APPLICATION_TABLES, describe_fn)


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of missing values for each application table column that has any."""
    return _describe_tables(spark, data_dir, APPLICATION_TABLES, quality.missing_counts)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of each raw ``loan_status`` value, ranked by descending frequency."""
    distribution_df = quality.value_distribution(
        table(spark, data_dir, "loan_applications"), "loan_status"
    )
    return distribution_df.withColumnsRenamed(
        {"rows": "applicants", "rank": "status_rank"}
    )


def encoded_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode loan statuses as 0 or 1. Unrecognised values are null in ``label`` and kept in ``lenient_label``."""
    loans_df = table(spark, data_dir, "loan_applications")
    status_field = loans_df.schema["loan_status"]
    return loans_df.select(
        "loan_id",
        parse_label(status_field).alias("label"),
        parse_label_lenient(status_field).alias("lenient_label"),
    )


def label_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the training table and outcome feed labels for evaluation, and list any invalid values."""
    labelled_tables = ("loan_applications", "loan_outcomes")
    return _describe_tables(
        spark,
        data_dir,
        labelled_tables,
        partial(quality.label_check, target="loan_status"),
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model features of the first five applications."""
    return quality.preview(table(spark, data_dir, "loan_applications"), LOAN_FEATURES)


def current_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the outcome feed into a label store in quarterly batches and return each loan's latest label."""
    outcomes_df = table(spark, data_dir, "loan_outcomes")
    quarters = sorted(
        outcomes_df.select(period_start("recorded_at", "quarter")).distinct().collect()
    )
    batches = [
        outcomes_df.filter(in_months("recorded_at", F.lit(start), 3))
        for (start,) in quarters
    ]
    store = LabelStore(spark, scratch_dir(spark, "labels"))
    for batch_df in batches or [outcomes_df]:
        store.apply(batch_df)
    store.compact()
    return store.current().select("loan_id", "outcome_id", "label", "versions")


def _describe_tables(
    spark: SparkSession,
    data_dir: str,
    table_names: Iterable[str],
    describe_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Profile each table using its stored Parquet schema rather than its declared schema, and union the results."""
    summaries = {
        name: describe_fn(spark.read.parquet(path(data_dir, name)))
        for name in table_names
    }
    return union_by_name(
        df.select(F.lit(name).alias("table_name"), "*")
        for name, df in summaries.items()
    )

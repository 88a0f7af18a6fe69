"""Drift queries that compare inference requests with model baselines by batch, time window and segment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions.columns import period_start
from tidegauge.operators import categorical_drift, detection, sample_drift, shifts
from tidegauge.operators.baseline import Baseline, latest_profiles
from tidegauge.operators.categorical_drift import CategoricalCheck
from tidegauge.operators.detection import SCORE_DECIMALS, DriftDetector
from tidegauge.operators.numeric_drift import NumericCheck
from tidegauge.operators.uploads import OK, typed_rows
from tidegauge.plans import monitoring
from tidegauge.queries.catalog import (
    APPLICATION_UPLOAD_LAYOUT,
    BATCH_KEYS,
    CREDIT_FEATURES,
    CREDIT_HISTORY_FILTER,
    LOAN_FEATURES,
    LOAN_SETTINGS,
    MODEL_KEYS,
    load_model_baselines,
    load_model_distributions,
    load_parsed_uploads,
    path,
    requests,
    table,
    with_branch_attributes,
)
from tidegauge.settings import DriftSettings
from tidegauge.sources.baselines import parse_baselines
from tidegauge.workspace import materialize, scratch_dir

DRIFT_RESULT_COLUMNS = ("feature", "n", "psi", "is_drifted")


def run_drift_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every batch against its model's baseline, and save one incident per batch."""
    input_paths = path(data_dir, "inference_requests"), path(
        data_dir, "baseline_features"
    )
    incidents_df = monitoring.detect_drift(
        spark, *input_paths, scratch_dir(spark, "incidents"), LOAN_SETTINGS, BATCH_KEYS
    )
    feature_count_expr = "array_size(drift_scores) AS features_scored"
    return incidents_df.selectExpr(
        *BATCH_KEYS,
        "incident_id",
        "batch_sample_size",
        feature_count_expr,
        "drifted_features",
        "has_drift",
    )


def run_drift_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every batch for drift, then investigate each drifted batch, assign a severity and generate a report."""
    input_paths = path(data_dir, "inference_requests"), path(
        data_dir, "baseline_features"
    )
    batches_df = monitoring.monitor(
        spark,
        *input_paths,
        scratch_dir(spark, "monitor"),
        LOAN_SETTINGS,
        BATCH_KEYS,
        path(data_dir, "model_registry"),
    )
    return batches_df.select(
        *BATCH_KEYS,
        "batch_sample_size",
        "ranked_features",
        "directions",
        "auc_drop",
        "severity",
        "report_md",
    )


def detect_upload_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List features with significant drift from the training data for each accepted upload, including empty ones."""
    accepted_df = materialize(
        load_parsed_uploads(spark, data_dir).filter(F.col("status") == OK)
    )
    loans_df = table(spark, data_dir, "loan_applications")
    upload_rows_df = typed_rows(accepted_df, APPLICATION_UPLOAD_LAYOUT)
    files_df = accepted_df.selectExpr(
        "file_id", "bigint(array_size(rows)) AS batch_sample_size"
    )
    return files_df.join(
        sample_drift.detect_significant_drift(
            loans_df, upload_rows_df, LOAN_FEATURES, ["file_id"]
        ),
        "file_id",
        "left",
    ).selectExpr(
        *files_df.columns,
        "coalesce(drifted_features, array()) AS drifted_features",
        "drifted_features IS NOT NULL AS has_drift",
    )


def score_drift_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each branch's requests against its own latest archived baseline, so branch-specific patterns aren't flagged.

    A branch with requests but no usable baseline gets one row with a null feature and drift flag.
    """
    archived_df = _load_archived_features(spark, data_dir).filter(
        "branch_id IS NOT NULL"
    )
    profile_df = latest_profiles(
        materialize(archived_df), ["branch_id"], ["saved_at", "baseline_id"]
    )
    header_to_column = {
        header: name
        for name, header in {
            **APPLICATION_UPLOAD_LAYOUT.text,
            **APPLICATION_UPLOAD_LAYOUT.numeric,
        }.items()
    }
    baseline = Baseline.by_type(
        materialize(profile_df.replace(header_to_column, subset="feature")),
        ["branch_id"],
    )
    detector = DriftDetector(
        baseline,
        LOAN_FEATURES.numeric,
        LOAN_FEATURES.categorical,
        ["branch_id"],
        tests=False,
    )
    requests_df = requests(spark, data_dir)
    scores_df = detector.scores(requests_df).select("branch_id", *DRIFT_RESULT_COLUMNS)
    return (
        requests_df.select("branch_id").distinct().join(scores_df, "branch_id", "left")
    )


def get_archived_baseline_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bin edges and reference sample that drift checks derive from each archived numeric baseline."""
    return Baseline.by_type(
        _load_archived_features(spark, data_dir), ["baseline_id"]
    ).grids()


def compute_feature_drift_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all drift scores and the drift flag for each batch and feature."""
    scores_df = build_batch_detector(spark, data_dir).scores(requests(spark, data_dir))
    return scores_df.withColumns(
        {name: F.round(name, SCORE_DECIMALS) for name in ("ks_p_value", "chi2_p_value")}
    ).select(
        *BATCH_KEYS,
        "feature",
        "feature_type",
        "psi",
        "ks_stat",
        "ks_p_value",
        "chi2_stat",
        "chi2_p_value",
        "is_drifted",
    )


def ks_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Kolmogorov-Smirnov test on each batch's numeric features against the baseline quantiles."""
    check = NumericCheck(
        load_model_baselines(spark, data_dir), LOAN_FEATURES.numeric, BATCH_KEYS
    )
    scores_df = check.scores(check.count(requests(spark, data_dir)))
    return scores_df.select(
        *BATCH_KEYS,
        "feature",
        "n",
        "ks_stat",
        F.round("ks_p_value", SCORE_DECIMALS).alias("p_value"),
    )


def bin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batch's histogram over the baseline bins, including out-of-range values, to locate shifts."""
    check = NumericCheck(
        load_model_baselines(spark, data_dir),
        LOAN_FEATURES.numeric,
        BATCH_KEYS,
        ks_test=False,
    )
    return check.histograms(check.count(requests(spark, data_dir)))


def numeric_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) for each batch's numeric features."""
    check = NumericCheck(
        load_model_baselines(spark, data_dir),
        LOAN_FEATURES.numeric,
        BATCH_KEYS,
        ks_test=False,
    )
    return check.scores(check.count(requests(spark, data_dir))).select(
        *BATCH_KEYS, "feature", "n", "psi"
    )


def categorical_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PSI for each batch's categorical features, including unseen categories."""
    check = CategoricalCheck(
        load_model_baselines(spark, data_dir),
        LOAN_FEATURES.categorical,
        BATCH_KEYS,
        chi_square_test=False,
    )
    return check.scores(check.count(requests(spark, data_dir))).select(
        *BATCH_KEYS, "feature", "n", "psi"
    )


def psi_by_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batch's PSI across bin counts and smoothing values to show which drift flags are sensitive to them."""
    settings_grid = [
        DriftSettings(num_bins=num_bins, smoothing=smoothing)
        for num_bins in (5, 20)
        for smoothing in (1e-2, 1e-6)
    ]
    baseline = load_model_baselines(spark, data_dir)
    scores_df = detection.sweep_psi_settings(
        requests(spark, data_dir), baseline, LOAN_FEATURES, BATCH_KEYS, settings_grid
    )
    eps_digits_expr = "int(round(-log10(smoothing))) AS eps_digits"
    return scores_df.selectExpr(
        *BATCH_KEYS,
        "feature",
        "num_bins",
        eps_digits_expr,
        "buckets",
        "n",
        "psi",
        "is_drifted",
    )


def chi_square_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the chi-square test on each batch's category counts against the baseline proportions."""
    check = CategoricalCheck(
        load_model_baselines(spark, data_dir), LOAN_FEATURES.categorical, BATCH_KEYS
    )
    return check.scores(check.count(requests(spark, data_dir))).select(
        *BATCH_KEYS,
        "feature",
        "n",
        "chi2_stat",
        "dof",
        F.round("chi2_p_value", SCORE_DECIMALS).alias("p_value"),
    )


def skipped_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each batch's skipped or untestable baseline features, so they are not mistaken for stable ones."""
    profile_df = table(spark, data_dir, "baseline_features")
    return detection.skipped_features(
        requests(spark, data_dir), profile_df, LOAN_FEATURES, BATCH_KEYS, MODEL_KEYS
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List request categories that are missing from the model's baseline, and when they appeared."""
    requests_df = _load_requests_with_date(spark, data_dir, "day")
    baseline = load_model_baselines(spark, data_dir)
    return categorical_drift.unseen_categories(
        requests_df, baseline, LOAN_FEATURES.categorical, "batch_id", "day"
    )


def empirical_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batch's numeric PSI against empirical training bin proportions, avoiding false alarms from ties."""
    bins = sample_drift.EmpiricalBins(
        table(spark, data_dir, "loan_applications"), LOAN_FEATURES.numeric
    )
    return bins.scores(requests(spark, data_dir), BATCH_KEYS)


def by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PSI for each monitored feature by model and submission date."""
    keys = [*MODEL_KEYS, "event_day"]
    scores_df = _build_window_detector(spark, data_dir, keys).scores(
        _load_requests_with_date(spark, data_dir, "event_day")
    )
    return scores_df.select(*keys, *DRIFT_RESULT_COLUMNS)


def by_sliding_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PSI for each monitored feature over seven-day windows that slide by one day."""
    keys = [*MODEL_KEYS, "window_start"]
    requests_df = _load_requests_with_date(spark, data_dir, "window_start")
    return (
        _build_window_detector(spark, data_dir, keys)
        .sliding_scores(requests_df, "window_start", 7)
        .select(*keys, *DRIFT_RESULT_COLUMNS)
    )


def by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PSI for each monitored feature by region and sales channel to identify which segments drifted."""
    keys = [*MODEL_KEYS, "region_name", "channel"]
    enriched_df = with_branch_attributes(
        requests(spark, data_dir), data_dir, "region_name", "channel"
    )
    return (
        _build_window_detector(spark, data_dir, keys)
        .scores(enriched_df)
        .select(*keys, *DRIFT_RESULT_COLUMNS)
    )


def episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and duration of each run of consecutive drifted days, per model and feature."""
    return detection.drift_episodes(by_day(spark, data_dir), MODEL_KEYS, "event_day")


def wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score drift for all credit features, comparing recent applications with a baseline fitted on earlier ones."""
    credit_df = table(spark, data_dir, "credit_applications")
    baseline = Baseline.fit(
        credit_df.filter(CREDIT_HISTORY_FILTER), CREDIT_FEATURES
    ).with_rounded_deciles(6)
    detector = DriftDetector(
        baseline, CREDIT_FEATURES.numeric, CREDIT_FEATURES.categorical, tests=False
    )
    return detector.scores(credit_df.filter(f"NOT {CREDIT_HISTORY_FILTER}")).select(
        *DRIFT_RESULT_COLUMNS
    )


def full_sample_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between all loans and each month of requests."""
    requests_df = requests(spark, data_dir).withColumn(
        "month_start", period_start("submitted_at", "month")
    )
    loans_df = table(spark, data_dir, "loan_applications")
    return sample_drift.ks_distance(
        loans_df, requests_df, LOAN_FEATURES.numeric, ["month_start"]
    )


def prediction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model's prediction drift against its first month, a signal available before labels arrive."""
    month_start = period_start("scored_at", "month").alias("month_start")
    predictions_df = (
        table(spark, data_dir, "prediction_log")
        .select("prediction_id", *MODEL_KEYS, month_start, "probability")
        .distinct()
    )
    return sample_drift.score_drift(predictions_df, MODEL_KEYS, "month_start")


def audit_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batch's missing rates and medians with the training data to detect data loss and unit changes."""
    loans_df = table(spark, data_dir, "loan_applications")
    return sample_drift.audit_batches(
        loans_df, requests(spark, data_dir), LOAN_FEATURES, BATCH_KEYS
    )


def numeric_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the direction and magnitude of each batch's mean and median shifts from the baseline."""
    baseline = load_model_baselines(spark, data_dir)
    return shifts.numeric_shifts(
        requests(spark, data_dir), baseline, LOAN_FEATURES.numeric, BATCH_KEYS
    )


def categorical_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent category per batch and feature, with its batch and baseline proportions."""
    baseline = load_model_baselines(spark, data_dir)
    return shifts.categorical_shifts(
        requests(spark, data_dir), baseline, LOAN_FEATURES.categorical, BATCH_KEYS
    )


def build_batch_detector(spark: SparkSession, data_dir: str) -> DriftDetector:
    """Build a drift detector that compares each request batch with its model's baseline."""
    return DriftDetector(
        load_model_baselines(spark, data_dir),
        LOAN_FEATURES.numeric,
        LOAN_FEATURES.categorical,
        BATCH_KEYS,
    )


def _build_window_detector(
    spark: SparkSession, data_dir: str, keys: Sequence[str]
) -> DriftDetector:
    baseline = load_model_distributions(spark, data_dir)
    return DriftDetector(
        baseline, LOAN_FEATURES.numeric, LOAN_FEATURES.categorical, keys, tests=False
    )


def _load_requests_with_date(
    spark: SparkSession, data_dir: str, date_column: str
) -> DataFrame:
    return requests(spark, data_dir).withColumn(date_column, F.to_date("submitted_at"))


def _load_archived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_baselines(table(spark, data_dir, "baseline_files")).filter(
        "status = 'ok'"
    )

"""Compare every query that can be expressed in SQL with its DuckDB reference result."""

import pytest

from tests.support import assert_same_rows, sql_rows
from tidegauge.queries import (
    drift,
    drift_sql,
    evaluation,
    evaluation_sql,
    incidents,
    incidents_sql,
    loading,
    loading_sql,
    preparation,
    preparation_sql,
    profiles,
    profiles_sql,
    streams,
    streams_sql,
)

FULL_SQL_REFERENCES = {
    loading.table_metadata: loading_sql.TABLE_METADATA,
    loading.missing_counts: loading_sql.MISSING_COUNTS,
    loading.label_distribution: loading_sql.LABEL_DISTRIBUTION,
    loading.encoded_labels: loading_sql.ENCODED_LABELS,
    loading.label_check: loading_sql.LABEL_CHECK,
    loading.preview: loading_sql.PREVIEW,
    loading.current_labels: loading_sql.CURRENT_LABELS,
    preparation.split_shapes: preparation_sql.SPLIT_SHAPES,
    preparation.hash_split: preparation_sql.HASH_SPLIT,
    preparation.fitted_statistics: preparation_sql.FITTED_STATISTICS,
    preparation.imputed_loans: preparation_sql.IMPUTED_LOANS,
    preparation.scaled_credit: preparation_sql.SCALED_CREDIT,
    preparation.encoded_credit: preparation_sql.ENCODED_CREDIT,
    preparation.prepared_requests: preparation_sql.PREPARED_REQUESTS,
    profiles.log_baseline: profiles_sql.LOAN_BASELINE,
    profiles.by_batch: profiles_sql.PROFILE_BY_BATCH,
    profiles.percentiles: profiles_sql.PERCENTILES,
    profiles.categories: profiles_sql.CATEGORY_FREQUENCIES,
    profiles.wide_table: profiles_sql.WIDE_TABLE_PROFILE,
    profiles.prepared_loans: profiles_sql.PREPARED_LOANS_PROFILE,
    profiles.by_region: profiles_sql.PROFILE_BY_REGION,
    profiles.running: profiles_sql.CUMULATIVE_PROFILE,
    drift.bin_counts: drift_sql.BIN_COUNTS,
    drift.numeric_psi: drift_sql.NUMERIC_PSI,
    drift.categorical_psi: drift_sql.CATEGORICAL_PSI,
    drift.psi_by_settings: drift_sql.PSI_BY_SETTINGS,
    drift.skipped_features: drift_sql.SKIPPED_FEATURES,
    drift.unseen_categories: drift_sql.UNSEEN_CATEGORIES,
    drift.empirical_psi: drift_sql.EMPIRICAL_PSI,
    drift.by_day: drift_sql.DRIFT_BY_DAY,
    drift.by_sliding_week: drift_sql.DRIFT_BY_SLIDING_WEEK,
    drift.by_segment: drift_sql.DRIFT_BY_SEGMENT,
    drift.episodes: drift_sql.DRIFT_EPISODES,
    drift.wide_table: drift_sql.WIDE_TABLE_DRIFT,
    drift.full_sample_ks: drift_sql.FULL_SAMPLE_KS,
    drift.prediction_scores: drift_sql.PREDICTION_SCORES,
    drift.audit_batches: drift_sql.BATCH_AUDIT,
    drift.numeric_shifts: drift_sql.NUMERIC_SHIFTS,
    drift.categorical_shifts: drift_sql.CATEGORICAL_SHIFTS,
    evaluation.decisions: evaluation_sql.DECISIONS,
    evaluation.classification_metrics: evaluation_sql.CLASSIFICATION_METRICS,
    evaluation.exact_roc_auc: evaluation_sql.EXACT_ROC_AUC,
    evaluation.quality_gate: evaluation_sql.QUALITY_GATE,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.metrics_by_month: evaluation_sql.METRICS_BY_MONTH,
    evaluation.metrics_by_segment: evaluation_sql.METRICS_BY_SEGMENT,
    evaluation.misclassified_exposure: evaluation_sql.MISCLASSIFIED_EXPOSURE,
    incidents.investigations: incidents_sql.INVESTIGATIONS,
    incidents.ranked_shifts: incidents_sql.RANKED_SHIFTS,
    incidents.impact_scores: incidents_sql.IMPACT_SCORES,
    incidents.actions: incidents_sql.ACTIONS,
    incidents.feature_tables: incidents_sql.FEATURE_TABLES,
    incidents.severity_trend: incidents_sql.SEVERITY_TREND,
    incidents.feature_history: incidents_sql.FEATURE_HISTORY,
    streams.window_counts: streams_sql.WINDOW_COUNTS,
    streams.sliding_psi: streams_sql.SLIDING_PSI,
    streams.late_rows: streams_sql.LATE_ROWS,
    streams.live_metrics: streams_sql.LIVE_METRICS,
    streams.incident_alerts: streams_sql.INCIDENT_ALERTS,
}
# These queries return one extra column, which other tests cover.
PARTIAL_SQL_REFERENCES = {
    drift.chi_square_test: (drift_sql.CHI_SQUARE_STATISTIC, "p_value"),
    incidents.reports: (incidents_sql.SEVERITIES, "report_md"),
    incidents.hypotheses: (incidents_sql.HYPOTHESES_WITHOUT_DESCRIPTION, "description"),
}
# These queries round or approximate their results, within the given tolerance.
APPROXIMATE_SQL_REFERENCES = {
    evaluation.prediction_table: (
        evaluation_sql.UNROUNDED_PREDICTION_TABLE,
        0.005 + 1e-9,
    ),
    evaluation.weekly_roc_auc: (evaluation_sql.EXACT_WEEKLY_ROC_AUC, 0.002),
}


def name_of(query):
    return f"{query.__module__.rpartition('.')[2]}.{query.__name__}"


@pytest.mark.parametrize("query", FULL_SQL_REFERENCES, ids=name_of)
def test_matches_sql(spark, tables, query):
    assert_same_rows(query(spark, tables), sql_rows(tables, FULL_SQL_REFERENCES[query]))


@pytest.mark.parametrize("query", PARTIAL_SQL_REFERENCES, ids=name_of)
def test_matches_sql_excluding_extra_column(spark, tables, query):
    statement, extra_column = PARTIAL_SQL_REFERENCES[query]
    assert_same_rows(
        query(spark, tables).drop(extra_column), sql_rows(tables, statement)
    )


@pytest.mark.parametrize("query", APPROXIMATE_SQL_REFERENCES, ids=name_of)
def test_matches_sql_within_tolerance(spark, tables, query):
    statement, tolerance = APPROXIMATE_SQL_REFERENCES[query]
    assert_same_rows(query(spark, tables), sql_rows(tables, statement), tolerance)

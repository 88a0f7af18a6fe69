"""DuckDB reference queries for ``evaluation``."""

from tidegauge.queries.common_sql import categories, number
from tidegauge.queries.loading_sql import CURRENT_LABELS

_THRESHOLDED_PREDICTIONS = f"""(
    SELECT logged.*, date_trunc('month', scored_at)::DATE AS month_start,
           date_trunc('week', scored_at)::DATE AS week_start, coalesce({number("threshold")}, 0.5) AS cut,
           ({number("probability")} >= cut)::INT AS predicted
    FROM (SELECT DISTINCT * FROM prediction_log) AS logged LEFT JOIN model_registry USING (model_id))"""
LABELLED_PREDICTIONS = f"""(
    SELECT * FROM {_THRESHOLDED_PREDICTIONS} JOIN ({CURRENT_LABELS}) USING (loan_id)
    WHERE predicted IS NOT NULL AND label IS NOT NULL)"""
CONFUSION_COUNTS = """
    count(*) FILTER (label = 0 AND predicted = 0) AS tn, count(*) FILTER (label = 0 AND predicted = 1) AS fp,
    count(*) FILTER (label = 1 AND predicted = 0) AS fn, count(*) FILTER (label = 1 AND predicted = 1) AS tp"""
_F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"
_PRECISION_RECALL_F1 = f"coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall, {_F1}"
_DEDUPLICATED_REQUESTS = "(SELECT DISTINCT ON (request_id) * EXCLUDE (model_id, loan_id) FROM inference_requests)"


def _quality_metrics_sql(relation: str, group_by: str) -> str:
    """Build SQL for each group's confusion matrix and ROC-AUC, derived from the positive class's midrank sum."""
    return f"""(
        SELECT {group_by}, count(*) AS n, {CONFUSION_COUNTS}, tp + fn AS positives, tn + fp AS negatives,
               (sum(midrank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
        FROM (SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS midrank
              FROM {relation} WINDOW w AS (PARTITION BY {group_by} ORDER BY probability))
        GROUP BY {group_by})"""


DECISIONS = f"SELECT prediction_id, model_id, cut AS threshold, predicted FROM {_THRESHOLDED_PREDICTIONS}"

UNROUNDED_PREDICTION_TABLE = f"""
    SELECT prediction_id, loan_id, ['Rejected (0)', 'Approved (1)'][label + 1] AS actual_status,
           ['Rejected (0)', 'Approved (1)'][predicted + 1] AS predicted_status,
           100 * probability AS approval_pct, 100 * (1 - probability) AS rejection_pct
    FROM {LABELLED_PREDICTIONS}"""

CLASSIFICATION_METRICS = f"""
    SELECT model_id, n, tn, fp, fn, tp, (tp + tn) / n AS accuracy, {_PRECISION_RECALL_F1} FROM {_quality_metrics_sql(LABELLED_PREDICTIONS, "model_id")}"""

EXACT_ROC_AUC = f"SELECT model_id, positives, negatives, roc_auc FROM {_quality_metrics_sql(LABELLED_PREDICTIONS, 'model_id')}"

EXACT_WEEKLY_ROC_AUC = f"""
    SELECT model_id, week_start, positives, negatives, roc_auc AS auc_estimate
    FROM {_quality_metrics_sql(LABELLED_PREDICTIONS, "model_id, week_start")}"""

QUALITY_GATE = f"""
    SELECT model_id, coalesce(n, 0) AS n, roc_auc, coalesce(roc_auc, 0) >= 0.75 AS is_valid
    FROM model_registry LEFT JOIN {_quality_metrics_sql(LABELLED_PREDICTIONS, "model_id")} USING (model_id)"""

THRESHOLD_SWEEP = f"""
    WITH swept AS (SELECT model_id, label, probability, unnest(range(101))::INT AS threshold_pct FROM {LABELLED_PREDICTIONS}),
         counted AS (
             SELECT model_id, threshold_pct, {CONFUSION_COUNTS}
             FROM (SELECT *, (probability >= threshold_pct / 100)::INT AS predicted FROM swept) GROUP BY ALL)
    SELECT model_id, threshold_pct, tp, fp, fn, tn, {_PRECISION_RECALL_F1},
           row_number() OVER (PARTITION BY model_id ORDER BY f1 DESC, threshold_pct) = 1 AS is_best
    FROM counted"""

METRICS_BY_MONTH = f"""
    SELECT model_id, month_start, n, (tp + tn) / n AS accuracy, {_F1}, roc_auc,
           arg_min(roc_auc, month_start) OVER (PARTITION BY model_id) AS first_auc, roc_auc < 0.75 AS below_gate
    FROM {_quality_metrics_sql(LABELLED_PREDICTIONS, "model_id, month_start")}"""

_SEGMENTED = f"(SELECT * FROM {LABELLED_PREDICTIONS} JOIN {categories(_DEDUPLICATED_REQUESTS)} USING (request_id) WHERE category IS NOT NULL)"
METRICS_BY_SEGMENT = f"""
    SELECT model_id, feature, category, n, positives / n AS approval_rate, (tp + fp) / n AS predicted_rate,
           (tp + tn) / n AS accuracy, roc_auc
    FROM {_quality_metrics_sql(_SEGMENTED, "model_id, feature, category")}"""

MISCLASSIFIED_EXPOSURE = f"""
    SELECT model_id, month_start, sum(amount) AS total_amount,
           count(*) FILTER (predicted > label) AS false_approvals,
           coalesce(sum(amount) FILTER (predicted > label), 0) AS false_approval_amount,
           count(*) FILTER (predicted < label) AS false_rejections,
           coalesce(sum(amount) FILTER (predicted < label), 0) AS false_rejection_amount
    FROM (SELECT *, coalesce({number("loan_amount")}, 0) AS amount
          FROM {LABELLED_PREDICTIONS} LEFT JOIN {_DEDUPLICATED_REQUESTS} USING (request_id))
    GROUP BY ALL"""

"""DuckDB reference SQL for the final results of the jobs in ``streams``."""

from tidegauge.queries.common_sql import categories
from tidegauge.queries.drift_sql import decile_psi_sql
from tidegauge.queries.evaluation_sql import CONFUSION_COUNTS, LABELLED_PREDICTIONS
from tidegauge.queries.incidents_sql import FINDINGS

_IS_LATE = "received_at > submitted_at::DATE + INTERVAL 48 HOUR"

WINDOW_COUNTS = f"""
    SELECT model_id, submitted_at::DATE AS event_day, feature, category, count(*) AS n
    FROM {categories("inference_requests")} WHERE category IS NOT NULL AND NOT {_IS_LATE} GROUP BY ALL"""

SLIDING_PSI = f"""
    WITH windowed AS (
        SELECT *, submitted_at::DATE - unnest(range(7))::INT AS window_start
        FROM (SELECT DISTINCT ON (request_id) * FROM inference_requests))
    SELECT *, psi > 0.2 AS is_drifted FROM ({decile_psi_sql("windowed", "model_id, window_start")})"""

LATE_ROWS = f"""
    SELECT submitted_at::DATE AS event_day, count(DISTINCT request_id) FILTER (NOT {_IS_LATE}) AS on_time,
           count(DISTINCT request_id) FILTER ({_IS_LATE}) AS late, count(*) - count(DISTINCT request_id) AS redelivered,
           floor(max(epoch_us(received_at) - epoch_us(submitted_at)) / 1e6)::BIGINT AS max_delay_seconds
    FROM inference_requests GROUP BY ALL"""

LIVE_METRICS = f"""
    SELECT model_id, scored_at::DATE AS scored_day, {CONFUSION_COUNTS}, (tp + tn) / count(*) AS accuracy
    FROM {LABELLED_PREDICTIONS} GROUP BY 1, 2"""

INCIDENT_ALERTS = f"SELECT incident_id, model_id, num_drifted, auc_drop, severity FROM {FINDINGS} WHERE num_drifted > 0"

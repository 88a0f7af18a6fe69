"""DuckDB reference queries for ``incidents``."""

from tidegauge.queries.common_sql import number

_INCIDENTS = """(
    SELECT DISTINCT ON (incident_id) * REPLACE (coalesce(drifted_features, []) AS drifted_features)
    FROM incident_log)"""

_SHIFTS = f"""(
    WITH listed AS (
             SELECT incident_id, model_id, unnest(drifted_features) AS feature,
                    generate_subscripts(drifted_features, 1)::INT AS entry_no
             FROM {_INCIDENTS}),
         scores AS (
             SELECT DISTINCT ON (incident_id, feature) *
             FROM (SELECT incident_id, unnest(drift_scores, recursive := true),
                          generate_subscripts(drift_scores, 1) AS i
                   FROM {_INCIDENTS})
             ORDER BY i),
         weights AS (
             SELECT model_id, unnest(feature_names) AS feature, unnest(feature_importances) AS weight
             FROM model_registry WHERE len(feature_names) = len(feature_importances)),
         totals AS (SELECT model_id, sum(weight) AS total FROM weights GROUP BY model_id),
         filled AS (
             SELECT incident_id, model_id, entry_no, feature, total, coalesce(weight, 0) AS importance_weight,
                    coalesce(scores.feature_type, baseline_features.feature_type, 'numerical') AS feature_type,
                    coalesce({number("psi")}, 0) AS psi, coalesce({number("ks_stat")}, 0) AS ks_stat,
                    coalesce({number("ks_p_value")}, 1) AS ks_p_value,
                    {number("chi2_stat")} AS chi2_stat, {number("chi2_p_value")} AS chi2_p_value
             FROM listed
             LEFT JOIN scores USING (incident_id, feature)
             LEFT JOIN baseline_features USING (model_id, feature)
             LEFT JOIN weights USING (model_id, feature)
             LEFT JOIN totals USING (model_id))
    SELECT *, psi * CASE WHEN total > 0 THEN importance_weight / total ELSE 0.1 END AS impact_score,
           row_number() OVER (PARTITION BY incident_id ORDER BY psi DESC, ks_stat DESC, entry_no)::INT AS shift_rank
    FROM filled)"""

FINDINGS = f"""(
    SELECT incident_id, incidents.model_id, raised_at, coalesce(batch_sample_size, 0) AS batch_sample_size,
           count(entry_no)::INT AS num_drifted,
           coalesce(list(feature ORDER BY shift_rank) FILTER (entry_no IS NOT NULL), []) AS ranked_features,
           coalesce(sum(impact_score), 0) AS weighted_impact,
           least(0.25, 0.15 * greatest(0.1, weighted_impact)) AS auc_drop,
           CASE WHEN num_drifted >= 3 OR round(auc_drop, 4) >= 0.1 THEN 'CRITICAL'
                WHEN num_drifted > 0 THEN 'HIGH' ELSE 'LOW' END AS severity
    FROM {_INCIDENTS} AS incidents LEFT JOIN {_SHIFTS} USING (incident_id)
    GROUP BY 1, 2, 3, 4)"""

INVESTIGATIONS = f"""
    SELECT incident_id, batch_sample_size, num_drifted, ranked_features, weighted_impact, auc_drop,
           CASE WHEN num_drifted > 0 THEN ['HYP-001', 'HYP-002'] ELSE ['HYP-000'] END AS hypothesis_ids,
           CASE WHEN num_drifted > 0 THEN 3 ELSE 0 END AS action_count
    FROM {FINDINGS}"""

SEVERITIES = f"SELECT incident_id, num_drifted, severity FROM {FINDINGS}"

RANKED_SHIFTS = f"""
    SELECT incident_id, shift_rank, feature, feature_type, psi, ks_stat, ks_p_value, chi2_stat, chi2_p_value
    FROM {_SHIFTS}"""

IMPACT_SCORES = f"SELECT incident_id, entry_no, feature, psi, importance_weight, impact_score FROM {_SHIFTS}"

HYPOTHESES_WITHOUT_DESCRIPTION = f"""
    WITH named AS (SELECT *, array_to_string(ranked_features[:3], ', ') AS named_features FROM {FINDINGS})
    SELECT incident_id, 'HYP-001' AS hypothesis_id, 'Macroeconomic & Demographic Shift' AS category,
           CASE WHEN num_drifted >= 2 THEN 'HIGH' ELSE 'MEDIUM' END AS confidence, named_features
    FROM named WHERE num_drifted > 0
    UNION ALL
    SELECT incident_id, 'HYP-002', 'Data Ingestion Pipeline Anomaly', 'MEDIUM', named_features
    FROM named WHERE num_drifted > 0
    UNION ALL
    SELECT incident_id, 'HYP-000', 'No Significant Drift', 'HIGH', NULL FROM named WHERE num_drifted = 0"""

ACTIONS = f"""
    SELECT incident_id, generate_subscripts(texts, 1)::INT AS action_no, unnest(texts) AS action_text
    FROM (SELECT incident_id, len(drifted_features) AS k, CASE WHEN k > 0 THEN [
              'Audit upstream data ingestion pipeline for unit conversions or missing feature values.',
              'Trigger retraining pipeline on recent customer window containing ' || k || ' drifted features.',
              'Adjust classification decision probability threshold to mitigate false default risk.']
              ELSE ['Continue standard real-time statistical monitoring.'] END AS texts
          FROM {_INCIDENTS})"""

_FOUR_DECIMALS = ", ".join(
    f"{name}::VARCHAR::DECIMAL(18, 4)::VARCHAR"
    for name in ("psi", "ks_stat", "ks_p_value")
)
FEATURE_TABLES = f"""
    SELECT incident_id,
           string_agg(printf('| #%d | `%s` | `%s` | `shifted` | `%s` | `%s` | `%s` |',
                             shift_rank, feature, feature_type, {_FOUR_DECIMALS}),
                      chr(10) ORDER BY shift_rank) AS table_md
    FROM {_SHIFTS} GROUP BY incident_id"""

SEVERITY_TREND = f"""
    SELECT model_id, date_trunc('month', raised_at)::DATE AS month_start,
           count(*) FILTER (severity = 'CRITICAL') AS critical, count(*) FILTER (severity = 'HIGH') AS high,
           count(*) FILTER (severity = 'LOW') AS low, max(auc_drop) AS max_auc_drop
    FROM {FINDINGS} GROUP BY ALL"""

FEATURE_HISTORY = f"""
    WITH ordered AS (
             SELECT incident_id, raised_at, count(*) OVER w AS all_incidents,
                    row_number() OVER (w ORDER BY raised_at, incident_id) AS place
             FROM {_INCIDENTS} WINDOW w AS (PARTITION BY model_id)),
         mentions AS (
             SELECT *, place - row_number() OVER (PARTITION BY model_id, feature ORDER BY place) AS run
             FROM ordered JOIN (SELECT DISTINCT incident_id, model_id, feature, psi FROM {_SHIFTS}) USING (incident_id))
    SELECT model_id, feature, count(*) AS incidents, count(*) / max(all_incidents) AS incident_share,
           min(raised_at)::DATE AS first_day, max(raised_at)::DATE AS last_day, max(run_length) AS longest_run,
           max(psi) AS max_psi
    FROM (SELECT *, count(*) OVER (PARTITION BY model_id, feature, run) AS run_length FROM mentions)
    GROUP BY ALL"""

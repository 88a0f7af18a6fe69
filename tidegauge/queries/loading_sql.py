"""DuckDB reference queries for ``loading``."""

from tidegauge.queries.catalog import LOAN_FEATURES
from tidegauge.queries.common_sql import LABEL_EXPR, number
from tidegauge.queries.loading import APPLICATION_TABLES

_COLUMN_STATS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, column_name, place, row_count,
           row_count - filled + CASE WHEN column_type = 'DOUBLE' THEN nans ELSE 0 END AS missing_count
    FROM (SELECT *, row_number() OVER () AS place, (SELECT count(*) FROM {name}) AS row_count FROM (DESCRIBE {name}))
    JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM {name}) ON * INTO NAME column_name VALUE filled) USING (column_name)
    JOIN (UNPIVOT (SELECT count(CASE WHEN COLUMNS(*)::VARCHAR IN ('nan', '-nan') THEN 1 END) FROM {name})
          ON * INTO NAME column_name VALUE nans) USING (column_name)"""
    for name in APPLICATION_TABLES
)

TABLE_METADATA = f"""
    SELECT *, list_filter({list(LOAN_FEATURES.required)}, lambda name: name NOT IN column_names) AS missing_required
    FROM (SELECT table_name, row_count, count(*)::INT AS column_count,
                 list(column_name ORDER BY place) AS column_names, sum(missing_count)::BIGINT AS null_cells
          FROM ({_COLUMN_STATS}) GROUP BY ALL)"""

MISSING_COUNTS = f"""
    SELECT table_name, column_name, missing_count, missing_count / row_count AS missing_share
    FROM ({_COLUMN_STATS}) WHERE missing_count > 0"""

LABEL_DISTRIBUTION = """
    SELECT loan_status, applicants, (20000 * applicants + total) // (2 * total) / 100 AS percentage,
           row_number() OVER (ORDER BY applicants DESC, loan_status)::INT AS status_rank
    FROM (SELECT loan_status, count(*) AS applicants, sum(count(*)) OVER () AS total
          FROM loan_applications WHERE loan_status IS NOT NULL GROUP BY loan_status)"""

ENCODED_LABELS = f"""
    SELECT loan_id, {LABEL_EXPR} AS label, coalesce(label::VARCHAR, loan_status) AS lenient_label FROM loan_applications"""

LABEL_CHECK = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
           count(*) FILTER (label IS NULL) AS unrecognised,
           coalesce(list_sort(list(DISTINCT loan_status) FILTER (label IS NULL AND loan_status IS NOT NULL)), [])
               AS bad_values,
           unrecognised = 0 AS passes
    FROM (SELECT loan_status, {LABEL_EXPR} AS label FROM {name})"""
    for name in ("loan_applications", "loan_outcomes")
)

PREVIEW = f"""
    SELECT row_number() OVER (ORDER BY loan_id)::INT AS row_no, {", ".join(LOAN_FEATURES.categorical)},
           {", ".join(f"{number(name)} AS {name}" for name in LOAN_FEATURES.numeric)}
    FROM loan_applications ORDER BY loan_id LIMIT 5"""

CURRENT_LABELS = f"""
    SELECT loan_id, outcome_id, {LABEL_EXPR} AS label, count(DISTINCT outcome_id) OVER (PARTITION BY loan_id) AS versions
    FROM loan_outcomes
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY recorded_at DESC, outcome_id DESC) = 1"""

"""DuckDB reference SQL for the queries in ``profiles``."""

from tidegauge.queries.catalog import CREDIT_FEATURES
from tidegauge.queries.common_sql import (
    SAMPLE_STD,
    categorical_fit_sql,
    categories,
    unpivot_numeric_sql,
    numeric_fit_sql,
    percentiles,
)

_COUNTS = "count(x) AS n, count(*) - count(x) AS missing_count"
_SUMMARY_STATS = f"avg(x) AS mean_value, {SAMPLE_STD} AS std_value, min(x) AS min_value, max(x) AS max_value"
_QUARTILES = "quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75"

LOAN_BASELINE = f"""
    SELECT feature, 'numerical' AS feature_type, count(*) AS num_samples, count(*) - count(x) AS missing_count,
           avg(x) AS mean_value, {SAMPLE_STD} AS std_value, min(x) AS min_value, {_QUARTILES}, max(x) AS max_value,
           {percentiles(10)} AS deciles, {percentiles(1)} AS quantiles_100
    FROM {unpivot_numeric_sql("loan_applications")} GROUP BY feature HAVING count(x) > 0
    UNION ALL BY NAME
    SELECT feature, 'categorical' AS feature_type, (SELECT count(*) FROM loan_applications) AS num_samples,
           (SELECT count(*) FROM loan_applications) - sum(n)::BIGINT AS missing_count,
           map_from_entries(list((category, share) ORDER BY category)) AS frequencies, count(*) AS unique_categories
    FROM (SELECT feature, category, count(*) AS n, n / sum(n) OVER (PARTITION BY feature) AS share
          FROM {categories("loan_applications")} WHERE category IS NOT NULL GROUP BY feature, category)
    GROUP BY feature"""

PROFILE_BY_BATCH = f"""
    SELECT model_id, batch_id, feature, {_COUNTS}, {_SUMMARY_STATS}, {_QUARTILES}
    FROM {unpivot_numeric_sql("inference_requests")} GROUP BY ALL HAVING n > 0"""

PERCENTILES = f"""
    SELECT *, pct % 10 = 0 AS is_decile
    FROM (SELECT feature, unnest(range(101))::INT AS pct, unnest({percentiles(1)}) AS percentile_value
          FROM {unpivot_numeric_sql("inference_requests")} WHERE x IS NOT NULL GROUP BY feature)"""

CATEGORY_FREQUENCIES = f"""
    SELECT feature, category, n, n / sum(n) OVER w AS share, count(*) OVER w AS unique_categories,
           ((SELECT count(*) FROM credit_applications) - sum(n) OVER w)::BIGINT AS missing_count
    FROM (SELECT feature, category, count(*) AS n
          FROM {categories("credit_applications", CREDIT_FEATURES.categorical)} WHERE category IS NOT NULL GROUP BY ALL)
    WINDOW w AS (PARTITION BY feature)"""

WIDE_TABLE_PROFILE = f"""
    SELECT feature, 'numerical' AS feature_type, count(*) AS num_samples, count(*) - count(x) AS missing_count,
           {_SUMMARY_STATS}, {percentiles(10)} AS deciles
    FROM {unpivot_numeric_sql("credit_applications", CREDIT_FEATURES.numeric)} GROUP BY feature HAVING count(x) > 0
    UNION ALL BY NAME
    SELECT feature, 'categorical' AS feature_type, count(*) AS num_samples, count(*) - count(category) AS missing_count,
           count(DISTINCT category) AS unique_categories
    FROM {categories("credit_applications", CREDIT_FEATURES.categorical)} GROUP BY feature HAVING count(category) > 0"""

PREPARED_LOANS_PROFILE = f"""
    WITH prepared AS (
             SELECT feature AS column_name, (coalesce(x, fill_number) - center) / scale AS x
             FROM {unpivot_numeric_sql("loan_applications")} JOIN {numeric_fit_sql("loan_applications")} USING (feature)
             UNION ALL
             SELECT feature || '_' || known, (known = coalesce(category, fill_text))::DOUBLE
             FROM {categories("loan_applications")} JOIN {categorical_fit_sql("loan_applications")} USING (feature)),
         profile AS (
             SELECT column_name, count(*) AS num_samples, {_SUMMARY_STATS}, {percentiles(10)} AS deciles
             FROM prepared GROUP BY column_name)
    SELECT column_name, num_samples, CASE WHEN abs(COLUMNS('_value$')) <= 1e-9 THEN 0 ELSE COLUMNS('_value$') END,
           list_transform(deciles, lambda d: CASE WHEN abs(d) <= 1e-9 THEN 0 ELSE d END) AS deciles
    FROM profile"""

PROFILE_BY_REGION = f"""
    SELECT coalesce(region_name, 'unknown') AS region_name, feature, {_COUNTS}, avg(x) AS mean_value,
           {SAMPLE_STD} AS std_value, {percentiles(10)} AS deciles
    FROM {unpivot_numeric_sql("loan_applications")} LEFT JOIN branches USING (branch_id) GROUP BY 1, 2 HAVING n > 0"""

CUMULATIVE_PROFILE = f"""
    SELECT month_start, feature, {_COUNTS}, {_SUMMARY_STATS}
    FROM (SELECT DISTINCT date_trunc('month', received_at)::DATE AS month_start FROM inference_requests)
    JOIN {unpivot_numeric_sql("inference_requests")} ON received_at < month_start + INTERVAL 1 MONTH
    GROUP BY ALL"""

"""DuckDB reference queries for ``drift``. Statistical tests omit p-values because SQL has no distribution functions."""

from tidegauge.queries.catalog import CREDIT_FEATURES, CREDIT_HISTORY_FILTER
from tidegauge.queries.common_sql import (
    PSI_TERM,
    categories,
    number,
    unpivot_numeric_sql,
    percentiles,
)

_BATCH = "model_id, batch_id"
_NUMERIC_VALUES = unpivot_numeric_sql("inference_requests")
_CATEGORICAL_VALUES = categories("inference_requests")
_STATISTICS = ("mean_value", "min_value", "p25", "p50", "p75", "max_value")
_NUMERIC_BASELINES = f"""(
    SELECT * REPLACE ({", ".join(f"{number(name)} AS {name}" for name in _STATISTICS)})
    FROM baseline_features WHERE coalesce(feature_type, 'numerical') = 'numerical')"""
_CATEGORICAL_BASELINES = (
    "(SELECT * FROM baseline_features WHERE feature_type = 'categorical')"
)


def histograms(relation: str, group_by: str) -> str:
    """Build SQL for a histogram per group with ten bins plus underflow and overflow bins.

    ``relation`` must provide the value ``x`` and the group's bin edges ``raw``, which the query adjusts to be
    strictly increasing.
    """
    return f"""(
        SELECT {group_by}, bin_no::INT AS bin_no, edges[bin_no] AS lower_edge, edges[bin_no + 1] AS upper_edge,
               len(xs) AS size,
               len(list_filter(xs, lambda x: CASE bin_no
                   WHEN 0 THEN x < edges[1] WHEN 10 THEN x BETWEEN edges[10] AND edges[11] WHEN 11 THEN x > edges[11]
                   ELSE x >= edges[bin_no] AND x < edges[bin_no + 1] END)) AS n
        FROM (SELECT {group_by}, unnest(range(12)) AS bin_no, coalesce(list(x) FILTER (x IS NOT NULL), []) AS xs,
                     list_reduce(list_transform(any_value(raw), lambda edge: [edge]), lambda kept, next:
                         kept || CASE WHEN next[1] > kept[-1] THEN next ELSE [kept[-1] + 0.00001] END) AS edges
              FROM {relation} GROUP BY {group_by}))"""


def numeric_psi_sql(relation: str, group_by: str) -> str:
    """Build SQL for the sample size ``n`` and ``psi`` per group. Takes the same input as ``histograms``."""
    return f"""
        SELECT {group_by}, size AS n, CASE WHEN size = 0 THEN 0 ELSE sum({PSI_TERM}) END AS psi
        FROM (SELECT *, n / nullif(size, 0) AS a, 0.1::DOUBLE AS e
              FROM {histograms(relation, group_by)} WHERE bin_no BETWEEN 1 AND 10)
        GROUP BY {group_by}, size"""


def category_buckets_sql(relation: str, group_by: str) -> str:
    """Build SQL for per-group counts and baseline shares of every category in either the data or the baseline.

    ``relation`` must provide ``category`` and the baseline's ``frequencies``.
    """
    return f"""(
        SELECT {group_by}, category, sum(observed) AS observed, max(share) AS share,
               sum(sum(observed)) OVER (PARTITION BY {group_by})::BIGINT AS n
        FROM (SELECT {group_by}, category, (category IS NOT NULL)::INT AS observed FROM {relation}
              UNION ALL BY NAME
              SELECT {group_by}, 0 AS observed, unnest(any_value(frequencies), recursive := true)
              FROM {relation} GROUP BY {group_by})
        GROUP BY {group_by}, category)"""


def categorical_psi_sql(relation: str, group_by: str) -> str:
    """Build SQL for the sample size ``n`` and ``psi`` per group. Takes the same input as ``category_buckets_sql``."""
    return f"""
        SELECT {group_by}, n, CASE WHEN n = 0 THEN 0 ELSE sum({PSI_TERM}) FILTER (category IS NOT NULL) END AS psi
        FROM (SELECT *, observed / nullif(n, 0) AS a, coalesce(share, 0.0001) AS e
              FROM {category_buckets_sql(relation, group_by)})
        GROUP BY {group_by}, n"""


def decile_psi_sql(relation: str, group_by: str) -> str:
    """Build SQL for the PSI of each numeric feature that has deciles in the model's baseline."""
    baseline_sql = "(SELECT model_id, feature, deciles AS raw FROM baseline_features WHERE deciles IS NOT NULL)"
    return numeric_psi_sql(
        f"({unpivot_numeric_sql(relation)} JOIN {baseline_sql} USING (model_id, feature))",
        f"{group_by}, feature",
    )


def _window_drift_sql(source_sql: str, group_by: str) -> str:
    baseline_sql = "(SELECT model_id, feature, frequencies FROM baseline_features WHERE frequencies IS NOT NULL)"
    categorical_sql = (
        f"({categories('windowed')} JOIN {baseline_sql} USING (model_id, feature))"
    )
    return f"""
        WITH windowed AS ({source_sql})
        SELECT *, psi > 0.2 AS is_drifted
        FROM ({decile_psi_sql("windowed", group_by)} UNION ALL {categorical_psi_sql(categorical_sql, f"{group_by}, feature")})"""


_BATCH_NUMERIC_VALUES = f"""(
    SELECT *, coalesce(deciles, list_transform(range(10), lambda i: low + i * ((high - low) / 10)) || [high]) AS raw
    FROM (SELECT {_BATCH}, feature, x, deciles,
                 coalesce(min_value, min(x) OVER w) AS low, coalesce(max_value, max(x) OVER w) AS high
          FROM {_NUMERIC_VALUES} JOIN {_NUMERIC_BASELINES} USING (model_id, feature)
          WINDOW w AS (PARTITION BY {_BATCH}, feature)))"""
_BATCH_CATEGORICAL_VALUES = (
    f"({_CATEGORICAL_VALUES} JOIN {_CATEGORICAL_BASELINES} USING (model_id, feature))"
)

BIN_COUNTS = f"SELECT * EXCLUDE (size) FROM {histograms(_BATCH_NUMERIC_VALUES, f'{_BATCH}, feature')} WHERE size > 0"
NUMERIC_PSI = numeric_psi_sql(_BATCH_NUMERIC_VALUES, f"{_BATCH}, feature")
CATEGORICAL_PSI = categorical_psi_sql(_BATCH_CATEGORICAL_VALUES, f"{_BATCH}, feature")

CHI_SQUARE_STATISTIC = f"""
    WITH pooled AS (
             SELECT {_BATCH}, feature, n, CASE WHEN share IS NOT NULL THEN category END AS listed,
                    sum(observed) AS o, coalesce(max(share), CASE WHEN o > 0 THEN 0.0001 END) AS weight
             FROM {category_buckets_sql(_BATCH_CATEGORICAL_VALUES, f"{_BATCH}, feature")} GROUP BY 1, 2, 3, 4, 5),
         expected AS (SELECT *, n * weight / sum(weight) OVER (PARTITION BY {_BATCH}, feature) AS e FROM pooled)
    SELECT {_BATCH}, feature, n,
           CASE WHEN n >= 5 AND count(listed) > 0 THEN sum((o - e) ^ 2 / e) END AS chi2_stat,
           CASE WHEN n >= 5 AND count(listed) > 0 THEN count(e)::INT - 1 END AS dof
    FROM expected GROUP BY {_BATCH}, feature, n"""

SKIPPED_FEATURES = f"""
    WITH sizes AS (SELECT {_BATCH}, count(*) AS batch_sample_size FROM inference_requests GROUP BY ALL),
         present AS (
             SELECT {_BATCH}, feature, count(x) AS n, 2 AS needed FROM {_NUMERIC_VALUES} GROUP BY ALL
             UNION ALL SELECT {_BATCH}, feature, count(category), 5 FROM {_CATEGORICAL_VALUES} GROUP BY ALL)
    SELECT {_BATCH}, feature,
           CASE WHEN n IS NULL THEN 'absent' WHEN n = 0 THEN 'no_values' ELSE 'too_few' END AS reason,
           n, batch_sample_size
    FROM sizes JOIN baseline_features USING (model_id) LEFT JOIN present USING ({_BATCH}, feature)
    WHERE n IS NULL OR n < needed"""

UNSEEN_CATEGORIES = f"""
    SELECT model_id, feature, category, count(*) AS n, n / sum(n) OVER (PARTITION BY model_id, feature) AS share,
           count(DISTINCT batch_id) AS batches,
           min(submitted_at)::DATE AS first_day, max(submitted_at)::DATE AS last_day
    FROM {_BATCH_CATEGORICAL_VALUES}
    WHERE category IS NOT NULL
    GROUP BY model_id, feature, category, frequencies
    QUALIFY NOT list_contains(list_transform(coalesce(frequencies, []), lambda f: f.category), category)"""

EMPIRICAL_PSI = f"""
    WITH trained AS (
             SELECT feature, list(x ORDER BY x) AS xs FROM {unpivot_numeric_sql("loan_applications")}
             WHERE x IS NOT NULL GROUP BY feature),
         cut AS (
             SELECT *, list_sort(list_distinct(list_transform(range(1, 10), lambda k: xs[(k * len(xs) + 9) // 10])))
                 AS cuts
             FROM trained),
         bounds AS (
             SELECT feature, xs, len(cuts) + 1 AS bins,
                    unnest(['-inf'::DOUBLE] || cuts) AS low, unnest(cuts || ['inf'::DOUBLE]) AS high
             FROM cut),
         shares AS (
             SELECT * EXCLUDE (xs), len(list_filter(xs, lambda x: x > low AND x <= high)) / len(xs) AS e FROM bounds),
         actual AS (
             SELECT {_BATCH}, feature, bins, low, e, count(x) AS n,
                    count(*) FILTER (x > low AND x <= high) / nullif(count(x), 0) AS a
             FROM {_NUMERIC_VALUES} JOIN shares USING (feature) GROUP BY ALL)
    SELECT {_BATCH}, feature, bins::INT AS bins, n, coalesce(sum({PSI_TERM}), 0) AS psi, psi > 0.2 AS is_drifted
    FROM actual GROUP BY {_BATCH}, feature, bins, n"""

DRIFT_BY_DAY = _window_drift_sql(
    "SELECT *, submitted_at::DATE AS event_day FROM inference_requests",
    "model_id, event_day",
)

DRIFT_BY_SLIDING_WEEK = _window_drift_sql(
    "SELECT *, submitted_at::DATE - unnest(range(7))::INT AS window_start FROM inference_requests",
    "model_id, window_start",
)

DRIFT_BY_SEGMENT = _window_drift_sql(
    """SELECT * REPLACE (coalesce(region_name, 'unknown') AS region_name, coalesce(channel, 'unknown') AS channel)
       FROM inference_requests LEFT JOIN branches USING (branch_id)""",
    "model_id, region_name, channel",
)

DRIFT_EPISODES = f"""
    SELECT model_id, feature, min(event_day) AS first_day, max(event_day) AS last_day, count(*)::INT AS days,
           max(psi) AS peak_psi
    FROM (SELECT *, event_day - row_number() OVER (PARTITION BY model_id, feature ORDER BY event_day)::INT AS run
          FROM ({DRIFT_BY_DAY}) WHERE is_drifted)
    GROUP BY model_id, feature, run"""

_RECENT_NUMERIC_VALUES = f"(deciles LEFT JOIN {unpivot_numeric_sql('later', CREDIT_FEATURES.numeric)} USING (feature))"
_RECENT_CATEGORICAL_VALUES = f"""(
    SELECT feature, category FROM {categories("later", CREDIT_FEATURES.categorical)} SEMI JOIN shares USING (feature)
    UNION ALL BY NAME SELECT * FROM shares)"""
WIDE_TABLE_DRIFT = f"""
    WITH earlier AS (SELECT * FROM credit_applications WHERE {CREDIT_HISTORY_FILTER}),
         later AS (SELECT * FROM credit_applications WHERE NOT {CREDIT_HISTORY_FILTER}),
         deciles AS (
             SELECT feature, list_transform({percentiles(10)}, lambda edge: round(edge, 6)) AS raw
             FROM {unpivot_numeric_sql("earlier", CREDIT_FEATURES.numeric)} WHERE x IS NOT NULL GROUP BY feature),
         shares AS (
             SELECT feature, list(struct_pack(category, share)) AS frequencies
             FROM (SELECT feature, category, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share
                   FROM {categories("earlier", CREDIT_FEATURES.categorical)}
                   WHERE category IS NOT NULL GROUP BY feature, category)
             GROUP BY feature)
    SELECT *, psi > 0.2 AS is_drifted
    FROM ({numeric_psi_sql(_RECENT_NUMERIC_VALUES, "feature")} UNION ALL {categorical_psi_sql(_RECENT_CATEGORICAL_VALUES, "feature")})"""

FULL_SAMPLE_KS = f"""
    WITH monthly AS (SELECT date_trunc('month', submitted_at)::DATE AS month_start, feature, x FROM {_NUMERIC_VALUES}),
         pooled AS (
             SELECT *, false AS is_train FROM monthly
             UNION ALL
             SELECT month_start, feature, x, true
             FROM (SELECT DISTINCT month_start, feature FROM monthly)
             JOIN {unpivot_numeric_sql("loan_applications")} USING (feature)),
         steps AS (
             SELECT month_start, feature,
                    count(x) FILTER (is_train) OVER w AS n_train, count(x) FILTER (NOT is_train) OVER w AS n,
                    count(x) FILTER (is_train) OVER (w ORDER BY x) AS train_so_far,
                    count(x) FILTER (NOT is_train) OVER (w ORDER BY x) AS so_far
             FROM pooled WINDOW w AS (PARTITION BY month_start, feature))
    SELECT month_start, feature, n_train, n,
           CASE WHEN least(n_train, n) < 2 THEN 0 ELSE max(abs(train_so_far / n_train - so_far / n)) END AS ks_stat
    FROM steps GROUP BY 1, 2, 3, 4"""

PREDICTION_SCORES = f"""
    WITH shares AS (
        SELECT model_id, date_trunc('month', scored_at)::DATE AS month_start, k,
               count(*) AS n, avg(probability) AS mean,
               avg((probability >= k / 10 AND (probability < (k + 1) / 10 OR k = 9))::INT) AS a
        FROM (SELECT *, unnest(range(10)) AS k
              FROM (SELECT DISTINCT * FROM prediction_log WHERE {number("probability")} BETWEEN 0 AND 1))
        GROUP BY ALL)
    SELECT model_id, month_start, n, max(mean) AS mean_probability, sum({PSI_TERM}) AS psi, psi > 0.2 AS is_drifted
    FROM (SELECT *, first(a) OVER (PARTITION BY model_id, k ORDER BY month_start) AS e FROM shares)
    GROUP BY 1, 2, 3"""

BATCH_AUDIT = f"""
    WITH batches AS (
             SELECT {_BATCH}, feature, count(*) AS size, avg((x IS NULL)::INT) AS rate, median(x) AS middle
             FROM {_NUMERIC_VALUES} GROUP BY ALL
             UNION ALL
             SELECT {_BATCH}, feature, count(*), avg((category IS NULL)::INT), NULL FROM {_CATEGORICAL_VALUES} GROUP BY ALL),
         trained AS (
             SELECT feature, avg((x IS NULL)::INT) AS rate, median(x) AS middle
             FROM {unpivot_numeric_sql("loan_applications")} GROUP BY ALL
             UNION ALL
             SELECT feature, avg((category IS NULL)::INT), NULL FROM {categories("loan_applications")} GROUP BY ALL)
    SELECT {_BATCH}, feature, size AS batch_sample_size, batches.rate AS missing_rate,
           trained.rate AS train_missing_rate, batches.middle / nullif(trained.middle, 0) AS median_ratio
    FROM batches LEFT JOIN trained USING (feature)"""

NUMERIC_SHIFTS = f"""
    SELECT {_BATCH}, feature, avg(x) AS batch_mean,
           100 * (avg(x) - mean_value) / nullif(abs(mean_value), 0) AS pct_change,
           100 * (median(x) - p50) / nullif(abs(p50), 0) AS median_pct_change,
           CASE WHEN pct_change > 0 THEN 'increased' WHEN pct_change <= 0 THEN 'decreased' ELSE 'shifted' END
               AS direction
    FROM {_NUMERIC_VALUES} JOIN {_NUMERIC_BASELINES} USING (model_id, feature)
    GROUP BY {_BATCH}, feature, mean_value, p50"""

CATEGORICAL_SHIFTS = f"""
    SELECT {_BATCH}, feature, CASE WHEN n > 0 THEN category END AS top_category,
           100 * (observed / nullif(n, 0)) AS top_pct, CASE WHEN n > 0 THEN 100 * coalesce(share, 0) END AS baseline_pct
    FROM {category_buckets_sql(_BATCH_CATEGORICAL_VALUES, f"{_BATCH}, feature")}
    QUALIFY row_number() OVER (PARTITION BY {_BATCH}, feature ORDER BY observed DESC, category) = 1"""

PSI_BY_SETTINGS = f"""
    WITH valued AS (
             SELECT {_BATCH}, feature, unnest([5, 20]) AS num_bins, coalesce(list(x) FILTER (x IS NOT NULL), []) AS xs,
                    any_value(quantiles_100) AS grid, any_value(deciles) AS deciles,
                    coalesce(min(min_value), min(x)) AS low, coalesce(max(max_value), max(x)) AS high
             FROM {_NUMERIC_VALUES} JOIN {_NUMERIC_BASELINES} USING (model_id, feature) GROUP BY {_BATCH}, feature),
         raw_edges AS (
             SELECT *, coalesce(
                 list_filter(grid, lambda q, i: (i - 1) % (100 // num_bins) = 0), deciles,
                 list_transform(range(num_bins), lambda i: low + i * ((high - low) / num_bins)) || [high]) AS raw
             FROM valued),
         bins AS (
             SELECT *, unnest(range(len(raw))) AS bin_no, len(raw) - 1 AS last_bin,
                    list_reduce(list_transform(raw, lambda edge: [edge]), lambda kept, next:
                        kept || CASE WHEN next[1] > kept[-1] THEN next ELSE [kept[-1] + 0.00001] END) AS edges
             FROM raw_edges),
         buckets AS (
             SELECT {_BATCH}, feature, num_bins, len(xs) AS n, bin_no > 0 AS is_bucket, 1 / last_bin AS share,
                    len(list_filter(xs, lambda x: x >= edges[bin_no]
                        AND (x < edges[bin_no + 1] OR x = edges[-1] AND bin_no = last_bin))) AS observed
             FROM bins
             UNION ALL
             SELECT {_BATCH}, feature, unnest([5, 20]), n, category IS NOT NULL, share, observed
             FROM {category_buckets_sql(_BATCH_CATEGORICAL_VALUES, f"{_BATCH}, feature")})
    SELECT {_BATCH}, feature, num_bins, eps_digits, count(*) FILTER (is_bucket AND n > 0) AS buckets, n,
           coalesce(sum((a - e) * ln((a + eps) / (e + eps))) FILTER (is_bucket), 0) AS psi, psi > 0.2 AS is_drifted
    FROM (SELECT *, observed / nullif(n, 0) AS a, coalesce(share, eps) AS e
          FROM buckets, (VALUES (2, 1e-2), (6, 1e-6)) AS smoothing(eps_digits, eps))
    GROUP BY {_BATCH}, feature, num_bins, eps_digits, n"""

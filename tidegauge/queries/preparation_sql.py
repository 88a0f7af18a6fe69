"""DuckDB reference SQL for the queries in ``preparation``."""

from tidegauge.queries.catalog import (
    CREDIT_FEATURES,
    CREDIT_HISTORY_FILTER,
    LOAN_FEATURES,
)
from tidegauge.queries.common_sql import (
    categorical_fit_sql,
    categories,
    number,
    unpivot_numeric_sql,
    numeric_fit_sql,
)

_DEDUPLICATED_CREDIT_APPLICATIONS = (
    "(SELECT DISTINCT ON (application_id) * FROM credit_applications)"
)
_DEDUPLICATED_REQUESTS = "(SELECT DISTINCT ON (request_id) * FROM inference_requests)"
_SCALED_VALUE = "(coalesce(x, fill_number) - center) / scale"

SPLIT_SHAPES = """
    WITH sizes AS (
        SELECT count(*) AS n, (3 * n + 19) // 20 AS test, (3 * (n - test) + 16) // 17 AS val, n - test - val AS train
        FROM loan_applications)
    SELECT split, row_count, (SELECT count(*) FROM (DESCRIBE loan_applications))::INT AS column_count
    FROM (UNPIVOT sizes ON train, val, test INTO NAME split VALUE row_count)
    WHERE row_count > 0"""

HASH_SPLIT = """
    SELECT loan_id, CASE WHEN u < 0.15 THEN 'test' WHEN u < 0.30 THEN 'val' ELSE 'train' END AS split, requests
    FROM (SELECT loan_id, ('0x' || left(md5(loan_id || '42'), 8))::BIGINT / 4294967296 AS u,
                 count(DISTINCT request_id) AS requests
          FROM inference_requests GROUP BY loan_id)"""

FITTED_STATISTICS = f"""
    SELECT feature, 'numerical' AS feature_type, fill_number, center, scale FROM {numeric_fit_sql("loan_applications")}
    UNION ALL BY NAME
    SELECT feature, 'categorical' AS feature_type, fill_text, list(known ORDER BY known) AS categories
    FROM {categorical_fit_sql("loan_applications")} GROUP BY feature, fill_text"""

_IMPUTED_CATEGORICAL_COLUMNS = ", ".join(
    f"""coalesce({name}, (SELECT {name} FROM loan_applications WHERE {name} IS NOT NULL
                          GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS {name}"""
    for name in LOAN_FEATURES.categorical
)
_IMPUTED_NUMERIC_COLUMNS = ", ".join(
    f"coalesce({number(name)}, median({number(name)}) OVER ()) AS {name}"
    for name in LOAN_FEATURES.numeric
)
_IMPUTED_CELL_COUNT = " + ".join(
    f"({value} IS NULL AND count({value}) OVER () > 0)::INT"
    for value in (*LOAN_FEATURES.categorical, *map(number, LOAN_FEATURES.numeric))
)
IMPUTED_LOANS = f"SELECT loan_id, {_IMPUTED_CATEGORICAL_COLUMNS}, {_IMPUTED_NUMERIC_COLUMNS}, {_IMPUTED_CELL_COUNT} AS filled_cells FROM loan_applications"

SCALED_CREDIT = f"""
    SELECT application_id, list({_SCALED_VALUE} ORDER BY list_position({list(CREDIT_FEATURES.numeric)}, feature)) AS scaled
    FROM {unpivot_numeric_sql(_DEDUPLICATED_CREDIT_APPLICATIONS, CREDIT_FEATURES.numeric)}
    JOIN {numeric_fit_sql("credit_applications", CREDIT_FEATURES.numeric)} USING (feature)
    GROUP BY application_id"""

ENCODED_CREDIT = f"""
    WITH earlier AS (SELECT * FROM credit_applications WHERE {CREDIT_HISTORY_FILTER}),
         fitted AS {categorical_fit_sql("earlier", CREDIT_FEATURES.categorical)}
    SELECT application_id, count(known)::INT AS width,
           coalesce(list(column_no::INT ORDER BY column_no) FILTER (is_hot), []) AS hot_indexes,
           coalesce(list(feature || '_' || known ORDER BY column_no) FILTER (is_hot), []) AS hot_names
    FROM (SELECT *, known = coalesce(category, fill_text) AS is_hot
          FROM {categories(_DEDUPLICATED_CREDIT_APPLICATIONS, CREDIT_FEATURES.categorical)} LEFT JOIN fitted USING (feature))
    GROUP BY application_id"""

_SCALED_COLUMNS = ", ".join(
    f"max({_SCALED_VALUE}) FILTER (feature = '{name}') AS {name}"
    for name in LOAN_FEATURES.numeric
)
PREPARED_REQUESTS = f"""
    WITH scaled AS (
             SELECT request_id, {_SCALED_COLUMNS}
             FROM {unpivot_numeric_sql(_DEDUPLICATED_REQUESTS)} LEFT JOIN {numeric_fit_sql("loan_applications")} USING (feature)
             GROUP BY request_id),
         encoded AS (
             SELECT request_id, list((known = coalesce(category, fill_text))::DOUBLE ORDER BY column_no) AS one_hot
             FROM {categories(_DEDUPLICATED_REQUESTS)} JOIN {categorical_fit_sql("loan_applications")} USING (feature)
             GROUP BY request_id)
    SELECT scaled.*, coalesce(one_hot, []) AS one_hot FROM scaled LEFT JOIN encoded USING (request_id)"""

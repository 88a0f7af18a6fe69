"""Shared SQL fragments for the DuckDB queries."""

from __future__ import annotations

from collections.abc import Sequence

from tidegauge.queries.catalog import LOAN_FEATURES

LABEL_EXPR = """CASE trim(loan_status, ' ' || chr(9) || chr(10) || chr(13))
    WHEN 'Y' THEN 1 WHEN '1' THEN 1 WHEN 'N' THEN 0 WHEN '0' THEN 0 END"""
PSI_TERM = "(a - e) * ln((a + 0.0001) / (e + 0.0001))"
SAMPLE_STD = "CASE WHEN min(x) = max(x) THEN 0 ELSE stddev_samp(x) END"


def number(column: str) -> str:
    """Build an expression that casts a column to double and maps NaN to null.

    Avoids ``isnan`` because DuckDB may evaluate it from Parquet statistics, which omit NaN.
    """
    return f"(CASE WHEN {column}::VARCHAR NOT LIKE '%nan' THEN {column}::DOUBLE END)"


def unpivot_numeric_sql(
    source: str, features: Sequence[str] = LOAN_FEATURES.numeric
) -> str:
    """Build a subquery that unpivots numeric features into ``feature`` and its value ``x``."""
    selects = (
        f"SELECT *, '{name}' AS feature, {number(name)} AS x FROM {source}"
        for name in features
    )
    return f"({' UNION ALL '.join(selects)})"


def categories(source: str, features: Sequence[str] = LOAN_FEATURES.categorical) -> str:
    """Build a subquery that unpivots categorical features into ``feature``, its index ``place`` and ``category``."""
    selects = (
        f"SELECT *, '{name}' AS feature, {index} AS place, {name} AS category FROM {source}"
        for index, name in enumerate(features)
    )
    return f"({' UNION ALL '.join(selects)})"


def percentiles(step: int) -> str:
    """Build an aggregate expression for the interpolated percentiles of ``x`` from 0 to 100, ``step`` apart."""
    return f"quantile_cont(x, {[percent / 100 for percent in range(0, 101, step)]})"


def numeric_fit_sql(
    source: str, features: Sequence[str] = LOAN_FEATURES.numeric
) -> str:
    """Build a subquery for each numeric feature's median ``fill_number`` and post-imputation ``center`` and ``scale``."""
    return f"""(
        SELECT feature, fill_number, avg(filled) AS center,
               CASE WHEN min(filled) = max(filled) THEN 1 ELSE stddev_pop(filled) END AS scale
        FROM (SELECT feature, median(x) OVER (PARTITION BY feature) AS fill_number, coalesce(x, fill_number) AS filled
              FROM {unpivot_numeric_sql(source, features)})
        WHERE fill_number IS NOT NULL
        GROUP BY feature, fill_number)"""


def categorical_fit_sql(
    source: str, features: Sequence[str] = LOAN_FEATURES.categorical
) -> str:
    """Build a subquery for the categorical imputation and one-hot encoding parameters.

    Each row holds a category (``known``), its feature's mode (``fill_text``) and its zero-based index (``column_no``).
    """
    return f"""(
        SELECT feature, category AS known, row_number() OVER (ORDER BY place, category) - 1 AS column_no,
               first(category) OVER (PARTITION BY feature ORDER BY count(*) DESC, category) AS fill_text
        FROM {categories(source, features)}
        WHERE category IS NOT NULL
        GROUP BY feature, place, category)"""

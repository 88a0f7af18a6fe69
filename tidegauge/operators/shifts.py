"""Direction and magnitude of each group's feature shifts relative to the baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.operators.baseline import Baseline
from tidegauge.operators.categorical_drift import CategoricalCheck
from tidegauge.operators.percentiles import summarize
from tidegauge.operators.profiling import category_counts
from tidegauge.operators.reshape import numeric_values, union_by_name


def percent_change(value: Column, base: Column) -> Column:
    """Return the change from ``base`` as a percentage of ``abs(base)``, or null if ``base`` is 0 or null."""
    return F.try_divide(100 * (value - base), F.abs(base))


def change_direction(change: Column) -> Column:
    """Label a change as ``increased`` if positive, ``decreased`` if zero or negative, or ``shifted`` if null."""
    return (
        F.when(change > 0, "increased")
        .when(change <= 0, "decreased")
        .otherwise("shifted")
    )


def batch_evidence(
    df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    keys: Sequence[str],
) -> DataFrame:
    """Compute ``batch_mean``, or ``top_category`` (the lowest on ties) and ``top_share``, per group and feature."""
    means_df = (
        numeric_values(df, numeric, keys)
        .groupBy(*keys, "feature")
        .agg(F.avg("value").alias("batch_mean"))
    )
    top_categories_df = (
        category_counts(df, categorical, keys)
        .filter("category IS NOT NULL")
        .groupBy(*keys, "feature")
        .agg(
            F.expr("min(struct(-n, category)).category AS top_category"),
            F.expr("max(n) / sum(n) AS top_share"),
        )
    )
    return (
        union_by_name([means_df, top_categories_df])
        .groupBy(*keys, "feature")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("batch_mean", "top_category", "top_share")
            )
        )
    )


def numeric_shifts(
    df: DataFrame, baseline: Baseline, features: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Compare each group's mean and exact median with the baseline, for every numeric baseline feature."""
    batch_stats_df = summarize(df, features, [50], keys).select(
        *keys,
        "feature",
        F.col("mean_value").alias("batch_mean"),
        F.expr("get(percentiles, 0) AS batch_median"),
    )
    mean_change = percent_change(F.col("batch_mean"), F.col("mean_value"))
    return batch_stats_df.join(baseline.numeric, baseline.feature_key).select(
        *keys,
        "feature",
        "batch_mean",
        mean_change.alias("pct_change"),
        percent_change(F.col("batch_median"), F.col("p50")).alias("median_pct_change"),
        change_direction(mean_change).alias("direction"),
    )


def categorical_shifts(
    df: DataFrame, baseline: Baseline, features: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Return each group's most frequent category (the lowest on ties) with its group and baseline percentages."""
    check = CategoricalCheck(baseline, features, keys, chi_square_test=False)
    return check.scores(check.count(df)).select(
        *keys,
        "feature",
        "top_category",
        F.expr("100 * top_share AS top_pct"),
        F.expr("100 * baseline_share AS baseline_pct"),
    )

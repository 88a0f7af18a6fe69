"""Feature distribution profiles: the statistics a baseline stores about a model's training data."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from tidegauge.functions.columns import CATEGORICAL, NUMERICAL, is_numeric_type, named
from tidegauge.functions.one_hot import is_encoded, width_of
from tidegauge.operators.joins import lookup
from tidegauge.operators.ordering import sum_preceding
from tidegauge.operators.percentiles import (
    EVERY_PERCENT,
    mean_and_std_columns,
    moments,
    percentiles_from_ranks,
    summarize,
)
from tidegauge.operators.reshape import category_values, numeric_values, union_by_name
from tidegauge.settings import FeatureSpec

PROFILE_SCHEMA = """
    feature string, feature_order int, feature_type string, num_samples bigint, missing_count bigint,
    mean_value double, std_value double, min_value double, p25 double, p50 double, p75 double, max_value double,
    deciles array<double>, quantiles_100 array<double>, frequencies map<string,double>, unique_categories bigint"""

# A HyperLogLog sketch with 2^14 buckets estimates distinct counts with a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def infer_features(df: DataFrame, exclude: Collection[str] = ()) -> FeatureSpec:
    """Classify numeric and boolean columns as numerical and the rest as categorical, skipping one-hot columns."""
    raw_fields = [
        field
        for field in df.schema
        if field.name not in exclude and not is_encoded(field)
    ]
    return FeatureSpec(
        numeric=[field.name for field in raw_fields if is_numeric_type(field.dataType)],
        categorical=[
            field.name for field in raw_fields if not is_numeric_type(field.dataType)
        ],
        target="",
    )


def numeric_profile(
    df: DataFrame,
    features: Sequence[str],
    percents: Iterable[int] = EVERY_PERCENT,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute exact moments and percentiles per group and feature, excluding features with no values in the group."""
    return summarize(df, features, percents, keys).filter("n > 0")


def category_counts(
    df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Count rows per group, feature and ``category`` as ``n``. Missing values are counted under the null category."""
    return (
        category_values(df, features, keys)
        .groupBy(*keys, "feature", "category")
        .agg(F.count("*").alias("n"))
    )


def category_shares(
    df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``n`` and ``share`` per group, feature and category, plus distinct, missing and non-null feature counts."""
    counts_df = category_counts(df, features, keys)
    totals_df = _category_totals(counts_df, keys)
    # Without keys the totals have one row per feature, so they can be broadcast. Filtering on share rather than
    # category lets both sides of the join reuse one scan.
    return (
        lookup(
            counts_df, totals_df if keys else F.broadcast(totals_df), [*keys, "feature"]
        )
        .withColumn("share", F.expr("IF(category IS NULL, NULL, n / present)"))
        .filter("share IS NOT NULL")
        .select(
            *keys,
            "feature",
            "category",
            "n",
            "share",
            "unique_categories",
            "missing_count",
            "present",
        )
    )


def profile_table(
    df: DataFrame, spec: FeatureSpec, keys: Sequence[str] = ()
) -> DataFrame:
    """Profile a table, or each group, returning one row per feature that has values, regardless of cardinality.

    The output follows ``PROFILE_SCHEMA`` without ``frequencies``. Features are numbered in column order, and each
    one-hot entry that is active in at least one row is profiled as a numerical feature.
    """
    totals_df = _category_totals(
        category_counts(df, spec.categorical, keys), keys
    ).filter("present > 0")
    return _build_profile(df, spec, keys, totals_df)


def baseline_rows(
    df: DataFrame, spec: FeatureSpec, keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``profile_table`` in long format: categorical features have one row per ``category``, with its ``share``.

    Baselines use this format so that no task has to hold all of a feature's categories in memory.
    """
    return _build_profile(
        df, spec, keys, category_shares(df, spec.categorical, keys), "category", "share"
    )


def as_baseline_rows(profile: DataFrame) -> DataFrame:
    """Explode a stored profile's ``frequencies``, either a map or an array, into the ``baseline_rows`` format."""
    if "frequencies" not in profile.columns:
        return profile
    explode_func = (
        F.inline_outer
        if isinstance(profile.schema["frequencies"].dataType, ArrayType)
        else F.explode_outer
    )
    return profile.select(
        "*", explode_func("frequencies").alias("category", "share")
    ).drop("frequencies")


def _build_profile(
    df: DataFrame,
    spec: FeatureSpec,
    keys: Sequence[str],
    categorical_df: DataFrame,
    *extra_columns: str,
) -> DataFrame:
    fields = [
        field for field in df.schema if field.name in spec.names or is_encoded(field)
    ]
    names = [field.name for field in fields]
    offsets = list(accumulate(map(width_of, fields), initial=1))
    feature_order = F.get(
        F.lit(offsets),
        F.array_position(F.lit(names).cast("array<string>"), F.col("feature")).cast(
            "int"
        )
        - 1,
    )
    numeric_dfs = [
        numeric_profile(df, spec.numeric, keys=keys).withColumn(
            "feature_order", feature_order
        )
    ]
    numeric_dfs += [
        _indicator_profile(df, field, offset, keys)
        for field, offset in zip(fields, offsets)
        if is_encoded(field)
    ]
    categorical_exprs = {
        "feature_type": F.lit(CATEGORICAL),
        "num_samples": F.expr("present + missing_count"),
    }
    profile = union_by_name(
        [
            *map(_with_quantile_columns, numeric_dfs),
            categorical_df.withColumns(
                categorical_exprs | {"feature_order": feature_order}
            ),
        ]
    )
    profile_columns = [
        name
        for name in StructType.fromDDL(PROFILE_SCHEMA).names
        if name != "frequencies"
    ]
    return profile.select(*keys, *profile_columns, *extra_columns)


def _with_quantile_columns(profile: DataFrame) -> DataFrame:
    return profile.selectExpr(
        "* EXCEPT (n, percentiles)",
        f"'{NUMERICAL}' AS feature_type",
        "n + missing_count AS num_samples",
        *(f"percentiles[{percent}] AS p{percent}" for percent in (25, 50, 75)),
        "filter(percentiles, (value, percent) -> percent % 10 = 0) AS deciles",
        "percentiles AS quantiles_100",
    )


def _category_totals(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return counts_df.groupBy(*keys, "feature").agg(
        F.expr("sum(n) FILTER (WHERE category IS NOT NULL) AS present"),
        F.expr("count(category) AS unique_categories"),
        F.expr("sum(IF(category IS NULL, n, 0)) AS missing_count"),
    )


def _indicator_profile(
    df: DataFrame, field: StructField, offset: int, keys: Sequence[str]
) -> DataFrame:
    """Profile one-hot entries without sorting, since every statistic of a 0/1 indicator follows from its frequency."""
    entries_df = df.select(
        *keys, F.inline(named(field.name)).alias("entry", "feature")
    ).filter("entry IS NOT NULL")
    active_counts_df = entries_df.groupBy(*keys, "entry", "feature").count()
    group_sizes_df = df.groupBy(*keys).agg(F.count("*").alias("n"))
    counts_df = (
        lookup(active_counts_df, group_sizes_df, keys)
        if keys
        else active_counts_df.withColumn("n", group_sizes_df.scalar())
    )
    return counts_df.withColumn("zeros", F.expr("n - count")).select(
        *keys,
        (F.col("entry") + offset).alias("feature_order"),
        "feature",
        "n",
        F.expr("0L AS missing_count"),
        F.expr("(n - zeros) / n AS mean_value"),
        F.expr("IF(n > 1, sqrt(zeros / n * (n - zeros) / (n - 1)), 0D) AS std_value"),
        F.expr("double(zeros = 0) AS min_value"),
        F.expr("double(zeros < n) AS max_value"),
        percentiles_from_ranks(
            lambda rank: f"double({rank} >= zeros)", EVERY_PERCENT
        ).alias("percentiles"),
    )


def approximate_profile(
    df: DataFrame, features: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Profile in one pass: exact moments, plus ``quantiles_100`` and ``distinct_estimate`` from fixed-size sketches.

    Each quantile's rank is within ``rank_error * n`` of its exact rank.
    """
    # Merging sketches from many tasks can double their error, so build them at four times the requested accuracy.
    quantiles = F.percentile_approx(
        "value", [percent / 100 for percent in range(1, 100)], round(4 / rank_error)
    )
    hll_sketch = F.expr(
        f"hll_sketch_agg(xxhash64(value), {DISTINCT_SKETCH_BITS}) FILTER (WHERE value IS NOT NULL)"
    )
    return (
        numeric_values(df, features)
        .groupBy("feature")
        .agg(
            *moments(),
            quantiles.alias("inner"),
            F.hll_sketch_estimate(hll_sketch).alias("distinct_estimate"),
        )
        .filter("n > 0")
        .select(
            "feature",
            "n",
            "missing_count",
            *mean_and_std_columns(),
            "min_value",
            "max_value",
            F.concat(F.array("min_value"), "inner", F.array("max_value")).alias(
                "quantiles_100"
            ),
            "distinct_estimate",
        )
    )


def load_moments(df: DataFrame, features: Sequence[str], load: str) -> DataFrame:
    """Compute moments per load and feature: the sufficient statistics for ``accumulate_moments``."""
    return numeric_values(df, features, [load]).groupBy(load, "feature").agg(*moments())


def accumulate_moments(moments_df: DataFrame, load: str) -> DataFrame:
    """Compute cumulative statistics up to and including each load, using only the stored per-load moments.

    Squared deviations are merged pairwise (Chan, Golub and LeVeque, 1979), which is numerically stable when the
    variance is small relative to the mean.
    """
    load_window = Window.partitionBy("feature").orderBy(load)
    sum_squares_increment = F.expr(
        """
        zeroifnull(std_value * std_value * (n - 1))
        + IF(n > 0 AND n_before > 0, pow(total / n - total_before / n_before, 2) * n * n_before / (n + n_before), 0)"""
    )
    return (
        moments_df.withColumns(
            {
                "n_before": sum_preceding("n", load_window),
                "total_before": sum_preceding("total", load_window),
            }
        )
        .withColumn("squares", sum_squares_increment)
        .select(
            load,
            "feature",
            *(
                F.sum(name).over(load_window).alias(name)
                for name in ("n", "missing_count", "total", "squares")
            ),
            F.min("min_value").over(load_window).alias("min_value"),
            F.max("max_value").over(load_window).alias("max_value"),
        )
        .withColumn("std_value", F.expr("IF(n > 1, sqrt(squares / (n - 1)), NULL)"))
        .select(
            load,
            "feature",
            "n",
            "missing_count",
            *mean_and_std_columns(),
            "min_value",
            "max_value",
        )
    )

"""Exact moments and percentiles of numeric features, for groups of any size.

Spark's ``percentile`` holds all of a group's distinct values in one task's memory. This module checks group sizes
first: small groups are sorted within a task, and large groups use a distributed rank. Both strategies apply the same
formula to the same order statistics.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.columns import number
from tidegauge.operators.joins import lookup
from tidegauge.operators.ordering import running_totals
from tidegauge.operators.reshape import unpivot_features, numeric_values

# Maximum number of values, across all features, to sort in one task: for an ungrouped table and for a single group.
# The per-group limit is lower because a task keeps up to 128 groups in memory before it spills.
MAX_TABLE_VALUES = 2_000_000
MAX_GROUP_VALUES = 100_000
# Maximum number of large-group keys to broadcast. Above this, all groups use the distributed rank.
MAX_LISTED_GROUPS = 100_000

DECILES = range(0, 101, 10)
EVERY_PERCENT = range(101)


def summarize(
    df: DataFrame,
    features: Sequence[str],
    percents: Iterable[int],
    keys: Sequence[str] = (),
    interpolate: bool = True,
    row_count: int | None = None,
) -> DataFrame:
    """Compute summary statistics per group and feature, including features with no values in the group.

    Returns ``n``, ``missing_count``, ``total``, ``mean_value``, ``std_value`` (sample; 0 for a constant),
    ``min_value``, ``max_value`` and ``percentiles``, an array with one entry per requested integer percent. Percentile
    p is interpolated at zero-based rank p(n-1)/100 or, without ``interpolate``, is the value at one-based rank
    ceil(pn/100). When there are no keys, passing ``row_count`` skips the counting pass.
    """
    percents = list(percents)

    def summarize_with(
        strategy: Callable[..., DataFrame], input_df: DataFrame
    ) -> DataFrame:
        return strategy(input_df, features, keys, percents, interpolate).select(
            *keys,
            "feature",
            "n",
            "missing_count",
            "total",
            *mean_and_std_columns(),
            "min_value",
            "max_value",
            "percentiles",
        )

    if not features:
        return summarize_with(_sort_in_place, df)
    max_rows = (MAX_GROUP_VALUES if keys else MAX_TABLE_VALUES) // len(features)
    if not keys and row_count is not None:
        return summarize_with(
            _sort_in_place if row_count <= max_rows else _rank_across_tasks, df
        )
    large_groups_df = (
        df.groupBy(*keys)
        .count()
        .filter(F.col("count") > max_rows)
        .limit(MAX_LISTED_GROUPS + 1)
    )
    large_groups_arrow = large_groups_df.toArrow()
    if not large_groups_arrow.num_rows:
        return summarize_with(_sort_in_place, df)
    if not keys or large_groups_arrow.num_rows > MAX_LISTED_GROUPS:
        return summarize_with(_rank_across_tasks, df)
    large_keys_df = F.broadcast(
        df.sparkSession.createDataFrame(large_groups_arrow, large_groups_df.schema)
    )
    return summarize_with(
        _sort_in_place, lookup(df, large_keys_df, keys, "left_anti")
    ).unionByName(
        summarize_with(_rank_across_tasks, lookup(df, large_keys_df, keys, "left_semi"))
    )


def moments() -> list[Column]:
    """Return aggregates over ``value`` that support partial aggregation; finalize with ``mean_and_std_columns``."""
    return [
        F.expr("count(value) AS n"),
        F.expr("count_if(value IS NULL) AS missing_count"),
        F.expr("sum(value) AS total"),
        F.expr("stddev_samp(value) AS std_value"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
    ]


def mean_and_std_columns() -> list[Column]:
    """Derive ``mean_value`` and ``std_value`` from aggregated moments, avoiding rounding error for constant values."""
    return [
        F.expr(
            "IF(min_value = max_value, min_value, try_divide(total, n)) AS mean_value"
        ),
        F.expr("IF(min_value = max_value, 0D, std_value) AS std_value"),
    ]


def percentiles_from_ranks(
    value_at_rank: Callable[[str], str],
    percents: Iterable[int],
    interpolate: bool = True,
) -> Column:
    """Compute percentiles of ``n`` values, given the SQL for the value at a zero-based rank; null when ``n`` is 0.

    Ranks are stored as integer hundredths so that rounding cannot shift a percentile to an adjacent value.
    """
    scaled_rank_sql = (
        "p * (n - 1)" if interpolate else "100 * greatest((p * n + 99) div 100 - 1, 0)"
    )
    ranks_sql = f"transform(array({', '.join(str(int(percent)) for percent in percents)}), p -> {scaled_rank_sql})"
    bounds_sql = f"""transform({ranks_sql}, r -> named_struct(
        'low', {value_at_rank("r div 100")}, 'high', {value_at_rank("(r + 99) div 100")}, 'part', r % 100 / 100))"""
    interpolated_sql = f"transform({bounds_sql}, x -> IF(x.low = x.high, x.low, x.low + (x.high - x.low) * x.part))"
    return F.expr(f"IF(n > 0, {interpolated_sql}, NULL)")


def _sort_in_place(
    df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str],
    percents: Sequence[int],
    interpolate: bool,
) -> DataFrame:
    array_names = {
        feature: f"_values_{index}" for index, feature in enumerate(features)
    }
    arrays_df = df.groupBy(*keys).agg(
        F.count("*").alias("rows"),
        *(
            F.collect_list(number(feature)).alias(name)
            for feature, name in array_names.items()
        ),
    )
    sorted_arrays = {
        feature: F.sort_array(name) for feature, name in array_names.items()
    }
    sum_squares_sql = (
        "aggregate(ascending, 0D, (sum, x) -> sum + (x - total / n) * (x - total / n))"
    )
    return (
        unpivot_features(
            arrays_df, sorted_arrays, [*keys, "rows"], "ascending", "array<double>"
        )
        .selectExpr(
            "*",
            "bigint(array_size(ascending)) AS n",
            "IF(array_size(ascending) > 0, aggregate(ascending, 0D, (sum, x) -> sum + x), NULL) AS total",
        )
        .selectExpr(
            "*",
            "rows - n AS missing_count",
            f"IF(n > 1, sqrt({sum_squares_sql} / (n - 1)), NULL) AS std_value",
            "try_element_at(ascending, 1) AS min_value",
            "try_element_at(ascending, -1) AS max_value",
        )
        .withColumn(
            "percentiles",
            percentiles_from_ranks(
                lambda rank: f"get(ascending, int({rank}))", percents, interpolate
            ),
        )
    )


def _rank_across_tasks(
    df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str],
    percents: Sequence[int],
    interpolate: bool,
) -> DataFrame:
    group_keys = [*keys, "feature"]
    value_counts_df = (
        numeric_values(df, features, keys)
        .groupBy(*group_keys, "value")
        .agg(F.count("*").alias("copies"))
    )
    weighted_df = value_counts_df.selectExpr(
        "*",
        "IF(value IS NULL, 0, copies) AS ranks",
        "zeroifnull(value * copies) AS mass",
    )
    # Collect only values within one rank of an integer percentile, which is at most three per percentile.
    is_near_percentile = """
        ranks > 0 AND (ranks_before <= 1 OR
            100 * (ranks_before + ranks) div greatest(ranks_total - 1, 1) * (ranks_total - 1)
                >= 100 * (ranks_before - 1))"""
    summary_df = (
        running_totals(weighted_df, group_keys, ["value"], ["ranks", "mass"])
        .withColumn(
            "mark",
            F.expr(
                f"IF({is_near_percentile}, struct(ranks_before + ranks AS through, value), NULL)"
            ),
        )
        .withColumn(
            "squares",
            F.expr("ranks * pow(value - try_divide(mass_total, ranks_total), 2)"),
        )
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(ranks) AS n"),
            F.expr("sum(copies - ranks) AS missing_count"),
            F.expr("IF(sum(ranks) > 0, max(mass_total), NULL) AS total"),
            F.expr("sqrt(try_divide(sum(squares), sum(ranks) - 1)) AS std_value"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr("sort_array(collect_list(mark)) AS marks"),
        )
    )
    return summary_df.withColumn(
        "percentiles",
        percentiles_from_ranks(
            lambda rank: f"get(filter(marks, m -> m.through > {rank}), 0).value",
            percents,
            interpolate,
        ),
    )

"""Drift metrics computed directly against reference data instead of a saved baseline."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.bins import BINS
from tidegauge.functions.columns import sum_columns
from tidegauge.functions.pvalues import chi_square_p_value
from tidegauge.functions.stability import array_sum, histogram, psi
from tidegauge.operators.baseline import Baseline
from tidegauge.operators.categorical_drift import CategoricalCheck
from tidegauge.operators.joins import lookup
from tidegauge.operators.ordering import (
    SLICE_COLUMN,
    assign_range_slices,
    repartition_by_slice,
    sum_preceding,
)
from tidegauge.operators.percentiles import summarize
from tidegauge.operators.quality import non_missing_counts_by_feature
from tidegauge.operators.reshape import numeric_values, union_by_name
from tidegauge.settings import DriftSettings, FeatureSpec
from tidegauge.workspace import materialize


def ks_distance(
    train: DataFrame, df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between all of ``train`` and each group of ``df``.

    The distinct values of both inputs are sorted once, in range slices shared by all groups, so the training data is
    never replicated per group. Each slice yields a group's maximum and minimum local CDF difference; adding the
    cumulative offset from preceding slices gives the global difference.
    """
    group_keys = [*keys, "feature"]
    train_counts_df = _value_counts(train, features, [], "trained")
    counts_df = union_by_name(
        [_value_counts(df, features, keys, "own"), train_counts_df]
    ).fillna(0, ["own", "trained"])
    train_sizes_df = F.broadcast(
        _sizes(train, features, []).withColumnRenamed("n", "n_train")
    )
    sizes_df = materialize(_sizes(df, features, keys).join(train_sizes_df, "feature"))
    sliced_df = lookup(
        assign_range_slices(counts_df, ["feature"], ["value"]),
        sizes_df.filter("least(n, n_train) >= 2"),
        group_keys,
    )
    extrema_df = materialize(_cdf_gaps_by_slice(repartition_by_slice(sliced_df), keys))

    train_offsets_df = (
        extrema_df.groupBy("feature", SLICE_COLUMN)
        .agg(*sum_columns("trained"))
        .select(
            "feature",
            SLICE_COLUMN,
            sum_preceding(
                "trained", Window.partitionBy("feature").orderBy(SLICE_COLUMN)
            ).alias("train_ahead"),
        )
    )
    gaps_df = (
        lookup(
            extrema_df.filter("own > 0"), train_offsets_df, ["feature", SLICE_COLUMN]
        )
        .withColumn(
            "own_ahead",
            sum_preceding("own", Window.partitionBy(*group_keys).orderBy(SLICE_COLUMN)),
        )
        .withColumn("brought", F.expr("own_ahead / n - train_ahead / n_train"))
        .groupBy(*group_keys)
        .agg(
            F.expr(
                "max(greatest(abs(brought + highest), abs(brought + lowest))) AS gap"
            )
        )
    )
    # The distance is a multiple of 1 / (n * n_train), so treat anything under half of that as floating-point error.
    ks_stat_sql = "IF(gap * n * n_train >= 0.5, least(gap, 1D), 0D) AS ks_stat"
    return lookup(sizes_df, gaps_df, group_keys).selectExpr(
        *group_keys, "n_train", "n", ks_stat_sql
    )


def _value_counts(
    df: DataFrame, features: Sequence[str], keys: Sequence[str], count_name: str
) -> DataFrame:
    non_null_df = numeric_values(df, features, keys).filter("value IS NOT NULL")
    return non_null_df.groupBy(*keys, "feature", "value").agg(
        F.count("*").alias(count_name)
    )


def _sizes(df: DataFrame, features: Sequence[str], keys: Sequence[str]) -> DataFrame:
    return non_missing_counts_by_feature(df, numeric=features, keys=keys).drop("rows")


def _cdf_gaps_by_slice(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the extrema of the local CDF difference (group minus training) per slice and group.

    The maximum is evaluated just after each value and the minimum just before.
    """
    pooled_window = (
        Window.partitionBy(SLICE_COLUMN, "feature")
        .orderBy("value", "own")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    group_window = (
        Window.partitionBy(SLICE_COLUMN, "feature", *keys)
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_df = counts_df.withColumns(
        {
            "train_through": F.sum("trained").over(pooled_window),
            "last_value": F.last(
                F.expr("IF(trained > 0, value, NULL)"), ignorenulls=True
            ).over(pooled_window),
            "last_count": F.last(F.nullifzero("trained"), ignorenulls=True).over(
                pooled_window
            ),
            "own_through": F.sum("own").over(group_window),
        }
    )
    gap_after_sql = "own_through / n - train_through / n_train"
    gap_before_sql = "(own_through - own) / n - (train_through - IF(last_value = value, last_count, 0)) / n_train"
    return cumulative_df.groupBy(SLICE_COLUMN, "feature", *keys, "n", "n_train").agg(
        *sum_columns("own", "trained"),
        F.expr(f"max({gap_after_sql}) FILTER (WHERE own > 0) AS highest"),
        F.expr(f"min({gap_before_sql}) FILTER (WHERE own > 0) AS lowest"),
    )


class EmpiricalBins:
    """Bins with edges at the training data's distinct deciles, and the observed training proportion in each.

    A saved baseline expects 10% of the values in every bin, so it always flags a feature with tied deciles as
    drifted. With these bins, data that follows the training distribution scores 0.
    """

    def __init__(self, train: DataFrame, features: Sequence[str]) -> None:
        deciles_df = summarize(
            train, features, range(10, 100, 10), interpolate=False
        ).filter("n > 0")
        self.features = list(features)
        distinct_cuts = F.expr(
            "filter(percentiles, (cut, i) -> i = 0 OR cut > percentiles[i - 1]) AS cuts"
        )
        self._cuts = _materialize_for_broadcast(
            deciles_df.select("feature", distinct_cuts)
        )
        expected_df = self._histograms(train, []).selectExpr(
            "feature", "transform(counts, count -> count / n) AS expected"
        )
        self._bins = _materialize_for_broadcast(expected_df.join(self._cuts, "feature"))

    def scores(
        self,
        df: DataFrame,
        keys: Sequence[str] = (),
        settings: DriftSettings = DriftSettings(),
    ) -> DataFrame:
        """Return ``bins``, ``n``, ``psi`` and ``is_drifted`` per group for each feature with training values."""
        return (
            self._histograms(df, keys)
            .join(self._bins, "feature")
            .select(
                *keys,
                "feature",
                F.expr("array_size(cuts) + 1 AS bins"),
                "n",
                psi(F.col("counts"), F.col("expected"), F.col("n")).alias("psi"),
            )
            .withColumn("is_drifted", F.col("psi") > settings.psi_threshold)
        )

    def p_values(self, df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Return ``psi`` and ``chi2_p_value`` for each group's bin counts, to distinguish drift from sampling noise."""
        chi2_terms = F.expr(
            "zip_with(counts, expected, (c, e) -> zeroifnull(try_divide(pow(c - n * e, 2), n * e)))"
        )
        dof = F.expr("array_size(filter(expected, e -> e > 0)) - 1")
        has_unexpected_bin = F.expr(
            "array_contains(zip_with(counts, expected, (c, e) -> c > 0 AND e = 0), true)"
        )
        p_value = F.when(has_unexpected_bin, 0.0).otherwise(
            chi_square_p_value(array_sum(chi2_terms), dof)
        )
        psi_score = psi(F.col("counts"), F.col("expected"), F.col("n"))
        histograms_df = self._histograms(df, keys).join(self._bins, "feature")
        return histograms_df.select(
            *keys, "feature", psi_score.alias("psi"), p_value.alias("chi2_p_value")
        )

    def _histograms(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        bin_index_sql = " + ".join(
            f"IF(get(cuts, {index}) < value, 1, 0)" for index in range(BINS - 1)
        )
        return (
            numeric_values(df, self.features, keys)
            .join(self._cuts, "feature")
            .withColumn("bin_no", F.expr(f"IF(value IS NULL, NULL, {bin_index_sql})"))
            .groupBy(*keys, "feature")
            .agg(
                F.count("value").alias("n"),
                histogram("bin_no", range(BINS)).alias("counts"),
            )
        )


def _materialize_for_broadcast(df: DataFrame) -> DataFrame:
    """Collect a small DataFrame (one row per feature) to the driver and mark it for broadcast joins."""
    return F.broadcast(df.sparkSession.createDataFrame(df.toArrow(), df.schema))


def detect_significant_drift(
    train: DataFrame,
    df: DataFrame,
    spec: FeatureSpec,
    keys: Sequence[str],
    settings: DriftSettings = DriftSettings(),
) -> DataFrame:
    """Return the sorted ``drifted_features`` of each group that has any. Supports groups of only a few rows.

    Small samples can have a high PSI by chance, and large ones a tiny p-value for a negligible change, so a feature
    must cross both thresholds. The significance level is Bonferroni-corrected for the number of features.
    """
    check = CategoricalCheck(
        Baseline.fit(train, replace(spec, numeric=())), spec.categorical, keys
    )
    scores_df = union_by_name(
        [
            EmpiricalBins(train, spec.numeric).p_values(df, keys),
            check.scores(check.count(df)),
        ]
    )
    is_significant = F.col("chi2_p_value") < settings.p_value_threshold / len(
        spec.names
    )
    drifted_df = scores_df.filter(
        (F.col("psi") > settings.psi_threshold) & is_significant
    )
    return drifted_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list("feature")).alias("drifted_features")
    )


def score_drift(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    settings: DriftSettings = DriftSettings(),
) -> DataFrame:
    """Compare each period's ``probability`` distribution with the group's earliest, using ten equal-width bins.

    This needs no labels, so it gives early warning of changed model behaviour. Values outside [0, 1] are ignored.
    """
    bin_index_sql = " + ".join(
        f"int(probability >= {edge / BINS}D)" for edge in range(1, BINS)
    )
    reference_shares = F.first(F.expr("transform(counts, count -> count / n)")).over(
        Window.partitionBy(*keys).orderBy(period)
    )
    return (
        df.filter("probability BETWEEN 0 AND 1")
        .withColumn("bin_no", F.expr(bin_index_sql))
        .groupBy(*keys, period)
        .agg(
            F.count("*").alias("n"),
            F.avg("probability").alias("mean_probability"),
            histogram("bin_no", range(BINS)).alias("counts"),
        )
        .withColumn("expected", reference_shares)
        .withColumn("psi", psi(F.col("counts"), F.col("expected"), F.col("n")))
        .select(*keys, period, "n", "mean_probability", "psi")
        .withColumn("is_drifted", F.col("psi") > settings.psi_threshold)
    )


def audit_batches(
    train: DataFrame, df: DataFrame, spec: FeatureSpec, keys: Sequence[str]
) -> DataFrame:
    """Compare each group's missing rate and median with the training data to detect data loss and unit changes."""
    train_stats_df = _missing_rate_and_median(train, spec, []).selectExpr(
        "feature", "missing_rate AS train_missing_rate", "median AS train_median"
    )
    return (
        _missing_rate_and_median(df, spec, keys)
        .join(F.broadcast(train_stats_df), "feature", "left")
        .select(
            *keys,
            "feature",
            F.col("rows").alias("batch_sample_size"),
            "missing_rate",
            "train_missing_rate",
            F.try_divide("median", "train_median").alias("median_ratio"),
        )
    )


def _missing_rate_and_median(
    df: DataFrame, spec: FeatureSpec, keys: Sequence[str]
) -> DataFrame:
    numeric_df = summarize(df, spec.numeric, [50], keys).select(
        *keys,
        "feature",
        F.expr("n + missing_count AS rows"),
        "n",
        F.expr("get(percentiles, 0) AS median"),
    )
    categorical_df = non_missing_counts_by_feature(
        df, categorical=spec.categorical, keys=keys
    )
    return union_by_name([numeric_df, categorical_df]).withColumn(
        "missing_rate", F.expr("try_divide(rows - n, rows)")
    )

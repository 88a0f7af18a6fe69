"""Categorical drift detection: population stability index (PSI), chi-square test and unseen categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.columns import sum_columns
from tidegauge.functions.pvalues import chi_square_p_value
from tidegauge.functions.stability import UNSEEN_SHARE, psi_term
from tidegauge.operators.baseline import Baseline
from tidegauge.operators.joins import lookup
from tidegauge.operators.profiling import category_counts
from tidegauge.operators.quality import non_missing_counts_by_feature
from tidegauge.operators.reshape import category_values
from tidegauge.settings import DriftSettings

# Minimum sample size for the chi-square test.
MIN_CHI_SQUARE_VALUES = 5


class CategoricalCheck:
    """Compares the category distribution of each group of rows, identified by ``keys``, with its baseline.

    ``count`` aggregates rows into per-category counts, ``merge`` combines partial counts, and ``scores`` computes
    drift metrics from the counts.
    """

    def __init__(
        self,
        baseline: Baseline,
        features: Sequence[str],
        keys: Sequence[str],
        chi_square_test: bool = True,
        settings: DriftSettings = DriftSettings(),
    ) -> None:
        self.baseline = baseline
        self.features = list(features)
        self.keys = list(keys)
        self.chi_square_test = chi_square_test
        self.smoothing = settings.smoothing
        self._group = [*keys, "feature"]

    def count(self, df: DataFrame) -> DataFrame:
        """Return the row count ``n`` per group, feature and category, including nulls."""
        return category_counts(df, self.features, self.keys)

    def merge(self, counts_df: DataFrame) -> DataFrame:
        """Sum partial counts for the same group, feature and category."""
        return counts_df.groupBy(*self._group, "category").agg(*sum_columns("n"))

    def scores(self, counts_df: DataFrame) -> DataFrame:
        """Compute ``n``, ``psi``, the top category and the optional chi-square test per group and baseline feature.

        Categories absent from a group are never materialized as rows. Their contribution to each sum is the baseline
        total minus the contribution of the observed categories.
        """
        by_feature = self.baseline.shares.groupBy(
            *self.baseline.feature_key, "feature_order"
        )
        baseline_totals_df = by_feature.agg(
            *_coverage_aggregates("listed", self.smoothing)
        )
        joined_df = lookup(
            self._observed(counts_df),
            baseline_totals_df,
            self.baseline.feature_key,
            "inner",
        )
        return joined_df.select(
            *self._group,
            "feature_order",
            "n",
            F.expr(
                "int(IF(n > 0, listed_categories + unseen_categories, 0)) AS buckets"
            ),
            F.expr(
                f"IF(n > 0, observed_psi + {_absent_categories_sql('empty_psi')}, 0D) AS psi"
            ),
            *(_chi_square() if self.chi_square_test else []),
            F.expr("top.category AS top_category"),
            F.expr("try_divide(-top.rank, n) AS top_share"),
            F.expr("IF(n > 0, zeroifnull(top.share), NULL) AS baseline_share"),
        )

    def _observed(self, counts_df: DataFrame) -> DataFrame:
        """Aggregate over the categories observed in each group.

        Categories with the same count and baseline share contribute identical terms, so they are pre-aggregated into
        one row. Regardless of cardinality, the unseen categories among n values have fewer than sqrt(2n) distinct
        counts, which bounds the input to the task that runs a group's final aggregation.
        """
        join_keys = [*self.baseline.feature_key, "category"]
        preaggregated_df = (
            lookup(
                counts_df, self.baseline.shares.select(*join_keys, "share"), join_keys
            )
            .groupBy(
                *self._group, "share", F.expr("IF(category IS NULL, 0, n) AS each")
            )
            .agg(
                F.count("category").alias("alike"), F.min("category").alias("category")
            )
            .withColumn(
                "size",
                F.sum(F.expr("each * alike")).over(Window.partitionBy(*self._group)),
            )
        )
        term = psi_term(
            F.try_divide("each", "size"),
            F.coalesce("share", F.lit(self.smoothing)),
            self.smoothing,
        )
        return preaggregated_df.groupBy(*self._group).agg(
            F.max("size").alias("n"),
            F.sum(F.col("alike") * term).alias("observed_psi"),
            *_coverage_aggregates("met", self.smoothing, weight="alike"),
            F.expr("sum(IF(share IS NULL, alike, 0)) AS unseen_categories"),
            F.expr("sum(IF(share IS NULL, each * alike, 0)) AS unseen"),
            F.expr(
                "collect_list(struct(each, alike, share)) FILTER (WHERE share IS NOT NULL) AS buckets"
            ),
            F.expr(
                "min(struct(-each AS rank, category, share)) FILTER (WHERE each > 0) AS top"
            ),
        )


def _coverage_aggregates(
    prefix: str, smoothing: float, weight: str = "1"
) -> list[Column]:
    """Build aggregates over baseline categories: their count, total share, and PSI contribution if all were empty."""
    empty_term = psi_term(F.lit(0.0), F.col("share"), smoothing)
    return [
        F.expr(f"sum(IF(share IS NULL, 0, {weight})) AS {prefix}_categories"),
        F.expr(f"zeroifnull(sum(share * {weight})) AS {prefix}_share"),
        F.zeroifnull(F.sum(empty_term * F.expr(weight))).alias(f"{prefix}_empty_psi"),
    ]


def _absent_categories_sql(metric: str) -> str:
    return f"IF(met_categories < listed_categories, greatest(listed_{metric} - met_{metric}, 0D), 0D)"


def _chi_square() -> list[Column]:
    """Build the chi-square statistic, degrees of freedom and p-value columns.

    Unseen categories, if any, form one extra bucket, and the expected counts are scaled to sum to n.
    """
    scale = f"(n / (listed_share + IF(unseen > 0, {UNSEEN_SHARE}D, 0D)))"

    def chi_square_term(observed: str, share: str) -> str:
        return f"coalesce(try_divide(pow({observed} - {share} * {scale}, 2), {share} * {scale}), double('inf'))"

    testable = f"n >= {MIN_CHI_SQUARE_VALUES} AND listed_share > 0"
    dof = "int(listed_categories - int(unseen = 0))"
    statistic = F.expr(f"""
        CASE WHEN NOT ({testable}) THEN NULL WHEN {dof} = 0 THEN 0D ELSE
            aggregate(buckets, 0D, (total, b) -> total + b.alike * {chi_square_term("b.each", "b.share")})
            + IF(unseen > 0, {chi_square_term("unseen", f"{UNSEEN_SHARE}D")}, 0D)
            + {_absent_categories_sql("share")} * {scale}
        END""")
    tested_dof = F.expr(f"IF({testable}, {dof}, NULL)")
    return [
        statistic.alias("chi2_stat"),
        tested_dof.alias("dof"),
        chi_square_p_value(statistic, tested_dof).alias("chi2_p_value"),
    ]


def unseen_categories(
    df: DataFrame, baseline: Baseline, features: Sequence[str], batch: str, day: str
) -> DataFrame:
    """Find the values of each baseline's categorical features that are not in that baseline.

    Returns each value's row count ``n``, ``share`` of the feature, ``batches`` count, ``first_day`` and ``last_day``.
    """
    feature_key = baseline.feature_key
    observed_df = (
        category_values(df, features, [*baseline.keys, batch, day])
        .filter("category IS NOT NULL")
        .groupBy(*feature_key, "category")
        .agg(
            F.count("*").alias("n"),
            F.count_distinct(batch).alias("batches"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )
    )
    totals_df = non_missing_counts_by_feature(
        df, categorical=features, keys=baseline.keys
    ).withColumnRenamed("n", "size")
    monitored_df = totals_df.join(baseline.shares, feature_key, "left_semi")
    # Avoid an anti join: it would be pushed below the aggregation and look up every row instead of every category.
    baseline_df = baseline.shares.select(
        *feature_key, "category", F.lit(True).alias("is_listed")
    )
    unseen_df = lookup(observed_df, baseline_df, [*feature_key, "category"]).filter(
        "is_listed IS NULL"
    )
    return lookup(unseen_df, monitored_df, feature_key, "inner").select(
        *feature_key,
        "category",
        "n",
        F.expr("n / size AS share"),
        "batches",
        "first_day",
        "last_day",
    )

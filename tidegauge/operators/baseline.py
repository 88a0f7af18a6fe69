"""The reference baseline for new data, structured for the joins in the drift checks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.bins import (
    bin_edges,
    has_deciles,
    has_open_range,
    quantile_sample,
)
from tidegauge.functions.columns import CATEGORICAL, NUMERICAL, number
from tidegauge.operators.joins import lookup
from tidegauge.operators.profiling import as_baseline_rows, baseline_rows
from tidegauge.settings import FeatureSpec
from tidegauge.workspace import materialize

STATISTICS = ("mean_value", "min_value", "p25", "p50", "p75", "max_value")
BASELINE_COLUMNS = (
    "feature",
    "feature_order",
    "feature_type",
    *STATISTICS,
    "deciles",
    "quantiles_100",
)


@dataclass(frozen=True)
class Baseline:
    """A single baseline, or one per value of ``keys`` (e.g. a model id). The checked data must have the key columns.

    ``numeric`` has one row of statistics per numeric feature. ``shares`` has one row per categorical feature and
    category; a feature with no categories has a single row with a null category.
    """

    numeric: DataFrame
    shares: DataFrame
    keys: tuple[str, ...] = ()

    @classmethod
    def by_type(cls, profile: DataFrame, keys: Sequence[str] = ()) -> Baseline:
        """Build a baseline from a stored profile, split by ``feature_type``. A null type defaults to numerical."""
        feature_type = F.coalesce("feature_type", F.lit(NUMERICAL))
        return cls._select(
            profile, keys, feature_type == NUMERICAL, feature_type == CATEGORICAL
        )

    @classmethod
    def by_distribution(cls, profile: DataFrame, keys: Sequence[str] = ()) -> Baseline:
        """Build a baseline from features with deciles or frequencies, whose bins do not vary by window or segment."""
        frequencies = F.col(
            "frequencies" if "frequencies" in profile.columns else "share"
        )
        return cls._select(profile, keys, has_deciles(), frequencies.isNotNull())

    @classmethod
    def fit(
        cls, df: DataFrame, spec: FeatureSpec, keys: Sequence[str] = ()
    ) -> Baseline:
        """Profile a DataFrame, optionally grouped by ``keys``, and materialize the result as a baseline."""
        return cls.by_type(materialize(baseline_rows(df, spec, keys)), keys)

    @classmethod
    def _select(
        cls,
        profile: DataFrame,
        keys: Sequence[str],
        is_numeric: Column,
        is_categorical: Column,
    ) -> Baseline:
        shares = as_baseline_rows(profile.filter(is_categorical))
        shares = shares.select(*keys, "feature", "feature_order", "category", "share")
        return cls(
            _select_statistics(profile.filter(is_numeric), keys), shares, tuple(keys)
        )

    @property
    def feature_key(self) -> list[str]:
        """The key columns that identify one feature of one baseline."""
        return [*self.keys, "feature"]

    def with_rounded_deciles(self, decimals: int) -> Baseline:
        """Round the bin edges so that floating-point error from interpolation cannot affect bin assignment."""
        rounded = F.transform("deciles", lambda edge: F.round(edge, decimals))
        return replace(self, numeric=self.numeric.withColumn("deciles", rounded))

    def grids(self) -> DataFrame:
        """Return each numeric feature's bin ``edges`` (null if batch-dependent) and statistical test ``sample``."""
        edges = F.when(~has_open_range(), bin_edges())
        return self.numeric.select(
            *self.feature_key, edges.alias("edges"), quantile_sample().alias("sample")
        )

    def feature_names(self) -> tuple[list[str], list[str]]:
        """Return the distinct numeric and categorical feature names across all baselines."""
        feature_types = self.numeric.select("feature", F.lit(True)).union(
            self.shares.select("feature", F.lit(False))
        )
        rows = sorted(feature_types.distinct().collect())
        return [name for name, is_numeric in rows if is_numeric], [
            name for name, is_numeric in rows if not is_numeric
        ]


def latest_profiles(
    profiles: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the rows of the latest profile for each key, as ranked by the ``order_by`` columns."""
    latest = (
        profiles.groupBy(*keys)
        .agg(F.max(F.struct(*order_by)).alias("newest"))
        .select(*keys, "newest.*")
    )
    return lookup(profiles, latest, [*keys, *order_by], "left_semi")


def _select_statistics(profile: DataFrame, keys: Sequence[str]) -> DataFrame:
    stat_columns = [number(name).alias(name) for name in STATISTICS]
    return profile.select(
        *keys, "feature", "feature_order", *stat_columns, "deciles", "quantiles_100"
    )

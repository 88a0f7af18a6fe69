"""Numeric feature drift: histograms, population stability index (PSI) and Kolmogorov-Smirnov (KS) test.

Batches are never sorted. Both statistics depend only on each value's position among the baseline's roughly 100
quantile points, so rows are pre-aggregated into those cells before the shuffle and later steps use only the counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.bins import (
    bin_count,
    bin_edges,
    bin_number,
    has_open_range,
    quantile_sample,
)
from tidegauge.functions.columns import sum_columns
from tidegauge.functions.pvalues import ks_p_value
from tidegauge.functions.stability import histogram, psi
from tidegauge.operators.baseline import Baseline
from tidegauge.operators.joins import broadcast_if_small, lookup
from tidegauge.operators.ordering import unbounded_window
from tidegauge.operators.reshape import weighted_values
from tidegauge.settings import DriftSettings

# A cell groups values by baseline rank: of the `points` baseline points, `below` are < value and `up_to` are <= value.
# For open-range features (the baseline does not fix the bin range), the cell stores the raw value instead of a bin.
CELL_COLUMN_TYPES = {
    "bin_no": "int",
    "open_value": "double",
    "below": "int",
    "up_to": "int",
    "points": "int",
}
BINNED_CELL_COLUMNS = ("own_min", "own_max", "bin_no", "below", "up_to", "points")


class NumericCheck:
    """Compares the numeric features of each group, defined by ``keys``, against its baseline.

    ``count`` aggregates rows into cells, ``merge`` combines partial counts, and ``histograms`` and ``scores`` compute
    results from the cells. Without ``ks_test``, each group and feature has at most ``bins + 3`` cells.
    """

    def __init__(
        self,
        baseline: Baseline,
        features: Sequence[str],
        keys: Sequence[str],
        ks_test: bool = True,
        settings: DriftSettings = DriftSettings(),
    ) -> None:
        self.keys = list(keys)
        self.ks_test = ks_test
        self.settings = settings
        self._group = [*keys, "feature"]
        self._on = baseline.feature_key

        grids_df = baseline.numeric.withColumns(
            {
                "is_open": has_open_range(settings.num_bins),
                "buckets": bin_count(settings.num_bins),
            }
        )
        grid_stats = grids_df.selectExpr(
            "count(*) AS rows",
            "greatest(max(array_size(coalesce(quantiles_100, deciles))), 101) AS points",
            "greatest(max(buckets), 1) AS buckets",
            "collect_set(feature) AS listed",
            "collect_set(feature) FILTER (WHERE is_open) AS open",
        ).collect()[0]
        self._features = [name for name in features if name in grid_stats.listed]
        self.open_features = [name for name in features if name in grid_stats.open]
        self._max_points = grid_stats.points
        self._max_bins = grid_stats.buckets
        self._grids = broadcast_if_small(
            grids_df, grid_stats.rows * 8 * (grid_stats.points + 4 * grid_stats.buckets)
        )

    def count(self, df: DataFrame) -> DataFrame:
        """Compute the count ``n`` and sum ``total`` per group and cell. Missing values get their own cell."""
        cells_df = self._count(df, self._features, is_open=False)
        return (
            cells_df.union(self._count(df, self.open_features, is_open=True))
            if self.open_features
            else cells_df
        )

    def merge(self, cells_df: DataFrame) -> DataFrame:
        """Merge partial aggregates for the same cell."""
        return cells_df.groupBy(*self._group, "is_open", *CELL_COLUMN_TYPES).agg(
            *sum_columns("n", "total")
        )

    def ranges(self, cells_df: DataFrame) -> DataFrame:
        """Return the observed ``own_min`` and ``own_max`` per group and open-range feature."""
        bounds = F.min("open_value").alias("own_min"), F.max("open_value").alias(
            "own_max"
        )
        return cells_df.filter("is_open").groupBy(*self._group).agg(*bounds)

    def bin_open(self, cells_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
        """Bin open-range cells using the given ranges and aggregate them by ``BINNED_CELL_COLUMNS``."""
        return (
            lookup(cells_df.filter("is_open"), self._with_edges(ranges_df), self._group)
            .withColumn("bin_no", bin_number("open_value", "edges", self._max_bins))
            .groupBy(*self._group, *BINNED_CELL_COLUMNS)
            .agg(*sum_columns("n", "total"))
        )

    def histograms(self, cells_df: DataFrame) -> DataFrame:
        """Return one row per bin, including underflow and overflow bins, for each group and feature with values."""
        histograms_df = (
            self._binned(cells_df)
            .filter("bin_no IS NOT NULL")
            .groupBy(*self._group, "own_min", "own_max")
            .agg(histogram("bin_no", range(self._max_bins + 2), "n").alias("counts"))
        )
        return (
            self._with_edges(histograms_df)
            .select(*self._group, "edges", F.posexplode("counts").alias("bin_no", "n"))
            .filter("bin_no <= array_size(edges)")
            .select(
                *self._group,
                "bin_no",
                F.expr("get(edges, bin_no - 1) AS lower_edge"),
                F.expr("get(edges, bin_no) AS upper_edge"),
                "n",
            )
        )

    def scores(self, cells_df: DataFrame) -> DataFrame:
        """Compute ``n``, ``buckets``, ``psi``, both means and, if enabled, the KS test per group and feature."""
        binned_df = self._binned(cells_df).withColumn(
            "present", F.expr("IF(bin_no IS NULL, 0, n)")
        )
        aggregates = [
            F.sum("present").alias("n"),
            *sum_columns("total"),
            histogram("bin_no", range(1, self._max_bins + 1), "n").alias("counts"),
        ]
        ks_columns: list[Column] = []
        if self.ks_test:
            binned_df = self._with_gaps(binned_df)
            aggregates += [F.max("gap").alias("gap"), F.max("points").alias("points")]
            ks_columns = [
                F.expr("IF(least(n, points) < 2, 0D, gap / (n * points)) AS ks_stat"),
                ks_p_value("gap", "points", "n").alias("ks_p_value"),
            ]
        baseline_df = self._grids.select(
            *self._on, "feature_order", "mean_value", "buckets"
        )
        counts = F.expr("slice(counts, 1, buckets)")
        expected = F.expr("array_repeat(try_divide(1, buckets), buckets)")
        return (
            binned_df.groupBy(*self._group)
            .agg(*aggregates)
            .join(baseline_df, self._on)
            .select(
                *self._group,
                "feature_order",
                "n",
                F.expr("IF(n > 0, buckets, 0) AS buckets"),
                psi(counts, expected, F.col("n"), self.settings.smoothing).alias("psi"),
                *ks_columns,
                F.try_divide("total", "n").alias("batch_mean"),
                F.col("mean_value").alias("baseline_mean"),
            )
        )

    def _count(
        self, df: DataFrame, features: Sequence[str], is_open: bool
    ) -> DataFrame:
        grids_df = self._grids.filter(F.col("is_open") == is_open).select(
            *self._on,
            bin_edges(self.settings.num_bins).alias("edges"),
            quantile_sample().alias("sample"),
        )
        values_df = lookup(
            weighted_values(df, features, self.keys), grids_df, self._on, "inner"
        )
        cell_keys = (
            {"open_value": F.col("value")}
            if is_open
            else {"bin_no": bin_number("value", "edges", self._max_bins)}
        )
        if self.ks_test:
            values_df = _search_sample(values_df, self._max_points)
            cell_keys["below"] = F.expr(
                "IF(get(sample, up_to - 1) = value, int(array_position(sample, value)) - 1, up_to)"
            )
            cell_keys["up_to"] = F.col("up_to")
            cell_keys["points"] = F.array_size("sample")
        cells_df = values_df.groupBy(
            *self._group, *(column.alias(name) for name, column in cell_keys.items())
        ).agg(F.expr("sum(_copies) AS n"), F.expr("sum(value * _copies) AS total"))
        cell_exprs = [
            name if name in cell_keys else f"{data_type}(NULL) AS {name}"
            for name, data_type in CELL_COLUMN_TYPES.items()
        ]
        return cells_df.selectExpr(
            *self._group, f"{is_open} AS is_open", *cell_exprs, "n", "total"
        )

    def _binned(self, cells_df: DataFrame) -> DataFrame:
        """Return all cells with bins assigned. Open-range cells use, and include, their group's observed range."""
        null_range = dict.fromkeys(("own_min", "own_max"), F.expr("double(NULL)"))
        fixed_range_df = (
            cells_df.filter("NOT is_open")
            .withColumns(null_range)
            .select(*self._group, *BINNED_CELL_COLUMNS, "n", "total")
        )
        return (
            fixed_range_df.union(self.bin_open(cells_df, self.ranges(cells_df)))
            if self.open_features
            else fixed_range_df
        )

    def _with_edges(self, groups_df: DataFrame) -> DataFrame:
        baseline_df = self._grids.select(
            *self._on, "deciles", "quantiles_100", "min_value", "max_value"
        )
        bounds = {
            "min_value": F.coalesce("min_value", "own_min"),
            "max_value": F.coalesce("max_value", "own_max"),
        }
        edges = bin_edges(self.settings.num_bins).alias("edges")
        return (
            groups_df.join(baseline_df, self._on)
            .withColumns(bounds)
            .select(*groups_df.columns, edges)
        )

    def _with_gaps(self, cells_df: DataFrame) -> DataFrame:
        """Add the distance between the batch and baseline CDFs at each cell, in integer units of 1 / (n * points).

        The batch CDF is furthest above the baseline just after a cell's last value, and below it just before its first.
        """
        rank_window = Window.partitionBy(*self._group).orderBy("below", "up_to")
        cumulative_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        totals = {
            "through": F.sum("present").over(cumulative_window),
            "size": F.sum("present").over(unbounded_window(rank_window)),
        }
        cdf_distance = F.expr(
            "greatest(through * points - up_to * size, below * size - (through - present) * points)"
        )
        return cells_df.withColumns(totals).withColumn("gap", cdf_distance)


def _search_sample(values_df: DataFrame, max_points: int) -> DataFrame:
    """Add ``up_to``, the number of entries in the sorted ``sample`` that are less than or equal to ``value``.

    The binary search is unrolled into one projection per bit to stay in whole-stage codegen. A higher-order function
    would be interpreted and would copy the array for every row.
    """
    values_df = values_df.withColumn("up_to", F.lit(0))
    for bit in reversed(range(max_points.bit_length())):
        step = 1 << bit
        values_df = values_df.withColumn(
            "up_to",
            F.expr(f"up_to + IF(get(sample, up_to + {step - 1}) <= value, {step}, 0)"),
        )
    return values_df

"""Drift detection over all features at once, per batch, segment or time window."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.columns import CATEGORICAL, NUMERICAL, named, sum_columns
from tidegauge.operators.baseline import Baseline
from tidegauge.operators.categorical_drift import (
    MIN_CHI_SQUARE_VALUES,
    CategoricalCheck,
)
from tidegauge.operators.numeric_drift import NumericCheck
from tidegauge.operators.ordering import consecutive_runs
from tidegauge.operators.quality import non_missing_counts
from tidegauge.operators.reshape import has_feature, union_by_name
from tidegauge.settings import DriftSettings, FeatureSpec
from tidegauge.workspace import materialize

logger = logging.getLogger(__name__)

# Minimum sample size for the Kolmogorov-Smirnov test.
MIN_KS_VALUES = 2
# Incidents store these scores, rounded, along with the evidence columns that investigations use to describe shifts.
STORED_SCORES = ("psi", "ks_stat", "ks_p_value", "chi2_stat", "chi2_p_value")
SCORE_DECIMALS = 5
EVIDENCE_COLUMNS = ("batch_mean", "baseline_mean", "top_category", "top_share")


class DriftCounts(NamedTuple):
    """Additive counts from which all drift scores can be computed without rescanning the input."""

    numeric: DataFrame
    categorical: DataFrame
    sizes: DataFrame

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> DriftCounts:
        """Apply the same transformation, such as a change of grouping keys, to each DataFrame."""
        return DriftCounts(*map(func, self))

    def as_table(self) -> DataFrame:
        """Union the counts into one table for storage, tagged with a ``part`` column."""
        return union_by_name(
            part.withColumn("part", F.lit(name))
            for name, part in self._asdict().items()
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> DriftCounts:
        """Split the output of ``as_table`` by ``part``; each DataFrame keeps the union schema until it is merged."""
        return cls(*(table.filter(F.col("part") == name) for name in cls._fields))


class DriftDetector:
    """Scores each group defined by ``keys`` against its baseline, or the whole table if there are no keys.

    A listed feature is scored only for groups whose baseline contains it with the same type. With ``tests=False``, only
    the population stability index (PSI) is computed, which suits large windows where any p-value would be near zero.
    """

    def __init__(
        self,
        baseline: Baseline,
        numeric: Sequence[str] = (),
        categorical: Sequence[str] = (),
        keys: Sequence[str] = (),
        settings: DriftSettings = DriftSettings(),
        tests: bool = True,
    ) -> None:
        if not set(baseline.keys) <= set(keys):
            raise ValueError(
                f"The keys {list(keys)} must include the baseline's keys {list(baseline.keys)}"
            )
        self.keys = list(keys)
        self.features = list(dict.fromkeys([*numeric, *categorical]))
        self.settings = settings
        self.tests = tests
        self.numeric = NumericCheck(baseline, numeric, keys, tests, settings)
        self.categorical = CategoricalCheck(
            baseline, categorical, keys, tests, settings
        )

    def tally(self, df: DataFrame) -> DriftCounts:
        """Aggregate rows into counts. This is the only step whose cost scales with the row count."""
        sizes = df.groupBy(*self.keys).agg(F.count("*").alias("n"))
        return DriftCounts(self.numeric.count(df), self.categorical.count(df), sizes)

    def stored_tally(self, df: DataFrame) -> DriftCounts:
        """Materialize ``tally`` so the input is scanned once per count type, however often the result is reused."""
        counts = self.tally(df)
        if first_categorical := self.categorical.features[:1]:
            counts = counts._replace(sizes=counts.sizes.limit(0))
        parts = DriftCounts.from_table(materialize(counts.as_table()))
        stored = DriftCounts(
            *(
                part.select(*map(named, original.columns))
                for part, original in zip(parts, counts, strict=True)
            )
        )
        if not first_categorical:
            return stored
        # Each row has exactly one category per feature (including null), so one feature's counts sum to the group size.
        sizes = stored.categorical.filter(
            F.col("feature").isin(first_categorical)
        ).groupBy(*self.keys)
        return stored._replace(sizes=sizes.agg(F.expr("zeroifnull(sum(n)) AS n")))

    def merge(self, counts: DriftCounts) -> DriftCounts:
        """Sum partial counts, giving the same result as aggregating all their rows together."""
        sizes = counts.sizes.groupBy(*self.keys).agg(*sum_columns("n"))
        return DriftCounts(
            self.numeric.merge(counts.numeric),
            self.categorical.merge(counts.categorical),
            sizes,
        )

    def scores(self, data: DataFrame | DriftCounts) -> DataFrame:
        """Return unrounded scores per group and scored feature, with ``feature_type`` and an ``is_drifted`` flag."""
        counts = data if isinstance(data, DriftCounts) else self.tally(data)
        scores = union_by_name(
            [
                self.numeric.scores(counts.numeric).withColumn(
                    "feature_type", F.lit(NUMERICAL)
                ),
                self.categorical.scores(counts.categorical).withColumn(
                    "feature_type", F.lit(CATEGORICAL)
                ),
            ]
        )
        is_drifted = F.col("psi") > self.settings.psi_threshold
        if self.tests:
            is_significant = (
                F.coalesce("ks_p_value", "chi2_p_value")
                < self.settings.p_value_threshold
            )
            is_drifted |= is_significant.eqNullSafe(True)
        return scores.withColumn("is_drifted", is_drifted)

    def sliding_scores(self, df: DataFrame, day: str, days: int) -> DataFrame:
        """Score sliding windows of ``days`` days with a one-day step; the ``day`` key becomes the window start date.

        Rows are aggregated once by day, and only the daily counts are exploded into their windows.
        """
        return self.scores(
            self.merge(
                self.tally(df).transform(
                    lambda part: explode_sliding_windows(part, day, days)
                )
            )
        )

    def incidents(
        self,
        data: DataFrame | DriftCounts,
        raised_at: datetime | None = None,
        source: str = "",
    ) -> DataFrame:
        """Return one incident record per group, drifted or not, with its features in baseline order.

        The ``incident_id`` is derived only from the keys and ``source``, so reprocessing a batch produces the same ID.
        Set ``source`` when the keys do not uniquely identify a batch.
        """
        if not self.tests:
            raise ValueError(
                "An incident records p-values, so its detector needs tests=True"
            )
        counts = data if isinstance(data, DriftCounts) else self.stored_tally(data)
        rounded_sql = ", ".join(
            f"round({name}, {SCORE_DECIMALS}) AS {name}" for name in STORED_SCORES
        )
        score_sql = f"struct(feature, feature_type, {rounded_sql}, is_drifted, {', '.join(EVIDENCE_COLUMNS)})"
        entries = self.scores(counts).select(
            *self.keys, F.expr(f"struct(feature_order, {score_sql} AS score) AS entry")
        )
        raised_at_utc = (
            (raised_at or datetime.now(UTC)).astimezone(UTC).replace(tzinfo=None)
        )
        return (
            union_by_name([entries, counts.sizes])
            .groupBy(*self.keys)
            .agg(
                F.sum("n").alias("batch_sample_size"),
                F.expr(
                    "transform(sort_array(collect_list(entry)), e -> e.score) AS drift_scores"
                ),
            )
            .select(
                *self.keys,
                incident_id(
                    self.keys,
                    source if source or self.keys else raised_at_utc.isoformat(),
                ).alias("incident_id"),
                F.lit(raised_at_utc.isoformat())
                .cast("timestamp_ntz")
                .alias("raised_at"),
                "batch_sample_size",
                F.expr(
                    "transform(filter(drift_scores, s -> s.is_drifted), s -> s.feature) AS drifted_features"
                ),
                "drift_scores",
                F.expr("exists(drift_scores, s -> s.is_drifted) AS has_drift"),
            )
        )


def incident_id(keys: Sequence[str], source: str) -> Column:
    """Build a deterministic ID: ``inc_`` followed by an MD5 hash of the group's key values and the source."""
    key_json = (
        [F.to_json(F.struct(*(named(key).cast("string").alias(key) for key in keys)))]
        if keys
        else []
    )
    return F.concat(F.lit("inc_"), F.md5(F.concat(*key_json, F.lit(source))))


def sweep_psi_settings(
    df: DataFrame,
    baseline: Baseline,
    spec: FeatureSpec,
    keys: Sequence[str],
    candidates: Sequence[DriftSettings],
) -> DataFrame:
    """Score every group under each candidate configuration, tagged with its ``num_bins`` and ``smoothing``.

    Categorical features are counted once and numeric features once per ``num_bins``; all scores reuse those counts.
    """
    detectors = [
        DriftDetector(baseline, spec.numeric, spec.categorical, keys, settings, False)
        for settings in candidates
    ]
    detectors_by_bins = {detector.settings.num_bins: detector for detector in detectors}
    numeric_counts = {
        bins: materialize(detector.numeric.count(df))
        for bins, detector in detectors_by_bins.items()
    }
    counts = detectors[0].tally(df)
    counts = counts._replace(categorical=materialize(counts.categorical))
    return union_by_name(
        detector.scores(
            counts._replace(numeric=numeric_counts[settings.num_bins])
        ).withColumns(
            {
                "num_bins": F.lit(settings.num_bins),
                "smoothing": F.lit(settings.smoothing),
            }
        )
        for detector, settings in zip(detectors, candidates, strict=True)
    )


def explode_sliding_windows(df: DataFrame, day: str, days: int) -> DataFrame:
    """Explode each row into every ``days``-day window that contains it, setting ``day`` to the window start date."""
    return df.withColumn(
        day, F.explode(F.array(*(F.date_sub(day, offset) for offset in range(days))))
    )


def check_missing_features(
    df: DataFrame, baseline: Baseline
) -> tuple[list[str], list[str]]:
    """Log the baseline features missing from ``df`` and return the available numeric and categorical features."""
    numeric, categorical = baseline.feature_names()
    available = {name for name in (*numeric, *categorical) if has_feature(df, name)}
    if missing := sorted({*numeric, *categorical} - available):
        logger.warning(
            "Baseline features that the data lacks are not checked: %s",
            ", ".join(missing),
        )
    return [name for name in numeric if name in available], [
        name for name in categorical if name in available
    ]


def drift_episodes(daily_scores: DataFrame, keys: Sequence[str], day: str) -> DataFrame:
    """Return one row per group, feature and run of consecutive drifted days; a day without rows ends a run."""
    drifted_days = daily_scores.filter("is_drifted").select(
        *keys,
        "feature",
        F.unix_date(day).alias("day_no"),
        F.col("psi").alias("peak_psi"),
    )
    return consecutive_runs(
        drifted_days, [*keys, "feature"], "day_no", {"peak_psi": F.max}
    ).select(
        *keys,
        "feature",
        F.expr("date_from_unix_date(run_start) AS first_day"),
        F.expr("date_from_unix_date(int(run_start + run_length - 1)) AS last_day"),
        F.expr("int(run_length) AS days"),
        "peak_psi",
    )


def skipped_features(
    df: DataFrame,
    profile: DataFrame,
    spec: FeatureSpec,
    keys: Sequence[str],
    baseline_keys: Sequence[str],
) -> DataFrame:
    """Return the features of a stored profile that each group's drift check skips, with the ``reason``.

    The reason is ``absent`` (not monitored), ``no_values`` (all missing in the group) or ``too_few`` (below the test's
    minimum sample size).
    """
    min_values = F.when(
        F.col("feature").isin(list(spec.numeric)), MIN_KS_VALUES
    ).otherwise(MIN_CHI_SQUARE_VALUES)
    profile_features = profile.select(
        *baseline_keys, "feature", min_values.alias("needs")
    ).distinct()
    reason = F.expr(
        "CASE WHEN n IS NULL THEN 'absent' WHEN n = 0 THEN 'no_values' WHEN n < needs THEN 'too_few' END"
    )
    return (
        non_missing_counts(df, spec.numeric, spec.categorical, keys)
        .join(profile_features, list(baseline_keys))
        .withColumn("n", F.try_element_at("present", "feature"))
        .select(
            *keys,
            "feature",
            reason.alias("reason"),
            "n",
            F.col("rows").alias("batch_sample_size"),
        )
        .filter("reason IS NOT NULL")
    )

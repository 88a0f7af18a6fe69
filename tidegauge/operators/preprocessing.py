"""Imputation, scaling and one-hot encoding, fitted on training data only and applied as column expressions.

MLlib's stages are not used because they behave differently: its imputer uses an approximate median, its scaler divides
by the sample standard deviation, and its indexer holds every category in memory.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions import one_hot
from tidegauge.functions.columns import (
    CATEGORICAL,
    NUMERICAL,
    count_true,
    named,
    number,
    text,
)
from tidegauge.operators.joins import broadcast_if_small, lookup
from tidegauge.operators.ordering import with_group_position
from tidegauge.operators.percentiles import summarize
from tidegauge.operators.profiling import category_counts
from tidegauge.operators.quality import require_columns
from tidegauge.operators.reshape import local_table
from tidegauge.session import concurrently
from tidegauge.settings import FeatureSpec
from tidegauge.workspace import materialize

ONE_HOT = "one_hot"
# Features with up to this many categories are encoded with a map literal; higher-cardinality features use a join.
MAX_INLINE_CATEGORIES = 256


@dataclass(frozen=True)
class NumericFit:
    """Fitted numeric parameters: impute missing values with ``fill``, subtract ``center`` and divide by ``scale``."""

    feature: str
    fill: float
    center: float
    scale: float


@dataclass(frozen=True)
class CategoricalFit:
    """Fitted imputation value ``fill`` and ``size`` sorted categories, stored inline or in the vocabulary table."""

    feature: str
    fill: str
    size: int
    size_bytes: int
    digest: int
    categories: list[str] | None


@dataclass(frozen=True)
class Preprocessor:
    """A fitted preprocessing model. Instances come only from ``fit`` or loading, so they are never unfitted.

    Features with no training values are excluded. ``vocabulary`` has a ``(feature, category, position)`` row for
    each category of the features whose cardinality is too high to inline.
    """

    numeric: tuple[NumericFit, ...]
    categorical: tuple[CategoricalFit, ...]
    vocabulary: DataFrame | None = None

    @classmethod
    def fit(
        cls, train: DataFrame, spec: FeatureSpec, row_count: int | None = None
    ) -> Preprocessor:
        """Fit the exact median, mean and standard deviation, or the mode and categories, of each feature in ``train``.

        Passing the ``row_count`` of ``train`` avoids an extra scan.
        """
        spec = spec.present_in(train.columns)
        numeric_fits, (categorical_fits, vocabulary_df) = concurrently(
            train.sparkSession,
            [
                lambda: _fit_numeric(train, spec.numeric, row_count),
                lambda: _fit_categorical(train, spec.categorical),
            ],
        )
        return cls(numeric_fits, categorical_fits, vocabulary_df)

    @property
    def features(self) -> list[str]:
        """The raw input columns required by ``transform``."""
        return [fit.feature for fit in (*self.numeric, *self.categorical)]

    @property
    def width(self) -> int:
        """The number of one-hot columns."""
        return sum(fit.size for fit in self.categorical)

    def impute(self, df: DataFrame) -> DataFrame:
        """Impute missing feature values and add ``filled_cells``, the number of values imputed in each row."""
        missing_flags = [value.isNull() for _, value, _ in self._fills()]
        return self._filled(
            require_columns(df, self.features).withColumn(
                "filled_cells", count_true(missing_flags)
            )
        )

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the ``keep`` columns, scaled numeric features under their original names, and sparse ``one_hot``.

        One-hot entries are ordered by feature, then by code point; see ``functions.one_hot``. Supports streaming input.
        """
        scaled = [
            ((named(fit.feature) - fit.center) / fit.scale).alias(fit.feature)
            for fit in self.numeric
        ]
        blocks = [
            one_hot.OneHotBlock(fit.feature, fit.size, fit.digest)
            for fit in self.categorical
        ]
        encoded = one_hot.encode(
            ONE_HOT,
            blocks,
            [F.col(f"_position_{index}") for index in range(len(blocks))],
        )
        return self._locate(self._filled(df)).select(
            *map(named, keep), *scaled, encoded
        )

    def encode_sparse(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the one-hot encoding as its ``width`` and each row's ``hot_indexes`` and ``hot_names``."""
        return self.transform(df, keep).select(
            *map(named, keep),
            F.lit(self.width).alias("width"),
            F.array_compact(f"{ONE_HOT}.index").alias("hot_indexes"),
            F.array_compact(f"{ONE_HOT}.name").alias("hot_names"),
        )

    def encoded_columns(self, spark: SparkSession) -> DataFrame:
        """List each one-hot entry's ``feature``, ``category``, in-feature ``position``, ``index`` and ``column_name``."""
        inline_entries = [
            {"feature": fit.feature, "category": category, "position": position}
            for fit in self.categorical
            for position, category in enumerate(fit.categories or ())
        ]
        entries_df = local_table(
            spark, inline_entries, "feature string, category string, position int"
        ).coalesce(1)
        if self.vocabulary is not None:
            entries_df = entries_df.union(self.vocabulary)
        features = F.lit([fit.feature for fit in self.categorical]).cast(
            "array<string>"
        )
        offsets = F.lit(
            list(accumulate((fit.size for fit in self.categorical), initial=0))
        )
        index = F.element_at(
            offsets, F.array_position(features, F.col("feature")).cast("int")
        ) + F.col("position")
        return entries_df.withColumns(
            {"index": index, "column_name": F.concat_ws("_", "feature", "category")}
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature with its fitted parameters, including all its categories in a single array."""
        records = [
            asdict(fit) | {"feature_type": NUMERICAL, "fill_number": fit.fill}
            for fit in self.numeric
        ]
        records += [
            asdict(fit) | {"feature_type": CATEGORICAL, "fill_text": fit.fill}
            for fit in self.categorical
        ]
        schema = """feature string, feature_type string, fill_number double, center double, scale double,
                    fill_text string, categories array<string>"""
        params_df = local_table(spark, records, schema)
        if self.vocabulary is None:
            return params_df
        categories_df = self.vocabulary.groupBy("feature").agg(
            F.sort_array(F.collect_list("category")).alias("long_list")
        )
        joined_df = params_df.join(categories_df, "feature", "left")
        return joined_df.withColumn(
            "categories", F.coalesce("categories", "long_list")
        ).drop("long_list")

    def _fills(self) -> list[tuple[str, Column, float | str]]:
        numeric_fills = [
            (fit.feature, number(fit.feature), fit.fill) for fit in self.numeric
        ]
        return numeric_fills + [
            (fit.feature, text(fit.feature), fit.fill) for fit in self.categorical
        ]

    def _filled(self, df: DataFrame) -> DataFrame:
        imputed_columns = {
            name: F.coalesce(value, F.lit(fill_value))
            for name, value, fill_value in self._fills()
        }
        return require_columns(df, self.features).withColumns(imputed_columns)

    def _locate(self, imputed_df: DataFrame) -> DataFrame:
        """Add each categorical value's position among its feature's categories, or null for an unseen category."""
        inline_positions = {}
        for index, fit in enumerate(self.categorical):
            if fit.categories is not None:
                # Map lookups are linear scans, so put the most frequent category first.
                lookup_order = sorted(
                    range(fit.size), key=lambda i: fit.categories[i] != fit.fill
                )
                position_map = F.map_from_arrays(
                    F.lit([fit.categories[i] for i in lookup_order]),
                    F.lit(lookup_order),
                )
                inline_positions[f"_position_{index}"] = F.try_element_at(
                    position_map, named(fit.feature)
                )
            else:
                positions_df = self.vocabulary.filter(
                    F.col("feature") == fit.feature
                ).select(
                    F.col("category").alias(fit.feature),
                    F.col("position").alias(f"_position_{index}"),
                )
                imputed_df = lookup(
                    imputed_df,
                    broadcast_if_small(positions_df, fit.size_bytes),
                    [fit.feature],
                )
        return imputed_df.withColumns(inline_positions)


def with_dense_encoding(preprocessed_df: DataFrame) -> DataFrame:
    """Convert the sparse ``one_hot`` column to a dense array with a 0 or 1 for every category."""
    return preprocessed_df.withColumn(
        ONE_HOT, one_hot.dense(preprocessed_df.schema[ONE_HOT])
    )


def _fit_numeric(
    train: DataFrame, features: Sequence[str], row_count: int | None
) -> tuple[NumericFit, ...]:
    if not features:
        return ()
    summary_df = summarize(train, features, [50], row_count=row_count)
    summaries = {row.feature: row for row in summary_df.filter("n > 0").collect()}
    return tuple(
        _fit_imputed_feature(summaries[name]) for name in features if name in summaries
    )


def _fit_imputed_feature(stats: Row) -> NumericFit:
    """Derive post-imputation moments from the observed ones. Imputed values all equal the median, so no rescan is needed."""
    median = stats.percentiles[0]
    row_count = stats.n + stats.missing_count
    if stats.min_value == stats.max_value:
        return NumericFit(stats.feature, median, median, 1.0)
    sum_squares = (stats.n - 1) * stats.std_value**2
    sum_squares += (
        (median - stats.mean_value) ** 2 * stats.n * stats.missing_count / row_count
    )
    center = (stats.total + stats.missing_count * median) / row_count
    return NumericFit(
        stats.feature, median, center, math.sqrt(sum_squares / row_count) or 1.0
    )


def _fit_categorical(
    train: DataFrame, features: Sequence[str]
) -> tuple[tuple[CategoricalFit, ...], DataFrame | None]:
    if not features:
        return (), None
    counts_df = (
        category_counts(train, features).filter("category IS NOT NULL").persist()
    )
    try:
        summary_df = counts_df.groupBy("feature").agg(
            F.expr("min(struct(-n, category)).category AS fill"),
            F.expr("count(*) AS size"),
            F.expr("sum(octet_length(category) + 32) AS size_bytes"),
            F.expr("bit_xor(xxhash64(category)) AS digest"),
        )
        summaries = {row.feature: row for row in summary_df.collect()}
        inline_features = [
            name for name, row in summaries.items() if row.size <= MAX_INLINE_CATEGORIES
        ]
        is_inline = F.col("feature").isin(inline_features)
        inline_categories: dict[str, list[str]] = {}
        for feature, category in sorted(
            counts_df.filter(is_inline).select("feature", "category").collect()
        ):
            inline_categories.setdefault(feature, []).append(category)
        vocabulary_df = None
        if len(inline_features) < len(summaries):
            positions_df = with_group_position(
                counts_df.filter(~is_inline), ["feature"], ["category"]
            )
            vocabulary_df = materialize(
                positions_df.selectExpr(
                    "feature", "category", "int(position) AS position"
                )
            )
    finally:
        counts_df.unpersist()
    ordered_summaries = [summaries[name] for name in features if name in summaries]
    return (
        tuple(
            CategoricalFit(*row, inline_categories.get(row.feature))
            for row in ordered_summaries
        ),
        vocabulary_df,
    )

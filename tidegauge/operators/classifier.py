"""Tree-ensemble classifiers on MLlib: fitting with early stopping, scoring and feature importances."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import accumulate, groupby
from threading import Lock
from typing import NamedTuple

from py4j.protocol import Py4JError
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tidegauge.errors import EmptyInputError, SchemaError
from tidegauge.functions.columns import is_numeric_type, named, number
from tidegauge.functions.labels import apply_threshold
from tidegauge.functions.one_hot import (
    OneHotBlock,
    get_blocks,
    dense,
    is_encoded,
    width_of,
)
from tidegauge.operators import boosting, tree_scores
from tidegauge.operators.preprocessing import Preprocessor
from tidegauge.operators.quality import labelled_rows, require_columns, resolve_column
from tidegauge.session import concurrently
from tidegauge.settings import BOOSTED_TREES, RANDOM_FOREST, FeatureSpec, ModelSettings
from tidegauge.workspace import checkpoint

# Every tree level is a full pass over the data, so partitions should be neither tiny nor too large to cache.
MIN_ROWS_PER_TASK = 10_000
MAX_VALUES_PER_TASK = 50_000_000
# MLlib caches up to a kilobyte of objects per row, even for narrow rows.
MAX_VECTORS_PER_TASK = 100_000
# Below this row count, scheduling overhead dominates boosting, and pre-binning gives no speedup.
MIN_BINNED_ROWS = 100_000
# Up to this many features, dense vectors are faster both to build and to score.
MAX_DENSE_WIDTH = 128
# Split gains below this are floating-point noise.
MIN_GAIN = 1e-12
# Declaring both classes saves a pass and keeps the probability vector at length two if only one class occurs.
BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class BoostingStep(NamedTuple):
    """The mean log loss after ``round_no`` trees."""

    round_no: int
    train_loss: float
    val_loss: float
    is_best: bool


@dataclass(frozen=True)
class Classifier:
    """A model fitted on the preprocessed columns ``inputs``, which one-hot ``blocks`` expand to ``feature_names``."""

    model: GBTClassificationModel | RandomForestClassificationModel
    settings: ModelSettings
    target: str
    inputs: tuple[str, ...]
    blocks: tuple[OneHotBlock, ...]
    feature_names: tuple[str, ...]
    loss_curve: tuple[BoostingStep, ...] = ()

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        target: str,
        settings: ModelSettings,
        validation: DataFrame | None = None,
        exclude: Collection[str | None] = (),
    ) -> Classifier:
        """Fit on the labelled rows of preprocessed data; every column but the target and ``exclude`` is a feature.

        With a ``validation`` set, boosting stops early once the validation loss has not improved for
        ``settings.patience`` rounds, and the ensemble is truncated to the best round.
        """
        return cls.fit_each(train, target, [settings], validation, exclude)[0]

    @classmethod
    def fit_each(
        cls,
        train: DataFrame,
        target: str,
        candidates: Sequence[ModelSettings],
        validation: DataFrame | None = None,
        exclude: Collection[str | None] = (),
        at_once: int = 1,
    ) -> list[Classifier]:
        """Fit one classifier per candidate as in ``fit``, reusing the row count, feature names and MLlib vectors."""
        spark, target = train.sparkSession, resolve_column(train, target)
        inputs = _model_inputs(train, {target, *exclude})
        blocks = _input_blocks(train, inputs)
        train_rows = _LabelledRows(train, inputs, blocks, target)
        val_rows = (
            None
            if validation is None
            else _LabelledRows(validation, inputs, blocks, target)
        )
        is_large = train_rows.count >= MIN_BINNED_ROWS

        def fit_candidate(settings: ModelSettings) -> tuple:
            early_stopping = (
                settings.model_type == BOOSTED_TREES
                and settings.patience
                and val_rows
                and val_rows.count
            )
            can_bin = (
                settings.model_type != RANDOM_FOREST
                and settings.estimator_params.keys() <= boosting.PARAMETERS
            )
            fit = _fit_binned if can_bin and is_large else _fit_vectors
            return fit(
                _estimator(settings),
                train_rows,
                val_rows if early_stopping else None,
                settings.patience,
            )

        fit_all = partial(
            concurrently,
            spark,
            [partial(fit_candidate, settings) for settings in candidates],
            at_once,
        )
        fitted, names = concurrently(
            spark, [fit_all, partial(_feature_names, train, inputs)]
        )
        return [
            cls(model, settings, target, inputs, blocks, names, curve)
            for settings, (model, curve) in zip(candidates, fitted, strict=True)
        ]

    def score(self, df: DataFrame) -> DataFrame:
        """Add the class 1 ``probability`` and the ``predicted`` label to preprocessed rows. Supports streaming."""
        if trees := tree_scores.extract_small_trees(self.model):
            probability = tree_scores.probability(
                trees, *_feature_values(df, self.inputs, self.blocks)
            )
            scored_df = df
        else:
            probability = vector_to_array("_probabilities")[1]
            scored_df = self.model.transform(
                df.withColumn("_features", self._features(df))
            )
        scored_df = scored_df.select(
            *map(named, df.columns), probability.alias("probability")
        )
        return scored_df.withColumn(
            "predicted", apply_threshold(F.col("probability"), self.settings.threshold)
        )

    def importances(self) -> list[float]:
        """Return normalized gain-based feature importances in ``feature_names`` order; all 0 if no tree splits."""
        gains = self.model.featureImportances.toArray().tolist()
        return gains + [0.0] * (len(self.feature_names) - len(gains))

    def _features(self, df: DataFrame) -> Column:
        if len(self.feature_names) <= MAX_DENSE_WIDTH:
            return _dense_vector(_input_columns(df, self.inputs, self.blocks))
        return _sparse_vector(
            *_sparse_indices_and_values(df, self.inputs, self.blocks),
            len(self.feature_names),
        )


@dataclass(frozen=True)
class ModelBundle:
    """A classifier bundled with its fitted preprocessor, so that it can score raw rows."""

    preprocessor: Preprocessor
    classifier: Classifier

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        spec: FeatureSpec,
        settings: ModelSettings,
        validation: DataFrame | None = None,
    ) -> ModelBundle:
        """Fit both stages on the labelled rows of ``train``; ``validation`` is only used for early stopping."""
        train = labelled_rows(train, spec.target)
        preprocessor = Preprocessor.fit(train, spec)
        if not preprocessor.features:
            raise EmptyInputError(
                "The training data has no labelled row with a feature value"
            )
        if validation is not None:
            validation = preprocessor.transform(
                labelled_rows(validation, spec.target), [spec.target]
            )
        preprocessed_df = preprocessor.transform(train, [spec.target])
        return cls(
            preprocessor,
            Classifier.fit(preprocessed_df, spec.target, settings, validation),
        )

    def score(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns with ``probability`` and ``predicted``. Handles missing and unseen values."""
        scored_df = self.classifier.score(self.preprocessor.transform(df, keep))
        return scored_df.select(*map(named, keep), "probability", "predicted")

    def column_weights(self) -> list[dict[str, str | float]]:
        """Return the ``importance`` and ``source_feature`` of each preprocessed ``column_name``."""
        sources = [fit.feature for fit in self.preprocessor.numeric]
        sources += [
            block.feature for block in self.classifier.blocks for _ in range(block.size)
        ]
        columns = zip(self.classifier.feature_names, sources, strict=True)
        return [
            {"column_name": name, "source_feature": source, "importance": importance}
            for (name, source), importance in zip(
                columns, self.classifier.importances(), strict=True
            )
        ]


@dataclass
class _LabelledRows:
    """The labelled rows of a preprocessed DataFrame, exposed as MLlib vectors or scalar columns for training."""

    df: DataFrame
    inputs: Sequence[str]
    blocks: Sequence[OneHotBlock]
    target: str
    _vectors: DataFrame | None = field(default=None, init=False)
    _lock: Lock = field(default_factory=Lock, init=False)

    @cached_property
    def count(self) -> int:
        return labelled_rows(self.df, self.target).count()

    @property
    def tasks(self) -> int:
        """The task count for binned rows, which store one value per categorical feature regardless of cardinality."""
        num_numeric = sum(not is_encoded(self.df.schema[name]) for name in self.inputs)
        return _num_tasks(self.df, self.count, num_numeric + len(self.blocks))

    def vectors(self) -> DataFrame:
        """Return the labelled MLlib vectors, built once and shared across models."""
        with self._lock:
            if self._vectors is None:
                self._vectors = _examples(
                    self.df, self.inputs, self.blocks, self.target, self.count
                )
            return self._vectors

    def columns(self) -> tuple[DataFrame, list[boosting.Feature]]:
        """Return numeric values, category indices and the label as scalar columns, along with the feature metadata."""
        values, features = _feature_values(self.df, self.inputs, self.blocks)
        return (
            labelled_rows(self.df, self.target).select(*values, named(self.target)),
            features,
        )


def find_early_stopping_point(
    losses: Sequence[float], patience: int
) -> tuple[int, int]:
    """Return the best and last rounds (1-based) when boosting stops after ``patience`` rounds without improvement."""
    best_round = 1
    for round_no, loss in enumerate(losses, 1):
        if loss < losses[best_round - 1]:
            best_round = round_no
        elif round_no - best_round >= patience:
            return best_round, round_no
    return best_round, len(losses)


def _model_inputs(df: DataFrame, excluded: Collection[str | None]) -> tuple[str, ...]:
    columns = [
        column
        for column in df.schema
        if column.name not in excluded and width_of(column)
    ]
    if not columns:
        raise SchemaError("The training data has no feature columns")
    non_numeric = [
        column.name
        for column in columns
        if not is_encoded(column) and not is_numeric_type(column.dataType)
    ]
    if non_numeric:
        raise SchemaError(
            f"The columns {non_numeric} are not numeric; prepare the data first"
        )
    return tuple(column.name for column in columns)


def _input_blocks(df: DataFrame, inputs: Sequence[str]) -> tuple[OneHotBlock, ...]:
    return tuple(block for name in inputs for block in get_blocks(df.schema[name]))


def _feature_names(train: DataFrame, inputs: Sequence[str]) -> tuple[str, ...]:
    """Return the model's feature names. One-hot entries absent from the training data are named by index."""
    names = []
    for column in (train.schema[name] for name in inputs):
        names_by_index = {0: column.name}
        if is_encoded(column):
            names_by_index = dict(
                train.select(F.inline(named(column.name))).distinct().collect()
            )
        names += [
            names_by_index.get(index, f"{column.name}_{index}")
            for index in range(width_of(column))
        ]
    return tuple(names)


def _input_columns(
    df: DataFrame, inputs: Sequence[str], blocks: Sequence[OneHotBlock]
) -> list[StructField]:
    if _input_blocks(require_columns(df, inputs), inputs) != tuple(blocks):
        raise SchemaError(
            "The data was encoded with other categories than those that the model was trained on"
        )
    return [df.schema[name] for name in inputs]


def _feature_values(
    df: DataFrame, inputs: Sequence[str], blocks: Sequence[OneHotBlock]
) -> tuple[list[Column], list[boosting.Feature]]:
    """Return columns of numeric values (0 if missing) and category indices, along with their feature metadata."""
    values, features, index = [], [], 0
    for column in _input_columns(df, inputs, blocks):
        offset = 0
        for i, block in enumerate(get_blocks(column)):
            values.append(
                F.coalesce(named(column.name)[i]["index"] - offset, F.lit(block.size))
            )
            features.append(boosting.Feature(index + offset, block.size))
            offset += block.size
        if not is_encoded(column):
            values.append(F.zeroifnull(number(column.name)))
            features.append(boosting.Feature(index))
        index += width_of(column)
    return values, features


def _sparse_indices_and_values(
    df: DataFrame, inputs: Sequence[str], blocks: Sequence[OneHotBlock]
) -> tuple[Column, Column]:
    """Build the sparse feature vector's indices and values. Missing values become 0, the mean of a scaled column."""
    columns = _input_columns(df, inputs, blocks)
    indices = []
    values = []
    for column, offset in zip(
        columns, accumulate(map(width_of, columns), initial=0), strict=False
    ):
        if is_encoded(column):
            active_indices = (
                named(column.name)[i]["index"] + offset
                for i in range(len(get_blocks(column)))
            )
            indices.append(F.array_compact(F.array(*active_indices)))
            values.append(F.array_repeat(F.lit(1.0), F.size(indices[-1])))
        else:
            indices.append(F.lit([offset]))
            values.append(F.array(F.zeroifnull(number(column.name))))
    return F.concat(*indices), F.concat(*values)


def _dense_vector(columns: Sequence[StructField]) -> Column:
    """Assemble the features into a dense MLlib vector, filling missing values with 0.

    ``transform`` also keeps this out of the preprocessor's generated method, which would grow too large to compile.
    """
    parts = []
    for encoded, group in groupby(columns, is_encoded):
        if encoded:
            parts += map(dense, group)
        else:
            parts.append(
                F.transform(
                    F.array(*(number(column.name) for column in group)), F.zeroifnull
                )
            )
    return array_to_vector(F.concat(*parts))


def _sparse_vector(indices: Column, values: Column, width: int) -> Column:
    """Build a sparse MLlib vector. Spark has no built-in for this, but a JSON round trip does it within the JVM."""
    fields = (
        F.lit(0).alias("type"),
        F.lit(width).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    vector_json = F.to_json(F.struct(F.struct(*fields).alias("vector")))
    return F.from_json(vector_json, StructType([StructField("vector", VectorUDT())]))[
        "vector"
    ]


def _num_tasks(df: DataFrame, rows: int, width: int, at_least: int = 1) -> int:
    """Choose a task count that keeps partitions small.

    A count above the number of cores is rounded up to a multiple of it, so that no core is idle in the last wave.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    min_tasks = max(at_least, math.ceil(rows * width / MAX_VALUES_PER_TASK))
    if min_tasks > cores:
        return cores * math.ceil(min_tasks / cores)
    return max(min_tasks, min(math.ceil(rows / MIN_ROWS_PER_TASK), cores))


def _examples(
    df: DataFrame,
    inputs: Sequence[str],
    blocks: Sequence[OneHotBlock],
    target: str,
    rows: int | None = None,
) -> DataFrame:
    """Build a labelled sparse vector for every row, including duplicates, since MLlib's bootstrap sampling is per row.

    Rows are partitioned and sorted by content, so seeded sampling is deterministic regardless of input partitioning,
    even after executor loss. Casting to single precision drops the low-order bits, which feature scaling can perturb.
    Duplicates are shuffled as counts and distributed evenly across partitions.
    """
    labelled_df = labelled_rows(df, target).select(
        *_sparse_indices_and_values(df, inputs, blocks), named(target)
    )
    rows = rows or labelled_df.count()
    width = sum(width_of(df.schema[name]) for name in inputs)
    if not rows:
        raise EmptyInputError("The training data has no labelled rows")
    num_tasks = _num_tasks(
        df, rows, width, at_least=math.ceil(rows / MAX_VECTORS_PER_TASK)
    )
    row_hash = F.xxhash64("indices", F.col("values").cast("array<float>"))
    return checkpoint(
        labelled_df.toDF("indices", "values", "label")
        .groupBy("indices", "values", "label")
        .count()
        .withColumn(
            "share", F.expr(f"explode(sequence(0, least(count, {num_tasks}) - 1))")
        )
        .repartitionById(
            num_tasks,
            ((F.pmod(row_hash, F.lit(num_tasks)) + F.col("share")) % num_tasks).cast(
                "int"
            ),
        )
        .sortWithinPartitions(row_hash, "indices", "values", "label")
        .select(
            _sparse_vector(F.col("indices"), F.col("values"), width).alias("_features"),
            F.col("label")
            .cast("double")
            .alias("_label", metadata=BINARY_LABEL_METADATA),
            F.expr(f"explode(sequence(share, count - 1, {num_tasks})) AS _copy"),
        )
        .drop("_copy")
    )


def _estimator(settings: ModelSettings) -> GBTClassifier | RandomForestClassifier:
    common_params = {
        "featuresCol": "_features",
        "labelCol": "_label",
        "predictionCol": "",
        "maxDepth": settings.max_depth,
        "minInfoGain": MIN_GAIN,
        "seed": settings.seed,
        **settings.estimator_params,
    }
    if settings.model_type == RANDOM_FOREST:
        estimator = RandomForestClassifier(
            numTrees=settings.n_estimators, **common_params
        )
    else:
        estimator = GBTClassifier(
            maxIter=settings.n_estimators,
            stepSize=settings.learning_rate,
            **common_params,
        )
    return estimator.setProbabilityCol("_probabilities").setRawPredictionCol("")


def _fit_vectors(
    estimator: GBTClassifier | RandomForestClassifier,
    rows: _LabelledRows,
    held_out: _LabelledRows | None,
    patience: int,
) -> tuple[
    GBTClassificationModel | RandomForestClassificationModel, tuple[BoostingStep, ...]
]:
    train_df = rows.vectors()
    model = estimator.fit(train_df)
    return (
        _apply_early_stopping(model, train_df, held_out.vectors(), patience)
        if held_out
        else (model, ())
    )


def _fit_binned(
    estimator: GBTClassifier,
    rows: _LabelledRows,
    held_out: _LabelledRows | None,
    patience: int,
) -> tuple[GBTClassificationModel, tuple[BoostingStep, ...]]:
    binned = boosting.BinnedRows.fit(*rows.columns(), estimator, rows.count, rows.tasks)
    with closing(binned.boost(estimator)) as tree_iter:
        if not held_out:
            return binned.model(rows.df.sparkSession, list(tree_iter), estimator), ()
        trees, val_losses = binned.alike(
            held_out.columns()[0], held_out.tasks
        ).validate(tree_iter, patience)
    best_round, curve = _loss_curve(binned.losses(trees), val_losses, patience)
    return binned.model(rows.df.sparkSession, trees[:best_round], estimator), curve


def _loss_curve(
    train_losses: Sequence[float], val_losses: Sequence[float], patience: int
) -> tuple[int, tuple[BoostingStep, ...]]:
    """Return the best round and the loss curve up to the early stopping point."""
    best, last = find_early_stopping_point(val_losses, patience)
    return best, tuple(
        BoostingStep(i + 1, train_losses[i], val_losses[i], i + 1 == best)
        for i in range(last)
    )


def _apply_early_stopping(
    model: GBTClassificationModel,
    train: DataFrame,
    validation: DataFrame,
    patience: int,
) -> tuple[GBTClassificationModel, tuple[BoostingStep, ...]]:
    """Apply early stopping retroactively by truncating a fully trained ensemble.

    MLlib has no patience setting and can only stop at the first round without improvement. Later trees never change
    earlier ones, so truncating at the best round gives the same model as early stopping with patience.
    """
    # MLlib reports twice the log loss.
    train_losses, val_losses = (
        [loss / 2 for loss in model.evaluateEachIteration(df)]
        for df in (train, validation)
    )
    best, curve = _loss_curve(train_losses, val_losses, patience)

    jmodel = model._java_obj
    jclass = (
        train.sparkSession._jvm.org.apache.spark.ml.classification.GBTClassificationModel
    )
    try:
        truncated = jclass(
            jmodel.uid(),
            jmodel.trees()[:best],
            jmodel.treeWeights()[:best],
            model.numFeatures,
        )
    except Py4JError as error:
        version = train.sparkSession.version
        raise RuntimeError(
            f"Spark {version} cannot cut an ensemble at its best tree; set patience to 0"
        ) from error
    best_model = (
        GBTClassificationModel(truncated)
        .setFeaturesCol("_features")
        .setProbabilityCol("_probabilities")
    )
    return best_model.setRawPredictionCol("").setPredictionCol(""), curve

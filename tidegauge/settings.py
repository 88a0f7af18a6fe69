"""Validated, immutable job settings and TOML config parsing."""

from __future__ import annotations

import tomllib
from collections.abc import Collection, Mapping
from dataclasses import InitVar, dataclass, field, replace
from typing import Any

from tidegauge.errors import SchemaError
from tidegauge.functions.bins import BINS
from tidegauge.functions.stability import SMOOTHING

BOOSTED_TREES = "boosted_trees"
GRADIENT_BOOSTING = "gradient_boosting"
RANDOM_FOREST = "random_forest"
MODEL_TYPES = (BOOSTED_TREES, GRADIENT_BOOSTING, RANDOM_FOREST)
# Model registries commonly record boosting with early stopping under this name.
MODEL_TYPE_ALIASES = {"xgboost": BOOSTED_TREES}

DEFAULT_THRESHOLD = 0.5
MIN_ROC_AUC = 0.75


@dataclass(frozen=True)
class FeatureSpec:
    """The feature, target and ID columns of a table.

    ``unique_ids`` declares that ``id_column`` has no duplicates, which allows splitting without a shuffle.
    ``required`` columns must exist; other listed features are skipped if they are missing from the table.
    """

    numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()
    target: str = "label"
    id_column: str | None = None
    unique_ids: bool = False
    required: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        for name in ("numeric", "categorical", "required"):
            object.__setattr__(self, name, tuple(getattr(self, name)))
        if len(set(self.names)) < len(self.names):
            raise ValueError(f"A feature is listed twice in {self.names}")
        if self.target in self.names or self.id_column in self.names:
            raise ValueError("Neither the target nor the id column can be a feature")

    @property
    def names(self) -> tuple[str, ...]:
        """All feature names, numeric followed by categorical."""
        return self.numeric + self.categorical

    def present_in(self, columns: Collection[str]) -> FeatureSpec:
        """Return a spec with only the features in ``columns``, or raise ``SchemaError`` if there are none."""
        filtered_spec = replace(
            self,
            numeric=[name for name in self.numeric if name in columns],
            categorical=[name for name in self.categorical if name in columns],
        )
        if not filtered_spec.names:
            raise SchemaError(
                f"None of the features {list(self.names)} is among the columns {list(columns)}"
            )
        return filtered_spec


@dataclass(frozen=True)
class SplitSettings:
    """Fractions of rows held out for testing and validation; ``val_size=0`` gives a train/test split."""

    test_size: float = 0.15
    val_size: float = 0.15
    seed: int = 42

    def __post_init__(self) -> None:
        if not (0 <= self.test_size < 1 and 0 <= self.val_size < 1):
            raise ValueError(
                f"Split shares must lie in [0, 1), got {self.test_size} and {self.val_size}"
            )
        if self.test_size + self.val_size >= 1:
            raise ValueError(
                "The test and validation shares leave no rows for training"
            )


@dataclass(frozen=True)
class ModelSettings:
    """Tree ensemble type, hyperparameters and decision threshold.

    ``boosted_trees`` uses early stopping when given validation data and ``patience``; ``gradient_boosting`` always
    keeps all its trees. ``estimator_params`` are passed unchanged to the MLlib estimator. ``epochs`` is an alias for
    ``n_estimators`` and takes precedence.
    """

    model_type: str = BOOSTED_TREES
    n_estimators: int = 100
    max_depth: int = 6
    learning_rate: float = 0.1
    seed: int = 42
    threshold: float = DEFAULT_THRESHOLD
    patience: int = 10
    estimator_params: Mapping[str, Any] = field(default_factory=dict)
    epochs: InitVar[int | None] = None

    def __post_init__(self, epochs: int | None) -> None:
        if epochs is not None:
            object.__setattr__(self, "n_estimators", epochs)
        name = self.model_type.lower()
        object.__setattr__(self, "model_type", MODEL_TYPE_ALIASES.get(name, name))
        if self.model_type not in MODEL_TYPES:
            raise ValueError(
                f"Unknown model type {name!r}; expected one of {MODEL_TYPES}"
            )
        if not 0 <= self.threshold <= 1:
            raise ValueError(
                f"The decision threshold must lie in [0, 1], got {self.threshold}"
            )
        if self.n_estimators < 1:
            raise ValueError("An ensemble needs at least one tree")


@dataclass(frozen=True)
class DriftSettings:
    """Drift thresholds: flag features with a PSI above ``psi_threshold`` or a p-value below ``p_value_threshold``.

    ``num_bins`` is the number of bins per numeric feature. ``smoothing`` keeps the PSI finite when a bin is empty,
    and is the expected proportion for categories missing from the baseline.
    """

    psi_threshold: float = 0.2
    p_value_threshold: float = 0.05
    num_bins: int = BINS
    smoothing: float = SMOOTHING

    def __post_init__(self) -> None:
        if self.num_bins < 1 or not self.smoothing > 0:
            raise ValueError(
                "The stability index needs at least one bin and a positive smoothing"
            )


@dataclass(frozen=True)
class Settings:
    """Top-level configuration for a model's lifecycle."""

    features: FeatureSpec
    split: SplitSettings = SplitSettings()
    model: ModelSettings = field(default_factory=ModelSettings)
    drift: DriftSettings = DriftSettings()
    min_roc_auc: float = MIN_ROC_AUC

    @classmethod
    def from_toml(cls, text: str) -> Settings:
        """Parse a TOML config with one section per settings group. Unknown keys raise ``ValueError``."""
        section_classes = {
            "features": FeatureSpec,
            "split": SplitSettings,
            "model": ModelSettings,
            "drift": DriftSettings,
        }
        config = tomllib.loads(text)
        try:
            return cls(
                **config
                | {
                    name: section_cls(**config.get(name, {}))
                    for name, section_cls in section_classes.items()
                }
            )
        except TypeError as error:
            raise ValueError(f"Invalid settings: {error}") from error

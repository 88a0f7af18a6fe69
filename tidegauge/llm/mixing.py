"""Resample a corpus to target token proportions using iterative proportional fitting (Deming and Stephan, 1940).

Documents with the same value in every dimension, such as source, language and topic, form a cell. Raking scales the
cells' sampling rates to match each dimension's marginal targets in turn until convergence. Targets are only needed per
dimension, not per cell, and associations between dimensions are preserved.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.columns import named, number, text
from tidegauge.llm.frames import join_side, stored
from tidegauge.operators.joins import lookup
from tidegauge.operators.ordering import running_totals
from tidegauge.operators.reshape import local_table

log = logging.getLogger(__name__)

# Maximum number of cells to rake on the driver. Larger inputs run the same algorithm as Spark jobs.
CELLS_IN_MEMORY = 500_000
# Weights are clipped to this range because conflicting targets would drive some to zero or infinity.
WEIGHT_RANGE = (1e-30, 1e30)


@dataclass(frozen=True)
class Mixture:
    """Configuration for the target data mixture.

    ``targets`` maps each dimension column to either relative weights per value (unlisted values get 0) or an exponent.
    With an exponent, a value's weight is its token count raised to that power, so 1 preserves the proportions and 0
    makes them uniform. ``budget`` is the number of tokens to sample, as a multiple of the corpus size. No document is
    sampled more than ``max_epochs`` times on average. A value that cannot meet its target is sampled up to that cap,
    and the shortfall is redistributed proportionally among the other values.
    """

    targets: Mapping[str, Mapping[object, float] | float]
    budget: float = 0.5
    max_epochs: float = 1.0
    tolerance: float = 1e-4
    max_sweeps: int = 200
    seed: int = 42

    def __post_init__(self) -> None:
        if not self.targets or min(self.budget, self.max_epochs, self.max_sweeps) <= 0:
            raise ValueError(
                "A mixture needs a dimension, and a positive budget, max_epochs and max_sweeps"
            )


def mix(
    docs: DataFrame,
    mixture: Mixture,
    tokens_column: str = "n_tokens",
    id_column: str = "doc_id",
) -> DataFrame:
    """Add each row's calibrated ``sampling_rate`` and its number of ``copies`` in the mixture.

    The rate is stochastically rounded using a hash of the id, so reruns and task retries produce the same sample, and
    rows with the same id (including null) get the same random draw. Null is a separate category in every dimension.
    Null or negative token counts are treated as 0, and cells with no tokens get rate 0. Existing ``sampling_rate`` and
    ``copies`` columns are overwritten; all other columns pass through. Empty input yields empty output.
    """
    rates = join_side(calibrate(docs, mixture, tokens_column).select("cell", "rate"))
    rate = F.zeroifnull(rates["rate"])
    draw = F.shiftrightunsigned(
        F.xxhash64(docs[id_column], F.lit(mixture.seed)), 11
    ) / float(1 << 53)
    return (
        docs.join(
            rates,
            _hash_key(*(docs[name].cast("string") for name in mixture.targets))
            == rates["cell"],
            "left",
        )
        .withColumns(
            {
                "sampling_rate": rate,
                "copies": F.floor(rate) + (draw < rate - F.floor(rate)).cast("long"),
            }
        )
        .drop(rates["cell"], rates["rate"])
    )


def calibrate(
    docs: DataFrame,
    mixture: Mixture,
    tokens_column: str = "n_tokens",
    cells_in_memory: int = CELLS_IN_MEMORY,
) -> DataFrame:
    """Return a materialized DataFrame of ``cell`` (the key), ``values``, ``tokens`` and ``rate`` per sampled cell.

    If the targets cannot all be met, raking stops after ``max_sweeps`` and logs a warning. The result is then closest
    to the last dimension's targets.
    """
    values = [text(name) for name in mixture.targets]
    cells = stored(
        docs.groupBy(_hash_key(*values).alias("cell"), F.array(*values).alias("values"))
        .agg(
            F.sum(F.greatest(number(named(tokens_column)), F.lit(0.0))).alias("tokens")
        )
        .filter("tokens > 0")
    )
    token_budget = mixture.budget * (cells.agg(F.sum("tokens")).first()[0] or 0)
    cells = _with_marginal_targets(
        _with_target_weights(cells, mixture), mixture, token_budget
    )
    rake = _rake_in_memory if cells.count() <= cells_in_memory else _rake_in_spark
    rates, error = rake(cells.drop("values"), mixture)
    if error > mixture.tolerance:
        log.warning(
            "The targets were not met together: a margin is still off by %.2g of its goal",
            error,
        )
    return stored(cells.select("cell", "values", "tokens").join(rates, "cell"))


def _hash_key(*columns: Column) -> Column:
    return F.xxhash64(
        *(part for column in columns for part in (column, column.isNull()))
    )


def _with_target_weights(cells: DataFrame, mixture: Mixture) -> DataFrame:
    """Add ``listed_<dimension>`` weights (null for exponent targets) and keep cells whose weights are all positive."""
    for dimension, target in enumerate(mixture.targets.values()):
        weight_col = f"listed_{dimension}"
        if isinstance(target, Mapping):
            rows = (
                {"value": None if key is None else str(key), weight_col: float(w)}
                for key, w in target.items()
            )
            weights = local_table(
                cells.sparkSession, rows, f"value string, {weight_col} double"
            ).filter(f"{weight_col} > 0")
            cells = lookup(
                cells.withColumn("value", cells["values"][dimension]),
                weights,
                ["value"],
                "inner",
            )
        else:
            cells = cells.withColumn(weight_col, F.lit(None).cast("double"))
    return cells


def _with_marginal_targets(
    cells: DataFrame, mixture: Mixture, token_budget: float
) -> DataFrame:
    """Add each cell's margin keys (``margin_<dimension>``) and their target token counts (``goal_<dimension>``)."""
    dimensions = range(len(mixture.targets))
    cells = cells.withColumns(
        {
            f"margin_{dim}": _hash_key(F.lit(dim), cells["values"][dim])
            for dim in dimensions
        }
    )
    exponents = F.array(
        *(
            F.lit(0.0 if isinstance(t, Mapping) else float(t))
            for t in mixture.targets.values()
        )
    )
    stack_args = ", ".join(f"{dim}, margin_{dim}, listed_{dim}" for dim in dimensions)
    margins = stored(
        cells.selectExpr(
            f"stack({len(dimensions)}, {stack_args}) AS (dimension, margin, listed)",
            "tokens",
        )
        .groupBy("dimension", "margin", "listed")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn(
            "weight",
            F.coalesce("listed", F.pow("tokens", exponents[F.col("dimension")])),
        )
        .select(
            "dimension",
            "margin",
            "weight",
            (F.col("tokens") * mixture.max_epochs).alias("supply"),
        )
    )
    # Water-filling: values saturate in supply / weight order. The maximum level over all cutoffs exhausts the budget.
    cumulative = running_totals(
        margins,
        ["dimension"],
        [F.expr("supply / weight"), "margin"],
        ["supply", "weight"],
    )
    level = (token_budget - F.col("supply_before")) / F.expr(
        "greatest(weight, weight_total - weight_before)"
    )
    levels = dict(cumulative.groupBy("dimension").agg(F.max(level)).collect())
    margins = join_side(margins)

    def with_target(cells: DataFrame, dim: int) -> DataFrame:
        target = F.least(F.col("supply"), F.col("weight") * levels.get(dim, 0.0))
        return cells.join(
            margins.select("margin", target).toDF(f"margin_{dim}", f"goal_{dim}"),
            f"margin_{dim}",
        )

    projected_cells = cells.select(
        "cell", "values", "tokens", *(f"margin_{dim}" for dim in dimensions)
    )
    return stored(reduce(with_target, dimensions, projected_cells))


def _margin_target_columns(mixture: Mixture) -> Sequence[tuple[str, str]]:
    return [(f"margin_{dim}", f"goal_{dim}") for dim in range(len(mixture.targets))]


def _rake_in_memory(cells: DataFrame, mixture: Mixture) -> tuple[DataFrame, float]:
    table = cells.toArrow().sort_by("cell")
    tokens = table["tokens"].to_numpy()
    weights = np.ones(len(table))
    dimensions = [
        (
            np.unique(table[margin_col].to_numpy(), return_inverse=True)[1],
            table[target_col].to_numpy(),
        )
        for margin_col, target_col in _margin_target_columns(mixture)
    ]
    for _ in range(mixture.max_sweeps):
        error = 0.0
        for margin_idx, target in dimensions:
            factor = (
                target
                / np.bincount(
                    margin_idx, tokens * np.minimum(weights, mixture.max_epochs)
                )[margin_idx]
            )
            weights = np.clip(weights * factor, *WEIGHT_RANGE)
            error = max(error, np.abs(1 / factor - 1).max(initial=0))
        if error <= mixture.tolerance:
            break
    rates = pa.table(
        {"cell": table["cell"], "rate": np.minimum(weights, mixture.max_epochs)}
    )
    return (
        F.broadcast(
            cells.sparkSession.createDataFrame(rates, "cell long, rate double")
        ),
        error,
    )


def _rake_in_spark(cells: DataFrame, mixture: Mixture) -> tuple[DataFrame, float]:
    rate = F.least(F.col("weight"), F.lit(float(mixture.max_epochs)))
    min_weight, max_weight = map(F.lit, WEIGHT_RANGE)
    cells = cells.withColumn("weight", F.lit(1.0))
    for _ in range(mixture.max_sweeps):
        cells = cells.withColumn("error", F.lit(0.0))
        for margin_col, target_col in _margin_target_columns(mixture):
            margin_totals = cells.groupBy(margin_col).agg(
                F.sum(F.col("tokens") * rate).alias("drawn")
            )
            factor = F.col(target_col) / F.col("drawn")
            updates = {
                "weight": F.least(
                    F.greatest(F.col("weight") * factor, min_weight), max_weight
                ),
                "error": F.greatest("error", F.abs(1 / factor - 1)),
            }
            cells = stored(
                lookup(cells, margin_totals, [margin_col])
                .withColumns(updates)
                .drop("drawn")
            )
        if (error := cells.agg(F.max("error")).first()[0]) <= mixture.tolerance:
            break
    return cells.select("cell", rate.alias("rate")), error

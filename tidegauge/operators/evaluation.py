"""Classification quality of scored rows: confusion matrix, ROC-AUC, threshold sweep and the quality gate.

The operators read the columns ``label`` (0 or 1), ``probability`` and, where a class is needed, ``predicted``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.columns import number, sum_columns, text
from tidegauge.functions.labels import apply_threshold
from tidegauge.operators.ordering import (
    SLICE_COLUMN,
    assign_range_slices,
    slice_count,
    repartition_by_slice,
    sum_preceding,
    unbounded_window,
)
from tidegauge.operators.reshape import category_values
from tidegauge.settings import DEFAULT_THRESHOLD, MIN_ROC_AUC

CONFUSION_CELLS = {
    "tn": "label = 0 AND predicted = 0",
    "fp": "label = 0 AND predicted = 1",
    "fn": "label = 1 AND predicted = 0",
    "tp": "label = 1 AND predicted = 1",
}
# Each metric as (numerator, denominator); a zero denominator gives 0.
METRICS = {
    "accuracy": ("tp + tn", "tp + tn + fp + fn"),
    "precision": ("tp", "tp + fp"),
    "recall": ("tp", "tp + fn"),
    "f1": ("2 * tp", "2 * tp + fp + fn"),
}
TIED_PAIRS_CREDIT = "positives / 2 * negatives"
# Display names, indexed by class label.
CLASS_NAMES = ("Rejected (0)", "Approved (1)")


def metrics(*names: str) -> list[Column]:
    """Build expressions for the named metrics (all by default) from the confusion matrix columns."""
    return [
        F.expr("coalesce(try_divide({}, {}), 0D)".format(*METRICS[name])).alias(name)
        for name in names or METRICS
    ]


def with_decisions(
    scores: DataFrame, registry: DataFrame, model_key: str = "model_id"
) -> DataFrame:
    """Add each model's decision ``threshold`` (0.5 if missing) and the resulting ``predicted`` class."""
    thresholds = registry.select(model_key, number("threshold").alias("threshold"))
    return (
        scores.join(thresholds, model_key, "left")
        .withColumn("threshold", F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD)))
        .withColumn(
            "predicted", apply_threshold(F.col("probability"), F.col("threshold"))
        )
    )


def confusion_matrix(
    df: DataFrame, keys: Sequence[str] = (), weight: str = "1L"
) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` per group, returning all four even if only one class occurs."""
    cells = [
        F.expr(f"zeroifnull(sum(IF({condition}, {weight}, 0L))) AS {cell}")
        for cell, condition in CONFUSION_CELLS.items()
    ]
    return df.groupBy(*keys).agg(*cells)


def roc_auc(
    df: DataFrame,
    keys: Sequence[str] = (),
    also_count: Mapping[str, str] | None = None,
    features: Sequence[str] | None = None,
) -> DataFrame:
    """Compute the exact ``roc_auc`` per group, with ``positives`` and ``negatives`` counts; ties get half credit.

    The AUC is null for a single-class group. ``also_count`` maps extra output columns to SQL conditions to count in the
    same pass. Rows are first aggregated by probability. Concordant pairs are then counted within and across range
    slices of the distinct probabilities, so no task processes more than a slice of a group.

    With ``features``, returns one row per group, ``feature`` and non-null ``category``. These reuse their group's
    slices, so rows are exploded per feature only after the shuffle, in the task that ranks them. However frequent a
    probability is, that task receives only one row for each combination of categories that occurs with it.
    """
    conditions = {
        "positives": "label = 1",
        "negatives": "label = 0",
        **(also_count or {}),
    }
    count_cols = list(conditions)
    category_cols = {
        name: text(name).alias(name)
        for name in features or ()
        if name not in (*keys, "probability")
    }
    probability_counts = df.groupBy(*keys, "probability", *category_cols.values()).agg(
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        )
    )
    # Each slice is exploded per feature before sorting, so scale the slice count by the number of features.
    num_slices = slice_count(df) * len(features) if features else None
    sliced = repartition_by_slice(
        assign_range_slices(probability_counts, keys, ["probability"], num_slices),
        num_slices,
    )
    if features is None:
        slice_totals = _merge_ordered_auc_counts(
            sliced.withColumn("won", F.expr(TIED_PAIRS_CREDIT)),
            [*keys, SLICE_COLUMN],
            "probability",
            count_cols,
        )
    else:
        unpivoted = category_values(
            sliced,
            features,
            [*keys, SLICE_COLUMN, "probability", *count_cols],
            keep_partitioning=True,
        )
        keys = [*keys, "feature", "category"]
        slice_totals = _merge_auc_counts_with_ties(
            unpivoted.filter("category IS NOT NULL"), [*keys, SLICE_COLUMN], count_cols
        )
    return _merge_ordered_auc_counts(
        slice_totals, keys, SLICE_COLUMN, count_cols
    ).select(*keys, *count_cols, _auc_from_pair_counts("roc_auc"))


def _merge_auc_counts_with_ties(
    partial_counts: DataFrame, keys: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Merge a group's partial AUC counts when several rows may have the same probability.

    ``lead`` is concordant minus discordant pairs. Both running sums include tied rows, so tied pairs cancel out.
    """
    window = Window.partitionBy(*keys).orderBy("probability")
    concordant_or_tied = F.col("positives").cast("double") * F.sum("negatives").over(
        window
    )
    discordant_or_tied = F.col("negatives").cast("double") * F.sum("positives").over(
        window
    )
    totals = (
        partial_counts.withColumn("lead", concordant_or_tied - discordant_or_tied)
        .groupBy(*keys)
        .agg(*sum_columns("lead", *count_cols))
    )
    return totals.select(
        *keys, F.expr("(double(positives) * negatives + lead) / 2 AS won"), *count_cols
    )


def _merge_ordered_auc_counts(
    partial_counts: DataFrame,
    keys: Sequence[str],
    order_col: str,
    count_cols: Sequence[str],
) -> DataFrame:
    """Merge ordered partial AUC counts: each row's positives form concordant pairs with all preceding negatives."""
    preceding_negatives = sum_preceding(
        "negatives", Window.partitionBy(*keys).orderBy(order_col)
    )
    return (
        partial_counts.withColumn(
            "won",
            F.col("won") + F.col("positives").cast("double") * preceding_negatives,
        )
        .groupBy(*keys)
        .agg(
            *(
                F.expr(f"zeroifnull(sum({name})) AS {name}")
                for name in ("won", *count_cols)
            )
        )
    )


def _auc_from_pair_counts(output_col: str) -> Column:
    return F.expr("try_divide(won, double(positives) * negatives)").alias(output_col)


def approximate_roc_auc(
    df: DataFrame, keys: Sequence[str] = (), error: float = 0.002
) -> DataFrame:
    """Compute an ``auc_estimate`` within ``error`` of the exact value, using one aggregation with fixed-size state.

    Each class is approximated by k evenly spaced quantiles from a sketch. Its CDF error is at most 1/2k plus the
    sketch's rank error, and the AUC error is at most the sum over both classes, regardless of ties.
    """
    num_quantiles = round(2 / error)
    percentiles_sql = f"array({', '.join(f'{(index + 0.5) / num_quantiles}D' for index in range(num_quantiles))})"

    def build_quantiles_sql(label: int) -> str:
        return f"percentile_approx(probability, {percentiles_sql}, {8 * num_quantiles}) FILTER (WHERE label = {label})"

    quantiles = df.groupBy(*keys).agg(
        F.expr(
            "struct(count_if(label = 1) AS positives, count_if(label = 0) AS negatives) AS sizes"
        ),
        F.expr(
            f"concat({build_quantiles_sql(1)}, {build_quantiles_sql(0)}) AS stand_ins"
        ),
    )
    probability_counts = (
        quantiles.select(
            *keys,
            "sizes",
            F.posexplode_outer("stand_ins").alias("place", "probability"),
        )
        .groupBy(*keys, "sizes", "probability")
        .agg(
            F.expr(f"count_if(place < {num_quantiles}) AS positives"),
            F.expr(f"count_if(place >= {num_quantiles}) AS negatives"),
        )
        .withColumn("won", F.expr(TIED_PAIRS_CREDIT))
    )
    totals = _merge_ordered_auc_counts(
        probability_counts, [*keys, "sizes"], "probability", ["positives", "negatives"]
    )
    return totals.select(*keys, "sizes.*", _auc_from_pair_counts("auc_estimate"))


def evaluate(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, confusion matrix, accuracy, precision, recall, F1 and exact ``roc_auc`` per group in one pass."""
    return roc_auc(df, keys, CONFUSION_CELLS).select(
        *keys,
        F.expr("positives + negatives AS n"),
        *CONFUSION_CELLS,
        *metrics(),
        "roc_auc",
    )


def passes_gate(min_roc_auc: float = MIN_ROC_AUC) -> Column:
    """Return an ``is_valid`` flag for whether ``roc_auc`` is at least ``min_roc_auc``, treating null as 0."""
    return (F.zeroifnull("roc_auc") >= min_roc_auc).alias("is_valid")


def quality_over_time(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    min_roc_auc: float = MIN_ROC_AUC,
) -> DataFrame:
    """Run ``evaluate`` per period, adding the group's ``first_auc`` and a ``below_gate`` flag for each period."""
    window = unbounded_window(Window.partitionBy(*keys).orderBy(period_col))
    return evaluate(df, [*keys, period_col]).withColumns(
        {
            "first_auc": F.first("roc_auc", ignorenulls=True).over(window),
            "below_gate": F.col("roc_auc") < min_roc_auc,
        }
    )


def quality_by_category(
    df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute actual and predicted approval rates, accuracy and ROC-AUC per feature and non-null category."""
    segment_keys = [*keys, "feature", "category"]
    return roc_auc(
        df,
        keys,
        {"_approved": "predicted = 1", "_correct": "predicted = label"},
        features,
    ).selectExpr(
        *segment_keys,
        "positives + negatives AS n",
        "positives / (positives + negatives) AS approval_rate",
        "_approved / (positives + negatives) AS predicted_rate",
        "_correct / (positives + negatives) AS accuracy",
        "roc_auc",
    )


def threshold_sweep(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 at each integer ``threshold_pct`` and flag the best F1.

    Rows are aggregated once, by the highest threshold they meet; the 101 matrices are sums of those counts.
    """
    nearest_pct_sql = "int(rint(100 * greatest(least(probability, 1D), -0.01D)))"
    max_threshold_met = F.expr(
        f"{nearest_pct_sql} - int(probability < {nearest_pct_sql} / 100) AS reached"
    )
    threshold_counts = (
        df.groupBy(*keys, max_threshold_met, "label")
        .count()
        .withColumn("threshold_pct", F.explode(F.expr("sequence(0, 100)")))
        .withColumn("predicted", F.expr("int(reached >= threshold_pct)"))
    )
    f1_window = Window.partitionBy(*keys).orderBy(F.desc("f1"), "threshold_pct")
    return (
        confusion_matrix(threshold_counts, [*keys, "threshold_pct"], weight="count")
        .select(
            *keys,
            "threshold_pct",
            "tp",
            "fp",
            "fn",
            "tn",
            *metrics("precision", "recall", "f1"),
        )
        .withColumn("is_best", F.row_number().over(f1_window) == 1)
    )


def misclassified_amounts(
    df: DataFrame, amount_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Sum the total, falsely approved and falsely rejected amounts per group, treating missing amounts as 0."""
    return (
        df.withColumn("_amount", F.zeroifnull(number(amount_col)))
        .groupBy(*keys)
        .agg(
            F.expr("sum(_amount) AS total_amount"),
            F.expr(f"count_if({CONFUSION_CELLS['fp']}) AS false_approvals"),
            F.expr(
                f"sum(IF({CONFUSION_CELLS['fp']}, _amount, 0D)) AS false_approval_amount"
            ),
            F.expr(f"count_if({CONFUSION_CELLS['fn']}) AS false_rejections"),
            F.expr(
                f"sum(IF({CONFUSION_CELLS['fn']}, _amount, 0D)) AS false_rejection_amount"
            ),
        )
    )


def prediction_table(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Return the actual and predicted class names, with approval and rejection probabilities as percentages."""
    class_names = F.lit(list(CLASS_NAMES))
    return df.select(
        *id_cols,
        F.get(class_names, F.col("label")).alias("actual_status"),
        F.get(class_names, F.col("predicted")).alias("predicted_status"),
        F.expr("round(100 * probability, 2) AS approval_pct"),
        F.expr("round(100 * (1 - probability), 2) AS rejection_pct"),
    )

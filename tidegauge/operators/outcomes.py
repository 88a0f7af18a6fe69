"""Ground-truth labels from a change feed of decisions with duplicates, late-arriving rows and corrections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.columns import number
from tidegauge.operators.joins import lookup
from tidegauge.operators.quality import target_label


def as_decisions(outcomes_df: DataFrame, target: str = "loan_status") -> DataFrame:
    """Project the feed to ``(loan_id, recorded_at, outcome_id, label)``; unrecognised decisions get a null label."""
    return outcomes_df.select(
        "loan_id",
        "recorded_at",
        "outcome_id",
        target_label(outcomes_df, target).alias("label"),
    )


def latest_decisions(decisions_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest decision per loan by ``recorded_at``, then ``outcome_id``, plus any extra aggregates.

    An unrecognised label never falls back to an older row. The result keeps the input columns so that it can be
    merged incrementally with more of the feed.
    """
    latest = F.max(F.struct("recorded_at", "outcome_id", "label")).alias("latest")
    return (
        decisions_df.groupBy("loan_id")
        .agg(latest, *aggregates)
        .select("*", "latest.*")
        .drop("latest")
    )


def with_labels(df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Add each loan's latest ``label``, keeping only rows whose latest decision is recognised."""
    labels_df = (
        latest_decisions(decisions_df)
        .filter("label IS NOT NULL")
        .select("loan_id", "label")
    )
    return lookup(df, labels_df, ["loan_id"], "inner")


def usable_predictions(
    predictions_df: DataFrame, columns: Sequence[Column | str]
) -> DataFrame:
    """Return deduplicated predictions that have a probability, pruning to the given columns before the shuffle."""
    scored_df = predictions_df.filter(number("probability").isNotNull())
    return scored_df.select(
        "prediction_id", "loan_id", "probability", *columns
    ).distinct()


def labelled_predictions(
    predictions_df: DataFrame, outcomes_df: DataFrame, columns: Sequence[Column | str]
) -> DataFrame:
    """Join each usable prediction to its loan's latest label; a loan scored several times has a row per prediction."""
    return with_labels(
        usable_predictions(predictions_df, columns), as_decisions(outcomes_df)
    )

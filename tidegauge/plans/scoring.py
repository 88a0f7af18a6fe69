"""Batch preprocessing and scoring with a saved preprocessor and model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidegauge.sources.artifacts import load_bundle, load_preprocessor
from tidegauge.sources.files import read_table, save_table

PREPARED_TABLE = "prepared"
SCORES_TABLE = "scores"


def prepare_table(
    spark: SparkSession,
    data_path: str,
    model_dir: str,
    output_dir: str,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Preprocess a table into the model's input features, which its baseline describes, then save and return it."""
    prepared_df = load_preprocessor(spark, model_dir).transform(
        read_table(spark, data_path, passthrough_columns), passthrough_columns
    )
    return save_table(prepared_df, output_dir, PREPARED_TABLE)


def score_table(
    spark: SparkSession,
    data_path: str,
    model_dir: str,
    output_dir: str,
    id_columns: Sequence[str],
) -> DataFrame:
    """Score a table, then save and return the distinct rows of ``id_columns``, ``probability`` and ``predicted``.

    Redelivered rows are deduplicated after scoring, when the DataFrame has the fewest columns.
    """
    bundle = load_bundle(spark, model_dir)
    input_df = read_table(
        spark, data_path, [*id_columns, *bundle.preprocessor.features]
    )
    return save_table(
        bundle.score(input_df, id_columns).distinct(), output_dir, SCORES_TABLE
    )

"""Ingest raw labelled data into train, validation and test tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge import storage
from tidegauge.errors import SchemaError
from tidegauge.functions.columns import named
from tidegauge.operators.preprocessing import Preprocessor
from tidegauge.operators.quality import labelled_rows, require_non_empty, target_label
from tidegauge.operators.splitting import (
    SPLIT_COLUMN,
    TRAIN,
    assign_splits,
    split_shapes,
    splits_and_train_size,
)
from tidegauge.session import concurrently, with_default
from tidegauge.settings import FeatureSpec, Settings
from tidegauge.sources.artifacts import save_preprocessor
from tidegauge.sources.files import read_table, save_table

SPLITS_DIR = "splits"
UNLABELLED = "unlabelled"
# At this many open writers, a task falls back to sorting by split and spills to disk. Three splits stay below it.
CONCURRENT_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters", "4"


def split_path(output_dir: str, split: str) -> str:
    """Return a split's partition directory, which can be read as a standalone Parquet table."""
    return storage.join(output_dir, SPLITS_DIR, f"{SPLIT_COLUMN}={split}")


def read_splits(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all saved splits as one table with a ``split`` column."""
    return read_table(spark, storage.join(output_dir, SPLITS_DIR))


def split_and_save(
    spark: SparkSession, raw_path: str, output_dir: str, settings: Settings
) -> DataFrame:
    """Save a table's rows unchanged in splits of exact sizes, and return each split's row and column count.

    The split is stratified by label if the table has the target column. Unrecognised labels form a single stratum.
    """
    raw_df = require_non_empty(read_table(spark, raw_path), "table to split")
    try:
        stratum = target_label(raw_df, settings.features.target)
    except SchemaError:
        stratum = None
    splits_df = assign_splits(
        raw_df, settings.split, stratum, _unique_key(raw_df, settings.features)
    )
    return split_shapes(_save(splits_df, output_dir))


def ingest(
    spark: SparkSession, raw_path: str, output_dir: str, settings: Settings
) -> DataFrame:
    """Split the labelled rows, fit a preprocessor on the train split only, and save it with all transformed splits.

    Rows without a recognised label are quarantined in a separate table. Nothing is written unless the input has the
    required columns, a configured feature and a labelled row. Returns the saved splits.
    """
    raw_df = read_table(spark, raw_path, settings.features.required)
    spec = settings.features.present_in(raw_df.columns)
    id_cols = [name for name in raw_df.columns if name == spec.id_column]
    labelled_df = labelled_rows(raw_df, spec.target).select(
        *map(named, [*id_cols, spec.target, *spec.names])
    )
    require_non_empty(labelled_df, "labelled part of the table")
    splits_df, train_size = splits_and_train_size(
        labelled_df, settings.split, named(spec.target), _unique_key(raw_df, spec)
    )
    preprocessor = Preprocessor.fit(
        splits_df.filter(F.col(SPLIT_COLUMN) == TRAIN), spec, train_size
    )

    unlabelled_df = raw_df.filter(target_label(raw_df, spec.target).isNull())
    saved_df, _ = concurrently(
        spark,
        [
            lambda: _save(
                preprocessor.transform(
                    splits_df, [*id_cols, spec.target, SPLIT_COLUMN]
                ),
                output_dir,
            ),
            lambda: save_table(unlabelled_df, output_dir, UNLABELLED),
        ],
    )
    save_preprocessor(spark, preprocessor, output_dir)
    return saved_df


def _unique_key(df: DataFrame, spec: FeatureSpec) -> list[str]:
    return [spec.id_column] if spec.unique_ids and spec.id_column in df.columns else []


def _save(splits_df: DataFrame, output_dir: str) -> DataFrame:
    """Write all splits in one pass, replacing all existing ones so a two-way split leaves no stale validation set."""
    spark = splits_df.sparkSession
    path = storage.join(output_dir, SPLITS_DIR)
    with storage.replacing(spark, path) as write_path, with_default(
        spark, *CONCURRENT_WRITERS_CONF
    ):
        splits_df.write.partitionBy(SPLIT_COLUMN).parquet(write_path)
    return spark.read.schema(splits_df.schema).parquet(path)

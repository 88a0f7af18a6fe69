"""Idempotent upserts into tables that accumulate one row per incident across runs."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge import storage
from tidegauge.functions.columns import named
from tidegauge.operators.reshape import union_by_name
from tidegauge.workspace import materialize


def upsert(
    rows: DataFrame,
    path: str,
    key: str = "incident_id",
    ignore: Collection[str] = (),
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Upsert rows on ``key``, a SQL expression, and return the stored rows for those keys.

    New keys are appended. Rows that are unchanged apart from the ``ignore`` columns are skipped, so a rerun writes
    nothing. The table is fully rewritten, via ``storage.replacing``, only when an existing row or the schema has
    changed.
    """
    spark = rows.sparkSession

    def append(df: DataFrame, target: str) -> None:
        df.write.options(**options).save(target, file_format, "append")

    def hash_rows(df: DataFrame, hash_column: str) -> DataFrame:
        row_json = F.to_json(
            F.struct(*(named(column) for column in df.columns if column not in ignore))
        )
        return df.select(F.expr(key).alias("_key"), F.md5(row_json).alias(hash_column))

    def build_join_args(keys_df: DataFrame) -> tuple[DataFrame, Column]:
        return keys_df, F.expr(key).eqNullSafe(F.col("_key"))

    if not storage.glob(spark, storage.join(storage.escape_glob(path), "part-*")):
        append(rows, path)
        return spark.read.load(path, file_format, rows.schema)

    rows = materialize(rows)
    existing_df = spark.read.load(path, file_format)
    existing_hashes = hash_rows(existing_df, "before").withColumnRenamed(
        "_key", "_known"
    )
    comparison_df = materialize(
        hash_rows(rows, "now").join(existing_hashes, F.expr("_key <=> _known"), "left")
    )
    if (
        rows.dtypes != existing_df.dtypes
        or not comparison_df.filter("now != before").isEmpty()
    ):
        with storage.replacing(spark, path) as target:
            append(
                union_by_name(
                    [
                        rows,
                        existing_df.join(*build_join_args(comparison_df), "left_anti"),
                    ]
                ),
                target,
            )
    elif not (new_keys_df := comparison_df.filter("before IS NULL")).isEmpty():
        append(rows.join(*build_join_args(new_keys_df), "left_semi"), path)
    stored_df = spark.read.load(path, file_format).join(
        *build_join_args(comparison_df), "left_semi"
    )
    return stored_df.select(*map(named, rows.columns))

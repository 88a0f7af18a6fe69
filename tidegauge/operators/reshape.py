"""Reshaping helpers that let a single aggregation handle any number of features."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tidegauge.functions import one_hot
from tidegauge.functions.columns import number, quote_identifier, text

# Spark disables whole-stage codegen above 100 columns, so wider tables are read in several narrower scans.
FEATURES_PER_SCAN = 80


def has_feature(df: DataFrame, name: str) -> bool:
    """Return whether ``name`` refers to a column or to an entry of a one-hot column."""
    return any(
        field.name == name or one_hot.may_have_entry(field, name) for field in df.schema
    )


def numeric_values(
    df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one ``(*keys, feature, value)`` row per input row and feature. Missing values are null."""
    one_hot_fields = _find_one_hot_columns(df, features)
    values = {
        name: (
            one_hot.entry_value(one_hot_fields[name], name)
            if name in one_hot_fields
            else number(name)
        )
        for name in features
    }
    return unpivot_features(df, values, keys, "value", "double")


def weighted_values(
    df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Like ``numeric_values``, but each row has a frequency weight in ``_copies``.

    A one-hot entry yields at most two rows per group, so the cost per input row does not grow with cardinality.
    """
    one_hot_fields = _find_one_hot_columns(df, features)
    scalar_features = [name for name in features if name not in one_hot_fields]
    dfs = [
        numeric_values(df, scalar_features, keys).withColumn(
            "_copies", F.lit(1).cast("bigint")
        )
    ]
    for field in filter(one_hot.is_encoded, df.schema):
        if entries := [
            name
            for name, source_field in one_hot_fields.items()
            if source_field.name == field.name
        ]:
            dfs.append(_one_hot_entry_counts(df, field, entries, keys))
    return union_by_name(dfs)


def category_values(
    df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = (),
    keep_partitioning: bool = False,
) -> DataFrame:
    """Unpivot to one ``(*keys, feature, category)`` row per input row and feature. Missing categories are null."""
    return unpivot_features(
        df,
        {name: text(name) for name in features},
        keys,
        "category",
        "string",
        keep_partitioning,
    )


def unpivot_features(
    df: DataFrame,
    values: Mapping[str, Column],
    keys: Sequence[str],
    value_name: str,
    data_type: str,
    keep_partitioning: bool = False,
) -> DataFrame:
    """Unpivot to one ``(*keys, feature, <value_name>)`` row per input row and entry of ``values``, which may be empty.

    Spark loses partitioning information after an unpivot. Set ``keep_partitioning`` to preserve it and avoid
    another shuffle on the same keys.
    """
    if not values:
        null_col = F.lit(None)
        return df.where(F.lit(False)).select(
            *keys,
            null_col.cast("string").alias("feature"),
            null_col.cast(data_type).alias(value_name),
        )
    if keep_partitioning:
        stack_args = (
            arg for feature, value in values.items() for arg in (F.lit(feature), value)
        )
        return df.select(
            *keys, F.stack(F.lit(len(values)), *stack_args).alias("feature", value_name)
        )
    columns = [value.alias(feature) for feature, value in values.items()]
    offsets = range(0, len(columns), FEATURES_PER_SCAN)
    return union_by_name(
        df.unpivot(
            list(keys), columns[i : i + FEATURES_PER_SCAN], "feature", value_name
        )
        for i in offsets
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so that downstream filters reuse its result.

    The optimizer would push a filter below a plain projection by inlining the expression at every reference to
    the column. It cannot do that with the output of a generator.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if ``df`` has fewer partitions. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, order and cast columns to match a DDL schema, filling missing columns with nulls."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({quote_identifier(field.name) if field.name in existing_columns else 'NULL'} AS {field.dataType.simpleString()})"
            f" AS {quote_identifier(field.name)}"
            for field in StructType.fromDDL(schema)
        )
    )


def local_table(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that Spark knows its size and can read it without Python workers."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), schema=to_arrow_schema(struct)), struct
    )


def _find_one_hot_columns(
    df: DataFrame, features: Sequence[str]
) -> dict[str, StructField]:
    """Map each feature that is not itself a column to the first one-hot column that may contain it."""
    existing_columns = set(df.columns)
    encoded_fields = list(filter(one_hot.is_encoded, df.schema))
    entries = [name for name in features if name not in existing_columns]
    return {
        name: field
        for field in reversed(encoded_fields)
        for name in entries
        if one_hot.may_have_entry(field, name)
    }


def _one_hot_entry_counts(
    df: DataFrame, field: StructField, entries: list[str], keys: Sequence[str]
) -> DataFrame:
    """Count each entry's zeros and ones per group. Zeros are derived by subtracting the ones from the group size."""
    active_df = df.select(*keys, F.explode(one_hot.hot_names(field)).alias("feature"))
    active_counts_df = active_df.groupBy(*keys, "feature").agg(
        F.count("*").alias("_ones")
    )
    sizes_df = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .withColumn("feature", F.explode(F.lit(entries)))
    )
    return (
        union_by_name([sizes_df, active_counts_df])
        .groupBy(*keys, "feature")
        .agg(F.expr("sum(_rows) AS _rows"), F.expr("zeroifnull(sum(_ones)) AS _ones"))
        .where("_rows IS NOT NULL")
        .select(
            *keys,
            "feature",
            F.expr("stack(2, 0D, _rows - _ones, 1D, _ones) AS (value, _copies)"),
        )
        .where("_copies > 0")
    )

"""Validation and parsing of uploaded CSV files, given as rows of ``(file_id, file_name, content)``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.columns import (
    CATEGORICAL,
    NUMERICAL,
    count_true,
    named,
    quote_identifier,
)
from tidegauge.functions.csv_text import (
    DECIMAL_NUMBER,
    cell_number,
    cell_value,
    csv_format_error,
    has_value,
    parse_document,
)
from tidegauge.operators.joins import lookup
from tidegauge.operators.reshape import with_pushdown_barrier
from tidegauge.workspace import materialize

OK = "ok"
UNSUPPORTED = "unsupported"
UNREADABLE = "unreadable"
MISSING_COLUMNS = "missing_columns"


@dataclass(frozen=True)
class UploadLayout:
    """Required header fields, and mappings from text and numeric output columns to their source header fields."""

    required: Sequence[str]
    text: Mapping[str, str]
    numeric: Mapping[str, str]


def parse_uploads(uploads_df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Replace each file's ``content`` with its ``header``, data ``rows``, validation ``status`` and ``reason``.

    The status is ``unsupported`` without a CSV or Parquet extension, ``unreadable`` for a Parquet extension or
    malformed CSV, and ``missing_columns`` if the header lacks a required field. Invalid files never raise an error.
    """
    is_csv = F.expr("endswith(lower(file_name), '.csv')")
    is_parquet = F.expr(
        "endswith(lower(file_name), '.parquet') OR endswith(lower(file_name), '.pq')"
    )
    field_counts = F.transform("records", lambda record: F.array_size(record))
    format_error = (
        F.when(is_parquet, "it is text, but is named as Parquet")
        .when(~is_csv, "the name does not end in .csv, .parquet or .pq")
        .when(F.col("content").isNull(), "there is no content")
        .otherwise(
            csv_format_error(
                F.col("records").isNull(),
                F.array_size(F.get("records", 0)),
                F.array_max(field_counts),
            )
        )
    )
    parsed_df = with_pushdown_barrier(
        uploads_df, "records", F.when(is_csv, parse_document(F.col("content")))
    )
    missing_cols = F.array_except(F.lit(list(required)).cast("array<string>"), "header")
    status = (
        F.when(~is_csv & ~is_parquet, UNSUPPORTED)
        .when(F.col("flaw").isNotNull(), UNREADABLE)
        .when(F.array_size(missing_cols) > 0, MISSING_COLUMNS)
        .otherwise(OK)
    )
    header_error = F.when(
        F.array_size(missing_cols) > 0,
        F.concat(F.lit("the header lacks "), F.array_join(missing_cols, ", ")),
    )
    return (
        with_pushdown_barrier(parsed_df, "flaw", format_error)
        .withColumn("header", F.expr("IF(flaw IS NULL, records[0], NULL)"))
        .select(
            *(name for name in uploads_df.columns if name != "content"),
            status.alias("status"),
            F.coalesce("flaw", header_error).alias("reason"),
            missing_cols.alias("missing_columns"),
            F.expr("bigint(zeroifnull(octet_length(content))) AS size_bytes"),
            "header",
            F.expr(
                "IF(flaw IS NULL, slice(records, 2, array_size(records)), NULL) AS rows"
            ),
        )
    )


def upload_report(parsed_df: DataFrame) -> DataFrame:
    """Return one row per file, replacing its data with row, column and null counts."""
    non_null_count = F.aggregate(
        "rows",
        F.lit(0).cast("bigint"),
        lambda acc, row: acc + F.size(F.filter(row, has_value)),
    )
    return (
        parsed_df.withColumns(
            {
                "row_count": F.array_size("rows").cast("bigint"),
                "column_count": F.array_size("header"),
            }
        )
        .withColumn("null_count", F.expr("row_count * column_count") - non_null_count)
        .drop("header", "rows")
    )


def typed_rows(parsed_df: DataFrame, layout: UploadLayout) -> DataFrame:
    """Explode accepted files into typed rows, with columns resolved by header name and a per-file ``row_no``."""
    fields = {**layout.text, **layout.numeric}
    field_indices = F.transform(
        F.lit(list(fields.values())),
        lambda field: F.array_position("header", field).cast("int") - 1,
    )
    exploded_df = (
        parsed_df.filter(F.col("status") == OK)
        .select("file_id", "rows", field_indices.alias("places"))
        .select("file_id", "places", F.posexplode("rows").alias("row_index", "cells"))
    )
    cell_exprs = [
        f"get(cells, places[{index}]) AS {quote_identifier(name)}"
        for index, name in enumerate(fields)
    ]
    return type_cells(
        exploded_df.selectExpr("file_id", "row_index + 1 AS row_no", *cell_exprs),
        layout,
    )


def type_cells(raw_df: DataFrame, layout: UploadLayout) -> DataFrame:
    """Parse the layout's columns from raw strings; ``bad_numbers`` counts each row's numeric parse failures."""
    cleaned_df = raw_df.withColumns(
        {name: cell_value(named(name)) for name in (*layout.text, *layout.numeric)}
    )
    numeric_cols = {name: cell_number(named(name)) for name in layout.numeric}
    non_null_count = count_true([named(name).isNotNull() for name in layout.numeric])
    typed_df = cleaned_df.withColumns(
        {**numeric_cols, "_filled_as_text": non_null_count}
    )
    return typed_df.withColumn(
        "bad_numbers", F.col("_filled_as_text") - non_null_count
    ).drop("_filled_as_text")


def infer_column_types(parsed_df: DataFrame) -> DataFrame:
    """Infer each accepted file's column types and compare them with the most common type for each column name."""
    all_numeric = F.forall("values", lambda cell: cell.rlike(DECIMAL_NUMBER))
    inferred_type = F.when(
        F.array_size("values") > 0,
        F.when(all_numeric, NUMERICAL).otherwise(CATEGORICAL),
    )

    def build_column_struct(name: Column, index: Column) -> Column:
        values = F.filter(F.transform("rows", lambda row: F.get(row, index)), has_value)
        return F.struct(
            (index + 1).alias("column_no"),
            name.alias("column_name"),
            values.alias("values"),
        )

    columns_df = materialize(
        parsed_df.filter(F.col("status") == OK)
        .select(
            "file_id",
            F.array_size("rows").alias("row_count"),
            F.transform("header", build_column_struct).alias("columns"),
        )
        .select("file_id", "row_count", F.inline_outer("columns"))
        .select(
            "file_id",
            "column_no",
            "column_name",
            F.expr("bigint(row_count - array_size(values)) AS missing_count"),
            inferred_type.alias("inferred_type"),
        )
    )
    net_numeric_votes = f"sum(IF(inferred_type = '{NUMERICAL}', 1, -1))"
    majority_types_df = (
        columns_df.filter("inferred_type IS NOT NULL")
        .groupBy("column_name")
        .agg(
            F.expr(
                f"IF({net_numeric_votes} > 0, '{NUMERICAL}', '{CATEGORICAL}') AS usual_type"
            )
        )
    )
    is_mismatch = F.expr("(inferred_type != usual_type) IS TRUE")
    return lookup(columns_df, majority_types_df, ["column_name"]).withColumn(
        "differs", is_mismatch
    )
